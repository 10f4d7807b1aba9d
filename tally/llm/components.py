"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import reliable_checkpoint


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` these are the neighbours above the node; otherwise the node
    and those below it.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").withColumn("least", F.least("a", "least"))
    if larger_only:
        links = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return links.where("a != b").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): each node of an edge with the smallest node that it is connected to.

    Every round hangs nodes below ever smaller ones until only stars are left.
    Rounds grow with the logarithm of the number of nodes, and each is written
    to the shared checkpoint folder, so that a lost executor costs one round at most.
    """
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    mark = None
    while True:
        pairs = reliable_checkpoint(_linked_to_least(_linked_to_least(pairs, True), False))
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            break
        mark = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
