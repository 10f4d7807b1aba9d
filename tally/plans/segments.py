"""Segmentation jobs: shopper k-means with an elbow table, and the inertia
of given cluster labels on embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.clusters import array_inertia, inertia, kmeans_segments
from tally.sources.tables import read_table

KEY = "shopper_id"
FEATURES = ["age", "income", "spending_score"]
ORDER = ["income", "age", "spending_score"]
KS = (2, 3, 4)
SEED = 42


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    shoppers = read_table(spark, folder, "shoppers").where(F.col("income").isNotNull())
    return kmeans_segments(shoppers, KEY, FEATURES, KS, ORDER, SEED)


def shopper_segments(spark: SparkSession, folder: str) -> DataFrame:
    """(k, shopper_id, cluster) for k = 2, 3 and 4 on unscaled age, income and score."""
    return _segments(spark, folder).select("k", KEY, F.col("cluster").cast("int").alias("cluster"))


def shopper_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia of the segmentation for each k, computed from the memberships of ``shopper_segments``."""
    per_cluster = inertia(_segments(spark, folder), ["k"], "cluster", FEATURES)
    return per_cluster.groupBy("k").agg(
        F.count(F.lit(1)).cast("int").alias("clusters"), F.sum("inertia").alias("inertia")
    ).select(F.col("k").cast("int").alias("k"), "clusters", "inertia")


def cluster_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia of the given labels on embedding vectors.

    Rows without a label or vector, with a NULL element, or whose length
    differs from the most common length are left out.
    """
    emb = read_table(spark, folder, "embeddings").where(
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull())
    )
    common = (
        emb.groupBy(F.size("embedding").alias("n"))
        .count()
        .orderBy(F.col("count").desc(), F.col("n").asc())
        .limit(1)
        .select(F.col("n").alias("_n"))
    )
    kept = emb.join(F.broadcast(common), F.size("embedding") == F.col("_n")).drop("_n")
    return array_inertia(kept, "label", "embedding").select("label", "n_vectors", "inertia")


CLUSTER_INERTIA_SQL = """
WITH e AS (
  SELECT vec_id, label, embedding FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
m AS (SELECT len(embedding) AS n FROM e GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
k AS (SELECT * FROM e WHERE len(embedding) = (SELECT n FROM m)),
x AS (SELECT vec_id, label, generate_subscripts(embedding, 1) AS pos, unnest(embedding)::DOUBLE AS v FROM k),
c AS (SELECT label, pos, AVG(v) AS mu FROM x GROUP BY 1, 2)
SELECT x.label, COUNT(DISTINCT x.vec_id) AS n_vectors, SUM((x.v - c.mu) * (x.v - c.mu)) AS inertia
FROM x JOIN c ON x.label = c.label AND x.pos = c.pos
GROUP BY x.label
"""
