"""K-means segmentation for several numbers of clusters at once, and inertia of assignments.

MLlib finds centroids in a sample; aggregates over all rows then settle them: rows go
to their nearest centroid, ties to the lower number, and centroids move to the mean
of their rows until none moves.  One pass over the rows serves every number of clusters.
Clusters are numbered by their centroids, so the numbers do not depend on how the
search began.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.features import assemble
from tally.session import reliable_checkpoint

#: A centroid that moves less than this share of its own size stands still.
STILL = 1e-12
#: Rows in which centroids are looked for before all rows settle them.
SAMPLE_ROWS = 10_000


def _squares(features: list[str], center: tuple[float, ...]) -> Column:
    return sum((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(features, center))


def _nearest(features: list[str], centers: list[tuple[float, ...]]) -> tuple[Column, Column]:
    """(number of the nearest centroid, ties to the lower one; squared distance to it)."""
    distances = F.array(*[_squares(features, c) for c in centers])
    least = F.array_min(distances)
    return (F.array_position(distances, least) - 1).cast("int"), least


Centers = list[tuple[float, ...]]


def _in_order(centers, positions: list[int]) -> Centers:
    return sorted(set(centers), key=lambda c: (tuple(c[p] for p in positions), c))


def _moved(centers: Centers, found: list[dict], k: int, positions: list[int]) -> tuple[Centers, bool]:
    """(centroids after one move, whether they have settled).

    ``found`` has sums of rows for each combination of clusters that rows are in.
    """
    width, sums, far = len(centers[0]), {}, []
    for row in found:
        own = sums.setdefault(row[f"cluster_{k}"], [0] * (width + 1))
        sums[row[f"cluster_{k}"]] = [a + row[c] for a, c in zip(own, ["rows", *(f"sum_{i}" for i in range(width))])]
        far.append(row[f"far_{k}"])
    means = {c: tuple(total / rows for total in totals) for c, (rows, *totals) in sums.items()}
    if found and len(means) < k:
        farthest = max(far)
        if farthest["distance"] > 0:
            return _in_order([*means.values(), tuple(farthest[1:])], positions), False
        return _in_order(means.values(), positions), True
    still = all(
        abs(a - b) <= STILL * max(1.0, abs(a)) for i, c in enumerate(centers) for a, b in zip(c, means.get(i, c))
    )
    return (centers, True) if still else (_in_order(means.values(), positions), False)


def settled(rows: DataFrame, features: list[str], centers: dict[int, Centers], positions: list[int]) -> dict[int, Centers]:
    """Move the centroids of every ``k`` to the means of their rows until none moves.

    Rows are grouped by the clusters that they are in for each ``k`` that still moves,
    so a round takes one aggregate of a few rows, however many ``k`` there are.  Each move
    lowers the inertia, so this ends.  Centroids left without rows restart, one in a round,
    at the row farthest from its own centroid.
    """
    centers = {k: _in_order(c, positions) for k, c in centers.items()}
    moving = set(centers)
    at = [F.col(f).cast("double").alias(f"at_{i}") for i, f in enumerate(features)]
    while moving:
        near = {k: _nearest(features, centers[k]) for k in moving}
        found = rows.groupBy(*[cluster.alias(f"cluster_{k}") for k, (cluster, _) in near.items()]).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.sum(F.col(f).cast("double")).alias(f"sum_{i}") for i, f in enumerate(features)],
            *[F.max(F.struct(d.alias("distance"), *at)).alias(f"far_{k}") for k, (_, d) in near.items()],
        ).collect()
        for k in sorted(moving):
            centers[k], done = _moved(centers[k], found, k, positions)
            if done:
                moving.remove(k)
    return centers


def kmeans_segments(
    df: DataFrame,
    key: str,
    features: list[str],
    ks: tuple[int, ...],
    order_by: list[str],
    seed: int = 42,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """(k, key, features, cluster) for every ``k`` and row with all features present.

    Clusters are numbered from 0 by ascending centroid values of ``order_by``.  The
    search begins with ``sample_rows`` rows, chosen by a hash of their key, so that a
    second fit to the same table begins alike; what it finds is settled over all rows.
    Fewer than ``k`` distinct rows give as many clusters as there are.
    """
    rows = reliable_checkpoint(df.select(key, *features).dropna(subset=features))
    sample = rows.orderBy(F.xxhash64(F.lit(seed), key), key, *features).limit(sample_rows).toPandas()
    if sample.empty:
        return rows.select(F.lit(0).alias("k"), "*", F.lit(0).alias("cluster"))
    dealt = assemble(df.sparkSession.createDataFrame(sample, rows.schema).coalesce(1), features).cache()
    found = {k: KMeans(k=k, seed=seed).fit(dealt).clusterCenters() for k in ks}
    dealt.unpersist()
    positions = [features.index(c) for c in order_by]
    centers = {k: [tuple(map(float, c)) for c in found[k]] for k in ks}
    clusters = settled(rows, features, centers, positions)
    each = [F.struct(F.lit(k).alias("k"), _nearest(features, c)[0].alias("cluster")) for k, c in clusters.items()]
    return rows.withColumn("of", F.explode(F.array(*each))).select("of.k", key, *features, "of.cluster")


def inertia(assigned: DataFrame, group: list[str], cluster: str, features: list[str]) -> DataFrame:
    """Per ``group`` and cluster: member count and sum of squared distances to the centroid.

    That sum is the count times the variance of each feature, so one aggregate
    gives it and no row meets its centroid.
    """
    variance = sum(F.var_pop(c) for c in features)
    return assigned.groupBy(*group, cluster).agg(
        F.count(F.lit(1)).alias("members"), (F.count(F.lit(1)) * variance).alias("inertia")
    )


def array_inertia(df: DataFrame, label: str, vector: str) -> DataFrame:
    """Per label: vector count and the sum of squared distances of array vectors to the
    label's centroid, from the sample variance of each position."""
    values = array_to_vector(F.transform(vector, lambda x: x.cast("double")))
    found = df.groupBy(label).agg(Summarizer.variance(values).alias("_v"), F.count(F.lit(1)).alias("n_vectors"))
    total = F.aggregate(vector_to_array("_v"), F.lit(0.0), lambda a, v: a + v)
    return found.select(label, "n_vectors", (total * (F.col("n_vectors") - 1)).alias("inertia"))
