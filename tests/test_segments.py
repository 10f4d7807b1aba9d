import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.plans import segments
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cluster_inertia_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(segments.cluster_inertia(spark, folder), folder, segments.CLUSTER_INERTIA_SQL, tol=1e-6)


def test_segments_laws_and_elbow(spark, sf001):
    seg = segments.shopper_segments(spark, sf001).toPandas()
    shoppers = spark.read.parquet(f"{sf001}/shoppers.parquet").where("income IS NOT NULL").toPandas()
    data = seg.merge(shoppers, on="shopper_id")
    elbow = {r.k: r for r in segments.shopper_elbow(spark, sf001).collect()}
    for k in (2, 3, 4):
        part = data[data.k == k]
        assert len(part) == len(shoppers) and part.shopper_id.is_unique
        assert sorted(part.cluster.unique()) == list(range(k))
        x = part[["age", "income", "spending_score"]].to_numpy(dtype=float)
        centroids = np.stack([x[part.cluster.to_numpy() == c].mean(axis=0) for c in range(k)])
        dist = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        assert (dist.argmin(axis=1) == part.cluster.to_numpy()).all()
        income_order = centroids[:, 1]
        assert (np.diff(income_order) >= 0).all()
        inertia = dist[np.arange(len(x)), part.cluster.to_numpy()].sum()
        assert elbow[k].clusters == k and elbow[k].inertia == pytest.approx(inertia, rel=1e-9)
    assert elbow[2].inertia >= elbow[3].inertia >= elbow[4].inertia


def test_two_clear_segments(spark):
    # Shoppers made up for the test: two far groups, with one repeated point.
    rows = [(1, 20, 100, 5), (2, 22, 110, 6), (3, 22, 110, 6), (4, 60, 900, 90), (5, 64, 940, 88)]
    df = spark.createDataFrame(rows, "shopper_id bigint, age bigint, income bigint, spending_score bigint")
    from tally.operators.clusters import kmeans_segments
    out = kmeans_segments(df, "shopper_id", segments.FEATURES, (2,), segments.ORDER).collect()
    assert {r.shopper_id: r.cluster for r in out} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_shopper_between_two_centres_goes_to_the_lower_number(spark):
    """Income 50 is as far from the mean of the lower group as from the upper one's."""
    # Shoppers made up for the test.
    rows = [(1, 0.0), (2, 10.0), (3, 50.0), (4, 80.0), (5, 80.0)]
    df = spark.createDataFrame(rows, "shopper_id bigint, income double")
    from tally.operators.clusters import _nearest, settled
    number, distance = _nearest(["income"], [(20.0,), (80.0,)])
    assert [r[0] for r in df.select(number).orderBy("shopper_id").collect()] == [0, 0, 0, 1, 1]
    assert settled(df, ["income"], {2: [(5.0,), (95.0,)]}, [0]) == {2: [(20.0,), (80.0,)]}


def test_fewer_distinct_rows_than_clusters(spark):
    # Shoppers made up for the test: two places, one of them taken twice.
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 9.0)], "shopper_id bigint, income double")
    from tally.operators.clusters import kmeans_segments
    out = kmeans_segments(df, "shopper_id", ["income"], (3,), ["income"]).collect()
    assert {r.shopper_id: r.cluster for r in out} == {1: 0, 2: 0, 3: 1}


def test_one_pass_moves_the_centres_of_every_k(spark):
    """Each k settles as it does alone, also where one takes more moves than another."""
    from tally.operators.clusters import settled
    df = spark.range(200).select(F.pow("id", F.lit(2)).alias("income"), (F.col("id") % 10).alias("age"))
    starts = {2: [(0.0, 0.0), (1.0, 1.0)], 3: [(0.0, 0.0), (9.0, 1.0), (1e6, 0.0)], 5: [(float(i), 0.0) for i in range(5)]}
    together = settled(df, ["income", "age"], starts, [0])
    for k, start in starts.items():
        alone = settled(df, ["income", "age"], {k: start}, [0])[k]
        assert len(alone) == k and np.allclose(alone, together[k])


def test_no_shoppers(spark):
    from tally.operators.clusters import kmeans_segments
    df = spark.createDataFrame([(1, None)], "shopper_id bigint, income double")
    assert kmeans_segments(df, "shopper_id", ["income"], (2, 3), ["income"]).count() == 0
