"""Changes of a partitioned table that stop, repeat and follow each other.  All rows are made up for the tests."""

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from tally.sources import versions

SCHEMA = StructType().add("id", LongType()).add("place", StringType())
OLD = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "__EMPTY_STRING__"), (7, "__HIVE_DEFAULT_PARTITION__"), (8, "x/y=%")]


def _sorted(rows):
    return sorted(rows, key=lambda row: row[0])


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/table"
    versions.append_batch(spark.createDataFrame(OLD, SCHEMA), path, SCHEMA, "first")
    return path


def _rows(spark, path):
    return _sorted(map(tuple, versions.read_current(spark, path, SCHEMA).collect()))


def test_all_values_come_back(spark, table):
    assert _rows(spark, table) == _sorted(OLD)


def test_a_stopped_change_is_never_seen(spark, table):
    new = spark.createDataFrame([(10, "a"), (11, "c")], SCHEMA)
    versions.stage(new, table, "place")
    assert _rows(spark, table) == _sorted(OLD)
    versions.replace_partitions(new, table, SCHEMA)
    after = _sorted([(10, "a"), (11, "c"), *OLD[2:]])
    assert _rows(spark, table) == after
    versions.replace_partitions(new, table, SCHEMA)
    assert _rows(spark, table) == after


def test_a_change_that_fails_while_writing_changes_nothing(spark, table):
    from pyspark.sql import functions as F

    broken = spark.range(100).select("id", F.when(F.col("id") < 90, "a").otherwise(F.raise_error(F.lit("stop"))).alias("place"))
    with pytest.raises(Exception, match="stop"):
        versions.replace_partitions(broken, table, SCHEMA)
    assert _rows(spark, table) == _sorted(OLD)


def test_a_batch_is_added_once(spark, table):
    more = spark.createDataFrame([(20, "a"), (21, None)], SCHEMA)
    for _ in range(2):
        versions.append_batch(more, table, SCHEMA, "second")
    assert _rows(spark, table) == _sorted([*OLD, (20, "a"), (21, None)])


def test_partitions_can_be_emptied_and_old_readers_keep_their_rows(spark, table):
    before = versions.read_current(spark, table, SCHEMA)
    versions.replace_partitions(spark.createDataFrame([], SCHEMA), table, SCHEMA, ["a", None, "unknown"])
    assert _rows(spark, table) == _sorted([r for r in OLD if r[1] not in ("a", None)])
    assert before.count() == len(OLD)
    assert versions.read_current(spark, f"{table}/none", SCHEMA).count() == 0


def test_filters_read_the_current_folders_only(spark, table):
    from tally.sources.scans import files_read

    versions.replace_partitions(spark.createDataFrame([(10, "a")], SCHEMA), table, SCHEMA)
    files = files_read(versions.read_current(spark, table, SCHEMA).where("place = 'a'"))
    assert len(files) == 1
