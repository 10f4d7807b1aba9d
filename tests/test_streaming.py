import os
import shutil

import pytest
from pyspark.sql import functions as F

from tally.plans import marks
from tally.streaming import jobs
from tests.helpers import assert_matches_sql


def _split_source(spark, folder, name, target, parts):
    """Write the table as ``parts`` files named so the stream sees them one by one."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    staging = f"{target}/staging"
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _arrive(staging, file, source, name, i):
    target = f"{name}.parquet" if i == 0 else f"{name}-{i:03d}.parquet"
    shutil.copy(os.path.join(staging, file), os.path.join(source, target))


def test_unfinished_snapshot_is_not_read(spark, odd, scratch):
    """A stop after the snapshot's data but before its listing leaves the result right."""
    work = f"{scratch}/work"
    jobs.department_average(spark, odd, workspace=work)
    half = spark.read.parquet(f"{work}/running").limit(1).drop("batch_id")
    half.write.parquet(f"{work}/running_snapshot_data/unfinished")
    assert_matches_sql(jobs.department_average(spark, odd, workspace=work), odd, marks.DEPARTMENT_AVERAGE_SQL)


def test_a_batch_writes_new_plays_only(spark, scratch):
    """Songs that a user has played before add no rows, in whatever batch they come again."""
    # Plays made up for the test.
    schema, source, work = "user_id bigint, song_id bigint", f"{scratch}/source", f"{scratch}/work"
    first = [(1, song) for song in range(50)] + [(1, 3), (2, None)]
    spark.createDataFrame(first, schema).write.parquet(f"{source}/listens.parquet")
    jobs.user_song_sets(spark, source, work)
    pairs = lambda: spark.read.parquet(f"{work}/pairs").count()
    assert pairs() == 51
    spark.createDataFrame([(1, 3), (1, 99), (2, None), (3, 3)], schema).write.parquet(f"{source}/listens-1.parquet")
    sets = {r.user_id: r.songs for r in jobs.user_song_sets(spark, source, work).collect()}
    assert pairs() == 53
    assert sets == {1: [*range(50), 99], 2: [], 3: [3]}
