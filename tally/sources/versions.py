"""Partitioned tables whose changes appear as a whole or not at all.

    data/version=<id>/<column>=<value>/   the rows that one change wrote
    changes/                              one small file for each complete change

A change first writes its rows into a version of its own, which no reader looks at.
One more file then lists the partitions that the change replaced or added to.  That
file is the commit: a run that stops before it leaves the table as it was, and can
just be started again.  Stored files are never changed, so whoever has read the table
keeps finding the rows of that time.

Changes of one table are made one after another.  Rows that were replaced stay stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tally.sources.partitioned import partition_folder, read_partitioned, write_partitioned

_CHANGES = "version string, place bigint, replaces boolean, batch string, value string, has_rows boolean"


def _changes(spark: SparkSession, path: str) -> DataFrame:
    """What every complete change did to each partition; ``place`` numbers the changes."""
    try:
        return spark.read.schema(_CHANGES).parquet(f"{path}/changes")
    except AnalysisException:
        return spark.createDataFrame([], _CHANGES)


def stage(rows: DataFrame, path: str, column: str) -> str:
    """Write ``rows`` as a version that no reader sees yet; returns its id."""
    version = "v" + uuid.uuid4().hex
    write_partitioned(rows, f"{path}/data/version={version}", column, "errorifexists")
    return version


def commit(
    spark: SparkSession,
    path: str,
    schema: StructType,
    version: str,
    replaces: bool,
    emptied: list[str | None] = (),
    batch: str | None = None,
) -> None:
    """Make a staged version part of the table, by one file that is there whole or not at all.

    With ``replaces`` it takes the place of each partition that it has rows for, and
    leaves those named in ``emptied`` without any unless it has rows for them.
    """
    column = schema[-1].name
    named = spark.createDataFrame([(v, False) for v in emptied], "value string, has_rows boolean")
    try:
        written = read_partitioned(spark, f"{path}/data/version={version}", schema)
        named = named.unionByName(written.select(F.col(column).alias("value"), F.lit(True).alias("has_rows")))
    except AnalysisException:  # a version without rows has no files
        pass
    last = _changes(spark, path).agg(F.max("place")).first()[0] or 0
    named.groupBy("value").agg(F.max("has_rows").alias("has_rows")).select(
        F.lit(version).alias("version"),
        F.lit(last + 1).cast("bigint").alias("place"),
        F.lit(replaces).alias("replaces"),
        F.lit(batch).cast("string").alias("batch"),
        "value",
        "has_rows",
    ).coalesce(1).write.mode("append").parquet(f"{path}/changes")


def replace_partitions(rows: DataFrame, path: str, schema: StructType, emptied: list[str | None] = ()) -> None:
    """Make ``rows`` the whole content of the partitions that they belong to, all at once.

    Partitions in ``emptied`` lose their rows too, also if there are no new ones.
    """
    version = stage(rows.select(schema.names), path, schema[-1].name)
    commit(rows.sparkSession, path, schema, version, True, emptied)


def append_batch(rows: DataFrame, path: str, schema: StructType, batch: str) -> None:
    """Add ``rows`` to their partitions, unless a batch of this name has been added before."""
    if _changes(rows.sparkSession, path).where(F.col("batch") == batch).isEmpty():
        version = stage(rows.select(schema.names), path, schema[-1].name)
        commit(rows.sparkSession, path, schema, version, False, batch=batch)


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows after the last complete change; only folders of current rows are listed."""
    column = schema[-1].name
    replaced = F.max(F.when(F.col("replaces"), F.col("place"))).over(Window.partitionBy("value"))
    current = (
        _changes(spark, path)
        .withColumn("since", F.coalesce(replaced, F.lit(0)))
        .where("place >= since AND has_rows")
        .select("version", "value")
    )
    # one entry for each partition and change that added to it, as in any listing of partitions
    folders = [partition_folder(f"{path}/data/version={r.version}", column, r.value) for r in current.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return read_partitioned(spark, f"{path}/data", schema, folders).select(schema.names)
