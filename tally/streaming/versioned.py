"""Running results kept as a table of per-batch versions.

A streaming aggregation in update mode emits, per micro-batch, the new
value of every key that changed.  ``foreachBatch`` writes those rows to
``<table>/batch_id=<n>``.  A batch replayed after a failure writes the same
values to that folder again, and the result has each key once.  The
current result is the newest version of each key, picked with ``max_by``,
which aggregates map-side and never gathers a key's history in one place.

Progress (source offsets and aggregation state) lives in the query's
checkpoint folder, so a restarted query resumes after the last committed
batch: no row is lost and none is counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


def file_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    The table ``<name>.parquet``, one file or a folder of part files, is the first
    input; files added to that folder, and files or folders named
    ``<name>-<anything>.parquet`` that appear beside it, are new input.  The schema
    is taken from the table.
    """
    root = folder.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{root}/{name}.parquet").schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root}/{name}{{.parquet,-*.parquet}}")


def run_versioned(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Run ``stream`` until all available input is processed, versioning its updates."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch adds the same values of the same keys again, which changes no result.
        batch.write.mode("append").parquet(f"{table}/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def append_stream(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Add the rows of ``stream`` to ``table`` until all available input is processed, and read it.

    The table keeps a log of its batches, so one that is replayed after a stop counts once.
    """
    (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
        .awaitTermination()
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(table)


def _snapshots(table: str) -> str:
    """Where complete snapshots are listed: (upto, path), one file for each."""
    return f"{table}_snapshots"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Newest version of every key, or None before the first batch.

    Reads the newest snapshot (see ``compact``) and only the batch folders
    written after it; older folders are skipped by partition pruning.
    """
    versions = _read(spark, table)
    if versions is None:
        return None
    snapshots = _read(spark, _snapshots(table))
    if snapshots is not None:
        upto, path = snapshots.agg(F.max(F.struct("upto", "path"))).first()[0]
        base = spark.read.parquet(path).select(*keys, *values, F.lit(upto).alias("batch_id"))
        versions = base.unionByName(
            versions.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id")
        )
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> None:
    """Store the newest version of every key up to the last batch as a snapshot.

    A snapshot gets a folder of its own, and is listed in one file once it is
    complete.  One that a stopped run left unfinished is never read.
    """
    versions = _read(spark, table)
    if versions is None:
        return
    last = versions.agg(F.max("batch_id")).first()[0]
    listed = _read(spark, _snapshots(table))
    if listed is not None and listed.agg(F.max("upto")).first()[0] >= last:
        return
    path = f"{table}_snapshot_data/{uuid.uuid4().hex}"
    latest(spark, table, keys, values).write.mode("errorifexists").parquet(path)
    mark = spark.range(1).select(F.lit(last).cast("bigint").alias("upto"), F.lit(path).alias("path"))
    mark.coalesce(1).write.mode("append").parquet(_snapshots(table))


def stored_model(spark: SparkSession, path: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model stored at ``path``; the first call trains and stores it.

    A model is listed in one file once it is complete, so one that a stopped run
    left unfinished is never loaded.
    """
    if _read(spark, f"{path}_listed") is None:
        saved = f"{path}/{uuid.uuid4().hex}"
        train().write().save(saved)
        spark.createDataFrame([(saved,)], "path string").coalesce(1).write.mode("append").parquet(f"{path}_listed")
    return PipelineModel.load(spark.read.parquet(f"{path}_listed").agg(F.min("path")).first()[0])
