"""File-by-file appends that survive restarts.

A target folder holds four tables:

    manifest/run_id=<id>/     the files a run set out to load
    data/run_id=<id>/         rows loaded by that run
    quarantine/run_id=<id>/   lines that run set aside
    loaded_files/run_id=<id>/ the files that run committed (the commit log)

Run ids start with a letter so that partition discovery always reads them
as strings.  A run takes every file not yet in the commit log, records them
in its manifest, writes their rows into a fresh ``run_id`` partition of
``data`` and ``quarantine``, and only then copies its manifest into
``loaded_files``.  Readers keep the runs found in the
log.  A run that stops before its log entry is invisible and its files are
still "new" for the next run, so every file is committed whole, exactly
once, however often the load is restarted.  Many files share one run, so
the table does not grow one small partition per file.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def loaded_files(spark: SparkSession, target: str) -> DataFrame | None:
    """The commit log: (file_name, run_id) of every committed file."""
    return _read_or_none(spark, f"{target}/loaded_files")


def committed_runs(spark: SparkSession, target: str) -> list[str]:
    """Run ids in the commit log (one per load run, a short list)."""
    log = loaded_files(spark, target)
    if log is None:
        return []
    return [r.run_id for r in log.select("run_id").distinct().collect()]


def new_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Lines of files that no committed run has loaded."""
    log = loaded_files(spark, target)
    if log is None:
        return lines
    return lines.join(log.select("file_name").distinct(), "file_name", "left_anti")


def stage_run(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    to_rows,
    to_rejects,
) -> str | None:
    """Write the rows and rejects of all new files as one uncommitted run.

    ``to_rows`` and ``to_rejects`` map the new lines to the table rows and
    to the set-aside lines.  The run's file list goes to ``manifest``.
    Returns the run id, or None when nothing is new.
    """
    # Kept for the three writes below and released before returning; a
    # lost executor recomputes its share from the source.
    pending = new_lines(spark, lines, target).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending.isEmpty():
            return None
        run_id = "r" + uuid.uuid4().hex
        pending.select("file_name").distinct().write.mode("errorifexists").parquet(
            f"{target}/manifest/run_id={run_id}"
        )
        to_rows(pending).write.mode("errorifexists").parquet(f"{target}/data/run_id={run_id}")
        to_rejects(pending).write.mode("errorifexists").parquet(
            f"{target}/quarantine/run_id={run_id}"
        )
        return run_id
    finally:
        pending.unpersist()


def commit_run(spark: SparkSession, target: str, run_id: str) -> None:
    """Copy the run's manifest into the commit log: the single commit point.

    The log entry is one file, which is there as a whole or not at all, so a
    stop during the commit never leaves some of the run's files logged.
    """
    manifest = spark.read.parquet(f"{target}/manifest/run_id={run_id}")
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        f"{target}/loaded_files/run_id={run_id}"
    )


def read_committed(spark: SparkSession, target: str, table: str = "data") -> DataFrame | None:
    """Rows of ``table`` written by committed runs only (partition-pruned by run)."""
    runs = committed_runs(spark, target)
    if not runs:
        return None
    return (
        spark.read.option("basePath", f"{target}/{table}")
        .parquet(f"{target}/{table}")
        .where(F.col("run_id").isin(runs))
        .drop("run_id")
    )


def load_new_files(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    to_rows,
    to_rejects,
) -> DataFrame | None:
    """Stage and commit one run over every new file; return the committed table."""
    run_id = stage_run(spark, lines, target, to_rows, to_rejects)
    if run_id is not None:
        commit_run(spark, target, run_id)
    return read_committed(spark, target)
