"""Named Parquet tables in a folder, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Parquet keeps the scan columnar: later selects and filters become the
    scan's ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back lazily.

    An existing path is an error: jobs write into fresh folders and never
    replace data they did not create.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
