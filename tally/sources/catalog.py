"""Catalog registration: namespaces, external tables and their partitions.

Tables are stored as Parquet at a path and registered in the session
catalog as external tables, so they can be queried by name with SQL and
their partitions listed the way a warehouse lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import shared_root


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` (at ``location`` when given) if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(name)}{where}")


def register_table(
    spark: SparkSession, database: str, name: str, path: str, partitioned: bool = False
) -> str:
    """Register the Parquet data at ``path`` as external table ``database.name``.

    For a partitioned layout the partition directories found on disk are
    added to the catalog.  A table of that name that exists already is an error.
    Returns the qualified table name.
    """
    ensure_database(spark, database, f"{shared_root(spark)}/databases/{database}.db")
    table = f"{database}.{name}"
    spark.catalog.createTable(table, path=path, source="parquet")
    if partitioned:
        spark.sql(f"ALTER TABLE {_quoted(table)} RECOVER PARTITIONS")
    return table


def show_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The catalog's partition listing of ``table`` (one ``column=value`` row each)."""
    return spark.sql(f"SHOW PARTITIONS {_quoted(table)}")
