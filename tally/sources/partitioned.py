"""Tables partitioned by one column, one directory per distinct value.

Writes route each row to the directory ``column=value`` of its value; NULL
goes to ``column=__HIVE_DEFAULT_PARTITION__`` and reads back as NULL.
Reads always pass the schema, so values such as ``' CSE'`` or ``'007'``
come back as the exact strings written rather than re-typed.

An empty string, which would go to the NULL directory, is stored as a marker, and
the marker stands before values that would read as NULL or as marked.

Overwriting a folder in place loses rows if it stops midway; ``versions.py`` keeps
partitioned tables that can be changed safely.

Overwrites are dynamic: only the partitions present in the written rows
are replaced, every other directory stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
EMPTY_PARTITION = "__EMPTY_STRING__"
#: Characters that a directory name holds as % and their two-digit code.
_ESCAPED = {*map(chr, range(1, 32)), *'"#%\'*/:=?\\{[]^', "\x7f"}


def _marked(value: str) -> str:
    """How a value is stored: one that would be taken for NULL or marked has the marker in front."""
    apart = value in ("", DEFAULT_PARTITION) or value.startswith(EMPTY_PARTITION)
    return EMPTY_PARTITION + value if apart else value


def partition_folder(path: str, column: str, value: str | None) -> str:
    """The directory that holds the rows with ``value``."""
    stored = DEFAULT_PARTITION if value is None else _marked(value)
    return f"{path}/{column}=" + "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in stored)


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """Write ``df`` under ``path`` partitioned by ``column``, replacing only
    the partitions that ``df`` holds (the partition-overwrite operation; other
    partition directories at ``path`` are never touched).  With mode "append"
    the rows are added to their partitions, and no stored file changes.

    The ``rebalance`` hint shuffles rows by ``column`` and lets adaptive
    execution size the write tasks: a value holding a third of all rows is
    split over many tasks (and files of about the advisory partition size),
    while small values are packed together, so the file count follows the
    data instead of the task count.
    """
    (
        df.withColumn(
            column,
            F.when(
                F.col(column).isin("", DEFAULT_PARTITION) | F.startswith(F.col(column), F.lit(EMPTY_PARTITION)),
                F.concat(F.lit(EMPTY_PARTITION), F.col(column)),
            ).otherwise(F.col(column)),
        )
        .hint("rebalance", column)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(*(folders or [path]))


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, folders: list[str] | None = None
) -> DataFrame:
    """Read a partitioned table with its declared schema (partition column last).

    With ``folders``, only these folders below ``path`` are read.
    """
    column = schema[-1].name
    # a text with the marker in front stands for what follows it
    value = F.when(
        F.startswith(F.col(column), F.lit(EMPTY_PARTITION)), F.substr(F.col(column), F.lit(len(EMPTY_PARTITION) + 1))
    ).otherwise(F.col(column))
    return _stored(spark, path, schema, folders).withColumn(column, value)


def read_partition(spark: SparkSession, path: str, schema: StructType, value: str) -> DataFrame:
    """The rows of one partition; no other directory is read."""
    column = schema[-1].name
    return _stored(spark, path, schema).where(F.col(column) == F.lit(_marked(value))).withColumn(column, F.lit(value))


def partition_listing(table: DataFrame, column: str) -> DataFrame:
    """One row per partition, named as a partition listing shows it, with its row count.

    Counting needs no data columns: the scan reads partition values and
    Parquet row counts only.
    """
    name = F.concat(
        F.lit(f"{column}="), F.coalesce(F.col(column), F.lit(DEFAULT_PARTITION))
    )
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).select(
        name.alias("partition"), "row_count"
    )
