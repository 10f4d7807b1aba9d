"""Table profiles: types, counts, summary statistics and previews.

Every profile is one aggregation over the table, reshaped afterwards into
one row per column, so the data is scanned once however many columns and
statistics are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def _numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _stat(df: DataFrame, name: str, fn) -> F.Column:
    if _numeric(df, name):
        return fn(F.col(name).cast("double"))
    return F.lit(None).cast("double")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-NULL and NULL counts, and
    mean, sample stddev, min and max of numeric columns (NULL for others)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs += [
            F.count(F.col(name)).alias(f"n{i}"),
            _stat(df, name, F.avg).alias(f"mean{i}"),
            _stat(df, name, F.stddev_samp).alias(f"sd{i}"),
            _stat(df, name, F.min).alias(f"min{i}"),
            _stat(df, name, F.max).alias(f"max{i}"),
        ]
    one_row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"n{i}")).alias("nulls"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, name in enumerate(df.columns)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of each listed numeric column."""
    return (
        column_profile(df.select(*columns))
        .select(
            "column_name",
            F.col("non_null").alias("count"),
            "mean",
            "stddev",
            "min",
            "max",
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Number of NULL values in each column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Column names and SQL type names of a schema as rows, in stored order."""
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """Row count per exact value of ``column`` (NULL as one value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in key order (a top-k, not a sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
