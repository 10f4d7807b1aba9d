"""Adding an operator's result columns to a table that may already use their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(column: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + column.replace("`", "``") + "`")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't use, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_fields(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of ``struct`` as columns, in place of columns of those names."""
    held = free_name(df, "result")
    kept = [c for c in df.columns if c.lower() not in {f.lower() for f in fields}]
    return df.withColumn(held, struct).select(
        *map(named, kept), *(F.col(held)[f].alias(f) for f in fields)
    )


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` has it inside a lambda."""
    return F.transform(F.array(value), use)[0]
