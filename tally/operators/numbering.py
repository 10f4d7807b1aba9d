"""Numbering all rows of a table in a given order without one task that sorts them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import reliable_checkpoint


def numbered(df: DataFrame, order: list[Column], output: str) -> DataFrame:
    """Add ``output``, each row's place from 0 in ``order``, which must be free of ties.

    Rows are dealt to tasks by ranges and numbered within each; the rows in
    earlier ranges are then added.  Only the table of range sizes, with one row
    for each task, is sorted in one place and sent to all executors.
    """
    placed = reliable_checkpoint(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(output, F.monotonically_increasing_id())
    )
    # the id has the task's number in its upper bits and the place within the task in the lower 33
    task = F.shiftright(output, 33)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.col(output).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(before), "_task")
        .withColumn(output, F.col("_before") + within)
        .select(*df.columns, output)
    )
