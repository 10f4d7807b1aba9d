"""Student marks reports: group averages, the best group and threshold filters.

Groups are exact department values: case and padding are kept and NULL is
one group of its own.  Averages skip NULL marks; out-of-range marks are
data, not errors, and are averaged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def department_average(marks: DataFrame, group: str = "department", value: str = "marks") -> DataFrame:
    """Mean of the non-NULL values per exact group value (NULL when all are NULL)."""
    return marks.groupBy(group).agg(F.avg(value).alias(f"avg_{value}"))


def _best_first(group: str, score: str) -> list:
    return [F.col(score).desc_nulls_last(), F.col(group).asc_nulls_last()]


def top_department(averages: DataFrame, group: str = "department", score: str = "avg_marks") -> DataFrame:
    """The group with the highest average; ties go to the smallest group value, NULL last.

    Groups whose average is NULL never win.  ``orderBy`` + ``limit`` plans
    as a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return averages.where(F.col(score).isNotNull()).orderBy(*_best_first(group, score)).limit(1)


def above_threshold(marks: DataFrame, threshold: float = 90, value: str = "marks") -> DataFrame:
    """Rows whose value is strictly above ``threshold``; NULL values never pass."""
    return marks.where(F.col(value) > F.lit(threshold))


def flag_top(averages: DataFrame, by: str, group: str = "department", score: str = "avg_marks") -> DataFrame:
    """Add ``is_top``, true for the one best group within each ``by`` value.

    ``averages`` has one row per group, so each window partition holds as
    many rows as there are groups.
    """
    w = Window.partitionBy(by).orderBy(*_best_first(group, score))
    return averages.withColumn(
        "is_top", (F.row_number().over(w) == 1) & F.col(score).isNotNull()
    )


def department_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct students and average marks of each exact department value."""
    return df.groupBy("department").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("student_id").alias("students"),
        F.avg("marks").alias("avg_marks"),
    )


def student_progress(marks: DataFrame) -> DataFrame:
    """Each student's semesters with the change of marks, the average so far and the place in the department.

    Places are taken from counts of each mark, so a department of very many students
    is never sorted in one task.  Rows that repeat whole count once: they are dropped
    where a student's rows meet, so that one shuffle serves this and the semesters.
    """
    by_semester = Window.partitionBy("student_id").orderBy("semester", "name", "department", "marks")
    # equal rows share a rank, which is the row number of the first
    is_first = F.row_number().over(by_semester) == F.rank().over(by_semester)
    rows = (
        marks.select("student_id", "semester", "name", "department", "marks")
        .withColumn("is_first", is_first)
        .where("is_first")
        .drop("is_first")
    )
    group, value = ["semester", "department"], F.col("marks")
    counts = rows.groupBy(*group, "marks").agg(F.count("marks").alias("n"))
    in_group = Window.partitionBy(*group)
    higher = F.sum("n").over(in_group.orderBy(value.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1))
    places = counts.select(
        F.struct(*group, "marks").alias("of"),
        F.when(value.isNotNull(), F.coalesce(higher, F.lit(0)) + 1).alias("place"),
        F.sum("n").over(in_group).alias("rivals"),
    )
    before = by_semester.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_semester.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = rows.withColumns(
        {
            "change": value.cast("bigint") - F.last("marks", ignorenulls=True).over(before),
            "average_so_far": F.avg("marks").over(so_far),
        }
    )
    return followed.join(places, F.struct(*group, "marks").eqNullSafe(F.col("of"))).drop("of")
