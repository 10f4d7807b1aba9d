"""Classification metrics derived from one confusion table.

The scored rows are aggregated once into (actual, predicted, count); every
metric is then computed from that table, whose size is the number of class
pairs, instead of one pass over the predictions per metric.

Per class: precision = tp / (tp + fp), recall = tp / (tp + fn) and
f1 = 2pr / (p + r), each 0.0 when its denominator is 0.  Weighted F1
weights each class's f1 by its true count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Row count per (actual, predicted) combination that occurs."""
    return scored.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("row_count"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def per_class(conf: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Support, precision, recall and f1 of every class seen as actual or predicted."""
    n = F.col("row_count")
    truth = conf.groupBy(F.col(actual).alias("class")).agg(
        F.sum(n).alias("support"),
        F.sum(F.when(F.col(actual) == F.col(predicted), n).otherwise(0)).alias("tp"),
    )
    guessed = conf.groupBy(F.col(predicted).alias("class")).agg(F.sum(n).alias("guessed"))
    joined = truth.join(guessed, "class", "full")
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    tp = F.coalesce("tp", F.lit(0)).cast("double")
    precision = _ratio(tp, F.coalesce("guessed", F.lit(0)))
    recall = _ratio(tp, support)
    return (
        joined.select("class", support.alias("support"), tp.alias("tp"),
                      precision.alias("precision"), recall.alias("recall"))
        .withColumn(
            "f1",
            _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
    )


def overall(conf: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: rows, accuracy and support-weighted F1."""
    classes = per_class(conf, actual, predicted)
    rows = F.sum("support")
    return classes.agg(
        rows.cast("bigint").alias("rows"),
        _ratio(F.sum("tp"), rows).alias("accuracy"),
        _ratio(F.sum(F.col("f1") * F.col("support")), rows).alias("weighted_f1"),
    )
