"""One classification job for any labelled table, and the tables it is run on here."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import metrics
from tally.operators.classifiers import forest, held_out_scores
from tally.operators.importance import column_importance
from tally.session import new_workspace
from tally.sources.tables import read_table, write_table

#: Key and target column of each labelled table.
LABELLED = {"heart_exams": ("exam_id", "target"), "bank_calls": ("call_id", "y"), "houses": ("house_id", "price_group")}


def classify_table(table: DataFrame, key: str, target: str, workspace: str | None = None) -> DataFrame:
    """Train a forest on a table's other columns and predict its held-out rows.

    Returns (row_key, label, predicted) and stores it under ``workspace``, along
    with the accuracy and weighted F1.
    """
    root = workspace or new_workspace(table.sparkSession, "table_classes")
    scores = held_out_scores(table, key, target, {"forest": forest()})["forest"]
    scored = write_table(scores.select("row_key", "label", "predicted"), f"{root}/test_predictions")
    conf = metrics.confusion(scored, "label", "predicted")
    write_table(metrics.overall(conf, "label", "predicted"), f"{root}/metrics")
    return scored


def classify_tables(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Predictions for the held-out rows of every labelled table."""
    root = workspace or new_workspace(spark, "table_classes")
    found = [
        classify_table(read_table(spark, folder, name), key, target, f"{root}/{name}").select(
            F.lit(name).alias("table_name"), F.col("row_key").cast("bigint").alias("row_key"), "label", "predicted"
        )
        for name, (key, target) in LABELLED.items()
    ]
    return reduce(DataFrame.unionByName, found)


def outcome_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much the predicted 'yes' of heart exams and bank calls rests on each of their columns."""
    found = [
        column_importance(read_table(spark, folder, name), *LABELLED[name], "yes", forest()).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("heart_exams", "bank_calls")
    ]
    return reduce(DataFrame.unionByName, found)
