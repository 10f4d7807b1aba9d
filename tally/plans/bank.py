"""Bank marketing jobs over a folder holding ``bank_calls``.

The schema as a report, category indexes of every string column, and a
decision tree against a random forest predicting term-deposit sign-up, which
also ranks calls so that the most promising customers are called first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import metrics, profile
from tally.operators.classifiers import forest, held_out_scores, tree
from tally.operators.features import category_frequencies, string_columns
from tally.operators.numbering import numbered
from tally.sources.tables import read_table

KEY = "call_id"
TARGET = "y"
POSITIVE = "yes"


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_calls")


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of the bank call table as rows."""
    return profile.schema_rows(spark, _calls(spark, folder).schema)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of every value of every string feature column."""
    calls = _calls(spark, folder)
    return category_frequencies(calls, string_columns(calls, exclude=(TARGET,)))


def _predictions(scores: DataFrame) -> DataFrame:
    return scores.select(F.col("row_key").alias(KEY), F.col("label").alias(TARGET), "predicted")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-5 decision tree; one prediction per held-out call."""
    return _predictions(held_out_scores(_calls(spark, folder), KEY, TARGET, {"tree": tree()})["tree"])


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """50-tree, depth-5 random forest; one prediction per held-out call."""
    return _predictions(held_out_scores(_calls(spark, folder), KEY, TARGET, {"forest": forest()})["forest"])


def tree_vs_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of both models on the same held-out calls."""
    models = {"decision_tree": tree(), "random_forest": forest()}
    scored = held_out_scores(_calls(spark, folder), KEY, TARGET, models)
    reports = [
        metrics.overall(metrics.confusion(df, "label", "predicted"), "label", "predicted").select(
            F.lit(name).alias("model"), F.col("rows").alias("test_rows"), "accuracy", "weighted_f1"
        )
        for name, df in scored.items()
    ]
    return reports[0].unionByName(reports[1])


def call_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out calls ranked by the forest's probability of a sign-up, in tenths.

    Priority 1 and tenth 1 are called first; ties go to the smaller call id.
    """
    scores = held_out_scores(_calls(spark, folder), KEY, TARGET, {"forest": forest()})["forest"]
    chance = F.coalesce(F.element_at("chances", POSITIVE), F.lit(0.0))
    calls = _predictions(scores.withColumn("predicted", chance)).withColumnRenamed("predicted", "probability_yes")
    ranked = numbered(calls, [F.col("probability_yes").desc(), F.col(KEY).asc()], "place")
    total = ranked.count()
    return ranked.select(
        KEY, TARGET, "probability_yes",
        (F.col("place") + 1).alias("priority"),
        (F.floor(F.col("place") * 10 / F.lit(max(total, 1))) + 1).cast("int").alias("tenth"),
    )


SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' END AS data_type,
       true AS nullable
FROM information_schema.columns WHERE table_name = 'bank_calls'
"""

_CATEGORY_COLUMNS = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"]

CATEGORY_INDEX_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT "{c}" AS value, COUNT(*) AS n FROM bank_calls WHERE "{c}" IS NOT NULL GROUP BY 1)
  SELECT '{c}' AS column_name, value, n AS row_count,
         CAST(ROW_NUMBER() OVER (ORDER BY n DESC, value) - 1 AS INTEGER) AS value_index FROM v
  UNION ALL
  SELECT '{c}', NULL, (SELECT COUNT(*) FROM bank_calls WHERE "{c}" IS NULL),
         CAST((SELECT COUNT(*) FROM v) AS INTEGER))"""
    for c in _CATEGORY_COLUMNS
)
