"""Heart exam jobs over a folder holding ``heart_exams``.

Profiling reports, a key-hash train/test split, metrics of a fixed rule
used as a stand-in classifier, and the whole logistic-regression job.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.split import is_test, split_label
from tally.operators import metrics, profile
from tally.operators.features import assemble, binary_label
from tally.session import new_workspace
from tally.sources.tables import read_table, write_table

KEY = "exam_id"
TARGET = "target"
FEATURES = [
    "age", "sex", "trestbps", "chol", "fbs", "thalach", "exang",
    "oldpeak", "slope", "ca", "thal", "cp",
]


def _exams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heart_exams")


def heart_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-NULL and NULL counts and summary statistics of every column."""
    return profile.column_profile(_exams(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five exams with the smallest exam_id, all columns."""
    return profile.preview(_exams(spark, folder), KEY, 5)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per target class."""
    return profile.class_counts(_exams(spark, folder), TARGET)


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of each numeric feature column."""
    return profile.summary_stats(_exams(spark, folder), FEATURES)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """'train' or 'test' per distinct exam, from a hash of its key."""
    return _exams(spark, folder).select(KEY).distinct().withColumn("split", split_label(F.col(KEY)))


def rule_predictions(exams: DataFrame) -> DataFrame:
    """A fixed stand-in rule: 'yes' when exang = 1 or oldpeak >= 2.0, else 'no'."""
    rule = (F.col("exang") == 1) | (F.col("oldpeak") >= 2.0)
    return exams.withColumn("predicted", F.when(rule, "yes").otherwise("no"))


def _rule_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion(rule_predictions(_exams(spark, folder)), TARGET, "predicted")


def confusion_table(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of actual against predicted class for the stand-in rule."""
    return _rule_confusion(spark, folder)


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, accuracy and weighted F1 of the stand-in rule."""
    return metrics.overall(_rule_confusion(spark, folder), TARGET, "predicted")


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support, precision, recall and F1 per class of the stand-in rule."""
    return metrics.per_class(_rule_confusion(spark, folder), TARGET, "predicted").select(
        "class", "support", "precision", "recall", "f1"
    )


def logistic_regression(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Whole job: profile, split, fit on training exams, predict the test exams.

    Repeated exam rows are copies, so each exam is used once.  Exams with a
    NULL feature are left out.  The model is a logistic regression with at
    most 10 iterations and no regularization.  The profile, test metrics
    and confusion table are stored under ``workspace``; the test
    predictions are returned.
    """
    root = workspace or new_workspace(spark, "heart_logistic_regression")
    raw = _exams(spark, folder)
    write_table(profile.column_profile(raw), f"{root}/profile")
    exams = raw.distinct().dropna(subset=FEATURES)
    rows = assemble(
        exams.select(KEY, TARGET, *FEATURES)
        .withColumn("label", binary_label(TARGET, "yes"))
        .withColumn("is_test", is_test(F.col(KEY))),
        FEATURES,
    )
    model = LogisticRegression(maxIter=10, regParam=0.0).fit(rows.where(~F.col("is_test")))
    p_yes = vector_to_array(F.col("probability")).getItem(1)
    scored = (
        model.transform(rows.where(F.col("is_test")))
        .withColumn("probability_yes", p_yes)
        .select(
            KEY,
            TARGET,
            F.when(F.col("probability_yes") > 0.5, "yes").otherwise("no").alias("predicted"),
            "probability_yes",
        )
    )
    scored = write_table(scored, f"{root}/test_predictions")
    conf = metrics.confusion(scored, TARGET, "predicted")
    write_table(conf, f"{root}/confusion")
    write_table(metrics.overall(conf, TARGET, "predicted"), f"{root}/metrics")
    return scored


_RULE = """
WITH r AS (SELECT target,
                  CASE WHEN exang = 1 OR oldpeak >= 2.0 THEN 'yes' ELSE 'no' END AS predicted
           FROM heart_exams)
"""

_PER_CLASS = _RULE + """,
classes AS (SELECT target AS class FROM r UNION SELECT predicted FROM r),
c AS (
  SELECT k.class,
         (SELECT COUNT(*) FROM r WHERE target = k.class) AS support,
         (SELECT COUNT(*) FROM r WHERE target = k.class AND predicted = k.class) AS tp,
         (SELECT COUNT(*) FROM r WHERE predicted = k.class) AS guessed
  FROM classes k
),
m AS (
  SELECT class, support,
         CASE WHEN guessed = 0 THEN 0.0 ELSE tp / guessed END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM c
)
"""

CONFUSION_TABLE_SQL = _RULE + """
SELECT target, predicted, COUNT(*) AS row_count FROM r GROUP BY 1, 2
"""

CLASS_METRICS_SQL = _PER_CLASS + """
SELECT class, CAST(support AS BIGINT) AS support, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

OVERALL_METRICS_SQL = _PER_CLASS + """,
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT CAST((SELECT COUNT(*) FROM r) AS BIGINT) AS rows,
       (SELECT COUNT(*) FILTER (WHERE target = predicted) FROM r) / (SELECT COUNT(*) FROM r) AS accuracy,
       (SELECT SUM(f1 * support) FROM f) / (SELECT COUNT(*) FROM r) AS weighted_f1
"""

CLASS_COUNTS_SQL = """
SELECT target, COUNT(*) AS row_count FROM heart_exams GROUP BY target
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM heart_exams ORDER BY exam_id LIMIT 5
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT exam_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(exam_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 80
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT exam_id FROM heart_exams)
"""

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean,
       STDDEV_SAMP({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max
FROM heart_exams"""
    for c in FEATURES
)

_ALL_COLUMNS = [("exam_id", "bigint")] + [
    (c, "double" if c == "oldpeak" else "bigint") for c in FEATURES
] + [("target", "string")]

HEART_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type,
       COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls,
       {f"AVG({c}::DOUBLE)" if t != "string" else "NULL::DOUBLE"} AS mean,
       {f"STDDEV_SAMP({c}::DOUBLE)" if t != "string" else "NULL::DOUBLE"} AS stddev,
       {f"MIN({c})::DOUBLE" if t != "string" else "NULL::DOUBLE"} AS min,
       {f"MAX({c})::DOUBLE" if t != "string" else "NULL::DOUBLE"} AS max
FROM heart_exams"""
    for i, (c, t) in enumerate(_ALL_COLUMNS)
)
