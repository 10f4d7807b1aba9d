import pytest
from pyspark.sql import functions as F

from tally.plans import bank, heart, houses, loans
from tally.operators import metrics
from tests.helpers import assert_matches_sql, duckdb_frame

CASES = [
    (heart.heart_profile, heart.HEART_PROFILE_SQL),
    (heart.preview_rows, heart.PREVIEW_ROWS_SQL),
    (heart.class_counts, heart.CLASS_COUNTS_SQL),
    (heart.summary_stats, heart.SUMMARY_STATS_SQL),
    (heart.train_test_split, heart.TRAIN_TEST_SPLIT_SQL),
    (heart.confusion_table, heart.CONFUSION_TABLE_SQL),
    (heart.overall_metrics, heart.OVERALL_METRICS_SQL),
    (heart.class_metrics, heart.CLASS_METRICS_SQL),
    (loans.null_counts, loans.NULL_COUNTS_SQL),
    (bank.schema_report, bank.SCHEMA_REPORT_SQL),
    (bank.category_index, bank.CATEGORY_INDEX_SQL),
    (houses.binary_label, houses.BINARY_LABEL_SQL),
    (houses.assemble_features, houses.ASSEMBLE_FEATURES_SQL),
    (houses.standardize, houses.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tabular_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    # Made-up labels and predictions for the test.
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 3 + [(1.0, 2.0)] + [(2.0, 0.0)] * 2
    df = spark.createDataFrame(rows, "label double, prediction double")
    conf = metrics.confusion(df, "label", "prediction")
    got = metrics.overall(conf, "label", "prediction").first()
    for name, value in (("accuracy", got.accuracy), ("f1", got.weighted_f1)):
        ev = MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        assert value == pytest.approx(ev)
    per = {r["class"]: r for r in metrics.per_class(conf, "label", "prediction").collect()}
    for label in (0.0, 1.0, 2.0):
        p = MulticlassClassificationEvaluator(metricName="precisionByLabel", metricLabel=label).evaluate(df)
        r = MulticlassClassificationEvaluator(metricName="recallByLabel", metricLabel=label).evaluate(df)
        assert per[label].precision == pytest.approx(p) and per[label].recall == pytest.approx(r)
    assert per[2.0].f1 == 0.0


def test_split_is_stable_under_repartitioning(spark):
    from tally.functions.split import is_test
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k for r in df.repartition(3).where(is_test("k")).collect()}
    b = {r.k for r in df.repartition(17).where(is_test("k")).collect()}
    assert a == b and 800 < len(a) < 1200


def _accuracy(df, actual, predicted):
    return df.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double"))).first()[0]


def _majority_share(df, col):
    counts = [r["count"] for r in df.groupBy(col).count().collect()]
    return max(counts) / sum(counts)


def test_heart_logistic_regression(spark, sf001):
    out = heart.logistic_regression(spark, sf001)
    assert out.columns == ["exam_id", "target", "predicted", "probability_yes"]
    assert out.count() == out.select("exam_id").distinct().count()
    assert _accuracy(out, "target", "predicted") >= _majority_share(out, "target") + 0.05
    assert out.where((F.col("probability_yes") > 0.5) != (F.col("predicted") == "yes")).count() == 0


def test_bank_models_and_comparison(spark, sf001):
    dt = bank.decision_tree(spark, sf001)
    share_no = dt.agg(F.avg((F.col("y") == "no").cast("double"))).first()[0]
    assert _accuracy(dt, "y", "predicted") >= share_no
    tp = dt.where((F.col("y") == "yes") & (F.col("predicted") == "yes")).count()
    assert tp / dt.where(F.col("y") == "yes").count() >= 0.2
    rf = bank.random_forest(spark, sf001)
    assert _accuracy(rf, "y", "predicted") >= share_no
    cmp = {r.model: r for r in bank.tree_vs_forest(spark, sf001).collect()}
    assert set(cmp) == {"decision_tree", "random_forest"}
    assert cmp["decision_tree"].test_rows == cmp["random_forest"].test_rows == dt.count()


def test_house_svm_and_scaling(spark, sf001):
    svm = houses.linear_svm(spark, sf001)
    assert _accuracy(svm, "label", "prediction") >= 0.8
    cmp = {r.variant: r for r in houses.scaling_comparison(spark, sf001).collect()}
    assert cmp["raw"].test_rows == cmp["scaled"].test_rows == svm.count()
    assert cmp["raw"].accuracy >= 0.8 and cmp["scaled"].accuracy >= 0.8


def test_category_index_equals_mllib_indexer(spark, odd):
    from pyspark.ml.feature import StringIndexer
    calls = spark.read.parquet(f"{odd}/bank_calls.parquet")
    columns = ["job", "month", "poutcome"]
    model = StringIndexer(inputCols=columns, outputCols=[c + "_i" for c in columns],
                          handleInvalid="keep", stringOrderType="frequencyDesc").fit(calls)
    from tally.operators.features import category_frequencies
    got = {(r.column_name, r.value): r.value_index for r in category_frequencies(calls, columns).collect()}
    for c, labels in zip(columns, model.labelsArray):
        assert {v: i for (col, v), i in got.items() if col == c and v is not None} == \
            {v: i for i, v in enumerate(labels)}
        assert got[(c, None)] == len(labels)
