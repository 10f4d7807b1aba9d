"""House jobs over a folder holding ``houses``.

A one-against-the-rest label for High-priced houses, the feature vectors in
long form (raw and standardized), and a linear SVM with and without
standardized features.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.split import is_test
from tally.operators import metrics
from tally.operators.features import assemble, binary_label as label_of, long_form, standardize as scale
from tally.sources.tables import read_table

KEY = "house_id"
FEATURES = ["area", "bedrooms", "location"]
POSITIVE = "High"


def _houses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "houses")


def binary_label(spark: SparkSession, folder: str) -> DataFrame:
    """label 1.0 for 'High', 0.0 for other groups, NULL for an unknown group."""
    return _houses(spark, folder).select(KEY, "price_group", label_of("price_group", POSITIVE).alias("label"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """(house_id, position, value) of the vector area, bedrooms, location."""
    return long_form(assemble(_houses(spark, folder), FEATURES), KEY, "features")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """The feature vectors scaled to mean 0 and sample stddev 1 per position, long form."""
    assembled = assemble(_houses(spark, folder), FEATURES)
    return long_form(scale(assembled, "features", "scaled"), KEY, "scaled")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    rows = _houses(spark, folder).dropna(subset=FEATURES + ["price_group"])
    rows = rows.withColumn("label", label_of("price_group", POSITIVE)).withColumn(
        "is_test", is_test(F.col(KEY))
    )
    return assemble(rows, FEATURES)


def _svm(features: str = "features") -> LinearSVC:
    return LinearSVC(featuresCol=features, labelCol="label", regParam=0.0, maxIter=100)


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear SVM on the training houses and label the held-out ones."""
    rows = _labelled(spark, folder)
    model = _svm().fit(rows.where(~F.col("is_test")))
    return model.transform(rows.where(F.col("is_test"))).select(KEY, "label", "prediction")


def scaling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the SVM on raw features and on standardized features.

    The scaler is fitted on training rows only; both variants are scored on
    the same test rows.
    """
    rows = _labelled(spark, folder)
    train = rows.where(~F.col("is_test"))
    scaled = scale(rows, "features", "scaled", fit_on=train)
    scaled_train = scaled.where(~F.col("is_test"))
    results = []
    for variant, features, fit_rows in (("raw", "features", train), ("scaled", "scaled", scaled_train)):
        model = _svm(features).fit(fit_rows)
        test = model.transform(scaled.where(F.col("is_test")))
        conf = metrics.confusion(test, "label", "prediction")
        results.append(
            metrics.overall(conf, "label", "prediction").select(
                F.lit(variant).alias("variant"),
                F.col("rows").alias("test_rows"),
                "accuracy",
            )
        )
    return results[0].unionByName(results[1])


BINARY_LABEL_SQL = """
SELECT house_id, price_group, CAST(price_group = 'High' AS DOUBLE) AS label FROM houses
"""

_KEPT = "k AS (SELECT * FROM houses WHERE area IS NOT NULL AND bedrooms IS NOT NULL AND location IS NOT NULL)"

ASSEMBLE_FEATURES_SQL = f"""
WITH {_KEPT}
SELECT house_id, 0 AS position, area::DOUBLE AS value FROM k
UNION ALL SELECT house_id, 1, bedrooms::DOUBLE FROM k
UNION ALL SELECT house_id, 2, location::DOUBLE FROM k
"""

STANDARDIZE_SQL = f"""
WITH {_KEPT},
s AS (SELECT AVG(area::DOUBLE) ma, STDDEV_SAMP(area::DOUBLE) sa,
             AVG(bedrooms::DOUBLE) mb, STDDEV_SAMP(bedrooms::DOUBLE) sb,
             AVG(location::DOUBLE) ml, STDDEV_SAMP(location::DOUBLE) sl FROM k)
SELECT house_id, 0 AS position, CASE WHEN sa = 0 THEN 0.0 ELSE (area - ma) / sa END AS value FROM k, s
UNION ALL SELECT house_id, 1, CASE WHEN sb = 0 THEN 0.0 ELSE (bedrooms - mb) / sb END FROM k, s
UNION ALL SELECT house_id, 2, CASE WHEN sl = 0 THEN 0.0 ELSE (location - ml) / sl END FROM k, s
"""
