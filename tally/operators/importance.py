"""Which columns a classifier's predictions rest on.

A column matters as much as predictions get worse when its values are dealt out anew
among the test rows, with the model and all other columns as they were.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.classifiers import feature_names, prepared
from tally.operators.numbering import numbered

#: Columns that are tried at the same time.
_TOGETHER = 4
_RESULT = "column_name string, base_quality double, shuffled_quality double, importance double, place int"


def column_importance(table: DataFrame, key: str, target: str, positive: str, classifier: Estimator) -> DataFrame:
    """(column_name, base_quality, shuffled_quality, importance, place) of each feature column.

    Quality is the share of all pairs of a ``positive`` test row and another one in which
    the first has the higher predicted chance, ties counting half; NULL without such pairs.
    Values are moved by a few places in an order by hash, which pairs rows at random and
    takes one join for each column.
    """
    ready = prepared(table, key, target)
    model = ready.fit(classifier)
    test = numbered(ready.rows.where(F.col("is_test")), [F.xxhash64("row_key").asc(), F.col("row_key").asc()], "at")
    rows, hits = test.agg(F.count(F.lit(1)), F.count_if(F.col("label") == positive)).first()
    # without bins, the area under the curve is exactly that share of pairs
    judge = BinaryClassificationEvaluator(rawPredictionCol="chance", labelCol="hit", numBins=0)

    def quality(of: DataFrame) -> float | None:
        if not 0 < hits < rows:
            return None
        chance = F.coalesce(F.element_at("chances", positive), F.lit(0.0)).alias("chance")
        return judge.evaluate(ready.score(model, of).select(chance, (F.col("label") == positive).cast("double").alias("hit")))

    def shuffled(place: int, column: str) -> float | None:
        moved = test.select(((F.col("at") + place + 1) % max(rows, 1)).alias("at"), column)
        return quality(test.drop(column).join(moved, "at"))

    names, base = feature_names(table, key, target), quality(test)
    with ThreadPool(_TOGETHER) as threads:
        found = threads.starmap(shuffled, enumerate(names.values()))
    losses = {name: None if base is None else base - other for name, other in zip(names, found)}
    order = sorted(names, key=lambda name: (-(losses[name] or 0.0), name))
    report = [(name, base, other, losses[name], order.index(name) + 1) for name, other in zip(names, found)]
    return table.sparkSession.createDataFrame(report, _RESULT)
