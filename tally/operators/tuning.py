"""Choosing a text classifier's setting by cross-validation, with word weights learned in each fold.

Inverse document frequencies of a fold's training rows are those of all rows less its
own, so the documents are counted once for all folds.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Tuned(NamedTuple):
    """The best model, fitted to all rows, and the mean metric of each value tried."""

    model: PipelineModel
    metrics: list[float]


def fold_weights(docs: DataFrame, counts: str, fold: str, folds: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Inverse document frequencies without each fold, and of all rows, from one pass over ``docs``.

    A term of ``counts`` in df of n documents has the weight ln((n + 1) / (df + 1)).
    """
    found = docs.groupBy(fold).agg(F.count(counts).alias("n"), Summarizer.numNonZeros(F.col(counts)).alias("df")).collect()
    own = {row[fold]: (row["n"], row["df"].toArray()) for row in found}
    total, frequencies = sum(n for n, _ in own.values()), sum(df for _, df in own.values())
    weight = lambda n, df: np.log((n + 1) / (df + 1))
    without = [own.get(f, (0, np.zeros_like(frequencies))) for f in range(folds)]
    return [weight(total - n, frequencies - df) for n, df in without], weight(total, frequencies)


def cross_validated(
    docs: DataFrame,
    classifier: Estimator,
    setting: Param,
    values: list[float],
    evaluator: Evaluator,
    counts: str,
    fold: str,
    folds: int,
) -> Tuned:
    """Fit ``classifier`` with the value of ``setting`` that does best on rows left out.

    ``docs`` has term counts, and in ``fold`` the number of the fold that leaves a row out.
    The first of equally good values wins.
    """
    weights, overall = fold_weights(docs, counts, fold, folds)

    def weighted(by: np.ndarray) -> ElementwiseProduct:
        return ElementwiseProduct(scalingVec=Vectors.dense(by), inputCol=counts, outputCol=classifier.getFeaturesCol())

    def tried(place: tuple[int, float]) -> float:
        left_out, value = place
        rows = weighted(weights[left_out]).transform(docs)
        model = classifier.copy({setting: value}).fit(rows.where(F.col(fold) != left_out))
        return evaluator.evaluate(model.transform(rows.where(F.col(fold) == left_out)))

    places = [(f, value) for value in values for f in range(folds)]
    with ThreadPool(len(values)) as threads:
        found = np.reshape(threads.map(tried, places), (len(values), folds))
    metrics = found.mean(axis=1)
    scale = weighted(overall)
    best = classifier.copy({setting: values[int(metrics.argmax())]}).fit(scale.transform(docs))
    return Tuned(PipelineModel(stages=[scale, best]), metrics.tolist())
