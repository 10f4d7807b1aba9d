"""Text quality by logistic regression over hashed word n-grams.

Weights are learned online, example by example, by following the regularised
leader (FTRL-Proximal), which keeps rare and useless n-grams at zero.  A text's
score is the sparse dot product of its n-gram frequencies with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import spans
from tally.llm.results import with_fields
from tally.sources.tables import read_table

#: Labelled documents that the model is fitted to, on average, if there are more.
MOST_EXAMPLES = 10_000
BUCKETS = 1 << 18
PASSES = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 1e-3, 1e-3

#: White space apart, a token is a run of letters and digits or one of other signs.
_TOKENS = np.where(spans.WHITE, 0, 2).astype(np.uint8)
_TOKENS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_AGAIN = np.uint64(1)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, texts) of all n-grams of one and two tokens.

    A token equal to the one before counts as a sign for that, so that
    repetition looks alike whatever is repeated.
    """
    starts, ends, bounds = spans.segments(data, offsets, _TOKENS)
    tokens = spans.Sums(data).hashes(starts, ends)
    owner = spans.owners(bounds)
    same = (tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])
    tokens[1:][same] = _AGAIN
    pairs, at = spans.grams(tokens, bounds, 2)
    both = np.concatenate((tokens, pairs)) % np.uint64(BUCKETS)
    return both.astype(np.int64), np.concatenate((owner, owner[at]))


class _Leader:
    """Follow-the-regularised-leader state; the last coordinate is the intercept."""

    def __init__(self):
        self.pull = np.zeros(BUCKETS + 1)
        self.squares = np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(self.squares[at])) / RATE + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (_sigmoid(weights @ values) - label) * values
        squares = self.squares[at]
        grown = squares + slope * slope
        self.pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares)) / RATE * weights
        self.squares[at] = grown


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(batches):
    """One row (bucket, weight) for each weight that isn't zero."""
    examples = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, data, offsets in spans.blocks(batch.column("text")):
            buckets, texts = _features(data, offsets)
            order = np.argsort(texts, kind="stable")
            cuts = np.searchsorted(texts[order], np.arange(1, len(offsets) - 1))
            for i, own in enumerate(np.split(buckets[order], cuts)):
                at, counts = np.unique(own, return_counts=True)
                values = np.append(counts / np.sqrt(max(len(own), 1)), 1.0)
                examples.append(
                    (np.append(at, BUCKETS).astype(np.int32), values.astype(np.float32), labels[first + i])
                )
    model = _Leader()
    for _ in range(PASSES):
        for example in examples:
            model.learn(*example)
    weights = model.weights(slice(None))
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int64), "weight": weights[at]})


def fit(examples: DataFrame, text: str, label: str, key: str, most: int = MOST_EXAMPLES) -> np.ndarray:
    """Weights learned from rows with a ``label`` of 0 or 1.

    About ``most`` rows, chosen by a hash of ``key``, are learned from in the
    order of that hash, in one task; rows without a label, a key or a text teach
    nothing.  Without any row all weights are 0, and every score is 0.5.
    """
    rows = examples.select(
        F.xxhash64(key).alias("place"), F.col(key).alias("key"),
        F.col(label).cast("int").alias("label"), F.col(text).alias("text"),
    ).where("label IN (0, 1) AND text IS NOT NULL AND key IS NOT NULL")
    learned = (
        rows.repartition(1)
        .sortWithinPartitions("place", "key", "label", "text")
        .select("text", "label")
        .mapInArrow(_fit, "bucket bigint, weight double")
        .toPandas()
    )
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[learned["bucket"].to_numpy(np.int64)] = learned["weight"]
    return weights


def sampled_labels(labels: DataFrame, key: str, most: int = MOST_EXAMPLES) -> DataFrame:
    """Rows chosen by a hash of ``key``: all of them, or about ``most``."""
    share = most / max(labels.count(), 1)
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))


def quality_of(text: Column | str, weights: np.ndarray) -> Column:
    """Struct (score, predicted) of a text; NULL counts as an empty one."""

    def judge(column: pa.Array) -> pa.Array:
        scores = []
        for _, data, offsets in spans.blocks(column):
            buckets, texts = _features(data, offsets)
            n = len(offsets) - 1
            total = np.bincount(texts, weights[buckets], n)
            size = np.sqrt(np.maximum(np.bincount(texts, minlength=n), 1))
            scores.append(_sigmoid(total / size + weights[BUCKETS]))
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["score", "predicted"]
        )

    return F.arrow_udf(judge, "score double, predicted int")(text)


def score_quality(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` and ``predicted``, in place of columns of those names."""
    return with_fields(documents, quality_of(text, weights), ["score", "predicted"])


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the keys that no model learns from; False for a missing key."""
    rest = F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3))
    return F.coalesce(rest == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, folder: str) -> np.ndarray:
    """Weights from the labelled documents that aren't held out."""
    labels = read_table(spark, folder, "labels").where("doc_id IS NOT NULL AND quality IS NOT NULL")
    chosen = sampled_labels(labels.where(~held_out()), "doc_id").select("doc_id", "quality").distinct()
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    # the sample's size has a bound, so it is small enough to send to every executor
    return fit(texts.join(F.broadcast(chosen), "doc_id"), "text", "quality", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, by a model of the labels that aren't held out."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(documents.select("doc_id", "text"), fit_on_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
