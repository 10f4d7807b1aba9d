"""Training and testing classifiers on any labelled table.

The caller names the table, its key and its target column; every other column is
a feature.  Strings are categories, with one bucket for NULL and unseen values,
and numbers are taken as they are.  Where a column has very many different strings,
they are put in an order by the target instead, and each gets a number of its own.  A hash of the key decides which rows are held
out, and everything that learns from data sees the training rows only.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IDF, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.split import is_test
from tally.operators.features import category_frequencies, term_vectors
from tally.operators.numbering import numbered

SEED = 42
#: Thresholds tried for a number; a category column needs one for each of its values.
MIN_BINS = 128
#: A floor on leaf size keeps the trees from overfitting small leaves.
MIN_LEAF_ROWS = 10
#: Different strings of a column that are categories.  The trees count rows for each
#: category and node, so a column with more becomes one of numbers.
MOST_CATEGORIES = 100
#: Rows that a value's share of the target is mixed with, so that rare values stay in the middle.
PRIOR_ROWS = 5


def tree(**settings) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(**{"maxDepth": 5, "minInstancesPerNode": MIN_LEAF_ROWS, "seed": SEED} | settings)


def forest(**settings) -> RandomForestClassifier:
    common = {"numTrees": 50, "maxDepth": 5, "minInstancesPerNode": MIN_LEAF_ROWS, "seed": SEED}
    return RandomForestClassifier(**common | settings)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def feature_names(table: DataFrame, key: str, target: str) -> dict[str, str]:
    """The name that each feature column has among the rows of ``labelled_rows``."""
    kinds = {f.name: f.dataType.simpleString() for f in table.schema.fields if f.name not in (key, target)}
    return {name: f"{'category' if kind == 'string' else 'number'}_{i}" for i, (name, kind) in enumerate(kinds.items())}


def labelled_rows(table: DataFrame, key: str, target: str) -> tuple[DataFrame, list[str], list[str]]:
    """(rows, categories, numbers): the key, the label as text, ``is_test`` and one column a feature.

    Rows that repeat whole count once; rows without a target or a number are left out.
    """
    names = feature_names(table, key, target)
    categories = [new for new in names.values() if new.startswith("category")]
    numbers = [new for new in names.values() if new not in categories]
    rows = table.distinct().select(
        _quoted(key).alias("row_key"),
        _quoted(target).cast("string").alias("label"),
        is_test(_quoted(key)).alias("is_test"),
        *[_quoted(n).alias(new) if new in categories else _quoted(n).cast("double").alias(new) for n, new in names.items()],
    )
    return rows.dropna(subset=["label", *numbers]), categories, numbers


def _category_model(found: DataFrame, categories: list[str]) -> StringIndexerModel:
    labels = {c: [] for c in categories}
    known = found.where(F.col("value").isNotNull() & F.col("column_name").isin(categories))
    for row in known.orderBy("column_name", "value_index").collect():
        labels[row["column_name"]].append(row["value"])
    return StringIndexerModel.from_arrays_of_labels(
        list(labels.values()), categories, [f"{c}_index" for c in categories], handleInvalid="keep"
    )


def ordered_values(train: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column_name, value, code): every value of string columns with a number of its own.

    Values are put in the order of their mean ``label``, so a tree can part those with
    high from those with low ones at a single threshold.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    mean = (F.sum(label) + overall * PRIOR_ROWS) / (F.count(label) + PRIOR_ROWS)
    values = train.select(label, F.inline(pairs)).where(F.col("value").isNotNull())
    found = values.groupBy("column_name", "value").agg(mean.alias("mean"))
    order = [F.col(c).asc() for c in ("column_name", "mean", "value")]
    return numbered(found, order, "code").select("column_name", "value", "code")


def _with_codes(rows: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the code of each column's value; NULL and unseen values share -1."""
    for column in columns:
        own = codes.where(F.col("column_name") == column).select(
            F.col("value").alias(column), F.col("code").cast("double").alias(f"{column}_code")
        )
        rows = rows.join(own, column, "left").fillna(-1.0, [f"{column}_code"])
    return rows


def _label_model(train: DataFrame) -> StringIndexerModel:
    return StringIndexer(inputCol="label", outputCol="label_index").fit(train)


def _scores(model, rows: DataFrame, labels: list[str]) -> DataFrame:
    """(row_key, label, predicted, chances): ``chances`` has the probability of each label."""
    names = F.array(*map(F.lit, labels))
    return model.transform(rows).select(
        "row_key", "label",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.map_from_arrays(names, vector_to_array("probability")).alias("chances"),
    )


class Prepared(NamedTuple):
    """A labelled table made ready for tree classifiers, with all that was learned from its training rows."""

    rows: DataFrame
    #: Adds ``features`` to rows like these.
    encode: Callable[[DataFrame], DataFrame]
    labels: StringIndexerModel
    bins: int

    def fit(self, classifier: Estimator) -> Model:
        train = self.labels.transform(self.encode(self.rows.where(~F.col("is_test"))))
        return classifier.copy({classifier.labelCol: "label_index", classifier.maxBins: self.bins}).fit(train)

    def score(self, model: Model, rows: DataFrame) -> DataFrame:
        """(row_key, label, predicted, chances) of each row."""
        return _scores(model, self.encode(rows), self.labels.labels)


def prepared(table: DataFrame, key: str, target: str) -> Prepared:
    """The rows of ``labelled_rows`` and their encoding, learned from the training rows."""
    rows, categories, numbers = labelled_rows(table, key, target)
    train, bins, inputs = rows.where(~F.col("is_test")), MIN_BINS, list(numbers)
    labels = _label_model(train)
    few, many, indexer, codes = [], [], None, None
    if categories:
        found = category_frequencies(train, categories)
        # the index of a column's NULL row is the number of its values
        sizes = {r["column_name"]: r["value_index"] for r in found.where("value IS NULL").collect()}
        many = [c for c in categories if sizes[c] > MOST_CATEGORIES]
        few = [c for c in categories if c not in many]
        if many:
            codes = ordered_values(labels.transform(train), many, "label_index")
        if few:
            indexer = _category_model(found, few)
            bins = max(bins, *[len(values) + 1 for values in indexer.labelsArray])
        inputs = [f"{c}_index" for c in few] + [f"{c}_code" for c in many] + inputs
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")

    def encode(rows: DataFrame) -> DataFrame:
        rows = _with_codes(rows, codes, many)
        return assembler.transform(indexer.transform(rows) if indexer else rows)

    return Prepared(rows, encode, labels, bins)


def held_out_scores(table: DataFrame, key: str, target: str, classifiers: dict[str, Estimator]) -> dict[str, DataFrame]:
    """Fit tree classifiers to a table's training rows and score its held-out rows.

    Returns, for each classifier, (row_key, label, predicted, chances) of each test row.
    Test rows with a label that training lacks are scored as well.
    """
    ready = prepared(table, key, target)
    test = ready.rows.where(F.col("is_test"))
    return {name: ready.score(ready.fit(classifier), test) for name, classifier in classifiers.items()}


def held_out_text_scores(table: DataFrame, key: str, text: str, target: str) -> DataFrame:
    """Naive Bayes over TF-IDF of a text column: (row_key, label, predicted, chances) of each test row.

    Rows without a target are left out; NULL text has no tokens.
    """
    rows = table.where(_quoted(target).isNotNull()).select(
        _quoted(key).alias("row_key"), _quoted(target).cast("string").alias("label"),
        is_test(_quoted(key)).alias("is_test"), _quoted(text).alias("text"),
    )
    rows = term_vectors(rows, "text").select("row_key", "label", "is_test", "tf")
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    weights = IDF(inputCol="tf", outputCol="features").fit(train)
    labels = _label_model(train)
    model = NaiveBayes(labelCol="label_index", smoothing=1.0).fit(labels.transform(weights.transform(train)))
    return _scores(model, weights.transform(test), labels.labels)
