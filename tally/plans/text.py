"""Text jobs over folders holding ``spam_messages`` and ``symptom_notes``.

Token-level reports (tokens, stop-word removal, hashed term counts, TF-IDF)
in long form, a label index, and two classifiers over TF-IDF features: a
naive Bayes triage model for symptom notes and a linear SVM for spam tuned
by key-hash cross-validation.

Stateless stages (tokens, stop words, hashing) run once; the IDF, which
learns from documents, is always fitted on training rows only, and inside
each fold during cross-validation.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.split import fold_of, is_test
from tally.functions.text import STOP_WORDS, is_stop_word, tokens
from tally.functions.vectors import vector_entries
from tally.operators import metrics
from tally.operators.classifiers import held_out_text_scores
from tally.operators.features import index_frequencies, term_vectors
from tally.operators.tuning import Tuned, cross_validated
from tally.session import new_workspace, reliable_checkpoint
from tally.sources.tables import read_table, write_table

BUCKETS = 1000
REG_PARAMS = [0.01, 0.1, 1.0]
FOLDS = 3
SEED = 42


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spam_messages")


def _positions(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("text").isNotNull()).select(
        "msg_id", F.posexplode(tokens("text")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(msg_id, position, token) for every token of every message."""
    return _positions(_messages(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens that are not English stop words, each at its original position."""
    return _positions(_messages(spark, folder)).where(~is_stop_word("token"))


def _long(df: DataFrame, key: str, vector: str, name: str) -> DataFrame:
    return df.select(key, F.inline(vector_entries(vector))).select(
        key, F.col("index").alias("bucket"), F.col("value").alias(name)
    )


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(msg_id, bucket, term_count) for buckets holding at least one kept token."""
    docs = term_vectors(_messages(spark, folder).where(F.col("text").isNotNull()), "text")
    return _long(docs, "msg_id", "tf", "term_count")


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """(msg_id, bucket, weight): hashed counts times ln((N + 1) / (df + 1)).

    N counts the messages with text.  The IDF transform keeps every stored
    entry, so a bucket found in every message appears with weight 0.
    """
    docs = term_vectors(_messages(spark, folder).where(F.col("text").isNotNull()), "text")
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(docs).transform(docs)
    return _long(weighted, "msg_id", "tfidf", "weight")


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Spam labels indexed by descending frequency (0.0 = most frequent)."""
    return index_frequencies(_messages(spark, folder), "label", "label_index")


def _labelled_docs(df: DataFrame, key: str, text: str, label: str) -> DataFrame:
    rows = df.where(F.col(label).isNotNull()).withColumn("is_test", is_test(F.col(key)))
    return term_vectors(rows, text)


def _label_model(train: DataFrame, label: str):
    return StringIndexer(inputCol=label, outputCol="label_index").fit(train)


def classify_text(
    table: DataFrame, key: str, text: str, target: str, workspace: str | None = None
) -> DataFrame:
    """Whole job: naive Bayes on TF-IDF of any table's text column, held-out predictions.

    Returns (key, label, predicted) and stores it under ``workspace``, along with
    precision, recall and F1 of each class and the overall accuracy and weighted F1.
    """
    root = workspace or new_workspace(table.sparkSession, "text_classes")
    scores = held_out_text_scores(table, key, text, target)
    scored = write_table(
        scores.select(F.col("row_key").alias(key), "label", "predicted"), f"{root}/test_predictions"
    )
    conf = metrics.confusion(scored, "label", "predicted")
    write_table(metrics.per_class(conf, "label", "predicted"), f"{root}/class_metrics")
    write_table(metrics.overall(conf, "label", "predicted"), f"{root}/metrics")
    return scored


def symptom_naive_bayes(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Tell contagious from other complaints by the words of symptom notes."""
    return classify_text(read_table(spark, folder, "symptom_notes"), "note_id", "symptoms", "label", workspace)


def document_languages(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Tell the languages of documents apart by their words."""
    return classify_text(read_table(spark, folder, "documents"), "doc_id", "text", "lang", workspace)


def _spam_search(spark: SparkSession, folder: str) -> tuple[DataFrame, StringIndexerModel, Tuned]:
    """(all labelled messages, numbers of the labels, the tuned classifier)."""
    docs = _labelled_docs(_messages(spark, folder), "msg_id", "text", "label")
    train = docs.where(~F.col("is_test"))
    labels = _label_model(train, "label")
    if len(labels.labels) != 2:
        raise ValueError(f"a linear SVM needs two classes, found {labels.labels}")
    fold = fold_of(F.col("msg_id"), FOLDS).alias("fold")
    # stored, so that texts are cut into tokens once and not for each model
    stored = reliable_checkpoint(labels.transform(train).select("tf", "label_index", fold))
    svm = LinearSVC(featuresCol="features", labelCol="label_index")
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label_index", predictionCol="prediction", metricName="f1"
    )
    return docs, labels, cross_validated(stored, svm, svm.regParam, REG_PARAMS, evaluator, "tf", "fold", FOLDS)


def spam_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The tuned spam model: from term vectors to ``predicted``, 'spam' or 'ham'."""
    _, labels, tuned = _spam_search(spark, folder)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    return PipelineModel(stages=[tuned.model, named])


def grid_report(avg_metrics: list[float], values: list[float]) -> list[tuple[float, float, bool]]:
    """(value, mean metric, is_best) rows; the first best value wins ties."""
    best = max(range(len(values)), key=lambda i: (avg_metrics[i], -i))
    return [(v, float(m), i == best) for i, (v, m) in enumerate(zip(values, avg_metrics))]


def cv_grid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated weighted F1 per regularization value, with the winner marked."""
    tuned = _spam_search(spark, folder)[2]
    return spark.createDataFrame(
        grid_report(tuned.metrics, REG_PARAMS), "reg_param double, mean_f1 double, is_best boolean"
    )


def spam_tuned_svm(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Whole job: tune, refit on all training messages, label the held-out ones.

    Folds come from a hash of the message id.  The grid report, the chosen
    regularization and test accuracy and weighted F1 are stored under
    ``workspace``.
    """
    root = workspace or new_workspace(spark, "spam_tuned_svm")
    docs, labels, tuned = _spam_search(spark, folder)
    write_table(
        spark.createDataFrame(
            grid_report(tuned.metrics, REG_PARAMS), "reg_param double, mean_f1 double, is_best boolean"
        ),
        f"{root}/grid",
    )
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    scored = write_table(
        to_label.transform(tuned.model.transform(docs.where(F.col("is_test")))).select(
            "msg_id", "label", "predicted"
        ),
        f"{root}/test_predictions",
    )
    conf = metrics.confusion(scored, "label", "predicted")
    write_table(metrics.overall(conf, "label", "predicted"), f"{root}/metrics")
    return scored


_TOKENS = r"""
t AS (SELECT msg_id, text, regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', '') AS trimmed
      FROM spam_messages WHERE text IS NOT NULL),
s AS (SELECT msg_id,
             CASE WHEN text = '' THEN ['']
                  WHEN trimmed = '' THEN []::VARCHAR[]
                  ELSE string_split_regex(trimmed, '[ \t\n\x0B\f\r]') END AS toks
      FROM t),
p AS (SELECT msg_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
             unnest(toks) AS token FROM s)
"""

TOKENIZE_SQL = "WITH " + _TOKENS + "SELECT msg_id, position, token FROM p"

REMOVE_STOP_WORDS_SQL = (
    "WITH " + _TOKENS + "SELECT msg_id, position, token FROM p WHERE token NOT IN ("
    + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
    + ")"
)

LABEL_INDEX_SQL = """
SELECT label, COUNT(*) AS row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, label) - 1 AS DOUBLE) AS label_index
FROM spam_messages WHERE label IS NOT NULL GROUP BY label
"""
