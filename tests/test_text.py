import math
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tally.functions.text import STOP_WORDS, tokens
from tally.operators.tuning import fold_weights
from tally.plans import text
from tests.helpers import assert_matches_sql

CASES = [
    (text.tokenize, text.TOKENIZE_SQL),
    (text.remove_stop_words, text.REMOVE_STOP_WORDS_SQL),
    (text.label_index, text.LABEL_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_stop_words_are_mllib_defaults(spark):
    assert list(STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_tokens_equal_mllib_tokenizer(spark, sf001, odd):
    for folder in (sf001, odd):
        msgs = spark.read.parquet(f"{folder}/spam_messages.parquet").where(F.col("text").isNotNull())
        ours = msgs.select("msg_id", tokens("text").alias("a"))
        theirs = Tokenizer(inputCol="text", outputCol="b").transform(msgs).select("msg_id", "b")
        diff = ours.join(theirs, "msg_id").where(F.col("a") != F.col("b"))
        assert diff.count() == 0


def test_token_edge_cases(spark):
    rows = [(1, ""), (2, "   "), (3, " a  B\t"), (4, None), (5, "x\n\ny"), (6, "ΣΑΣ İ")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r.id: r.w for r in df.select("id", tokens("t").alias("w")).collect()}
    assert got[1] == [""] and got[2] == [] and got[3] == ["", "a", "", "b"]
    assert got[4] == [] and got[5] == ["x", "", "y"]


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[whole:]
    if tail:
        k = 0
        for j, b in enumerate(tail):
            k ^= b << (8 * j)
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def _kept_tokens(spark, folder):
    rows = text.remove_stop_words(spark, folder).collect()
    per_msg = {}
    for r in rows:
        per_msg.setdefault(r.msg_id, []).append(r.token)
    return per_msg


def test_hashed_counts_and_tf_idf_brute_force(spark, sf001):
    kept = _kept_tokens(spark, sf001)
    expected = {}
    for msg, toks in kept.items():
        for tok, n in Counter(murmur3_x86_32(t.encode("utf-8")) % 1000 for t in toks).items():
            expected[(msg, tok)] = float(n)
    got = {(r.msg_id, r.bucket): r.term_count for r in text.hashed_term_counts(spark, sf001).collect()}
    assert got == expected
    n_docs = spark.read.parquet(f"{sf001}/spam_messages.parquet").where("text IS NOT NULL").count()
    df = Counter(bucket for (_, bucket) in expected)
    weights = {(r.msg_id, r.bucket): r.weight for r in text.tf_idf(spark, sf001).collect()}
    assert set(weights) == set(expected)
    for key, count in expected.items():
        assert weights[key] == pytest.approx(count * math.log((n_docs + 1) / (df[key[1]] + 1)))


def test_fold_weights_are_those_fitted_in_each_fold(spark, sf001):
    docs = text.term_vectors(spark.read.parquet(f"{sf001}/spam_messages.parquet").where("text IS NOT NULL"), "text")
    docs = docs.withColumn("fold", (F.col("msg_id") % 3).cast("int"))
    without, overall = fold_weights(docs, "tf", "fold", 4)
    for fold, weights in enumerate([*without, overall]):
        fitted = IDF(inputCol="tf", outputCol="x").fit(docs.where(F.col("fold") != fold)).idf.toArray()
        assert weights == pytest.approx(fitted)


def test_grid_report_first_best_wins():
    rows = text.grid_report([0.9, 0.95, 0.95], [0.01, 0.1, 1.0])
    assert [r[2] for r in rows] == [False, True, False]


def _accuracy(df, a, b):
    return df.agg(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


def _majority(df, col):
    counts = [r["count"] for r in df.groupBy(col).count().collect()]
    return max(counts) / sum(counts)


def test_symptom_naive_bayes(spark, sf001):
    out = text.symptom_naive_bayes(spark, sf001)
    assert out.columns == ["note_id", "label", "predicted"]
    assert _accuracy(out, "label", "predicted") >= _majority(out, "label") + 0.10


def test_spam_tuned_svm_and_grid(spark, sf001):
    out = text.spam_tuned_svm(spark, sf001)
    assert _accuracy(out, "label", "predicted") >= 0.85
    grid = text.cv_grid_report(spark, sf001).collect()
    assert sorted(r.reg_param for r in grid) == [0.01, 0.1, 1.0]
    assert sum(r.is_best for r in grid) == 1
    assert all(0 <= r.mean_f1 <= 1 for r in grid)


def test_tokens_match_tokenizer_on_random_text(spark):
    import random
    rnd = random.Random(11)
    # Made-up strings mixing every whitespace character with words and Unicode.
    pieces = [" ", "\t", "\n", "\r", "\f", "\x0b", "  ", "Word", "ÀÉÎ", "straße", "İ", "ΣΑΣ", "it's", "x,y", "😀", ""]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    ours = df.select("id", tokens("t").alias("a"))
    theirs = Tokenizer(inputCol="t", outputCol="b").transform(df).select("id", "b")
    assert ours.join(theirs, "id").where(F.col("a") != F.col("b")).count() == 0
