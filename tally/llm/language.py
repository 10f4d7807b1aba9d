"""Language identification by rank-order n-gram profiles.

A language's profile lists the letter n-grams (one to three letters, with word
ends) that its texts use most, by falling frequency.  A document gets the
language whose profile is closest to its own list: the distance sums, over the
document's n-grams, how far each is out of place, and an n-gram that the
profile lacks counts as the profile's length.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.results import with_fields
from tally.sources.tables import read_table

PROFILE_SIZE = 400
#: About so many labelled documents of each language make its profile.
DOCUMENTS_PER_LANGUAGE = 2_000
UNKNOWN = "und"

#: Long texts are counted in pieces of this many characters; n-grams across a cut are left out.
_PIECE = 1 << 20
_GAP = 1
_BITS = np.uint64(21)


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for each code point; the gap code for what is no letter."""
    table = np.full(0x110000, _GAP, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, ascending, each packed into one number, with their counts."""
    found, counts = [], []
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[start : start + _PIECE].encode("utf-32-le", "replace"), "<u4")
        codes = np.concatenate(([_GAP], _letters()[codes], [_GAP])).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] != _GAP) | (codes[:-1] != _GAP)))]
        two = codes[:-1] << _BITS | codes[1:]
        three = two[:-1] << _BITS | codes[2:]
        grams = np.concatenate((codes[codes != _GAP], two, three[codes[1:-1] != _GAP]))
        if len(codes) > 1:
            values, numbers = np.unique(grams, return_counts=True)
            found.append(values)
            counts.append(numbers)
    if len(found) < 2:
        return (found or [np.zeros(0, np.uint64)])[0], (counts or [np.zeros(0, np.int64)])[0]
    values, where = np.unique(np.concatenate(found), return_inverse=True)
    return values, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def _ranked(text: str) -> np.ndarray:
    """The most frequent n-grams; of equally frequent ones the smaller code first."""
    values, counts = _counts(text)
    return values[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> dict[str, list[int]]:
    """Each language's n-grams by falling count over its labelled texts.

    Rows without a text or a language teach nothing.  The sample is chosen by
    a hash of the key, so that a language gives ``per_language`` documents on
    average, or all that it has.  The result holds ``PROFILE_SIZE`` numbers for
    each language.
    """
    rows = documents.select(
        F.col(key).alias("key"), F.col(language).alias("lang"), F.col(text).alias("text")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)))
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        for batch in batches:
            table = batch.to_pandas()
            for lang, texts in table.groupby("lang")["text"]:
                values, counts = _counts("\n".join(texts))
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(values), "gram": values.astype(np.int64), "n": counts}
                )

    total = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    top = total.selectExpr(
        "lang", "gram", "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place"
    ).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_of(text: Column | str, profiles: dict[str, list[int]]) -> Column:
    """Struct (lang_pred, score) of a text.

    ``score`` is 1 for a text whose n-grams stand where the profile has them and
    0 for one that shares none.  Ties go to the first language by name.  A text
    that is NULL or has no letter is ``und`` with score 0, as is every text if
    there is no profile.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], np.uint64))
    places = np.full((len(names), len(known) + 1), -1, np.int32)
    for i, name in enumerate(names):
        places[i, np.searchsorted(known, np.array(profiles[name], np.uint64))] = range(len(profiles[name]))

    def judge(column: pa.Array) -> pa.Array:
        best, scores = [], []
        for value in column:
            own = _ranked(value.as_py() or "")
            if not len(own) or not names:
                best.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, own)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != own)] = len(known)
            theirs = places[:, at]
            apart = np.abs(theirs - np.arange(len(own), dtype=np.int32))
            apart[theirs < 0] = PROFILE_SIZE
            distance = apart.sum(axis=1)
            nearest = int(distance.argmin())
            best.append(names[nearest])
            scores.append(1.0 - float(distance[nearest]) / (PROFILE_SIZE * len(own)))
        return pa.StructArray.from_arrays(
            [pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return F.arrow_udf(judge, "lang_pred string, score double")(text)


def identify(documents: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, in place of columns of those names."""
    return with_fields(documents, language_of(text, profiles), ["lang_pred", "score"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of the four fifths that aren't held out.

    A document without an id is neither held out nor learned from.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    profiles = learn_profiles(documents.where(rest != 0))
    held = documents.select("doc_id", "text", F.coalesce(rest == 0, F.lit(False)).alias("held_out"))
    return identify(held, profiles).select("doc_id", "held_out", "lang_pred", "score")
