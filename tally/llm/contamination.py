"""Finding benchmark passages in training documents by winnowed fingerprints.

A fingerprint is the smallest hash of seven consecutive words in a window of
thirteen words.  Texts that share thirteen consecutive words share that window's
fingerprint, so joining on fingerprints finds every such passage.  Around each
joined fingerprint the words themselves are compared, which rules out chance.
All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.results import bound, named
from tally.session import reliable_checkpoint
from tally.sources.tables import read_table

SPAN_WORDS = 13
GRAM_WORDS = 7
#: A document is contaminated if at least a twentieth of its words is in benchmark passages.
LEAST_SHARE = 20
#: Fingerprints sent to all executors at once (a few hundred bytes each); more are joined in blocks.
MOST_BROADCAST = 100_000

_GRAMS = SPAN_WORDS - GRAM_WORDS + 1
_PLACE_BITS = 26
_PLACES = (1 << _PLACE_BITS) - 1
_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters, A-Z in lower case; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    # lower() is quick on ASCII texts, but changes other letters too
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return F.array_remove(F.split(lower, _NOT_WORDS), "")


def packed_grams(words: Column) -> Column:
    """For each word the hash of the gram that begins there, above the word's place in the text."""
    return F.transform(
        words,
        lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, GRAM_WORDS)))
        .bitwiseAND(F.lit(~_PLACES)).bitwiseOR(i.cast("bigint")),
    )


def winnowed(grams: Column, i: Column) -> Column:
    """The fingerprint of the window of words that begins at ``i``; NULL if the window before has it too."""

    def least(first: int) -> Column:
        return F.least(*(F.get(grams, i + first + k) for k in range(_GRAMS)))

    return F.when((i == 0) | (least(0) != least(-1)), least(0))


def _around(words: Column, place: Column, edge: str) -> Column:
    """The words that spans over the gram at ``place`` can hold, filled up with ``edge`` beyond the text."""
    reach = SPAN_WORDS - GRAM_WORDS
    begin = F.greatest(place - reach, F.lit(0))
    end = F.least(place + SPAN_WORDS, F.size(words))
    return F.concat(
        F.array_repeat(F.lit(edge), (begin - (place - reach)).cast("int")),
        F.slice(words, (begin + 1).cast("int"), (end - begin).cast("int")),
        F.array_repeat(F.lit(edge), (place + SPAN_WORDS - end).cast("int")),
    )


def _marks(rows: DataFrame, words: str, sizes: list[int]) -> DataFrame:
    """``rows`` once for each fingerprint and each run of ``sizes`` words: (hash, size, place).

    Each row also comes once without a hash.
    """
    n = F.size(words)
    hashed = rows.withColumn("grams", packed_grams(F.col(words)))
    # numbers below n stand for windows, the following n for runs of the first size, and so on
    at = hashed.select("*", F.explode(F.sequence(F.lit(-1), n * (1 + len(sizes)) - 1)).alias("at"))
    i = F.when(F.col("at") < 0, -1).otherwise(F.col("at") % F.greatest(n, F.lit(1))) if sizes else F.col("at")
    window = F.col("at").between(F.lit(0), n - SPAN_WORDS)
    marks, size = F.when(window, winnowed(F.col("grams"), F.col("at"))), F.lit(SPAN_WORDS)
    for k, length in enumerate(sizes, 1):
        run = F.col("at").between(n * k, n * k + n - length)
        marks = marks.when(run, F.xxhash64(F.slice(words, i + 1, length)))
        size = F.when(run, length).otherwise(size)
    place = F.when(window, F.col("hash").bitwiseAND(F.lit(_PLACES))).otherwise(i.cast("bigint"))
    marked = at.withColumns({"hash": marks, "size": size}).where("hash IS NOT NULL OR at = -1")
    return marked.withColumns({"place": place}).withColumn(
        "hash", F.when(window, F.shiftright("hash", _PLACE_BITS)).otherwise(F.col("hash"))
    ).drop("grams", "at")


def find_passages(
    documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``documents`` with ``n_words`` and ``passages``, in place of columns of those names.

    ``keep`` lists the columns that the result needs, which spares moving the rest.

    ``passages`` is an array of (start, length, items): each run of thirteen words
    that a benchmark item has too, and the keys of the items that have it as strings.
    An item of fewer words is looked for as a whole; one without words is never found.
    Items of equal words are compared once.  Repeated documents stay apart.
    """
    own = {"n_words", "passages"}
    kept = [c for c in keep or documents.columns if c.lower() not in own]
    tests = (
        items.select(named(item_key).cast("string").alias("item"), words_of(named(item_text)).alias("test"))
        .where("size(test) > 0")
        .groupBy("test").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    sizes = [r["n"] for r in tests.select(F.size("test").alias("n")).where(f"n < {SPAN_WORDS}").distinct().collect()]
    prints = _marks(tests.where(F.size("test") >= SPAN_WORDS), "test", []).where("hash IS NOT NULL")
    known = prints.select("hash", "size", "items", _around(F.col("test"), F.col("place"), ">").alias("there")).unionByName(
        tests.where(F.size("test") < SPAN_WORDS)
        .select(F.xxhash64("test").alias("hash"), F.size("test").alias("size"), "items", F.col("test").alias("there"))
    )

    rows = documents.select(F.struct(*map(named, kept)).alias("row"), words_of(named(text)).alias("words"))
    rows = rows.withColumn("id", F.monotonically_increasing_id())
    parts = max(1, -(-known.count() // MOST_BROADCAST))
    if parts > 1:
        rows = reliable_checkpoint(rows)
    marked = _marks(rows, "words", sizes)
    found = None
    for part in range(parts):
        block = known.where(F.pmod("hash", F.lit(parts)) == part)
        joined = marked.join(F.broadcast(block), ["hash", "size"], "left").where(
            F.col("there").isNotNull() | (F.col("hash").isNull() & F.lit(part == 0))
        )
        found = joined if found is None else found.unionByName(joined)

    place = F.col("place")
    here = _around(F.col("words"), place, "<")
    reach = SPAN_WORDS - GRAM_WORDS
    long = F.transform(
        bound(here, lambda own: F.filter(
            F.sequence(F.lit(0), F.lit(reach)),
            lambda i: F.slice(own, i + 1, SPAN_WORDS) == F.slice("there", i + 1, SPAN_WORDS),
        )),
        lambda i: F.struct((place - reach + i).alias("start"), F.lit(SPAN_WORDS).alias("length"), F.col("items")),
    )
    exact = F.slice("words", (place + 1).cast("int"), F.col("size")) == F.col("there")
    one = F.array(F.struct(place.alias("start"), F.col("size").alias("length"), F.col("items")))
    hits = F.when(F.col("hash").isNull(), None).when(F.col("size") == SPAN_WORDS, long).when(exact, one)
    return (
        found.select(
            "id", F.size("words").cast("bigint").alias("n_words"),
            F.when(F.col("hash").isNull(), F.col("row")).alias("row"), hits.alias("hits"),
        )
        .groupBy("id")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("passages"),
        )
        .select("row.*", "n_words", "passages")
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items are concerned."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_shares(find_passages(documents, read_table(spark, folder, "benchmark"), keep=["doc_id"]))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("passages", lambda p: p["items"]))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )


def with_shares(found: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words inside passages, and ``contaminated``."""
    covered = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    n_hit = F.size(F.array_distinct(covered)).cast("bigint")
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * LEAST_SHARE >= F.col("n_words"))
    )
