"""Near-duplicate documents by circulant MinHash and exact confirmation.

A document is its set of word shingles.  Two permutations make all coordinates
of its signature: the first scatters the shingles, the second, shifted by one
place more each time, orders them anew.  Documents with an equal band of
coordinates become candidates, and links are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import spans
from tally.llm.components import components
from tally.llm.results import named
from tally.session import reliable_checkpoint
from tally.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Of two documents 80 % alike, 24 bands of 4 miss three pairs in a million; at 85 %, fewer than one in ten million.
BANDS, BAND_SIZE = 24, 4
#: Shingles that one task compares at once; larger groups of candidates are divided.
MOST_SHINGLES = 4_000_000
#: Candidates sent to all executors to pick their texts; more are joined by shuffling.
MOST_BROADCAST = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingles(column: pa.Array, words: int):
    """The sorted distinct shingle hashes of each text; all words as one if there are fewer."""
    for _, data, offsets in spans.blocks(column):
        data = _LOWER[data]
        starts, ends, bounds = spans.segments(data, offsets, spans.WORDS)
        hashes = spans.Sums(data).hashes(starts, ends)
        grams, at = spans.grams(hashes, bounds, words)
        cuts = np.searchsorted(at, bounds)
        for i in range(len(offsets) - 1):
            own = grams[cuts[i] : cuts[i + 1]]
            if not len(own) and bounds[i + 1] > bounds[i]:
                few = bounds[i + 1] - bounds[i]
                own, _ = spans.grams(hashes[bounds[i] : bounds[i + 1]], np.array([0, few]), int(few))
            yield np.unique(own)


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """A row of band hashes for each set; all sets have members."""
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    scattered = (spans.mixed(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BANDS * BAND_SIZE):
        least = np.minimum.reduceat(_permuted(scattered + np.uint32(k)), begins)
        band = k // BAND_SIZE
        bands[:, band] = spans.mixed(bands[:, band] + least + np.uint64(k + 1))
    return bands


def _set_id(shingles: np.ndarray) -> int:
    """The same number for equal sets."""
    return int(spans.mixed(spans.mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signed(batches, words: int):
    for whole in batches:
        for first in range(0, len(whole), 1024):
            batch = whole.slice(first, 1024)
            sets = list(_shingles(batch.column(1), words))
            filled = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if filled:
                for i, row in zip(filled, _bands([sets[i] for i in filled]).view(np.int64)):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["key", "n_shingles", "set_id", "bands"],
            )


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    shared = np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _rarest(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, set): the rarest shingles of each set, as many as it takes for similar sets to share one of them."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((shingle, held[shingle], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # similar sets share percent % of the larger one, so they can't differ in all of these places
    first = order[place <= np.repeat(sizes * (100 - percent) // 100, sizes)]
    first = first[held[shingle[first]] > 1]
    return shingle[first], owner[first]


def _joined(
    groups: np.ndarray, sets: list[np.ndarray], tried: np.ndarray, percent: int, among: bool = True
) -> np.ndarray:
    """``groups`` with those merged that a similar pair links.

    Compares every set that ``tried`` marks with all that it doesn't mark and, with
    ``among``, with each other, but for pairs that are in one group already or share none of
    their rarest shingles, which can't be similar.  All holders of a shingle are compared with one of
    them first, and then with those that had many links, so that most need a single comparison.
    """
    groups = groups.copy()
    links = np.zeros(len(sets), np.int64)
    sizes = np.array([len(s) for s in sets])

    def compare(i: int, others: np.ndarray) -> None:
        wanted = (groups[others] != groups[i]) & ((tried[others] != tried[i]) | (among and tried[i]))
        others = others[wanted]
        for j in others[np.argsort(-links[others], kind="stable")]:
            if groups[i] != groups[j] and _similar(sets[i], sets[j], percent):
                links[i] += 1
                links[j] += 1
                low, high = sorted((groups[i], groups[j]))
                groups[groups == high] = low

    shingle, owner = _rarest(sets, percent)
    order = np.lexsort((owner, tried[owner], shingle))
    shingle, owner = shingle[order], owner[order]
    begins, ends = np.searchsorted(shingle, shingle), np.searchsorted(shingle, shingle, "right")
    by_set = np.argsort(owner, kind="stable")
    for own in np.split(by_set, np.flatnonzero(np.diff(owner[by_set])) + 1):
        if len(own):
            compare(owner[own[0]], np.unique(owner[begins[own]]))
    # of two holders in different groups, one at least isn't in the group that most holders are in
    by_group = np.lexsort((groups[owner], shingle))
    apart = groups[owner] != groups[owner[by_group[(begins + ends) // 2]]]
    left = by_set[apart[by_set]]
    for own in np.split(left, np.flatnonzero(np.diff(owner[left])) + 1):
        if len(own):
            i = owner[own[0]]
            held = np.concatenate([np.arange(begins[k], ends[k]) for k in own])
            others = np.unique(owner[held[~apart[held] | (owner[held] > i)]])
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            compare(i, others[small * 100 >= percent * large])
    return groups


def _sets_of(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]


def link_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    most_shingles: int = MOST_SHINGLES,
) -> DataFrame:
    """(key, n_shingles, component_id): the smallest key that similar documents connect each one to.

    Documents are similar if their sets share ``percent`` % of their union.  Words are
    runs of anything but ASCII white space, A-Z in lower case.  Texts without words
    are linked with nothing, nor are documents without a key.  Equal sets are
    compared as one.  Repeated rows stay apart, with the same component.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(named(key).alias("key"), named(text).alias("text"))
    signed = reliable_checkpoint(
        texts.mapInArrow(
            lambda batches: _signed(batches, words),
            f"key {kind}, n_shingles bigint, set_id bigint, bands array<bigint>",
        )
    )
    sets = signed.where("key IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    banded = sets.select("set_id", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
    edges = banded.join(shared.where("least < most"), ["band", "value"]).where("set_id > least")
    candidates = components(edges.select("set_id", "least").distinct(), "set_id", "least")
    sizes = sets.drop("bands").join(candidates.withColumnRenamed("node", "set_id"), "set_id")
    parts = sizes.groupBy("component").agg(F.ceil(F.sum("n") / most_shingles).alias("parts"))
    candidates = reliable_checkpoint(
        sizes.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
        .select("key", "set_id", "component", "part", "parts")
    )
    if candidates.count() <= MOST_BROADCAST:
        chosen = texts.join(F.broadcast(candidates), "key")
    else:
        chosen = texts.join(candidates, "key")

    def with_sets(batches):
        for batch in batches:
            found = list(_shingles(batch.column("text"), words))
            same = [bool(len(s)) and _set_id(s) == i.as_py() for s, i in zip(found, batch.column("set_id"))]
            kept = batch.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in found], pa.binary()))
            yield kept.filter(pa.array(same))

    members = chosen.select("key", "set_id", "component", "part", "parts", "text").mapInArrow(
        with_sets, f"key {kind}, set_id bigint, component bigint, part bigint, parts bigint, shingles binary"
    )
    large = candidates.where("parts > 1").limit(1).count() > 0
    members = reliable_checkpoint(members) if large else members

    def within(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, first = np.unique(ids[order], return_index=True)
        own = _sets_of(table.take(pa.array(order[first])))
        groups = _joined(np.arange(len(ids)), own, np.ones(len(ids), bool), percent)
        return pa.table({"set_id": ids, "group": ids[groups]})

    groups = reliable_checkpoint(members.groupBy("component", "part").applyInArrow(within, "set_id bigint, group bigint"))
    if large:
        groups = _joined_parts(members, groups, percent)
    named_groups = groups.join(sets.select("set_id", "key"), "set_id")
    smallest = named_groups.groupBy("group").agg(F.min("key").alias("component_id"))
    linked = groups.join(smallest, "group").select("set_id", "component_id")
    alone = sets.select("set_id", F.col("key").alias("own"))
    everyone = alone.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "own").alias("component_id")
    )
    component = F.when(F.col("key").isNull() | F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return signed.drop("bands").join(everyone, "set_id", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id")
    )


def parts_to_compare(members: DataFrame) -> DataFrame:
    """``members`` dealt to tasks (component, one, other) that compare two parts of a candidate group.

    All members of a candidate group's largest group are linked already.  The others are
    ``tried`` against each other part, once for any two; parts without any aren't sent
    anywhere on their own account, and no task gets more than two parts.
    """
    totals = members.groupBy("component", "group").count()
    largest = totals.groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    members = members.join(largest, "component").withColumn("apart", F.col("group") != F.col("largest"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    tried = members.where("apart").withColumn("one", F.col("part")).withColumn("other", F.explode(others))
    having = members.where("apart").select("component", F.col("part").alias("one")).distinct()
    held = members.withColumn("other", F.col("part")).join(having, "component").where("NOT apart OR one < other")
    return tried.where("one != other").withColumn("tried", F.lit(True)).unionByName(
        held.where("one != other").withColumn("tried", F.lit(False))
    )


def _joined_parts(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Merges groups across the parts of divided candidate groups.

    One set of each part's largest group stands for it first, which links most members
    of a group of near copies.  What is left is compared part by part.
    """
    members = members.dropDuplicates(["set_id"]).join(groups, "set_id").where("parts > 1")

    def links(rows: DataFrame, among: bool) -> DataFrame:
        def across(table: pa.Table) -> pa.Table:
            ids, numbers = np.unique(table.column("group").to_numpy(), return_inverse=True)
            tried = table.column("tried").to_numpy(zero_copy_only=False)
            merged = _joined(numbers, _sets_of(table), tried, percent, among)
            pairs = np.unique(np.stack((ids[numbers], ids[merged])), axis=1)
            return pa.table({"a": pairs[0], "b": pairs[1]})

        rows = rows.select("component", "one", "other", "group", "tried", "shingles")
        return reliable_checkpoint(
            rows.groupBy("component", "one", "other").applyInArrow(across, "a bigint, b bigint").where("a != b")
        )

    def merged(rows: DataFrame, found: DataFrame) -> DataFrame:
        into = components(found).select(F.col("node").alias("group"), F.col("component").alias("into"))
        return rows.join(into, "group", "left").withColumn("group", F.coalesce("into", "group")).drop("into")

    own = members.groupBy("component", "part", "group").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id"))
    leaders = own.groupBy("component", "part").agg(F.max_by("set_id", F.struct("n", "group")).alias("set_id"))
    together = members.join(leaders.select("set_id"), "set_id").select(
        "*", F.lit(0).alias("one"), F.lit(0).alias("other"), F.lit(True).alias("tried")
    )
    first = links(together, True)
    rest = links(parts_to_compare(merged(members, first)), False)
    return merged(groups, first.unionByName(rest)).select("set_id", "group")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % of common three-word shingles."""
    documents = read_table(spark, folder, "documents")
    linked = link_documents(documents, words=3, percent=85)
    return linked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
