"""Removing long byte strings that occur more than once in a collection.

A string of ``LENGTH`` bytes is tied to its anchor, the smallest hash of a short
gram inside it, so equal strings have equal anchors at equal distances.  The
strings' starts are handled in ranges that share an anchor.  Ranges that occur
nowhere else drop out, and equal ones count at once.  Ranges that agree only in
their core go to one task, which sorts their suffixes: equal strings are
neighbours in that order.  There, one mark stands for the bytes of the core.  Where
ranges are too many for a task, their strings are counted by hash instead, all over
the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm import spans
from tally.llm.results import free_name, named
from tally.llm.suffix_order import suffix_order
from tally.session import new_workspace
from tally.sources.tables import read_table, write_table

LENGTH = 200
_GRAM = 32
_REACH = LENGTH - _GRAM + 1
#: Starts in a range at most; all strings of a full range have ``_CORE`` bytes in common.
_RANGE = 85
_CORE = LENGTH - _RANGE + 1
#: Bytes of one core whose suffixes are sorted in one task, which takes some seconds;
#: cores with more have their strings counted by hash.
SORT_BYTES = 1 << 20
#: Bytes of smaller cores that are sorted together.
_TOGETHER = 1 << 18
#: Bytes sorted by a task, about.
_TASK_BYTES = 1 << 21
#: Stands for a core; no text has this byte in UTF-8.
_MARK = b"\xff"
#: List entries sent to all executors at once (under 100 bytes each); more are joined by shuffling.
MOST_BROADCAST = 1_000_000


def _ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first start, number, bytes before the core, core hash, content hash) of all ranges of starts."""
    none = np.zeros(0, np.int64)
    size = len(data) - LENGTH + 1
    if size <= 0:
        return none, none, none, none, none, none
    sums = spans.Sums(data)
    at = np.arange(len(data) - _GRAM + 1)
    marks = sums.hashes(at, at + _GRAM) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    # the least mark in each window, from running minima to both sides of every _REACH-th place
    rows = -(-len(marks) // _REACH)
    padded = np.full(rows * _REACH, ~np.uint64(0))
    padded[: len(marks)] = marks
    padded = padded.reshape(rows, _REACH)
    onward = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:size], onward[_REACH - 1 : _REACH - 1 + size])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    starts = np.arange(size)
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + LENGTH <= offsets[text + 1]
    part = (anchor - starts) // _RANGE
    change = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
    first = np.concatenate(([0], np.flatnonzero(change) + 1))
    number = np.diff(np.append(first, size))
    kept = inside[first]
    first, number = first[kept], number[kept]
    last_possible = anchor[first] - part[first] * _RANGE
    core = sums.hashes(last_possible, last_possible + _CORE) + part[first].astype(np.uint64)
    lead = last_possible - first
    content = sums.hashes(first, first + number + LENGTH - 1) + lead.astype(np.uint64)
    return text[first], first - offsets[text[first]], number, lead, core.view(np.int64), content.view(np.int64)


def _find_ranges(batches):
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for at, data, offsets in spans.blocks(batch.column(1)):
            text, first, number, lead, core, content = _ranges(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows[at + text], first, number.astype(np.int32), lead.astype(np.int32), core, content)],
                ["row", "first", "number", "lead", "core", "content"],
            )


def _cut(batches):
    """The bytes of the ranges that each text is asked for, with a mark for the core."""
    for batch in batches:
        out: dict[str, list] = {"core": [], "content": [], "copies": [], "bytes": []}
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_py().encode()
            for w in wanted:
                out["core"].append(w["core"])
                out["content"].append(w["content"])
                out["copies"].append(w["copies"])
                core, end = w["first"] + w["lead"], w["first"] + w["number"] + LENGTH - 1
                out["bytes"].append(data[w["first"] : core] + _MARK + data[core + _CORE : end])
        yield pa.RecordBatch.from_pydict(out, schema=_CUT)


_CUT = pa.schema([("core", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("bytes", pa.binary())])


def repeated_starts(pieces: list[bytes], length: int) -> list[tuple[int, int]]:
    """(piece, start) of each string of ``length`` bytes that starts twice or more in the pieces."""
    text = b"\0".join(pieces)
    owner, begin = [], 0
    valid = bytearray(len(text) + 1)
    begins = []
    for piece in pieces:
        begins.append(begin)
        number = max(len(piece) - length + 1, 0)
        valid[begin : begin + number] = b"\1" * number
        begin += len(piece) + 1
    found, last, last_listed = [], -1, False
    for start in suffix_order(text):
        if not valid[start]:
            continue
        if last >= 0 and text[start : start + length] == text[last : last + length]:
            if not last_listed:
                found.append(last)
            found.append(start)
            last_listed = True
        else:
            last_listed = False
        last = start
    places = np.array(sorted(found), np.int64)
    owner = np.searchsorted(begins, places, "right") - 1
    return list(zip(owner.tolist(), (places - np.array(begins, np.int64)[owner]).tolist()))


def _sort_cores(batches):
    """Rows (content, runs) with the runs of repeated starts of each range; the input is sorted by core."""
    held: list[tuple] = []
    size = 0

    def flush():
        starts: dict[int, list[int]] = {}
        numbers = {core: i.to_bytes(2) for i, core in enumerate(dict.fromkeys(row[0] for row in held))}
        pieces = [row[3].replace(_MARK, _MARK + numbers[row[0]]) for row in held]
        for piece, start in repeated_starts(pieces, _RANGE + 2):
            starts.setdefault(piece, []).append(start)
        out: dict[str, list] = {"content": [], "first": [], "number": []}
        for piece, found in starts.items():
            places = np.array(found)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(places) > 1) + 1, [len(places)]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                out["content"].append(held[piece][1])
                out["first"].append(int(places[a]))
                out["number"].append(int(b - a))
        return pa.RecordBatch.from_pydict(
            out, schema=pa.schema([("content", pa.int64()), ("first", pa.int32()), ("number", pa.int32())])
        )

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and size >= _TOGETHER and row[0] != held[-1][0]:
                yield flush()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield flush()


def _strings(batches):
    """(core, content, start, hash) of each string of ``LENGTH`` bytes in each range."""
    for batch in batches:
        for first in range(0, len(batch), 1024):
            some = batch.slice(first, 1024)
            for at, data, offsets in spans.blocks(some.column("bytes")):
                number = np.maximum(np.diff(offsets) - _RANGE + 1, 0)
                owner = np.repeat(np.arange(len(number)), number)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                begin = offsets[owner] + start
                hashes = spans.Sums(data).hashes(begin, begin + _RANGE).view(np.int64)
                own = (some.column(c).to_numpy()[at + owner] for c in ("core", "content"))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, own), pa.array(start.astype(np.int32)), pa.array(hashes)],
                    ["core", "content", "first", "hash"],
                )


def _small(df: DataFrame, lists: str) -> DataFrame:
    """``df`` marked for sending to all executors if its column of lists has few enough entries."""
    entries = df.agg(F.sum(F.size(lists))).first()[0] or 0
    return F.broadcast(df) if entries <= MOST_BROADCAST else df


def _merged(column: pa.Array) -> pa.Array:
    """Runs of starts as the stretches of bytes that their strings cover."""
    out = []
    for value in column:
        runs = value.as_py()
        merged: list[dict] = []
        for first, number in sorted((r["first"], r["number"]) for r in runs):
            end = first + number + LENGTH - 1
            if merged and first <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"first": first, "end": end})
        out.append(merged)
    return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))


def remove_repeats(
    documents: DataFrame, text: str = "text", keep: list[str] | None = None, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Every byte goes that lies in a string of 200 bytes that starts anywhere else too, in
    the same text or another one; strings are judged before anything is removed.
    The result's columns stand in place of columns of their names, and ``keep`` lists
    the columns to return with them.  Ranges with one core are sorted in one task up to
    ``sort_bytes``.  NULL counts as an empty text, and repeated
    rows as copies of each other.
    """
    spark = documents.sparkSession
    workspace = new_workspace(spark, "repeats")
    row = free_name(documents, "row")
    texts = documents.withColumn(row, F.xxhash64(F.sha1(F.coalesce(named(text), F.lit("")).cast("binary"))))
    # texts that are equal throughout share their ranges, and are cut alike
    plain = texts.select(F.col(row).alias("row"), named(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    ranges = write_table(
        plain.mapInArrow(_find_ranges, "row bigint, first bigint, number int, lead int, core bigint, content bigint"),
        f"{workspace}/ranges",
    )
    cores = ranges.groupBy("core").agg(
        F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most")
    ).where("n > 1").select("core", (F.col("least") < F.col("most")).alias("mixed"))
    shared = write_table(ranges.join(cores, "core"), f"{workspace}/shared")

    contents = shared.groupBy("core", "content").agg(
        F.count("*").alias("copies"), F.first("mixed").alias("mixed"), F.min(F.struct("row", "first", "number", "lead")).alias("at")
    )
    mixed = contents.where("mixed")
    sizes = write_table(mixed.groupBy("core").agg(F.sum(F.col("at.number") + _RANGE).alias("size")), f"{workspace}/sizes")
    large = sizes.where(F.col("size") > sort_bytes).select("core")
    sorted_bytes = sizes.where(F.col("size") <= sort_bytes).agg(F.sum("size")).first()[0] or 0
    # sorting takes microseconds a byte, so tasks are counted by that and not by what they read
    tasks = max(math.ceil(sorted_bytes / _TASK_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def cut(ranges: DataFrame) -> DataFrame:
        wanted = ranges.groupBy("at.row").agg(
            F.collect_list(F.struct("core", "content", "copies", "at.first", "at.number", "at.lead")).alias("wanted")
        )
        return plain.join(_small(wanted, "wanted"), "row").dropDuplicates(["row"]).select("text", "wanted").mapInArrow(
            _cut, "core bigint, content bigint, copies bigint, bytes binary"
        )

    partly = cut(mixed.join(large, "core", "left_anti")).repartition(tasks, "core").sortWithinPartitions("core", "content").mapInArrow(
        _sort_cores, "content bigint, first int, number int"
    )
    if not large.isEmpty():
        strings = cut(mixed.join(large, "core", "left_semi")).mapInArrow(
            _strings, "core bigint, content bigint, first int, hash bigint"
        )
        alike = F.count(F.lit(1)).over(Window.partitionBy("core", "hash"))
        twice = strings.withColumn("alike", alike).where("alike > 1").select("content", "first")
        # starts that follow each other make a run: their distance to their rank is the same
        rank = F.row_number().over(Window.partitionBy("content").orderBy("first"))
        runs = twice.withColumn("apart", F.col("first") - rank).groupBy("content", "apart")
        partly = partly.unionByName(
            runs.agg(F.min("first").alias("first"), F.count(F.lit(1)).cast("int").alias("number")).drop("apart")
        )
    partly = partly.select("content", F.col("first").alias("from"), F.col("number").alias("run"))
    once = contents.where("copies = 1").select("content")
    whole = contents.where("copies > 1").select("content", F.lit(0).alias("from"), F.lit(None).cast("int").alias("run"))
    repeated = whole.unionByName(partly.join(once, "content", "left_semi"))
    found = shared.select("row", "first", "number", "content").distinct().join(repeated, "content").select(
        "row", F.struct((F.col("first") + F.col("from")).alias("first"), F.coalesce("run", "number").alias("number")).alias("run")
    )
    merged = F.arrow_udf(_merged, "array<struct<first:bigint,end:bigint>>")
    runs = write_table(
        found.groupBy("row").agg(F.collect_list("run").alias("runs")).select("row", merged("runs").alias("removed_runs")),
        f"{workspace}/runs",
    ).withColumnRenamed("row", row)

    own = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    kept = [c for c in keep or documents.columns if c.lower() not in own]
    joined = texts.select(F.struct(*map(named, kept)).alias("kept"), named(text).alias("text"), F.col(row)).join(
        _small(runs, "removed_runs"), row, "left"
    )
    result = F.arrow_udf(_without, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary")
    return joined.select("kept", result("text", "removed_runs").alias("result")).select("kept.*", "result.*")


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, runs):
        data = (text.as_py() or "").encode()
        gone = own.as_py() or []
        begins = [0, *(run["end"] for run in gone)]
        ends = [*(run["first"] for run in gone), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(begins, ends))
        rows.append((len(data), len(data) - len(kept), len(gone), kept))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 4
    return pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cleaned = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
