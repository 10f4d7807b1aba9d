"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds over all vectors.  A vector's part keeps how far the
second nearest entry was and in which round that was measured.  As all codebooks are
kept, later rounds know how far each entry has really moved since then, which is less
than the sum of its steps.  While the part's own entry stays nearer than the others can
have come, they aren't looked at.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.results import free_name, named
from tally.llm.vectors import usable, whole_numbers
from tally.session import new_workspace
from tally.sources.tables import read_table, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors whose distances are computed together.
_BLOCK = 2048
_STATE = "struct<code: binary, error: bigint, second: binary, stamp: binary>"


def _parts(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """(part, vector, position) of all vectors, which end in zeros where they are shorter."""
    numbers = whole_numbers(column, scale)
    out = np.zeros((len(numbers), parts * width), np.int64)
    out[:, : numbers.shape[1]] = numbers
    return np.ascontiguousarray(out.reshape(len(numbers), parts, width).transpose(1, 0, 2))


def _squares(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((vectors - entries) ** 2).sum(axis=-1)


def _scan(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, distance of the second nearest), of equal ones the lower number first."""
    nearest, second = np.zeros(len(vectors), np.uint8), np.full(len(vectors), np.inf)
    for first in range(0, len(vectors), _BLOCK):
        own = slice(first, first + _BLOCK)
        squares = _squares(vectors[own, None], book)
        nearest[own] = squares.argmin(axis=1)
        if len(book) > 1:
            second[own] = np.sqrt(np.partition(squares, 1, axis=1)[:, 1])
    return nearest, second


def most_moved(history: np.ndarray) -> np.ndarray:
    """(stamp, part, entry): how far any other entry of the part lies from where it was in that round."""
    moved = np.sqrt(_squares(history, history[-1]))
    ranked = np.sort(moved, axis=-1)
    largest = np.repeat(ranked[..., -1:], moved.shape[-1], axis=-1)
    if moved.shape[-1] > 1:
        only = moved.argmax(axis=-1)[..., None]
        np.put_along_axis(largest, only, ranked[..., -2:-1], axis=-1)
    return largest


def assign(
    vectors: np.ndarray, history: np.ndarray, code: np.ndarray, second: np.ndarray, stamp: np.ndarray
) -> int:
    """Sets each part's ``code`` to its nearest entry in the last codebook; returns how many were scanned.

    ``code``, ``second`` and ``stamp`` (part, vector) hold what earlier rounds left.
    """
    moved, scanned = most_moved(history), 0
    for part, own in enumerate(vectors):
        book = history[-1, part]
        distance = np.sqrt(_squares(own, book[code[part]]))
        bound = second[part] - moved[stamp[part], part, code[part]]
        # the margin covers rounding, so that equal distances are always looked at
        again = np.flatnonzero(distance * (1 + 1e-6) + 1e-6 >= bound)
        code[part, again], second[part, again] = _scan(own[again], book)
        stamp[part, again] = len(history) - 1
        scanned += len(again)
    return scanned


def _assigned(rows: DataFrame, history: np.ndarray, vector: str, state: str, scale: int) -> DataFrame:
    """``rows`` with ``state`` brought up to the last codebook."""
    _, parts, _, width = history.shape

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(state)
            own = _parts(batch.column(vector), parts, width, scale)
            size = own.shape[:2]
            held = batch.column(at)
            if len(history) == 1:
                code, stamp = np.zeros((2, *size), np.uint8)
                second = np.full(size, -np.inf)
            else:
                code, second, stamp = (
                    np.frombuffer(b"".join(held.field(name).to_pylist()), kind).reshape(size[::-1]).T.copy()
                    for name, kind in (("code", np.uint8), ("second", np.float64), ("stamp", np.uint8))
                )
            assign(own, history, code, second, stamp)
            nearest = np.take_along_axis(history[-1], code[..., None].astype(np.int64), axis=1)
            new = pa.StructArray.from_arrays(
                [
                    pa.array([row.tobytes() for row in np.ascontiguousarray(code.T)], pa.binary()),
                    pa.array(_squares(own, nearest).sum(axis=0)),
                    pa.array([row.tobytes() for row in np.ascontiguousarray(second.T)], pa.binary()),
                    pa.array([row.tobytes() for row in np.ascontiguousarray(stamp.T)], pa.binary()),
                ],
                ["code", "error", "second", "stamp"],
            )
            yield batch.set_column(at, state, new)

    return rows.mapInArrow(run, rows.schema)


def _means(rows: DataFrame, book: np.ndarray, vector: str, state: str, scale: int) -> np.ndarray:
    """The next codebook: means rounded down of the parts at each entry; entries without any stay."""
    parts, entries, width = book.shape

    def sums(batches):
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            own = _parts(batch.column(0), parts, width, scale)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            slots = (codes.T + np.arange(parts)[:, None] * entries).ravel()
            np.add.at(totals[:, :width], slots, own.reshape(-1, width))
            totals[:, width] += np.bincount(slots, minlength=len(totals))
        slot, place = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"slot": slot, "place": place, "total": totals[slot, place]})

    # as many rows as the codebook has numbers, however many vectors there are
    found = (
        rows.select(named(vector), F.col(state)["code"].alias("code"))
        .mapInArrow(sums, "slot bigint, place bigint, total bigint")
        .groupBy("slot", "place")
        .agg(F.sum("total").alias("total"))
        .toPandas()
    )
    totals = np.zeros((parts * entries, width + 1), np.int64)
    totals[found["slot"].to_numpy(np.int64), found["place"].to_numpy(np.int64)] = found["total"]
    counts = totals[:, width:]
    means = totals[:, :width] // np.maximum(counts, 1)
    return np.where(counts > 0, means, book.reshape(-1, width)).reshape(book.shape)


def compress(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error``, and the codebooks (part, entry, position).

    Components count as floor(scale * x).  ``code`` has a byte for each part, and
    ``error`` is the squared distance to what the code stands for.  Codebooks start
    from the vectors with the smallest keys, so fewer vectors than ``entries`` (256 at
    most) give fewer entries.  Vectors that are NULL or have a NULL, NaN or infinite
    component are left out; shorter ones count as ending in zeros.  Repeated rows each
    get their code; rows without a key get one too but start no entry.  ``code`` and
    ``error`` replace columns of those names.
    """
    used = rows.where(usable(named(vector)))
    width = -(-max(used.agg(F.max(F.size(named(vector)))).first()[0] or 0, 1) // parts)
    first = used.where(named(key).isNotNull()).orderBy(named(key), named(vector)).limit(entries)
    starts = first.select(named(vector)).toArrow().column(0).combine_chunks()
    books = [_parts(starts, parts, width, scale)]
    if not len(starts):  # no row has a key: all parts are told apart from zero only
        books = [np.zeros((parts, 1, width), np.int64)]
    state = free_name(rows, "state")
    stored, workspace = used.withColumn(state, F.lit(None).cast(_STATE)), None
    for number in range(rounds):
        workspace = workspace or new_workspace(rows.sparkSession, "codes")
        assigned = _assigned(stored, np.stack(books), vector, state, scale)
        stored = write_table(assigned, f"{workspace}/{number}")
        books.append(_means(stored, books[-1], vector, state, scale))
    final = _assigned(stored, np.stack(books), vector, state, scale)
    kept = [named(c) for c in rows.columns if c.lower() not in ("code", "error")]
    return final.select(*kept, F.col(state)["code"].alias("code"), F.col(state)["error"].alias("error")), books[-1]


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with its error, that of its label and a digest of the codebooks."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress(rows)
    coded = write_table(coded.drop("embedding"), new_workspace(spark, "codes"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
