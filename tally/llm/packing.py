"""Packing tokenized documents into training sequences by online best fit.

Pieces are placed as they come, each into the open sequence that it fills best.
A task keeps a fixed number of sequences open; a bitset has a bit for every free
space that an open sequence has, so the best fit is its lowest set bit from the
piece's length on.  When one more would be opened, the fullest is closed first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.tokens import default_ranks_path, encoder
from tally.sources.tables import read_table

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 512
END_TOKEN = 2
#: Documents whose pieces are returned together.
_GROUP = 512


class OpenSequences:
    """The open sequences of one task."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.open = 0
        self.free_spaces = 0
        self.by_space: dict[int, list[int]] = {}

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.free_spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece that is no longer than a sequence."""
        fitting = self.free_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most and length < self.capacity:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.free_spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """A document as whole sequences, with what is left over in front."""
    rest = tokens % capacity
    return [rest] * bool(rest) + [capacity] * (tokens // capacity)


def pack(
    documents: DataFrame,
    ranks_path: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row for each piece of a document: (key, piece, start, length, ids, sequence_id, offset).

    A document is its text's tokens (none for NULL) and the end token; ``ids`` has
    a piece's tokens as little-endian 32-bit numbers.  Only a document longer than
    a sequence is cut, however long it is.  Repeated rows are placed one by one.  Each
    task fills sequences of its own, so nothing is shuffled.
    """
    kind = documents.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary, "
        "sequence_id bigint, offset bigint"
    )
    names = [key, "piece", "start", "length", "ids", "sequence_id", "offset"]

    def packed(batches):
        encode = encoder(ranks_path, marks=True)
        context = TaskContext.get()
        sequences = OpenSequences(capacity, open_sequences, context.partitionId() << 40)
        end = np.array([end_token], "<u4")
        for whole in batches:
            for first in range(0, len(whole), _GROUP):
                batch = whole.slice(first, _GROUP)
                owners, rows = [], []
                for owner, value in enumerate(batch.column(1)):
                    ids = encode(value.as_py() or "")
                    ids = np.concatenate((ids.astype("<u4"), end))
                    start = 0
                    for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                        owners.append(owner)
                        content = ids[start : start + length].tobytes()
                        rows.append((piece, start, length, content, *sequences.place(length)))
                        start += length
                columns = [pa.array(c) for c in zip(*rows)]
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owners)), *columns], names
                )

    return documents.select(key, text).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack(read_table(spark, folder, "documents"), ranks_path or default_ranks_path())
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
