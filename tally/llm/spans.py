"""Hashes of words, lines and other spans of UTF-8 texts, for whole Arrow batches at a time.

A text's bytes are weighted by powers of an odd number modulo 2**64 and summed
up, so the hash of any span follows from two of the sums.  Equal spans have
equal hashes wherever they stand; different ones share a hash with a
probability near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in groups of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: One kind for every byte of a word, 0 for white space.
WORDS = (~WHITE).astype(np.uint8)
#: One kind for every byte but the line feed.
LINES = (np.arange(256) != 10).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``size`` at least."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


class Sums:
    """Running sums over ``data`` that give the hash of any span of it."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.at = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[: len(data)], out=self.at[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.at[ends] - self.at[starts]) * self.down[starts])


def blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) for groups of consecutive texts.

    A text is never divided; NULL counts as an empty one.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def segments(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds) of the longest runs of bytes of one kind, kind 0 left out.

    ``bounds[i]`` to ``bounds[i + 1]`` are the runs of text ``i``; no run crosses texts.
    """
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = kinds[data]
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    if len(edges) < 2:
        return edges[:0], edges[:0], np.zeros(len(offsets), np.int64)
    inside = kind[edges[:-1] + 1] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text of each segment."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def grams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of all runs of ``n`` consecutive segments within a text."""
    size = len(hashes) - n + 1
    if size <= 0:
        return hashes[:0], np.zeros(0, np.int64)
    up, _ = _power_tables(n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += hashes[k : k + size] * up[k + 1]
    owner = owners(bounds)
    at = np.flatnonzero(owner[:size] == owner[n - 1 :])
    return mixed(total[at]), at
