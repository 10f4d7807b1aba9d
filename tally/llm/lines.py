"""Line-first cleaning: rules judge each line, and a document that loses too much text goes."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import spans
from tally.llm.results import with_fields
from tally.sources.tables import read_table

#: A document stays if at least this share of its words' characters is on good lines.
LEAST_KEPT = 0.7
FEWEST_WORDS = 20
#: Percentage of words in repeated windows above which a document fails.
MOST_REPEATED = 30
WINDOW_WORDS = 8
#: Spans of so many bytes are hashed one by one: running sums can't tell long regular patterns apart.
LONG_SPAN = 256

SYMBOLS = "#*$%&|<>"
_SYMBOL_RUNS = re.compile(f"[{re.escape(SYMBOLS)}]+")
_SENTENCE_END = re.compile(r"[.!?…:;。！？]")
_BOILERPLATE = re.compile(
    r"all rights reserved|\blicen[sc]ed under\b|terms (of|and) (use|service|conditions)"
    r"|privacy policy|accept (all )?cookies|uses cookies|enable javascript|©|\(c\) \d{4}",
    re.IGNORECASE,
)

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FIELDS = [*STATISTICS, "base_failed", "kept", "lost_share", "clean_text"]
_TYPE = ", ".join(
    [*(f"{name} bigint" for name in STATISTICS), "base_failed boolean, kept boolean"]
    + ["lost_share double, clean_text string"]
)


def line_fault(line: str) -> str | None:
    """Why a line is no prose, or None for a good or blank one.

    ``navigation``: fields set apart by bars, or under five words without the end
    of a sentence.  ``symbols``: a third of the words carry markup symbols.
    ``shouting``: half of the words are in capitals.  ``repetition``: a third of
    the words repeat the one before.  ``boilerplate``: legal and cookie notices in
    a line of up to thirty words.
    """
    words = line.split()
    if not words:
        return None
    n = len(words)
    if line.count(" | ") * 5 >= n and " | " in line:
        return "navigation"
    if len(_SYMBOL_RUNS.findall(line)) * 3 >= n:
        return "symbols"
    if n >= 3 and sum(map(str.isupper, words)) * 2 >= n:
        return "shouting"
    if n >= 5 and sum(map(str.__eq__, words, words[1:])) * 3 >= n:
        return "repetition"
    if n <= 30 and _BOILERPLATE.search(line):
        return "boilerplate"
    if n < 5 and not _SENTENCE_END.search(line):
        return "navigation"
    return None


def _clean(text: str) -> tuple[str, float]:
    """The good lines, and the share of characters in words that the others held."""
    good, lost, total = [], 0, 0
    for line in text.split("\n"):
        size = len(line) - line.count(" ")
        total += size
        if line_fault(line):
            lost += size
        else:
            good.append(line)
    return "\n".join(good), lost / total if total else 0.0


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of a text's bytes are flagged."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _hashes(data: np.ndarray, sums: spans.Sums, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans that don't overlap."""
    found = sums.hashes(starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        found[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return found


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text."""
    n = len(offsets) - 1
    sums = spans.Sums(data)
    starts, ends, bounds = spans.segments(data, offsets, spans.WORDS)
    words = np.diff(bounds)
    chars = _per_text(~spans.WHITE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols = _per_text(np.isin(np.arange(256), list(SYMBOLS.encode()))[data], offsets)

    first, last, line_bounds = spans.segments(data, offsets, spans.LINES)
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    owner = spans.owners(line_bounds)[filled]
    lines = spans.mixed(_hashes(data, sums, first[filled], last[filled]) + owner.astype(np.uint64))
    repeated = np.ones(len(lines), bool)
    repeated[np.unique(lines, return_index=True)[1]] = False
    dup_lines = np.bincount(owner[repeated], minlength=n)

    windows, at = spans.grams(_hashes(data, sums, starts, ends), bounds, WINDOW_WORDS)
    windows = spans.mixed(windows + spans.owners(bounds)[at].astype(np.uint64))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(starts) + 1, np.int64)
    hits = at[times[which] > 1]
    np.add.at(edge, hits, 1)
    np.add.at(edge, hits + WINDOW_WORDS, -1)
    covered = np.cumsum(edge)[:-1] > 0
    repeats = np.bincount(spans.owners(bounds)[covered], minlength=n)
    return np.stack((words, chars, symbols, dup_lines, repeats), axis=1)


def line_report(text: Column | str) -> Column:
    """Struct of ``FIELDS`` for a text; NULL counts as an empty one.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier one, ``n_repeat_words`` the words in windows
    of eight that stand in the text twice or more.  ``clean_text`` is the text
    without its faulty lines, ``lost_share`` what went with them.
    """

    def report(column: pa.Array) -> pa.Array:
        rows = [_statistics(data, offsets) for _, data, offsets in spans.blocks(column)]
        numbers = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)), np.int64)
        cleaned = [_clean(value.as_py() or "") for value in column]
        lost = np.array([share for _, share in cleaned], np.float64)
        words, repeats = numbers[:, 0], numbers[:, 4]
        failed = (words < FEWEST_WORDS) | (100 * repeats > MOST_REPEATED * words)
        kept = ~failed & (1 - lost >= LEAST_KEPT)
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in numbers.T]
            + [pa.array(failed), pa.array(kept), pa.array(lost)]
            + [pa.array([t for t, _ in cleaned], pa.string())],
            FIELDS,
        )

    return F.arrow_udf(report, _TYPE)(text)


def clean_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns of :func:`line_report`, in place of columns of those names."""
    return with_fields(documents, line_report(text), FIELDS)


def document_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(documents).select(
        "doc_id", *STATISTICS, "base_failed", "kept", F.round("lost_share", 4).alias("lost_share")
    )
