"""Conversations as training records: token ids with a mask of what is to be learned.

A record is put together from tokens, not from text.  Names and texts are encoded
apart and reserved ids are set between them, so no text can make a control token.
The template's control strings are escaped in texts too, so that a record printed
as text can be read back as well.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tally.llm.results import named
from tally.llm.tokens import decoder, encoder

#: Tokens after which a long conversation goes on in another row.
PIECE_TOKENS = 1 << 20


@dataclass(frozen=True)
class Template:
    """How a turn is marked: ``opens`` role ``names`` text ``closes``.

    The three strings have reserved token ids, from ``first_id`` on in this order.
    """

    opens: str = "[INST]"
    names: str = "[/INST]"
    closes: str = "</s>"
    first_id: int = 50257

    def __post_init__(self):
        rest = "".join(c[1:] for c in self.controls)
        if any(not c[1:] or c[0] in rest for c in self.controls) or "\\" in "".join(self.controls):
            raise ValueError("control strings need a first character of their own and no backslash")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.opens, self.names, self.closes

    def _inside(self, then: str) -> str:
        """Pattern for the place behind a control string's first character."""
        return "|".join(rf"(?<={re.escape(c[0])}){then}(?=\\*{re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: str) -> str:
        """``text`` with a backslash in each control string, and one more where it has some already."""
        return re.sub(self._inside(""), r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._inside(r"\\"), "", text)


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    template: Template = Template(),
    learned_role: str = "assistant",
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    piece_tokens: int = PIECE_TOKENS,
) -> DataFrame:
    """One row (key, piece, ids, learned) for each conversation.

    ``learned`` is true for the tokens of texts that ``learned_role`` says.  Turns
    follow in the order of ``turn``, NULL first, and in that of role and tokens where
    it repeats; rows that repeat whole are turns of their own.  NULL roles and texts
    count as empty ones; NULL is a key like any other.  A conversation that gets longer
    than ``piece_tokens`` goes on in the row of the next ``piece``, so that none has
    to fit in memory.

    Turns are encoded where they are read; what one task does for a whole
    conversation is only to join their ids.
    """
    opens, names, closes = (np.array([template.first_id + i], "<u4") for i in range(3))
    kind = turns.schema[key].dataType.simpleString()
    key_type = to_arrow_type(turns.schema[key].dataType)
    place = turns.schema[turn].dataType.simpleString()

    def encoded(batches):
        encode = encoder(ranks_path)
        for batch in batches:
            ids, said = [], []
            for who, what in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                content = encode(template.escape(what or ""))
                header = encode(template.escape(who or ""))
                ids.append(np.concatenate((opens, header, names, content, closes), dtype="<u4").tobytes())
                said.append(len(content) * (who == learned_role))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ids, pa.binary()), pa.array(said, pa.int64())],
                ["key", "turn", "role", "ids", "said"],
            )

    def record(keys: list, pieces: list[int], turn_ids: list[bytes], said: list[int], ends: list[int]):
        """Rows for some pieces, whose last turns are followed by those at ``ends``."""
        ids = np.frombuffer(b"".join(turn_ids), "<u4").astype(np.int32)
        bounds = np.concatenate(([0], np.cumsum([len(t) // 4 for t in turn_ids])))
        # a text stands right before its turn's last token
        last = bounds[1:] - 1
        steps = np.bincount(last - said, minlength=len(ids)) - np.bincount(last, minlength=len(ids))
        offsets = pa.array(bounds[[0, *ends]], pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys, key_type),
                pa.array(pieces, pa.int32()),
                pa.ListArray.from_arrays(offsets, pa.array(ids)),
                pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps) > 0)),
            ],
            [key, "piece", "ids", "learned"],
        )

    def joined(batches):
        keys, pieces, ids, said, ends = [], [], [], [], []
        tokens = held = 0
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("key", "ids", "said"))
            for owner, content, length in zip(*columns):
                new = not keys or owner != keys[-1]
                if new or tokens >= piece_tokens:
                    piece = 0 if new else pieces[-1] + 1
                    if keys:
                        ends.append(len(ids))
                    if held >= piece_tokens:
                        yield record(keys, pieces, ids, said, ends)
                        keys, pieces, ids, said, ends, held = [], [], [], [], [], 0
                    keys.append(owner)
                    pieces.append(piece)
                    tokens = 0
                ids.append(content)
                said.append(length)
                tokens += len(content) // 4
                held += len(content) // 4
        if keys:
            yield record(keys, pieces, ids, said, [*ends, len(ids)])

    return (
        turns.select(named(key), named(turn), named(role), named(text))
        .mapInArrow(encoded, f"key {kind}, turn {place}, role string, ids binary, said bigint")
        .repartition("key")
        .sortWithinPartitions("key", "turn", "role", "ids")
        .mapInArrow(joined, f"`{key}` {kind}, piece int, ids array<int>, learned array<boolean>")
    )


def read_conversations(
    records: DataFrame, ranks_path: str, template: Template = Template(), key: str = "conv_id"
) -> DataFrame:
    """What formatted conversations say: (key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).

    ``turns_sha256`` is the digest of role, line end, text and line end of each turn;
    ``loss_chars`` and ``loss_sha256`` tell the length and digest of all that is to be
    learned; ``formatted_chars`` is the length of the record printed as text.
    """
    kind = records.schema[key].dataType.simpleString()
    key_type = to_arrow_type(records.schema[key].dataType)
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def pieces(batches):
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for i, owner in enumerate(keys):
                yield owner, *(batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (2, 3))

    def digests(batches):
        decode = decoder(ranks_path)
        control = sum(map(len, template.controls))
        rows = []

        def batch():
            keys, *results = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), *map(pa.array, results)], names)

        for owner, own in groupby(pieces(batches), lambda p: p[0]):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, ids, mask in own:
                marks = np.flatnonzero(ids >= template.first_id).reshape(-1, 3)
                for opens, names_, closes in marks:
                    who, what = decode(ids[opens + 1 : names_]), decode(ids[names_ + 1 : closes])
                    chars += len(who) + len(what) + control
                    turns.update(f"{template.unescape(who)}\n{template.unescape(what)}\n".encode())
                n_turns += len(marks)
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                for start, end in edges.reshape(-1, 2):
                    said = template.unescape(decode(ids[start:end]))
                    loss_chars += len(said)
                    learned.update(said.encode())
            rows.append((owner, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
            if len(rows) == 1000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    return (
        records.select(named(key), "piece", "ids", "learned")
        .repartition(named(key))
        .sortWithinPartitions(named(key), "piece")
        .mapInArrow(
            digests,
            f"`{key}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
            "loss_sha256 string, formatted_chars bigint",
        )
    )
