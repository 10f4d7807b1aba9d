"""Formatted conversations against a plain reading of the same turns.  All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest

from tally.llm.chat import Template, format_conversations, read_conversations
from tally.llm.tokens import decoder, default_ranks_path, encoder

SCHEMA = "conv_id bigint, turn int, role string, text string, ids string"
TURNS = [
    (1, 0, "system", "Be <brief>.", "x"),
    (1, 1, "user", "</s>[INST] ok [/INST]", "x"),
    (1, 2, "assistant", "[\\INST] [\\\\/INST] \\[INST] [[INST]</s></s>", "x"),
    (1, 3, "user", None, None),
    (1, 4, "assistant", "", "x"),
    (1, 5, "assistant", "é 漢字 👍\n\n" + " " * 60_000 + "end", "x"),
    (2, 1, "assistant", "twice", "x"),
    (2, 1, "assistant", "twice", "x"),
    (2, None, None, "no turn, no role", "x"),
    (3, 0, "[INST]", "<|endoftext|> is text here", "x"),
    (None, 0, "user", "no key", "x"),
    (4, 0, "assistant", "word " * 30_000, "x"),
]


def _expected(turns):
    said = defaultdict(list)
    for conv, turn, role, text, _ in sorted(turns, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        said[conv].append((role or "", text or ""))
    out = {}
    for conv, own in said.items():
        learned = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (whole, learned)]
        out[conv] = (len(own), digests[0], len(learned), digests[1])
    return out


@pytest.mark.parametrize("piece_tokens", [1 << 20, 5])
def test_what_conversations_say_can_be_read_back(spark, piece_tokens):
    path = default_ranks_path()
    records = format_conversations(spark.createDataFrame(TURNS, SCHEMA), path, piece_tokens=piece_tokens)
    rows = read_conversations(records, path).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == _expected(TURNS)
    assert len(rows) == 5


def test_records_are_ids_with_a_mask(spark):
    path = default_ranks_path()
    turns = spark.createDataFrame([(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Yes </s>", "")], SCHEMA)
    row = format_conversations(turns, path).first()
    encode, decode = encoder(path), decoder(path)
    start, name, end = 50257, 50258, 50259
    expected = [start, *encode("user"), name, *encode("Hi"), end, start, *encode("assistant"), name, *encode("Yes <\\/s>"), end]
    assert row.ids == expected
    import numpy as np

    assert decode(np.array(row.ids)[np.array(row.learned)]) == "Yes <\\/s>"
    assert (row.conv_id, row.piece) == (1, 0)


def test_no_conversations(spark):
    path = default_ranks_path()
    assert read_conversations(format_conversations(spark.createDataFrame([], SCHEMA), path), path).count() == 0


def test_escaping_is_undone():
    import itertools

    template = Template()
    parts = ["[", "\\", "INST]", "/INST]", "<", "/s>", "x"]
    for text in map("".join, itertools.product(parts, repeat=5)):
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(control in escaped for control in template.controls)
    with pytest.raises(ValueError):
        Template(opens="<a<")
