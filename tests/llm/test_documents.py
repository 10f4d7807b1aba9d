"""Operators on texts against brute-force versions.  All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import captures, contamination, language, lines, near_duplicates, packing, personal_data
from tally.llm import quality, repeated_text
from tally.llm.suffix_order import suffix_order

ODD = [None, "", " \n\t ", "ß", "one", "a a a a", "x" * 30_000, "Éa ,b\x00c d"]


def _words(seed, n, size=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(size)}" for _ in range(n)]


def _documents(spark, texts, **more):
    """Documents with an extra column whose name clashes with results."""
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, Score string")


@pytest.fixture(scope="module")
def ranks_path():
    return packing.default_ranks_path()


def test_suffixes_are_sorted():
    pick = random.Random(3)
    for _ in range(800):
        text = bytes(pick.choice(b"abc"[: pick.randint(1, 3)]) for _ in range(pick.randint(0, 18)))
        assert suffix_order(text) == sorted(range(len(text) + 1), key=lambda i: text[i:])


@pytest.mark.parametrize("most", [repeated_text.SORT_BYTES, 0])
def test_repeated_strings_are_cut(spark, most):
    """Also where too many ranges have one core for a single task."""
    long = " ".join(_words(1, 90))
    texts = [*ODD, long, long, "start " + long[7:260] + " é end " + "unlike" * 3, long[100:299], long[100:300] + "!", "ab" * 150,
             *(f"{i} é" + long[40 + i : 330 - 3 * i] + f" {i * i}" for i in range(12))]
    counts = Counter(t[i : i + 200] for x in texts for t in [(x or "").encode()] for i in range(len(t) - 199))
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 199):
            if counts[data[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        spans = sum(1 for k, _ in itertools.groupby(gone) if k)
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = repeated_text.remove_repeats(_documents(spark, texts), sort_bytes=most).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got} == expected


def test_benchmark_passages_are_found(spark):
    items = [" ".join(_words(k, 30)) for k in range(4)] + ["only three words", "", None]
    inner = items[0].split()
    texts = [*ODD, items[0].upper(), "x, " + " ".join(inner[3:16]) + " y", " ".join(inner[3:15]),
             "ONLY three-words here", " ".join(_words(9, 200) + items[1].split()[:14] + items[2].split()), items[1] + " " + items[1]]
    tests = spark.createDataFrame([*enumerate(items), (40, items[1])], "item_id bigint, text string")
    found = contamination.with_shares(contamination.find_passages(_documents(spark, texts), tests)).collect()

    def words(text):
        import re
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))

    for r in found:
        own, hit, which = words(texts[r.doc_id]), set(), set()
        for key, item in [*enumerate(items), (40, items[1])]:
            item = words(item)
            n = min(13, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= {*range(i, i + n)}
                    which.add(str(key))
        assert (r.n_words, r.n_hit) == (len(own), len(hit)), texts[r.doc_id]
        assert {i for p in r.passages for i in p["items"]} == which
    assert len(found) == len(texts)


def test_dissimilar_candidates_are_not_compared_pair_by_pair(monkeypatch):
    compared = []
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda *sets: compared.append(1) or similar(*sets))
    # all share twenty common shingles and have twenty of their own; the last is a near copy of the first
    sets = [np.r_[0:20, 100 * i : 100 * i + 20].astype(np.uint64) for i in range(1, 1001)]
    sets.append(np.r_[sets[0][:-1], np.uint64(10**6)])
    groups = near_duplicates._joined(np.arange(1001), sets, np.ones(1001, bool), 85)
    assert groups[1000] == groups[0] and len(np.unique(groups)) == 1000
    assert len(compared) < 5000


@pytest.mark.parametrize("most", [near_duplicates.MOST_SHINGLES, 150])
def test_near_duplicates_equal_brute_force(spark, most):
    """Also with candidate groups that are divided into many parts."""
    base = _words(5, 120, 5000)
    texts = [*ODD, " ".join(base), " ".join(base).upper()]
    for k in range(14):
        words = list(base)
        for _ in range(k % 4 + 1):
            words[(37 * k + 11) % 120] = f"new{k}"
        texts.append(" ".join(words))

    def shingles(text):
        words = (text or "").lower().encode().split()
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}

    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    got = near_duplicates.link_documents(_documents(spark, texts), words=3, percent=85, most_shingles=most).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}


def test_parts_meet_in_pairs(spark):
    """Of ten parts, only what isn't in the largest group is sent to the others."""
    rows = [(i, 1, i % 10, 10, 0 if i > 4 else i + 1) for i in range(200)]
    members = spark.createDataFrame(rows, "set_id bigint, component bigint, part bigint, parts bigint, group bigint")
    sent = near_duplicates.parts_to_compare(members).collect()
    tasks = defaultdict(list)
    for r in sent:
        tasks[r.one, r.other].append(r)
    assert all({r.part for r in own} <= set(task) for task, own in tasks.items())
    met = Counter(
        tuple(sorted((t.set_id, h.set_id))) for own in tasks.values() for t in own for h in own if t.tried and not h.tried
    )
    # each of the five that are left meets all of the other parts, once
    assert met == Counter((a, b) for a in range(5) for b in range(a + 1, 200) if a % 10 != b % 10)
    assert near_duplicates.parts_to_compare(members.withColumn("group", F.lit(1))).count() == 0


def test_lines_are_counted_and_judged(spark):
    run = "alpha beta gamma delta epsilon zeta eta theta iota."
    texts = [*ODD, f"{run}\n{run}\n\n{run} more", "Home | News | Shop | About\n" * 5 + "A line of prose ends here."]
    got = {r.doc_id: r for r in lines.clean_lines(_documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        filled = [x for x in (text or "").split("\n") if x.encode().split()]
        assert got[i].n_words == len(words) and got[i].n_repeat_words == len(again)
        assert got[i].word_chars == sum(len(w.decode()) for w in words)
        assert got[i].n_dup_lines == len(filled) - len(set(filled))
    assert got[len(texts) - 1].clean_text.strip() == "A line of prose ends here."
    assert lines.line_fault("This sentence is plain prose.") is None


def test_personal_data_spans(spark):
    text = ("é mail a.b@mail.example.org_c@x.yy or 10.0.0.255, 10.0.0.256; card 4539 1488 0343 6467, not 4539148803436468; "
            "call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32")
    texts = [*ODD, text, "nothing"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(_documents(spark, texts)).collect()}
    spans = found[len(ODD)].personal_data
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("email", "a.b@mail.example.org"), ("email", "_c@x.yy"), ("ip", "10.0.0.255"),
        ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(_documents(spark, texts)).collect()}
    assert masked[len(ODD)].startswith("é mail [email][email] or [ip], 10.0.0.256; card [card], not")
    assert [masked[i] for i in range(len(ODD))] == ODD


def test_packed_tokens_are_whole(spark, ranks_path):
    import numpy as np
    tokenizers = pytest.importorskip("tokenizers")
    exact = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    texts = [t for t in ODD if t is None or len(t) < 99] + [" ".join(_words(k, 100 + 90 * k)) for k in range(12)]
    texts += ["a <|endoftext|> b<|endoftext|>", " " * 1_000_000, "x" + "\n" * 70_000 + " y" + "\u3000" * 60_000 + "<|endoftext|>z" + " " * 60_000 + "é"]
    rows = packing.pack(_documents(spark, texts), ranks_path, capacity=256, open_sequences=3).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(by_document[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.length == 256 for p in pieces[1:])
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_captures_come_back(spark, scratch):
    quoted = "a page that quotes WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
    pages = [(5, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (7, "http://b.example", None), (8, "u", ""), (9, "u", quoted)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    captures.write_captures(table, f"{scratch}/warc")
    rows = captures.assemble_captures(captures.read_records(spark, f"{scratch}/warc")).collect()
    got = {r.metadata.block.split("\r\n")[0]: r for r in rows}
    assert len(rows) == len(got) == 5
    assert {k: r.type for k, r in got.items()} == {
        "page: 2": "response", "page: 5": "revisit", "page: 7": "response", "page: 8": "revisit", "page: 9": "response"}
    assert "refers-to-page: 2" in got["page: 5"].metadata.block
    assert bytes(got["page: 9"].response.payload).decode() == quoted
    import base64
    for number, _, html in pages:
        data = (html or "").encode()
        response = got[f"page: {number}"].response
        assert response.payload_bytes == len(data)
        assert response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert all(r.request.block.startswith("GET /") for r in rows)


def test_models_do_well_on_held_out_documents(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    named = language.document_languages(spark, sf001).where("held_out").join(texts, "doc_id")
    assert named.where("lang = lang_pred").count() >= 0.97 * named.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.where("quality = predicted").count() >= 0.93 * scored.count()
