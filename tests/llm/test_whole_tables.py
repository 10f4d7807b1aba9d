"""Jobs over whole tables against plain Python, digests included.  All texts, addresses and numbers are made up."""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tally.llm import captures, contamination, lines, near_duplicates, packing, personal_data, repeated_text

PICK = random.Random(12)
WORDS = [f"w{i}x" for i in range(3000)]
PERSONAL = [
    "jo.b+x@mail.example.org", "a@b", "x@y.z.example..", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467",
    "4539-1488-0343-6468", "+1 (555) 010-9999", "+44 20 7946 0958 12345678", "é@é.é", "+12", "378282246310005", "0", "-", ".",
]


def _prose(n):
    return " ".join(PICK.choice(WORDS) for _ in range(n))


def _regular(k, flip=False):
    """2**k letters a and b in which every half repeats the other with the letters swapped."""
    return "".join("ab"[(bin(i).count("1") + flip) % 2] for i in range(1 << k))


def _texts():
    base, passage = _prose(150), _prose(70)
    near = base.split()
    near[75] = "other"
    mixed = ["".join(PICK.choice([" ", ", ", "", " é "]) + PICK.choice(PERSONAL) for _ in range(12)) for _ in range(60)]
    return [
        None, "", " \n\t ", "one", base, base, base.upper(), " ".join(near), _prose(40) + " " + passage, passage + "\n" + _prose(30),
        f"{_regular(11)}\n{_regular(11, True)}\n{_regular(11)}", f"{passage[:90]}\n\n{passage[:90]}\n # $ | é", "word " * 9000, *mixed,
    ]


TEXTS = _texts()
ITEMS = [" ".join(TEXTS[4].split()[20:50]), "One", "", None, _prose(20), " ".join(TEXTS[8].split()[45:59])]
PAGES = ["<p>é</p>", "<p>é</p>", None, "", "says WARC/1.1\r\nContent-Length: 1\r\n\r\nWARC/1.1\r\n", "WARC/1.1\r\n" * 3, "last"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, lang string"),
        "benchmark": ([*enumerate(ITEMS)], "item_id bigint, text string"),
        "pages": ([(i, f"http://a.example/{i}", t) for i, t in enumerate(PAGES)], "page_id bigint, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _by_key(found, key="doc_id"):
    rows = {r[key]: r for r in found.collect()}
    assert sorted(rows) == list(range(len(TEXTS if key == "doc_id" else PAGES)))
    return rows


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_contamination(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for i, item in enumerate(map(words, ITEMS)):
        for k in range(max(len(item) - 12, 1) if item else 0):
            windows[tuple(item[k : k + 13])].add(str(i))
    for i, r in _by_key(contamination.document_contamination(spark, folder)).items():
        own, hit, items = words(TEXTS[i]), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    items |= found
                    hit |= {*range(k, k + n)}
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(items))
        assert r.items_sha256 == _sha256(",".join(sorted(items))) and r.contaminated == (0 < len(own) <= 20 * len(hit))


def test_repeated_text(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    counts = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    for i, r in _by_key(repeated_text.documents_without_repeats(spark, folder)).items():
        edges = np.zeros(len(data[i]) + 1, int)
        for k in range(len(data[i]) - 199):
            if counts[data[i][k : k + 200]] > 1:
                edges[k] += 1
                edges[k + 200] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        kept = bytes(np.frombuffer(data[i], np.uint8)[~gone])
        runs = sum(1 for cut, _ in itertools.groupby(gone) if cut)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(gone), gone.sum(), runs, _sha256(kept))


def test_line_report(spark, folder):
    for i, r in _by_key(lines.document_line_report(spark, folder)).items():
        text = TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        filled = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(filled) - len(set(filled)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_near_duplicates(spark, folder):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} - {()})
    least = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    for i, r in _by_key(near_duplicates.document_components(spark, folder)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), least[i], least[i] == i)


def test_packing(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    exact = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(packing.default_ranks_path()), "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids, start = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for k, (piece, begin, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, begin, crc) == (k, start, zlib.crc32(ids[start : start + length].tobytes())) and (k == 0 or length == 1024 or start + length == len(ids))
            start += length
        assert start == len(ids) and len(pieces[i]) == -(-len(ids) // 1024)
    for own in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(x) <= 255 for x in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 14 <= len(d := re.sub("[^0-9]", "", found)) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 10 <= len(re.sub("[^0-9]", "", found)) <= 15),
}


def test_personal_data(spark, folder):
    for i, r in _by_key(personal_data.document_personal_data(spark, folder)).items():
        spans = [
            (m.start(), place, kind, m.end())
            for place, (kind, (pattern, holds)) in enumerate(BASE.items())
            for m in re.finditer(pattern, TEXTS[i] or "") if holds(m[0])
        ]
        counts = Counter(kind for _, _, kind, _ in spans)
        assert [r[f"n_{kind}"] for kind in BASE] == [counts[kind] for kind in BASE], TEXTS[i]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert r.base_sha256 == _sha256(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}


def test_captures(spark, folder):
    data = [(t or "").encode() for t in PAGES]
    for i, r in _by_key(captures.page_captures(spark, folder), "page_id").items():
        first = data.index(data[i])
        assert (r.payload_bytes, r.payload_digest) == (len(data[i]), base64.b32encode(hashlib.sha1(data[i]).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))


def test_archives_without_compression(spark, folder):
    """Pages that quote version lines come back from them too."""
    import gzip

    captures.write_captures(spark.read.parquet(f"{folder}/pages.parquet"), f"{folder}/warc")
    os.mkdir(f"{folder}/plain")
    for name in os.listdir(f"{folder}/warc"):
        if name.endswith(".gz") and not name.startswith("."):
            with gzip.open(f"{folder}/warc/{name}") as packed, open(f"{folder}/plain/{name[:-3]}", "wb") as plain:
                plain.write(packed.read())
    for path in ("warc", "plain"):
        found = captures.assemble_captures(captures.read_records(spark, f"{folder}/{path}")).where("type = 'response'").collect()
        assert sorted(bytes(r.response.payload).decode() for r in found) == sorted({t or "" for t in PAGES})
