"""Vector codes against a plain version that measures every distance.  All vectors are made up for the tests."""

import random
from collections import defaultdict
from math import floor, isfinite

import numpy as np
import pytest

from tally.llm import vector_codes
from tally.llm.vector_codes import assign, compress, embedding_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>, Code string"


def _plain(rows, parts, entries, rounds, scale=256):
    kept = [(k, [floor(scale * x) for x in v]) for k, _, v, _ in rows if v is not None and all(x is not None and isfinite(x) for x in v)]
    width = -(-max(len(v) for _, v in kept) // parts)
    cut = lambda v, p: tuple((v + [0] * (parts * width))[p * width : (p + 1) * width])
    books = [[cut(v, p) for _, v in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for _, v in kept:
                own[nearest(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [tuple(sum(c) // len(own[i]) for c in zip(*own[i])) if i in own else e for i, e in enumerate(book)]
    out = []
    for k, v in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(parts)]
        out.append((k, bytes(i for _, i in found), sum(d for d, _ in found)))
    return sorted(out), books


def _rows(n, dims, seed=1, spread=1.0):
    pick = random.Random(seed)
    f32 = lambda x: float(np.float32(x))
    rows = [(i, i % 3, [f32(pick.choice([-1, 0, 2]) + pick.gauss(0, 0.1) * spread) for _ in range(dims)], "mine") for i in range(n)]
    return rows + [
        (n, None, None, None), (n + 1, 1, [None] + [0.0] * (dims - 1), None), (n + 2, 1, [float("nan")] * dims, None),
        (n + 3, 1, [float("-inf")] * dims, None), (n + 4, None, [0.5], None), (n + 5, 0, [], None), rows[0], rows[0],
    ]


@pytest.mark.parametrize("parts, entries, rounds, n, dims", [(4, 8, 3, 300, 8), (3, 5, 2, 200, 7), (2, 64, 2, 20, 4), (2, 1, 1, 9, 2)])
def test_codes_are_those_of_the_nearest_entries(spark, parts, entries, rounds, n, dims):
    rows = _rows(n, dims)
    coded, books = compress(spark.createDataFrame(rows, SCHEMA), parts=parts, entries=entries, rounds=rounds)
    assert coded.columns == ["vec_id", "label", "embedding", "code", "error"]
    expected, expected_books = _plain(rows, parts, entries, rounds)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == expected
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected_books


def test_bounds_save_scans_and_change_nothing():
    pick = np.random.default_rng(2)
    centres = pick.integers(-2000, 2000, (1, 16, 4))
    vectors = (centres[:, pick.integers(0, 16, 5000)] + pick.integers(-30, 30, (1, 5000, 4)))
    history = np.stack([centres, centres + 9, centres - 2, centres + 1])
    code, stamp = np.zeros((2, 1, 5000), np.uint8)
    second, scanned = np.full((1, 5000), -np.inf), []
    for last in range(1, 5):
        scanned.append(assign(vectors, history[:last], code, second, stamp))
        assert (code[0] == ((vectors[0][:, None] - history[last - 1, 0]) ** 2).sum(-1).argmin(1)).all()
    assert scanned[0] == 5000 and max(scanned[1:]) < 500


def test_embeddings_of_a_folder(spark, scratch):
    import hashlib

    rows = _rows(150, 64)
    spark.createDataFrame(rows, SCHEMA).drop("Code").write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = _plain(rows, 16, 64, 2)
    labels = {k: label for k, label, _, _ in rows}
    by_label = defaultdict(int)
    for k, _, error in expected:
        by_label[labels[k]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = [tuple(r) for r in embedding_codes(spark, scratch).collect()]
    assert sorted(got) == [(k, c.hex(), e, by_label[labels[k]], digest) for k, c, e in expected]


def test_no_vectors(spark):
    coded, books = compress(spark.createDataFrame([(1, 1, None, None)], SCHEMA))
    assert coded.count() == 0 and books.shape[0] == vector_codes.PARTS
