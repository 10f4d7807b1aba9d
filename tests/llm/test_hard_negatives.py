"""Hard negatives against a version that scores every pair.  All vectors are made up for the tests."""

import random
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import hard_negatives
from tally.llm.hard_negatives import Tree, build_tree, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, id string"


def _plain(rows, every):
    kept = {}
    for k, label, v, _ in rows:
        if None not in (k, label, v) and all(x is not None and isfinite(x) for x in v):
            kept[k] = min(kept.get(k, (label, v)), (label, v))
    numbers = {k: [floor(256 * float(np.float32(x))) for x in v] for k, (_, v) in kept.items()}
    score = lambda a, b: sum(x * y for x, y in zip(numbers[a], numbers[b]))
    out = []
    for a in (k for k in kept if k % every == 0):
        others = sorted(((-score(a, b), b) for b in kept if b != a))
        same = [(-s, b) for s, b in others if kept[b][0] == kept[a][0]][:5]
        for p, b in same:
            fit = [(-s, n) for s, n in others if kept[n][0] != kept[a][0] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, b, rank, n, p, s) for rank, (s, n) in enumerate(fit, 1)]
    return sorted(out)


def _vectors(n, dims, seed):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    return [
        (i, pick.randrange(4), [x + pick.choice([0, 0.2]) * pick.gauss(0, 1) for x in pick.choice(centres)], "mine")
        for i in range(n)
    ]


@pytest.mark.parametrize("tree_rows, scale", [(hard_negatives.TREE_ROWS, 1), (60, 1), (60, 3000)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, tree_rows, scale):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    rows = [(k, label, [scale * x for x in v], i) for k, label, v, i in _vectors(400, 6, 4)]
    rows += [
        rows[0], (50, 9, [0.0] * 6, ""), (600, None, [1.0], ""), (601, 1, None, ""), (None, 1, [1.0], ""),
        (602, 1, [None], ""), (603, 1, [float("nan")], ""), (700, 2, [1.0], ""), (701, 3, [], ""), (703, 1, [1.0] * 9, ""),
        (750, 77, [1.0] * 6, ""), (-50, 1, [-1.0] * 6, ""),
    ]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = _plain(rows, 10)
    assert len(expected) > 100
    assert sorted(tuple(r) for r in got) == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_leave_out_most_of_clustered_rows():
    pick = np.random.default_rng(5)
    centres = pick.normal(0, 200, (40, 16))
    points = np.floor(np.repeat(centres, 100, axis=0) + pick.normal(0, 5, (4000, 16))).astype(np.int64)
    order, nodes = build_tree(points, leaf_rows=50)
    assert sorted(order) == list(range(4000))
    tree = Tree(order, np.zeros(4000, np.int64), points[order], nodes)
    far = np.full((5, 1), 1 << 62)
    scores, ids = tree.search(np.arange(-5, 0), np.zeros(5, np.int64), points[::900], -far, far, 3, True)
    for anchor, found, places in zip(points[::900], scores[:, 0], ids[:, 0]):
        every = points @ anchor
        assert list(places) == sorted(range(4000), key=lambda i: (-every[i], i))[:3]
        assert list(found) == list(every[places])
    assert tree.compared < 5 * 4000 / 4
