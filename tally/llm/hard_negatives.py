"""Hard negatives: for an anchor and each of its positives, rows of other labels that score almost as high.

Rows are dealt to cover trees.  An added component gives all rows of a tree the same
norm, so they lie on a sphere, and a node's covering angle bounds the inner product of
any vector with all that is below it.  Anchors go through every tree from its most
promising node on, leave out nodes whose bounds lie outside what they look for, and
are compared exactly with what the other leaves hold.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.results import named
from tally.llm.vectors import usable, whole_numbers
from tally.session import new_workspace
from tally.sources.tables import write_table

#: Rows of a tree at most, on average.
TREE_ROWS = 200_000
#: A node with more rows than this is divided.
LEAF_ROWS = 512
#: By so much is a level's covering angle smaller than that of the level above.
SHRINK = 0.9
#: Children of a node at most; what they don't cover is cut into leaves as it comes.
MOST_CHILDREN = 256
#: Beyond any score.
_FAR = 1 << 62
#: Anchors that go down a tree together.
_TOGETHER = 1024

_TREE = "tree int, ids binary, labels binary, points binary, dims int, nodes binary"
#: parent, row of the centre, first and last row, covering angle
_NODE = np.dtype([("parent", "<i4"), ("centre", "<i4"), ("start", "<i4"), ("end", "<i4"), ("angle", "<f8")])


def _on_sphere(points: np.ndarray) -> np.ndarray:
    """Unit vectors whose added last component makes all norms alike."""
    squares = np.einsum("ij,ij->i", points, points)
    most = squares.max(initial=0) or 1.0
    return np.column_stack((points, np.sqrt(np.maximum(most - squares, 0)))) / math.sqrt(most)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """(order of the rows, nodes) of a cover tree; a node's rows follow each other in that order.

    On each level, a node's first row that no child covers becomes the next child's
    centre.  Nodes keep the largest angle that they really cover.
    """
    sphere = _on_sphere(points.astype(np.float64))
    order, nodes = [], []

    def add(parent: int, rows: np.ndarray, level_angle: float) -> None:
        number, start = len(nodes), sum(map(len, order))
        angle = _angles(sphere[rows] @ sphere[rows[0]]).max()
        nodes.append((parent, rows[0], start, start + len(rows), angle))
        if len(rows) <= leaf_rows or angle == 0:
            order.append(np.sort(rows))
            return
        left = rows
        for _ in range(MOST_CHILDREN):
            near = _angles(sphere[left] @ sphere[left[0]]) <= level_angle
            near[0] = True
            add(number, left[near], level_angle * SHRINK)
            left = left[~near]
            if not len(left):
                return
        for first in range(0, len(left), leaf_rows):
            add(number, left[first : first + leaf_rows], 0)

    if len(points):
        add(-1, np.arange(len(points)), math.pi / 2)
    ordered, nodes = np.concatenate(order or [np.zeros(0, np.int64)]), np.array(nodes, _NODE)
    nodes["centre"] = np.argsort(ordered)[nodes["centre"]]
    return ordered, nodes


def _plant(scale: int):
    """One row for a group of rows: their tree."""

    def plant(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        points = whole_numbers(table.column("vector").combine_chunks(), scale)
        order, nodes = build_tree(points)
        blobs = (ids[order], labels[order], points[order].astype(np.int32))
        return pa.table(
            {
                "tree": table.column("tree")[:1],
                **{n: [b.tobytes()] for n, b in zip(("ids", "labels", "points"), blobs)},
                "dims": pa.array([points.shape[1]], pa.int32()),
                "nodes": [nodes.tobytes()],
            }
        )

    return plant


class Tree:
    """A cover tree and the search for rows that score highest within given windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.nodes = ids, labels, nodes
        self.norm = float(np.sqrt((points.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        self.centres = _on_sphere(points.astype(np.float64))[nodes["centre"]]
        self.points = points
        self.compared = 0
        # children of a node have consecutive places in this order
        self.by_parent = np.argsort(nodes["parent"], kind="stable")
        self.first_child = np.searchsorted(nodes["parent"][self.by_parent], np.arange(len(nodes) + 1))

    def _scores(self, anchors: np.ndarray, rows: slice) -> np.ndarray:
        """Exact inner products: floating point is used where it holds every sum."""
        width = min(anchors.shape[1], self.points.shape[1])
        own, points = anchors[:, :width], self.points[rows, :width]
        most = self.norm * float(np.sqrt((own.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
        self.compared += len(own) * len(points)
        return (own.astype(kind) @ points.astype(kind).T).astype(np.int64)

    def search(
        self, anchor_ids: np.ndarray, anchor_labels: np.ndarray, anchors: np.ndarray,
        low: np.ndarray, high: np.ndarray, most: int, same_label: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the best ``most`` rows for each anchor (first axis) and window (second axis).

        Rows have the anchor's label or, without ``same_label``, another one, and never
        its id.  Places that stay free have the lowest score there is.
        """
        nothing = np.iinfo(np.int64).min
        scores = np.full((*low.shape, most), nothing)
        ids = np.zeros(scores.shape, np.int64)
        if not len(self.nodes):
            return scores, ids
        width = min(anchors.shape[1], self.centres.shape[1] - 1)
        units = anchors[:, :width].astype(np.float64)
        norms = np.sqrt((units**2).sum(axis=1))
        units /= np.maximum(norms, 1)[:, None]
        reach = norms * self.norm
        margin = 1e-6 * (reach + 1)

        def open_rows(node_low: np.ndarray, node_high: np.ndarray, rows: np.ndarray) -> np.ndarray:
            least = np.maximum(low[rows], scores[rows, :, -1])
            return ((node_high[:, None] >= least) & (node_low[:, None] <= high[rows])).any(axis=1)

        everyone = np.arange(len(anchors))
        heap = [(0.0, 0, everyone, np.full(len(anchors), -np.inf), np.full(len(anchors), np.inf))]
        while heap:
            _, node, rows, node_low, node_high = heapq.heappop(heap)
            still = open_rows(node_low, node_high, rows)
            rows = rows[still]
            if not len(rows):
                continue
            children = self.by_parent[self.first_child[node] : self.first_child[node + 1]]
            if not len(children):
                own = slice(self.nodes["start"][node], self.nodes["end"][node])
                self._compare(own, rows, anchor_ids, anchor_labels, anchors, low, high, same_label, scores, ids)
                continue
            to_centre = _angles(units[rows] @ self.centres[children, :width].T)
            angles = self.nodes["angle"][children]
            uppers = reach[rows, None] * np.cos(np.maximum(to_centre - angles, 0)) + margin[rows, None]
            lowers = reach[rows, None] * np.cos(np.minimum(to_centre + angles, np.pi)) - margin[rows, None]
            for i, child in enumerate(children):
                heapq.heappush(heap, (-uppers[:, i].max(), int(child), rows, lowers[:, i], uppers[:, i]))
        return scores, ids

    def _compare(self, own, rows, anchor_ids, anchor_labels, anchors, low, high, same_label, scores, ids):
        nothing = np.iinfo(np.int64).min
        found = self._scores(anchors[rows], own)
        alike = anchor_labels[rows, None] == self.labels[own]
        fits = (alike if same_label else ~alike) & (anchor_ids[rows, None] != self.ids[own])
        found = np.where(fits, found, nothing)
        most = scores.shape[2]
        for window in range(low.shape[1]):
            inside = np.where(
                (found >= low[rows, window, None]) & (found <= high[rows, window, None]), found, nothing
            )
            best = inside.max(axis=1, initial=nothing)
            better = np.flatnonzero((best > nothing) & (best >= scores[rows, window, -1]))
            if not len(better):
                continue
            inside, at = inside[better], rows[better]
            new_scores, new_ids = [scores[at, window]], [ids[at, window]]
            for _ in range(min(most, inside.shape[1])):
                # a leaf's rows stand in the order of their ids, so of equal scores the first is taken
                place = inside.argmax(axis=1)[:, None]
                new_scores.append(np.take_along_axis(inside, place, axis=1))
                new_ids.append(self.ids[own][place])
                np.put_along_axis(inside, place, nothing, axis=1)
            new_scores, new_ids = np.concatenate(new_scores, axis=1), np.concatenate(new_ids, axis=1)
            order = np.lexsort((new_ids, ~new_scores), axis=1)[:, :most]
            scores[at, window] = np.take_along_axis(new_scores, order, axis=1)
            ids[at, window] = np.take_along_axis(new_ids, order, axis=1)


def _searched(trees: DataFrame, n_trees: int, anchors: DataFrame, most: int, same_label: bool, scale: int) -> DataFrame:
    """(anchor_id, window, score, id): the best rows of every tree for each anchor and window.

    ``anchors`` has id, label, vector and windows, an array of (low, high).  Each task
    has one tree, which comes first, and takes the anchors as they come.
    """

    def run(batches):
        tree = None
        for batch in batches:
            trunks = np.flatnonzero(np.asarray(batch.column("ids").is_valid()))
            for at in trunks:
                row = {n: batch.column(n)[int(at)].as_py() for n in ("ids", "labels", "points", "dims", "nodes")}
                ids = np.frombuffer(row["ids"], np.int64)
                points = np.frombuffer(row["points"], np.int32).reshape(len(ids), row["dims"])
                tree = Tree(ids, np.frombuffer(row["labels"], np.int64), points, np.frombuffer(row["nodes"], _NODE))
            if tree is None:  # no row was dealt to this tree
                return
            for first in range(len(trunks), len(batch), _TOGETHER):
                own = batch.slice(first, _TOGETHER)
                ids, labels = (own.column(n).to_numpy() for n in ("id", "label"))
                vectors = whole_numbers(own.column("vector"), scale)
                windows = own.column("windows")
                count = np.asarray(windows.value_lengths())
                used = np.arange(count.max()) < count[:, None]
                low, high = np.full(used.shape, _FAR), np.full(used.shape, -_FAR)
                low[used], high[used] = (windows.flatten().field(n).to_numpy() for n in ("low", "high"))
                scores, found = tree.search(ids, labels, vectors, low, high, most, same_label)
                anchor, window, place = np.nonzero(scores > np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor_id": ids[anchor],
                        "window": window.astype(np.int32),
                        "score": scores[anchor, window, place],
                        "id": found[anchor, window, place],
                    }
                )

    every_tree = anchors.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    return (
        trees.unionByName(every_tree, allowMissingColumns=True)
        .repartitionById(n_trees, "tree")
        .sortWithinPartitions(F.col("ids").isNull())
        .mapInArrow(run, "anchor_id bigint, window int, score bigint, id bigint")
    )


def _best(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each anchor and window, with their rank."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows where ``anchors`` holds.

    A score is the inner product of two vectors whose components count as
    floor(scale * x).  ``anchors`` is a condition on ``rows``.  An anchor's positives are
    the rows of its label that score highest; the negatives of each are the
    highest-scoring rows of other labels that have ``low_percent`` to ``high_percent`` of
    the positive's score.  Of equal scores the smaller key comes first.

    Rows without a key, a label or a vector, or with a NULL, NaN or infinite component,
    take no part.  Of rows that share a key, that with the least label and vector does.
    Shorter vectors count as ending in zeros.  An anchor without rows that fit has none.
    """
    kept = rows.select(
        named(key).cast("bigint").alias("id"), named(label).cast("bigint").alias("label"), named(vector).alias("vector")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    least = F.min(F.struct("label", "vector")).alias("own")
    count = kept.count()
    # with the square root, trees and the copies of anchors that go to them grow alike
    n_trees = max(math.ceil(math.sqrt(count) / 40), math.ceil(count / TREE_ROWS), 1)
    workspace = new_workspace(rows.sparkSession, "negatives")
    trees = write_table(
        kept.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(n_trees)).cast("int"))
        .repartition("tree")
        .groupBy("tree", "id")
        .agg(least)
        .select("tree", "id", "own.*")
        .groupBy("tree")
        .applyInArrow(_plant(scale), _TREE),
        f"{workspace}/trees",
    )
    asked = rows.where(anchors).select(named(key).cast("bigint").alias("id")).distinct()
    own = kept.join(asked, "id", "left_semi").groupBy("id").agg(least).select("id", "own.*")
    anywhere = F.array(F.struct(F.lit(-_FAR).alias("low"), F.lit(_FAR).alias("high")))
    found = _searched(trees, n_trees, own.withColumn("windows", anywhere), positives, True, scale)
    positive = write_table(
        _best(found, positives).select(
            "anchor_id",
            (F.col("rank") - 1).alias("window"),
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.ceil(F.col("score") * low_percent / 100).alias("low"),
            F.floor(F.col("score") * high_percent / 100).alias("high"),
        ),
        f"{workspace}/positives",
    )
    windows = positive.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("window", "low", "high"))).alias("found")
    )
    windows = windows.select("id", F.transform("found", lambda w: F.struct(w["low"], w["high"])).alias("windows"))
    found = _searched(trees, n_trees, own.join(windows, "id"), negatives, False, scale)
    return (
        _best(found, negatives)
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        .join(positive, ["anchor_id", "window"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
