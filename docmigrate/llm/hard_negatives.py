"""Hard negatives for contrastive training, found with multiway hyperplane trees.

A tree node has a few split points; each vector belongs to the nearest one. For
each pair of a split point and a subtree the node stores the range of distances
between them. A search has a window of scores, which is an annulus around its
vector: a subtree is left out when its range from any split point doesn't meet
the annulus. Leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.llm.common import staged

SCALE = 256
SPLITS = 16
LEAF = 512
# Vectors in one tree, and searches that share a task with it.
CANDIDATES = 16384
SEARCHES = 4096
# Searches that are compared with a leaf at once.
TOGETHER = 512
FARTHEST = float(2**62)


@dataclass
class Tree:
    """Rows of a leaf, or split points with their subtrees and distance ranges (split point, subtree)."""

    rows: np.ndarray
    splits: np.ndarray | None = None
    least: np.ndarray | None = None
    most: np.ndarray | None = None
    children: list[Tree] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def grow(points: np.ndarray, rows: np.ndarray | None = None) -> Tree:
    """A tree over ``points``; split points are chosen far from each other among a few rows."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) <= LEAF:
        return Tree(rows)
    some = points[rows[:: max(1, len(rows) // (3 * SPLITS))]]
    chosen, far = [0], distances(some, some[:1])[:, 0]
    while len(chosen) < SPLITS and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(some, some[chosen[-1:]])[:, 0])
    splits = some[chosen]
    away = distances(points[rows], splits)
    nearest = away.argmin(axis=1)
    parts = [np.flatnonzero(nearest == i) for i in range(len(splits))]
    parts = [p for p in parts if len(p)]
    if len(parts) == 1:
        return Tree(rows)
    least = np.stack([away[p].min(axis=0) for p in parts], axis=1)
    most = np.stack([away[p].max(axis=0) for p in parts], axis=1)
    return Tree(rows, splits, least, most, [grow(points, rows[p]) for p in parts])


class Best:
    """The ``k`` highest scores of each search so far; ties go to the smaller id."""

    def __init__(self, searches: int, k: int):
        self.k, self.found = k, (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.least = np.full(searches, -np.inf)

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        search, ids, scores = (np.concatenate(pair) for pair in zip(self.found, (search, ids, scores)))
        order = np.lexsort((ids, -scores, search))
        search, ids, scores = search[order], ids[order], scores[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        self.least[search[place == self.k - 1]] = scores[place == self.k - 1]
        self.found = tuple(x[place < self.k] for x in (search, ids, scores))


def best_in_windows(
    vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, searches: np.ndarray, own: np.ndarray,
    own_labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, id, score) of the ``k`` best inner products from ``low`` to ``high`` for each search.

    Only vectors with the search's label count, or with ``same_label`` off only
    those with another one; never those with its ``own`` id. One more dimension
    gives all vectors the same length, so that scores order them as distances do.
    """
    squares = (vectors * vectors).sum(axis=1)
    longest = squares.max()
    tree = grow(np.column_stack([vectors, np.sqrt(longest - squares)]))
    centres = np.column_stack([searches, np.zeros(len(searches))])
    reach = (searches * searches).sum(axis=1) + longest
    best = Best(len(searches), k)

    def leaf(rows: np.ndarray, alive: np.ndarray) -> None:
        for at in range(0, len(rows), LEAF):
            some = rows[at : at + LEAF]
            for start in range(0, len(alive), TOGETHER):
                q = alive[start : start + TOGETHER]
                scores = searches[q] @ vectors[some].T
                fits = (scores >= np.maximum(low[q], best.least[q])[:, None]) & (scores <= high[q, None])
                fits &= ((labels[some] == own_labels[q, None]) == same_label) & (ids[some] != own[q, None])
                search, hit = np.nonzero(fits)
                if len(search):
                    best.add(q[search], ids[some[hit]], scores[search, hit])

    def descend(node: Tree, alive: np.ndarray) -> None:
        if not node.children:
            leaf(node.rows, alive)
            return
        away = distances(centres[alive], node.splits)
        order = np.argsort(np.maximum(away[:, :, None] - node.most, node.least - away[:, :, None]).max(axis=1).mean(axis=0))
        for child in order:
            # One is added or taken off as distances are rounded and scores are whole numbers.
            outer = np.sqrt(np.maximum(reach[alive] - 2 * (np.maximum(low[alive], best.least[alive]) - 1), 0))
            inner = np.sqrt(np.maximum(reach[alive] - 2 * (high[alive] + 1), 0))
            nearest = np.maximum(away - node.most[:, child], node.least[:, child] - away).max(axis=1)
            farthest = (away + node.most[:, child]).min(axis=1)
            left = alive[(nearest <= outer) & (farthest >= inner)]
            if len(left):
                descend(node.children[child], left)

    descend(tree, np.arange(len(searches)))
    return best.found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64).reshape(rows, -1) * SCALE)


def _searched(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            found = best_in_windows(
                _matrix(right["v"], len(ids)), ids, right["label"].to_numpy(), _matrix(left["v"], len(own)), own,
                left["label"].to_numpy(), left["low"].to_numpy(), left["high"].to_numpy(), k, same_label,
            )
        row, ids, scores = found
        return pa.table({"search": left["search"].to_numpy()[row], "vec_id": ids, "score": scores.astype(np.int64)})

    return search


def _best(searches: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(search, vec_id, score, rank) of the ``k`` best rows for each of ``searches``.

    Both sides are cut into blocks, and each pair of blocks is one group with a
    tree of its own, so no task holds all of either.
    """
    across, down = -(-rows.count() // CANDIDATES) or 1, -(-searches.count() // SEARCHES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    left = searches.select("length", block("search", down).alias("i"), every(across).alias("j"), "search", "vec_id", "label", "low", "high", "v")
    right = rows.select("length", every(down).alias("i"), block("vec_id", across).alias("j"), "vec_id", "label", "v")
    keys = ["length", "i", "j"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _searched(k, same_label), "search bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Vectors of other labels that are close to an anchor, but not as close as its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on them. An anchor's positives are the ``positives`` best others of
    its label. Negatives of a positive score within ``window``, per cent of its
    score; the ``negatives`` best are returned as ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products of ``floor(256 * x)``; ties go to the smaller id.
    Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component take no part. Rows equal in id, vector and label count
    once. Vectors are compared with those of equal length. A negative positive
    score has an empty window, so it has no negatives.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint"), F.xxhash64("label").alias("label"), v.alias("v"), F.size("embedding").alias("length"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = staged(rows.dropDuplicates(["vec_id", "label", "v"]), "vectors")
    anchors = rows.where("asks").withColumn("anchor", F.xxhash64("vec_id", "label", "v"))
    everything = anchors.select(F.col("anchor").alias("search"), F.lit(-FARTHEST).alias("low"), F.lit(FARTHEST).alias("high"), "*")
    close = _best(everything, rows, positives, True).select(
        F.col("search").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"
    )
    low, high = (F.col("positive_score") * share / 100 for share in window)
    pairs = staged(
        close.where(low <= high).join(anchors, "anchor").select(
            F.xxhash64("anchor", "rank").alias("search"), "positive_id", "positive_score", low.alias("low"), high.alias("high"),
            "vec_id", "label", "v", "length",
        ),
        "positives",
    )
    found = _best(pairs, rows, negatives, False)
    named = pairs.select("search", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score")
    return found.join(named, "search").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
