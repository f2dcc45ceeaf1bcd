"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors lie dimension by dimension. Scores grow one block of dimensions at a
time; after each block a candidate is dropped if even the full remaining mass
of both vectors can't lift it into the query's best k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.llm.common import staged

SCALE = 256
CANDIDATES = 16384
QUERIES = 4096
DIMENSIONS = 16
# Queries that are scored together, and candidates that give them a first bound.
TOGETHER = 64
FIRST = 512
# Share of surviving pairs below which they are scored one by one.
SPARSE = 0.05


def best_matches(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Arrays (query row, vector id, score) of the ``k`` best vectors for each query.

    Rows with the query's ``own`` id don't count. Ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], np.ascontiguousarray(vectors[order].T)
    cuts = range(0, len(columns), DIMENSIONS)
    rest = [np.sqrt((columns[c + DIMENSIONS :] ** 2).sum(axis=0)) for c in cuts]
    found = []
    for start in range(0, len(queries), TOGETHER):
        q, mine = queries[start : start + TOGETHER], own[start : start + TOGETHER]
        first = np.where(ids[:FIRST] == mine[:, None], -np.inf, q @ columns[:, :FIRST])
        least = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(q), -np.inf)
        scores, pairs = np.zeros((len(q), len(ids))), None
        for c, mass in zip(cuts, rest):
            block, left = slice(c, c + DIMENSIONS), np.sqrt((q[:, c + DIMENSIONS :] ** 2).sum(axis=1))
            if pairs is None:
                scores += q[:, block] @ columns[block]
                # One is added as the bound is rounded and scores are whole numbers.
                alive = scores + left[:, None] * mass + 1 >= least[:, None]
                if alive.mean() < SPARSE or c == cuts[-1]:
                    pairs = np.nonzero(alive)
                    scores = scores[pairs]
            else:
                scores += np.einsum("dn,dn->n", q.T[block][:, pairs[0]], columns[block][:, pairs[1]])
                alive = scores + left[pairs[0]] * mass[pairs[1]] + 1 >= least[pairs[0]]
                pairs, scores = (pairs[0][alive], pairs[1][alive]), scores[alive]
        row, hit = pairs if pairs else (np.zeros(0, int), np.zeros(0, int))
        other = ids[hit] != mine[row]
        row, hit, scores = row[other], ids[hit[other]], scores[other]
        ranked = np.lexsort((hit, -scores, row))
        row, hit, scores = row[ranked], hit[ranked], scores[ranked]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[keep] + start, hit[keep], scores[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1) * SCALE)


def _searched(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        own, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        row, hit, score = best_matches(
            _matrix(queries["v"], len(own)), own, _matrix(candidates["v"], len(ids)), ids, k
        )
        return pa.table({"query_id": own[row], "query": queries["query"].to_numpy()[row], "vec_id": hit, "score": score.astype(np.int64)})

    return search


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best matches of each query among all rows.

    Components count as ``floor(256 * x)``. The table is cut into blocks of
    queries and of candidates, and each pair of blocks is one group, so no
    task holds all of either. Vectors are compared with those of equal length.
    Null and empty vectors, those with null or non-finite components, and null
    ids take no part. Rows with the query's id are the query itself; a
    repeated candidate is listed as often as it occurs.
    """
    rows = staged(
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where(F.col("vec_id").isNotNull() & _usable(F.col("v")))
        .withColumn("length", F.size("v")),
        "vectors",
    )
    asking = rows.where("asks").dropDuplicates(["vec_id", "v"]).withColumn("query", F.xxhash64("v"))
    across, down = -(-rows.count() // CANDIDATES) or 1, -(-asking.count() // QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asking.select("length", block(down).alias("i"), every(across).alias("j"), "vec_id", "query", "v")
    right = rows.select("length", every(down).alias("i"), block(across).alias("j"), "vec_id", "v")
    keys = ["length", "i", "j"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _searched(k), "query_id bigint, query bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
