"""Mixing sources to target weights by dependent rounding.

A source that should grow or shrink by a factor takes each of its documents
``floor(factor)`` times, and once more with a probability. Pivotal rounding
settles these probabilities in pairs: words move at random from one document
to the other until one of them is taken or left for certain, so a source's
total never drifts. What remains open in one group of documents is paired
again in the next, wider group, up to one group for the source.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.llm.common import map_texts, staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Documents, and later open remainders, that are settled one after another.
GROUP_ROWS = 4096
# Smallest documents of a source that may make up for rounding its last open one.
SPARE_ROWS = 64
# Totals of these rows that are told apart.
SUMS = 1 << 22
BLOCK = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_count(text: bytes | None) -> int:
    """Runs of bytes other than ASCII white space."""
    words, open_word = 0, False
    for k in range(0, len(text or b""), BLOCK):
        space = _SPACE[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - k), k)]
        words += int(np.count_nonzero(space[:-1] & ~space[1:])) + int(not space[0] and not open_word)
        open_word = not space[-1]
    return words


def source_targets(sizes: Mapping[str | None, int], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words that each source should give to a mix as large as all sources together.

    Sources ordered by code point, null last, have the ``weights`` in turn. A
    source stops at ``MAX_REPEATS`` times its size; what it can't give is
    shared by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        left = sum(sizes.values()) - sum(targets.values())
        unit = left / sum(w for s, w in weight.items() if s not in targets)
        full = [s for s in order if s not in targets and unit * weight[s] > MAX_REPEATS * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in order if s not in targets}
        targets |= {s: float(MAX_REPEATS * sizes[s]) for s in full}
    return targets


def settle(a: float, p: float, b: float, q: float, draw: float) -> tuple[float, float]:
    """New shares of two documents of ``a`` and ``b`` words, taken with shares ``p`` and ``q``.

    One of them becomes 0 or 1. ``a * p + b * q`` and, over all draws, the
    expected shares stay as they were.
    """
    to_a, to_b = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
    moved = to_a if draw * (to_a + to_b) < to_b else -to_b
    shares = p + moved / a, q - moved / b
    return tuple(float(round(x)) if abs(x - round(x)) < 1e-9 else x for x in shares)


def close(open_row: list | None, spare: list[list]) -> list[list]:
    """Round the last open row (.., size, share) so that all rows come as near their total as they can.

    Settled ``spare`` rows change sides only where that takes them nearer.
    """
    if open_row is None:
        return spare
    rows = [*spare, open_row]
    unit = sum(row[3] for row in rows) // SUMS + 1
    sizes = [row[3] // unit for row in rows]
    # Bit n is set if some of the first rows have n units in all.
    reached = [1]
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size)
    wanted = sum(row[3] * row[4] for row in rows) / unit
    below = (reached[-1] & ((1 << int(wanted) + 1) - 1)).bit_length() - 1
    above = reached[-1] >> int(wanted) + 1
    above = int(wanted) + (above & -above).bit_length() if above else below
    left = below if wanted - below <= above - wanted or above == below else above
    settled = []
    for row, size, before in reversed(list(zip(rows, sizes, reached))):
        first = row[4] >= 0.5
        can = {False: before >> left & 1, True: left >= size and before >> left - size & 1}
        taken = first if can[first] else not first
        left -= size * taken
        settled.append([*row[:4], float(taken)])
    return settled[::-1]


def _settle_groups(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Settle rows sorted by (source_no, node) and falling size; one row of each group may stay open.

    In the ``last`` round none does. Only that row and the spare ones are kept
    from batch to batch, so a group may have any length.
    """
    held: list | None = None  # the open row: source_no, node, doc_id, size, share
    spare: deque[list] = deque()
    group, like = None, None
    for batch in batches:
        done, like = [], batch.schema
        for *row, draw in zip(*(c.to_pylist() for c in batch.columns)):
            if group != row[:2]:
                done += close(held, list(spare)) if last else [*spare, *([held] if held else [])]
                spare.clear()
                group, held = row[:2], None
            settled = [row]
            if 0 < row[4] < 1:
                if held:
                    held[4], row[4] = settle(held[3], held[4], row[3], row[4], draw)
                    settled = [r for r in (held, row) if not 0 < r[4] < 1]
                    held = next((r for r in (held, row) if 0 < r[4] < 1), None)
                else:
                    settled, held = [], row
                spare += settled
            else:
                done += settled
            while len(spare) > SPARE_ROWS:
                done.append(spare.popleft())
        yield _rows(done, like)
    if like:
        yield _rows(close(held, list(spare)) if last else [*spare, *([held] if held else [])], like)


def _rows(rows: list[list], like: pa.Schema) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)] or [[]] * 5
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, like)], like.names[:5])


def _rounded(rows: DataFrame, nodes: int) -> DataFrame:
    """Rows (source_no, node, doc_id, size, share) with every share rounded to 0 or 1."""
    schema, done, level = rows.schema, [], 0
    while True:
        draw = _draw(level)
        ordered = rows.withColumn("draw", draw).repartition("source_no", "node")
        ordered = ordered.sortWithinPartitions("source_no", "node", F.desc("size"), "doc_id")
        last = nodes <= 1
        settled = staged(ordered.mapInArrow(lambda batches, last=last: _settle_groups(batches, last), schema), "mix-rounds")
        done.append(settled.where("share in (0, 1)"))
        if last:
            return reduce(DataFrame.unionByName, done)
        rows = settled.where("share not in (0, 1)").withColumn("node", F.floor(F.col("node") / GROUP_ROWS))
        nodes, level = -(-nodes // GROUP_ROWS), level + 1


def _draw(level: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(1 << 40)) / (1 << 40)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``copies`` of every row.

    ``copies`` is how often the mix takes the row's text. The same table gives
    the same mix, however it is partitioned. The driver holds one number for
    each source. A null source is a source of its own. Null and empty texts
    have size 0 and are taken at random by their source's share.
    """

    def compute():
        return lambda texts: [pa.array([word_count(t) for t in texts], pa.int64())]

    sizes = staged(map_texts(docs, ["doc_id", "source"], "size bigint", compute), "mix-sizes")
    totals = {r["source"]: r for r in sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    targets = source_targets({s: r["size"] for s, r in totals.items()}, weights)
    table = []
    for number, (source, target) in enumerate(targets.items()):
        size, rows = totals[source]["size"], totals[source]["rows"]
        base, share = divmod(target / size if size else 1.0, 1)
        table.append((number, source, size, target, int(base), share, -(-rows // GROUP_ROWS)))
    names = "source_no int, mix_source string, source_size bigint, target double, base int, share double, nodes bigint"
    sources = docs.sparkSession.createDataFrame(table, names)
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "source_no",
        F.pmod(F.xxhash64("doc_id", "size"), "nodes").alias("node"),
        "doc_id",
        "size",
        F.when(F.col("size") > 0, F.col("share")).otherwise((_draw(-1) < F.col("share")).cast("double")).alias("share"),
    )
    rounded = _rounded(rows, max((row[-1] for row in table), default=1)).withColumnRenamed("share", "extra")
    return rounded.join(sources, "source_no").select(
        "doc_id", "size", "source_size", "target", (F.col("base") + F.col("extra")).cast("int").alias("copies")
    )


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Rows that share a doc_id are taken alike."""
    copies = mix_sources(docs, weights).groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("copies").alias("mix_copies"))
    taken = docs.join(copies.where("mix_copies > 0"), F.col("doc_id").eqNullSafe(F.col("mix_id")))
    return taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns)
