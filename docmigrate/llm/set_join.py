"""Documents linked by the Jaccard similarity of their word n-gram sets.

Sets are ordered by one global order of n-grams, common ones last. Two similar
sets share some of their first n-grams, and their sizes are near each other, so
only sets that meet others under enough such keys are compared. The sets that
meet under a key are told by the smallest of them, the hub. A task takes all
sets of some hubs, stores them in prefix trees and links the similar ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.llm.common import map_texts, sliced, staged
from docmigrate.llm.components import component_roots
from docmigrate.llm.shingle_sets import MIX, REMEMBERED, SetTree, WordHashes, shingle_set
from docmigrate.operators.joins import bounded_broadcast

SHINGLE_WORDS = 4
PERCENT = 85
# An n-gram is common if it is in one of this many documents. The order of the
# COMMON most frequent ones is known to all tasks; any order finds all links.
RARITY = 1000
COMMON = 100_000
# N-grams that are counted together, and that one task compares.
COUNTED = 1 << 21
COMPARED = 1 << 20
# Sizes of sets are told apart by this many steps of the similarity.
BAND_STEPS = 4
# First n-grams beyond those of which similar sets share one, per cent of the
# set: similar sets then share as many more, others with a common passage don't.
EXTRA_PERCENT = 3


def common_shingles(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Hashes of the common n-grams, the most frequent last; at most ``COMMON``.

    Tasks count all n-grams but pass on only those that are frequent among the
    documents at hand, as any that is frequent overall must be somewhere.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, len(held) / RARITY)
            return pa.record_batch([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for part in sliced(batches):
            for text in part.column(0).to_pylist():
                held.append(shingle_set(text, shingle_words, hashes))
                size += len(held[-1])
                if size >= COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "shingle bigint, n bigint")
    often = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON)
    return np.array([r.shingle for r in often.collect()][::-1], dtype=np.int64).view(np.uint64)


def meeting_keys(shingles: np.ndarray, common: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar sets share ``least_met``: first n-grams, each with the set's size band.

    ``common`` is sorted, and ``order`` has the rank of each of them.
    """
    size = len(shingles)
    if not size:
        return shingles
    # A set shares fewer of its first n-grams with larger sets than with smaller ones.
    more = 1 + EXTRA_PERCENT * size // 100
    count, with_larger = (size - -(-need // of) + more for need, of in ((percent * size, 100), (2 * percent * size, 100 + percent)))
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, order[at] + 1, 0)
        shingles = shingles[np.argsort(rank, kind="stable")]
    width = BAND_STEPS * log(100 / percent)
    band, next_band = int(log(size) / width), int(log(size * 100 / percent) / width + 1e-9)
    keys = (shingles[:count] ^ np.uint64(band + 1)) * MIX
    if next_band == band:
        return keys
    # Near the upper end of its band, a set may be similar to larger ones of the next.
    return np.concatenate([keys, (shingles[:with_larger] ^ np.uint64(next_band + 1)) * MIX])


def least_met(size: Column, percent: int) -> Column:
    """Keys that a set of ``size`` n-grams shares with any similar one, of which the smaller decides."""
    return 1 + F.floor(EXTRA_PERCENT * F.ceil(percent * size / 100) / 100)


def _sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``node`` (a hash of the whole set), ``size`` and ``keys`` of every row.

    A task leaves out the keys of sets that it has met before, so copies don't pile up under them.
    """
    ranked = common_shingles(docs, shingle_words)
    order = np.argsort(ranked, kind="stable")
    common = ranked[order]

    def compute():
        hashes, met = WordHashes(), set()

        def on_batch(texts: list[bytes | None]) -> list[pa.Array]:
            sets = [shingle_set(t, shingle_words, hashes) for t in texts]
            nodes, keys = [_digest(s) for s in sets], []
            for node, shingles in zip(nodes, sets):
                keys.append(shingles[:0] if node in met else meeting_keys(shingles, common, order, percent))
                met.add(node)
            if len(met) > REMEMBERED:
                met.clear()
            ends = np.cumsum([0, *map(len, keys)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))
            return [pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), listed]

        return on_batch

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return map_texts(keyed, ["doc_id", "text_key"], "node bigint, size bigint, keys array<bigint>", compute)


def _digest(shingles: np.ndarray) -> int:
    """A hash of the set that doesn't depend on how it was made."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * MIX
    return int((mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64))


def _linked_sets(parts: DataFrame, shingle_words: int, percent: int, pools: int) -> DataFrame:
    """Links (a, b) between similar nodes of ``parts`` (node, text, group) that share a group."""

    def run(table: pa.Table) -> pa.Table:
        # Rows that repeat id and text come more than once.
        nodes, rows = np.unique(table["node"].to_numpy(), return_index=True)
        hashes = WordHashes()
        sets = [shingle_set(table["text"][row].as_py(), shingle_words, hashes) for row in rows.tolist()]
        groups = [(g, i) for i, row in enumerate(rows.tolist()) for g in table["groups"][row].as_py()]
        found = list(SetTree(sets, groups, percent).links())
        return pa.table({side: pa.array([nodes[pair[k]] for pair in found], pa.int64()) for k, side in enumerate("ab")})

    return parts.repartition(pools, "pool").groupBy("pool").applyInArrow(run, "a bigint, b bigint")


def _links(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes, enough to connect all that similar sets connect."""
    keyed = sets.select("node", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub <> top").drop("top")
    met = keyed.join(hubs, "key").groupBy("node", "hub").agg(F.count("*").alias("keys"))
    nodes = sets.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("size").alias("size"))
    # Each of two similar sets may lose hubs with less than half of the keys that they share.
    rising = Window.partitionBy("node").orderBy("keys", "hub").rowsBetween(Window.unboundedPreceding, 0)
    met = met.join(nodes, "node").withColumns({"met": F.sum("keys").over(Window.partitionBy("node")), "lost": F.sum("keys").over(rising)})
    least = least_met(F.col("size"), percent)
    met = staged(met.where((F.col("met") >= least) & (2 * F.col("lost") >= least)).select("node", "hub", "row", "size"), "met-sets")
    # A hub with many sets is cut into blocks, and each pair of blocks is compared on its own.
    loads = met.groupBy("hub").agg(F.sum("size").alias("load"), F.count("*").alias("sets")).where("sets > 1")
    blocks = F.when(F.col("load") <= COMPARED, 1).otherwise(F.ceil(2 * F.col("load") / COMPARED))
    own = F.pmod(F.xxhash64("node"), "blocks")
    pair = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != own) | (F.col("blocks") == 1)),
        lambda j: F.xxhash64("hub", F.least(own, j), F.greatest(own, j)),
    )
    grouped = met.join(loads.select("hub", blocks.cast("bigint").alias("blocks")), "hub").select(
        "node", "row", "size", F.explode(pair).alias("group")
    )
    pools = (grouped.agg(F.sum("size")).first()[0] or 0) // COMPARED + 1
    pooled = grouped.groupBy(F.pmod("group", F.lit(pools)).alias("pool"), "node", "row").agg(F.collect_set("group").alias("groups"))
    # Few sets are sent to the texts, which then needn't be shuffled to find theirs.
    pooled = bounded_broadcast(staged(pooled, "pooled-sets"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    same = texts["doc_id"].eqNullSafe(F.col("row.doc_id")) & (texts["text_key"] == F.col("row.text_key"))
    parts = texts.join(pooled, same).select("pool", "node", "groups", F.col("text").cast("binary").alias("text"))
    return _linked_sets(parts, shingle_words, percent, pools)


def jaccard_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their sets of distinct runs of
    ``shingle_words`` words share at least ``percent`` per cent of their union;
    ``component_id`` is the smallest doc_id that links reach. A text with
    fewer words is one run. Null, empty and white-space texts have no runs and
    are linked with nothing: their component is their own doc_id. Rows with a
    null doc_id are linked like any other, but name no component. Other columns
    of ``docs`` aren't read.

    Documents with equal sets are one node, so copies are never compared. Runs
    and sets are told apart by 64-bit hashes.
    """
    sets = staged(_sets(docs, shingle_words, percent), "shingle-sets")
    roots = component_roots(_links(docs, sets, shingle_words, percent))
    rows = sets.select("doc_id", "size", "node")
    full, empty = rows.where("size > 0"), rows.where("size = 0")
    linked = full.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = linked.join(firsts, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return found.unionByName(empty.select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))
