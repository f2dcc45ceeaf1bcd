"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.llm.common import keep_marked, map_texts, sha256, staged
from docmigrate.llm.components import component_roots
from docmigrate.llm.hamming import close_pairs
from docmigrate.llm.simhash_text import fingerprint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def _linked(docs: DataFrame, keep: list[str], shingle_words: int, max_distance: int) -> DataFrame:
    """``keep``, ``bits`` and ``first`` of every row: its fingerprint, and the least ``keep`` of its component.

    ``keep`` starts with doc_id; rows without one come last.
    """

    def compute():
        def on_batch(texts: list[bytes | None]) -> list[pa.Array]:
            values = [fingerprint(t, shingle_words) for t in texts]
            return [pa.array([v - (1 << 64) if v >> 63 else v for v in values], pa.int64())]

        return on_batch

    prints = staged(map_texts(docs, keep, "bits bigint", compute), "fingerprints")
    # Fingerprints are the nodes, as ids may be null or repeat.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *keep))
    nodes = staged(prints.groupBy("bits").agg(least.alias("least")), "fingerprint-nodes")
    roots = component_roots(close_pairs(nodes.select(F.col("bits").alias("node"), "bits"), max_distance))
    linked = nodes.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    firsts = linked.groupBy("root").agg(F.min("least").alias("first"))
    return prints.join(linked.join(firsts, "root").select("bits", "first"), "bits")


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id that links
    reach. Equal fingerprints are one node, so copies cost one row each and
    are never paired.

    Null, empty and white-space texts have fingerprint zero and are linked
    like any other. A row with a null doc_id gets its component but names
    none; a component of such rows alone has a null id. Other columns of
    ``docs`` are not read.
    """
    return _linked(docs, ["doc_id"], shingle_words, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component, with its smallest doc_id.

    Where that id repeats within the component, the text with the smallest digest stays.
    """
    texts = docs.select("doc_id", "text", sha256(F.coalesce("text", F.lit(""))).alias("digest"))
    rows = _linked(texts, ["doc_id", "digest"], shingle_words, max_distance)
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    return keep_marked(docs, rows.select("doc_id", "digest", first.alias("kept")))
