"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.llm.common import staged


def _flatten(parents: DataFrame) -> DataFrame:
    """Follow ``node -> root`` pointers, each to a smaller node, until all end at a root."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = parents.join(above, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")
        )
        jumped = staged(jumped, "component-pointers")
        parents = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return parents


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the links ``(a, b)`` that isn't its component's smallest.

    In each round every node points to its smallest neighbour if that is
    smaller, the pointers are followed to their ends, and the links are
    rewritten between those ends. Only nodes without a smaller neighbour stay,
    at most half of them, so the rounds grow with the logarithm of the nodes.
    """
    known = None
    links = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not links.isEmpty():
        parents = _flatten(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
        if known is None:
            known = parents
        else:
            later = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
            known = known.join(later, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
            known = staged(known.unionByName(parents), "component-roots")
        for side in ("a", "b"):
            root = parents.select(F.col("node").alias(side), F.col("root").alias("above"))
            other = "b" if side == "a" else "a"
            links = links.join(root, side, "left").select(F.coalesce("above", side).alias(side), other)
        links = staged(
            links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
        )
    return known if known is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
