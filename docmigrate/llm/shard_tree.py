"""Sharding through a weighted hash tree of regions, racks and shards.

A row descends the tree level by level. At each node every child makes a hash
draw from the row's id, scaled by the weight below it, and the lowest draw
wins. A child's draw depends on nothing but the id, the child and its weight,
so a change of weights moves rows only into or out of the subtrees it concerns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
# Rows that one task numbers within a shard, and the least number of such blocks.
BLOCK_ROWS = 50_000
LEAST_BLOCKS = 64


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def shard_layout(count: int, built: int = SHARDS) -> list[Shard]:
    """``count`` shards of equal weight: ``built`` of them in full regions, each later one in a region of its own.

    A shard that is alone in its region takes rows from all others and moves
    none between them.
    """
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    return [
        Shard(i, f"region-{i // per_region}", f"rack-{i // SHARDS_PER_RACK}")
        if i < built
        else Shard(i, f"added-region-{i}", f"added-rack-{i}")
        for i in range(count)
    ]


def _lowest_draw(key: Column, children: Column) -> Column:
    """Name of the child (name, weight) with the lowest exponential draw for ``key``."""

    def draw(child: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(key, child["name"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def _children(weights: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items())])


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """Number of the shard that ``key`` descends to. A null key has a fixed shard too."""
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    leaves: dict[str, dict[str, float]] = defaultdict(dict)
    for s in shards:
        regions[s.region] += s.weight
        racks[s.region][s.rack] += s.weight
        leaves[s.rack][str(s.number)] = s.weight
    below = lambda tree, name: F.create_map(*[x for k, v in tree.items() for x in (F.lit(k), _children(v))])[name]
    region = _lowest_draw(key, _children(regions))
    return _lowest_draw(key, below(leaves, _lowest_draw(key, below(racks, region)))).cast("int")


def assign_shards(docs: DataFrame, count: int = SHARDS, built: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` of every row.

    The doc_id and the number of shards decide the shard; ``grown_shard`` is
    the one with a shard more. ``slot`` numbers a shard's rows from 0 without
    gaps. A null text has size 1 and the checksum of an empty one. Rows with a
    null doc_id lie together in one shard.
    """
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0).cast("bigint")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shard_layout(count, built)).alias("shard"),
        shard_of(F.col("doc_id"), shard_layout(count + 1, built)).alias("grown_shard"),
    )
    return _with_slots(placed, max(LEAST_BLOCKS, docs.count() // (count * BLOCK_ROWS)))


def _with_slots(placed: DataFrame, blocks: int) -> DataFrame:
    """Number the rows of each shard block by block, so that no task needs a whole shard."""
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)))
    starts = placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        placed.withColumn("within", within)
        .join(starts.select("shard", "block", before.alias("before")), ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
    )
