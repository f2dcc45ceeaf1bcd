"""All pairs of 64-bit fingerprints within a Hamming distance, by a generalised pigeonhole.

The bits are dealt into parts, correlated bits together, and part ``i`` gets
its own threshold ``t[i]``. Where the sum of ``t[i] + 1`` is the distance plus
one, every pair within the distance differs in at most ``t[i]`` bits of some
part. Only pairs that agree so in a part are compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Fingerprints that the plan is estimated from. They decide how long the
# search takes, never what it finds.
PLAN_SAMPLE = 4096
# Cost of one probe row (made, shuffled, sorted) in comparisons of a pair.
PROBE_COST = 20.0


@dataclass(frozen=True)
class Part:
    """Bits that are looked up together, allowing ``threshold`` differences."""

    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[int]:
        """Masks that turn a fingerprint into all that match it in this part."""
        chosen = (c for k in range(self.threshold + 1) for c in combinations(self.bits, k))
        return [_signed(sum(1 << b for b in c)) for c in chosen]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def group_bits(matrix: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit columns into ``parts`` groups, each gathered around its most correlated bits."""
    with np.errstate(invalid="ignore", divide="ignore"):
        related = np.abs(np.nan_to_num(np.corrcoef(matrix.T))) if len(matrix) > 1 else np.eye(BITS)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost; ``costs[i][t + 1]`` is part ``i`` at threshold ``t``, -1 leaving it out."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for spend in range(distance + 2 - used):
                found = (cost + part[spend], [*chosen, spend - 1])
                step[used + spend] = min(step.get(used + spend, found), found)
        best = step
    return best[distance + 1]


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """The grouping and thresholds of least estimated work for ``rows`` fingerprints."""
    matrix = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    plans = []
    for count in range(min(2, distance + 1), distance + 2):
        groups, costs = group_bits(matrix, count), []
        for bits in groups:
            masked = sample & np.uint64(sum(1 << b for b in bits))
            near = np.zeros(distance + 1)
            for x in masked:
                apart = np.bitwise_count(masked ^ x)
                near += np.bincount(apart[apart <= distance], minlength=distance + 1)
            near[0] -= len(sample)
            seen = near.cumsum() / max(1, len(sample) * (len(sample) - 1))
            row = [0.0]
            for t in range(distance + 1):
                around = sum(comb(len(bits), k) for k in range(t + 1))
                share = max(seen[t], around / 2.0 ** len(bits))
                row.append(PROBE_COST * rows * around + share * rows * rows)
            costs.append(row)
        cost, thresholds = allocate(costs, distance)
        plans.append((cost, [Part(tuple(g), t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _key(value: Column, number: int, part: Part) -> Column:
    """Hash key of one part's bits; equal bits give equal keys, and all 64 bits are compared afterwards."""
    return F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(_signed(sum(1 << b for b in part.bits)))))


def close_pairs(nodes: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct ``(node, bits)`` rows whose bits differ in at most ``distance`` places.

    Each pair comes once or, found in several parts, several times. ``nodes``
    should be a written table, as it is read more than once. An empty table
    gives no pairs.
    """
    sample = nodes.orderBy(F.xxhash64("bits")).limit(PLAN_SAMPLE).select("bits").toPandas()["bits"]
    parts = plan_parts(sample.to_numpy(dtype=np.int64).view(np.uint64), nodes.count(), distance)
    flips = F.array(*[F.array(*[F.lit(m) for m in p.flips()]) for p in parts])
    probes = nodes.select("node", "bits", F.posexplode(flips).alias("part", "flips")).select(
        F.col("node").alias("a"), F.col("bits").alias("a_bits"), "part", F.explode("flips").alias("flip")
    )
    flipped = F.col("a_bits").bitwiseXOR(F.col("flip"))
    probes = probes.select("a", "a_bits", _pick(parts, F.col("part"), flipped).alias("key"))
    index = nodes.select(
        F.col("node").alias("b"),
        F.col("bits").alias("b_bits"),
        F.explode(F.array(*[_key(F.col("bits"), i, p) for i, p in enumerate(parts)])).alias("key"),
    )
    apart = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    return probes.join(index, "key").where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")


def _pick(parts: list[Part], number: Column, value: Column) -> Column:
    out = _key(value, len(parts) - 1, parts[-1])
    for i, part in enumerate(parts[:-1]):
        out = F.when(number == i, _key(value, i, part)).otherwise(out)
    return out
