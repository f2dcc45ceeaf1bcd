"""Positions and running totals over a whole table, with no task that sees all rows of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[Column], total: str | None = None) -> DataFrame:
    """``df`` with the ``position`` (from 1) of each row within its ``groups``, by ``order``.

    With ``total`` also ``running_total``, the sum of that column up to the row.
    Rows are spread by ranges of that order and numbered within their range; the
    ranges before add an offset. So a group may span any number of tasks.
    ``groups`` and ``total`` are never null; rows that tie take any order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Written once: the offsets and the rows must see the same ranges.
    ranged = df.repartitionByRange(*[F.col(g).asc() for g in groups], *order).withColumn(
        "_range", F.spark_partition_id()
    ).checkpoint()

    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"position": F.count("*")}
    numbers = {"position": F.row_number().over(within)}
    if total is not None:
        sums["running_total"] = F.sum(total)
        numbers["running_total"] = F.sum(total).over(within.rowsBetween(Window.unboundedPreceding, 0))
    offsets = ranged.groupBy(*groups, "_range").agg(*[c.alias(f"_{n}") for n, c in sums.items()]).select(
        *groups, "_range", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums]
    )
    numbered = ranged.withColumns(numbers).join(offsets, [*groups, "_range"])
    return numbered.withColumns({n: F.col(n) + F.col(f"_{n}") for n in sums}).drop("_range", *[f"_{n}" for n in sums])


def rank_by_count(df: DataFrame, group: str, count: str, ties: Sequence[str]) -> DataFrame:
    """``df`` with ``position`` (from 1) and ``running_total`` of ``count`` within each ``group``.

    The highest count comes first, then the highest tie-break value, nulls last;
    ``ties`` tell all rows of a group apart. ``group`` and ``count`` are never null.
    """
    return number_rows(df, [group], [F.col(count).desc(), *[F.col(t).desc_nulls_last() for t in ties]], count)
