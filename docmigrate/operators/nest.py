"""Embedding child rows in parent documents.

Every child table is aggregated once by its parent key and then joined to
the parents, never joined first: a join before aggregation would fan the
parent out once per child. Child entries are serialised to JSON text before
the shuffle, so the aggregation moves compact strings and the final array is
a concatenation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions.labels import normalize_label
from docmigrate.functions.payload import strip_nulls_text
from docmigrate.functions.times import JSON_TIME_OPTIONS
from docmigrate.operators.joins import bounded_broadcast


def date_object(ts: Column) -> Column:
    """A {"$date": ts} struct; serialised as UTC text with milliseconds."""
    return F.struct(ts.alias("$date"))


def guarded_date_object(ts: Column) -> Column:
    """Like ``date_object`` but absent (null) when ``ts`` is null."""
    return F.when(ts.isNotNull(), date_object(ts))


def document_json(fields: Column, strip: bool = True) -> Column:
    """Serialise a struct of document fields to JSON text.

    Null struct fields are omitted by ``to_json``; with ``strip`` the null
    members inside nested JSON values are removed too.
    """
    text = F.to_json(fields, JSON_TIME_OPTIONS)
    return strip_nulls_text(text) if strip else text


def sort_key(col: Column) -> list[Column]:
    """Ascending with nulls last, as two leading struct fields."""
    return [col.isNull(), col]


def day_bucket(ts: Column) -> Column:
    """Order-preserving bucket of a time: whole days since the epoch (null stays null)."""
    return F.floor(F.unix_seconds(ts) / F.lit(86_400))


def prefix_bucket(text: Column, length: int = 2) -> Column:
    """Order-preserving bucket of a text: its first characters (binary order)."""
    return F.substring(text, 1, length)


class Children(NamedTuple):
    """What ``embed_many`` needs to know of a child table."""

    child: DataFrame
    key: str
    entry: Column
    order_by: Sequence[Column]
    name: str
    bucket: Column | None = None


def embed_many(
    child: DataFrame,
    key: str,
    entry: Column,
    order_by: Sequence[Column],
    name: str,
    bucket: Column | None = None,
    limit: int | None = None,
) -> DataFrame:
    """(key, name): the child entries of each key as a JSON array text, ordered.

    With ``limit`` only the first so many entries of each key are kept.

    ``entry`` is a JSON text column; ``order_by`` lists ordering columns, each
    ascending with nulls last. Rows with a null key are dropped (a null key
    matches no parent).

    ``bucket`` must be monotone in the order (a coarser version of the first
    ordering column, such as ``day_bucket``). The entries are then ordered
    and serialised per (key, bucket) and the bucket texts concatenated in
    bucket order, so a key with a very large share of the children is spread
    over many groups instead of one sort.
    """
    fields = []
    for i, col in enumerate(order_by):
        null_first, value = sort_key(col)
        fields += [null_first.alias(f"_n{i}"), value.alias(f"_o{i}")]
    items = child.where(F.col(key).isNotNull()).select(
        F.col(key),
        (bucket if bucket is not None else F.lit(0)).alias("_b"),
        F.struct(*fields, entry.alias("_e")).alias("_item"),
    )
    sorted_entries = F.transform(F.sort_array(F.collect_list("_item")), lambda x: x["_e"])
    if limit is not None:
        return _embed_first(items.groupBy(key, "_b").agg(F.slice(sorted_entries, 1, limit).alias("_first")), key, name, limit)
    parts = items.groupBy(key, "_b").agg(F.array_join(sorted_entries, ",").alias("_text"))
    if bucket is None:
        return parts.select(key, F.concat(F.lit("["), F.col("_text"), F.lit("]")).alias(name))
    return parts.groupBy(key).agg(
        F.concat(
            F.lit("["), F.array_join(_by_bucket("_text"), ","), F.lit("]")
        ).alias(name)
    )


def _by_bucket(value: str) -> Column:
    """The values of a key's buckets as an array, in the order of the buckets, nulls last."""
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col("_b").isNull().alias("_bn"), F.col("_b").alias("_bv"), F.col(value)))
    )
    return F.transform(ordered, lambda x: x[value])


def _embed_first(parts: DataFrame, key: str, name: str, limit: int) -> DataFrame:
    kept = F.slice(F.flatten(_by_bucket("_first")), 1, limit)
    return parts.groupBy(key).agg(F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]")).alias(name))


def first_per_key(
    child: DataFrame, key: str, order_by: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """(key, name): ``value`` of the first child of each key by ``order_by``.

    A partial ``min`` over a struct replaces a ranked window: each task keeps
    one candidate per key, so a key with many children never gathers them.
    """
    fields = []
    for i, col in enumerate(order_by):
        null_first, v = sort_key(col)
        fields += [null_first.alias(f"_n{i}"), v.alias(f"_o{i}")]
    ranked = child.where(F.col(key).isNotNull()).select(
        F.col(key), F.struct(*fields, value.alias("_v")).alias("_r")
    )
    return ranked.groupBy(key).agg(F.min("_r")["_v"].alias(name))


def attach(
    parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, name: str,
    default: str,
) -> DataFrame:
    """Left-join one aggregated child column to the parents, defaulting misses."""
    joined = parents.join(
        children.withColumnRenamed(child_key, "_ck").withColumnRenamed(name, "_cv"),
        F.col(parent_key) == F.col("_ck"),
        "left",
    )
    return joined.drop("_ck").withColumn(name, F.coalesce(F.col("_cv"), F.lit(default))).drop("_cv")


def lookup_label(df: DataFrame, codes: DataFrame, key: str = "statusId", name: str = "status") -> DataFrame:
    """Left-join the status dimension; the label in document form, null on a miss."""
    labels = bounded_broadcast(
        codes.select(F.col(key).alias("_code"), normalize_label(F.col("status")).alias("_label"))
    )
    return (
        df.join(labels, F.col(key) == F.col("_code"), "left")
        .drop("_code")
        .withColumnRenamed("_label", name)
    )
