"""Profiling operators: exact counts, ranges, time profiles, key censuses, digests.

Reports that need a per-key figure (such as how many references repeat) run
two aggregation levels -- first by (group, key), then by group -- instead of
joining a second aggregate back, so every report is one pipeline and a hot
key is combined map-side before any shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.functions.times import epoch_millis_decimal
from docmigrate.session import ensure_checkpoint_dir


def time_parts(ts: str, prefix: str) -> list[Column]:
    """First-level pieces of a time profile of column ``ts``."""
    return [
        F.min(ts).alias(f"{prefix}_min"),
        F.max(ts).alias(f"{prefix}_max"),
        F.sum(epoch_millis_decimal(F.col(ts))).alias(f"{prefix}_sum"),
        F.count(ts).alias(f"{prefix}_cnt"),
    ]


def time_profile(prefix: str, first: str, last: str, mean: str) -> list[Column]:
    """Second-level time profile: first, last and mean epoch milliseconds."""
    return [
        F.min(f"{prefix}_min").alias(first),
        F.max(f"{prefix}_max").alias(last),
        F.try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_cnt")).cast("double").alias(mean),
    ]


def single_level_time_profile(ts: str, first: str, last: str, mean: str) -> list[Column]:
    return [
        F.min(ts).alias(first),
        F.max(ts).alias(last),
        F.avg(epoch_millis_decimal(F.col(ts))).cast("double").alias(mean),
    ]


def counts_map(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: a map of each non-null value of ``col`` to its row count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.coalesce(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(col), F.col("_n"))))),
            F.create_map().cast("map<string,bigint>"),
        ).alias(name)
    )


def ordered_md5(df: DataFrame, text: Column, order_by: Sequence[Column], name: str) -> DataFrame:
    """One row: md5 hex of the non-null ``text`` values in ``order_by`` order, joined by '|'.

    The digest of an ordered concatenation is sequential by definition. The
    rows are range-sorted in parallel and checkpointed, then one task streams
    the sorted partitions in order through an incremental MD5, holding one
    Arrow batch at a time (never the whole text). No rows give the digest of empty text.
    ``row_checksum`` is the parallel alternative for reconciliation.
    """

    def md5_of_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined inside the operator so that it is shipped to the Python
        # workers by value, with no import of this package needed there.
        digest = hashlib.md5()
        first = True
        last_part = -1
        for batch in batches:
            values = batch["_text"].tolist()
            if not values:
                continue
            parts = batch["_part"]
            if parts.iloc[0] < last_part or not parts.is_monotonic_increasing:
                raise RuntimeError("sorted partitions reached the checksum out of order")
            last_part = int(parts.iloc[-1])
            joined = "|".join(values)
            digest.update((joined if first else "|" + joined).encode("utf-8"))
            first = False
        yield pd.DataFrame({"_md5": [digest.hexdigest()]})

    values = df.select(*[c.alias(f"_k{i}") for i, c in enumerate(order_by)], text.alias("_text"))
    ordered = values.where(F.col("_text").isNotNull()).orderBy(
        *[F.col(f"_k{i}").asc_nulls_last() for i in range(len(order_by))]
    ).select(F.spark_partition_id().alias("_part"), "_text")
    # Sort in parallel and keep the result in the shared checkpoint folder;
    # only the hashing pass then runs in one task, reading the sorted
    # partitions in order. Each row keeps the index of its sorted partition
    # so the hashing task can prove that order instead of assuming it.
    ensure_checkpoint_dir(df.sparkSession)
    sorted_text = ordered.checkpoint(eager=True)
    digests = sorted_text.coalesce(1).mapInPandas(md5_of_stream, "_md5 string")
    return digests.agg(F.coalesce(F.max("_md5"), F.md5(F.lit(""))).alias(name))


def sorted_digests(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, md5): for each group the md5 hex of its ``text`` values in binary order, joined by '|'.

    All groups are sorted together and hashed side by side; each is one stream
    of which a task holds a batch at a time. Null values don't count; a group
    of such alone has the digest of empty text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state, first = None, None, True

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], pa.string()) for v in (*group, state.hexdigest())], [*keys, "md5"])

        for batch in batches:
            *names, texts = (c.to_pylist() for c in batch.columns)
            for own, text in zip(zip(*names), texts):
                if own != group:
                    if state:
                        yield row()
                    group, state, first = own, hashlib.md5(), True
                if text is not None:
                    state.update((text if first else "|" + text).encode())
                    first = False
        if state:
            yield row()

    ordered = values.select(*keys, "text").repartition(*keys).sortWithinPartitions(*keys, F.col("text").asc_nulls_first())
    return ordered.mapInArrow(digest, ", ".join(f"{k} string" for k in [*keys, "md5"]))


def row_checksum(df: DataFrame, text: Column, order_by: Sequence[Column], name: str) -> DataFrame:
    """One row: the sum of the hashes of all (``order_by``, ``text``) pairs with non-null ``text``, as text.

    Takes the same arguments as ``ordered_md5``. Rows are summed up where they
    are, in any order, so no task sees them all. No rows give ``0``.
    """
    row = F.xxhash64(*[c.cast("string") for c in order_by], text).cast("decimal(28,0)")
    total = F.sum(F.when(text.isNotNull(), row))
    return df.agg(F.coalesce(total.cast("string"), F.lit("0")).alias(name))


def key_census(df: DataFrame, payload: str, by: Column, by_name: str) -> DataFrame:
    """(by, key, json_type, count): rows whose object payload has that key and type.

    JSON-null values are not counted; non-object payloads contribute nothing.
    """
    entries = df.select(by.alias(by_name), P.key_entries(P.parse(F.col(payload))).alias("_m"))
    pairs = entries.select(by_name, F.explode("_m").alias("key", "_value"))
    typed = pairs.select(by_name, "key", P.json_type(F.col("_value")).alias("json_type"))
    return (
        typed.where(F.col("json_type") != F.lit("null"))
        .groupBy(by_name, "key", "json_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def key_types(df: DataFrame, payload: str) -> DataFrame:
    """(key, non_null, types): per top-level key, non-null rows and sorted types."""
    per_type = key_census(df, payload, F.lit(0), "_all")
    return per_type.groupBy("key").agg(
        F.sum("count").cast("long").alias("non_null"),
        F.sort_array(F.collect_list("json_type")).alias("types"),
    )


def missing_paths(value: Column, paths: Sequence[Sequence[str]], null_counts: bool) -> Column:
    """True when any path is absent (or, with ``null_counts``, JSON null)."""
    conds = []
    for path in paths:
        got = P.member(value, *path)
        cond = got.isNull()
        if null_counts:
            cond = cond | F.coalesce(F.is_variant_null(got), F.lit(False))
        conds.append(cond)
    result = conds[0]
    for c in conds[1:]:
        result = result | c
    return result


def one_row_join(frames: Sequence[DataFrame]) -> DataFrame:
    """Put one-row aggregates side by side (an equi-join on a constant key)."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    out = keyed[0]
    for f in keyed[1:]:
        out = out.join(f, "_one", "inner")
    return out.drop("_one")


def nest_report(metrics: DataFrame, details: DataFrame, by: str, name: str) -> DataFrame:
    """Each group's detail rows, sorted, as a JSON array column beside its metrics.

    Groups compare null-safely, and a group without details gets ``[]``.
    """
    detail_cols = [c for c in details.columns if c != by]
    nested = details.groupBy(by).agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(*detail_cols)))).alias(name)
    ).withColumnRenamed(by, "_by")
    joined = metrics.join(nested, metrics[by].eqNullSafe(nested["_by"]), "left").drop("_by")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit("[]")))
