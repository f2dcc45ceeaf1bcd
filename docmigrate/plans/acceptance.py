"""Whether a loaded migration may go live: figures of the written collections against the source, within bounds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions.times import epoch_millis_decimal
from docmigrate.operators.bounds import within

# How far a figure may lie from the expected one, by check.
BOUNDS = {
    "rows": 0.0,
    "mean_created": 1.0,  # milliseconds
    "mean_updated": 1.0,
    "references": 0.0,
    "without_history": 0.01,  # share of the documents
    "unmatched": 0.0,
}

# The source table of each collection that has a document for every row.
ROW_COLLECTIONS = {
    "herds": "herd", "paymentrequests": "payment", "commsrequests": "message_log",
    "documentlog": "document_log", "messagegeneration": "message_generate",
}
# The source table of each collection with histories, and the type of its rows.
HISTORY_COLLECTIONS = {"claims": ("claim", None), "applications": ("application", "EE"), "owapplications": ("application", "VV")}


def _figures(df: DataFrame, collection: str, **checks: Column) -> DataFrame:
    """(collection, check, value) of several aggregates, from one scan."""
    rows = [F.struct(F.lit(name).alias("check"), value.cast("double").alias("value")) for name, value in checks.items()]
    return df.agg(F.array(*rows).alias("rows")).select(F.lit(collection).alias("collection"), F.inline("rows"))


def _mean_micros(column: str) -> Column:
    """Mean epoch milliseconds, microseconds included."""
    return F.avg(F.unix_micros(column).cast("decimal(28,0)")).cast("double") / 1000


def source_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(collection, check, value): what the collections should show."""
    found = [
        _figures(
            tables[table], name, rows=F.count("*"), mean_created=_mean_micros("createdAt"), mean_updated=_mean_micros("updatedAt")
        )
        for name, table in ROW_COLLECTIONS.items()
    ]
    for name, (table, kind) in HISTORY_COLLECTIONS.items():
        rows = tables[table] if kind is None else tables[table].where(F.col("type") == kind)
        found.append(_figures(rows, name, references=F.count_distinct("reference"), without_history=F.lit(0)))
    none = tables["claim"].sparkSession.createDataFrame([("status_histories", "unmatched", 0.0)], found[0].schema)
    return reduce(DataFrame.unionByName, [*found, none])


def collection_figures(collections: Mapping[str, DataFrame], unmatched: DataFrame) -> DataFrame:
    """(collection, check, value): what the written collections show."""
    found = [
        _figures(
            collections[name], name, rows=F.count("*"),
            mean_created=F.avg(epoch_millis_decimal(F.col("createdAt"))), mean_updated=F.avg(epoch_millis_decimal(F.col("updatedAt"))),
        )
        for name in ROW_COLLECTIONS
    ]
    bare = F.coalesce(F.json_array_length("statusHistory"), F.lit(0)) == 0
    for name in HISTORY_COLLECTIONS:
        share = F.coalesce(F.try_divide(F.count_if(bare), F.count("*")), F.lit(0))
        found.append(_figures(collections[name], name, references=F.count_distinct("reference"), without_history=share))
    return reduce(DataFrame.unionByName, [*found, _figures(unmatched, "status_histories", unmatched=F.count("*"))])


def migration_acceptance(
    tables: Mapping[str, DataFrame],
    collections: Mapping[str, DataFrame],
    unmatched: DataFrame,
    bounds: Mapping[str, float] | None = None,
) -> DataFrame:
    """(collection, check, expected, actual, bound, passed), one row per collection and check.

    Row counts and mean times of the collections that copy a table, distinct
    references and the share without a history of claims and applications, and
    histories that found no owner. ``bounds`` replaces some of ``BOUNDS``. A
    mean over no times is null; it passes only against another null.
    """
    limits = {**BOUNDS, **(bounds or {})}
    unknown = set(limits) - set(BOUNDS)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    bound = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in (pair[0], float(pair[1]))]), F.col("check"))
    expected = source_figures(tables).withColumnRenamed("value", "expected")
    actual = collection_figures(collections, unmatched).withColumnRenamed("value", "actual")
    return expected.join(actual, ["collection", "check"]).withColumn("bound", bound).withColumn(
        "passed", within(F.col("expected"), F.col("actual"), F.col("bound"))
    )
