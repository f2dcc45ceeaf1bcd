"""Documents kept small: histories beyond a number of entries continue in overflow documents.

No step puts a whole history together, so its length has no limit.
"""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.operators import history as H
from docmigrate.operators import nest as N
from docmigrate.operators.ranking import number_rows
from docmigrate.plans import exports as EX
from docmigrate.plans import status_events as SE
from docmigrate.session import ensure_checkpoint_dir, run_concurrently
from docmigrate.sources.documents import read_collection, replace_collection

DEFAULT_SIZE = 25
MEMBER = ["collection", "reference", "member"]
# What orders the entries of a member; those that it doesn't use are null.
ORDER = ["line", "time", "id", "element"]


def member_entries(children: N.Children) -> DataFrame:
    """(reference, member, line, time, id, element): one row for each entry that ``embed_many`` would embed."""
    *time, number = children.order_by
    return children.child.select(
        F.col(children.key).alias("reference"), F.lit(children.name).alias("member"), F.lit(None).cast("long").alias("line"),
        (time[0] if time else F.lit(None).cast("timestamp")).alias("time"), number.alias("id"), children.entry.alias("element"),
    )


def status_entries(raw_events: DataFrame) -> DataFrame:
    """The entries of all status histories, in the same form."""
    entries = H.history_entries(SE.ingest_status_events(raw_events)).where("entry is not null")
    return entries.select(
        "reference", F.lit("statusHistory").alias("member"), F.col("seq").alias("line"), F.lit(None).cast("timestamp").alias("time"),
        F.lit(None).cast("string").alias("id"), F.col("entry").alias("element"),
    )


def all_entries(tables: dict[str, DataFrame], raw_events: DataFrame) -> DataFrame:
    """The entries of every member with the collection whose documents have them."""
    parents = SE.parent_frames(tables["claim"], tables["application"])
    names = [name for name, _ in SE.DATASET_PRIORITY]
    homes = reduce(DataFrame.unionByName, [
        parents[name].select(F.lit(i).alias("place"), "reference") for i, name in enumerate(names)
    ]).distinct()
    owners = homes.groupBy("reference").agg(F.min("place").alias("place"))
    updates, claim_updates = tables["application_update_history"], tables["claim_update_history"]
    members = [
        (member_entries(EX.update_history(claim_updates, "reference")), homes.where("place = 0")),
        (member_entries(EX.update_history(updates, "applicationReference")), homes.where("place = 1")),
        (member_entries(EX.old_update_history(updates, claim_updates)), homes.where("place = 2")),
        (member_entries(EX.contact_history(tables["contact_history"])), homes.where("place > 0")),
        (member_entries(EX.flags(tables["flag"])), homes.where("place > 0")),
        (status_entries(raw_events), owners),
    ]
    placed = reduce(DataFrame.unionByName, [entries.join(own, "reference") for entries, own in members])
    return placed.withColumn("collection", F.array(*map(F.lit, names))[F.col("place")]).drop("place")


def overflow_pages(entries: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """(collection, reference, member, page, first, elements): what exceeds the first ``size`` entries of each member.

    Each page has up to ``size`` entries as a JSON array; ``first`` is the position
    of its first one in the whole member. Only members that are too long are sorted.
    """
    long = entries.groupBy(*MEMBER).agg(F.count("*").alias("n")).where(F.col("n") > size).drop("n")
    numbered = number_rows(entries.join(long, MEMBER, "left_semi"), MEMBER, [F.col(c).asc_nulls_last() for c in ORDER])
    page = F.floor((F.col("position") - 1) / size)
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("position", "element"))), lambda x: x["element"])
    pages = numbered.withColumn("page", page).where("page > 0").groupBy(*MEMBER, "page").agg(
        F.min("position").cast("long").alias("first"), F.concat(F.lit("["), F.array_join(in_order, ","), F.lit("]")).alias("elements")
    )
    return pages.select(*MEMBER, "page", "first", "elements")


def short_documents(tables: dict[str, DataFrame], raw_events: DataFrame, size: int = DEFAULT_SIZE) -> dict[str, DataFrame]:
    """Claims and applications with at most ``size`` entries in each history."""
    t = tables
    children = [t["contact_history"], t["application_redact"], t["flag"]]
    sets = {
        "claims": EX.claim_documents(t["claim"], t["status_code"], t["herd"], t["claim_update_history"], limit=size),
        "applications": EX.new_application_documents(
            t["application"], t["status_code"], t["application_update_history"], *children, limit=size
        ),
        "owapplications": EX.old_application_documents(
            t["application"], t["status_code"], t["application_update_history"], t["claim_update_history"], *children, limit=size
        ),
    }
    lines = F.floor(F.col("line") / H.DEFAULT_CHUNK_LINES)
    entries = status_entries(raw_events)
    sets["histories"] = N.embed_many(entries, "reference", F.col("element"), [F.col("line")], "statusHistory", lines, size)
    # Each set is read several times below.
    staged = run_concurrently(entries.sparkSession, {name: df.checkpoint for name, df in sets.items()})
    histories = staged.pop("histories")
    return H.attach_to_documents([(name, staged[name]) for name, _ in SE.DATASET_PRIORITY], histories)


def write_with_overflow(tables: dict[str, DataFrame], raw_events: DataFrame, target: str, size: int = DEFAULT_SIZE) -> DataFrame:
    """Replace the three collections by short documents and ``overflow`` by their further pages, which are returned."""
    spark = raw_events.sparkSession
    ensure_checkpoint_dir(spark)
    sets = short_documents(tables, raw_events, size) | {"overflow": overflow_pages(all_entries(tables, raw_events), size)}
    run_concurrently(spark, {name: partial(replace_collection, df, os.path.join(target, name)) for name, df in sets.items()})
    return read_collection(spark, os.path.join(target, "overflow"))
