"""Jobs over the status-event log: ingest, rejects, histories, audit, merge.

All take the event log in table form (``line_no`` plus the eight text
columns, see ``docmigrate.sources.events``) and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.functions.labels import decode_status
from docmigrate.operators import history as H
from docmigrate.operators.joins import bounded_broadcast
from docmigrate.operators.nest import lookup_label

DATASET_PRIORITY = [("claims", 0), ("applications", 1), ("owapplications", 2)]


class RejectedEventsError(RuntimeError):
    """Raised in strict mode when the event log has unusable rows."""


def ingest_status_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed, usable events; in strict mode any quarantined row fails the job.

    The strict check runs one aggregate over the log before returning.
    """
    typed = H.type_events(raw)
    if strict:
        bad = typed.where(F.col("reject_reason").isNotNull()).limit(1).count()
        if bad:
            raise RejectedEventsError("the status-event log has rows that cannot be used")
    return H.usable_events(typed)


def ingest_report(raw: DataFrame) -> DataFrame:
    """Rows read, usable and quarantined, in one pass."""
    typed = H.type_events(raw)
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("usable"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"),
    )


def status_event_rejects(raw: DataFrame) -> DataFrame:
    """Unusable rows with their reason: (seq, reference, reason)."""
    return H.rejected_events(H.type_events(raw))


def status_histories(raw: DataFrame, chunk_lines: int = H.DEFAULT_CHUNK_LINES) -> DataFrame:
    """One ordered status history per reference: (reference, statusHistory)."""
    return H.build_histories(ingest_status_events(raw), chunk_lines=chunk_lines)


def status_event_audit(raw: DataFrame) -> DataFrame:
    """(seq, reference, rule) for every usable event that breaks a rule."""
    return H.audit_events(ingest_status_events(raw))


def successful_events(raw: DataFrame) -> DataFrame:
    events = ingest_status_events(raw)
    return events.where(H.is_success(F.col("status")))


def status_history_summary(raw: DataFrame) -> DataFrame:
    """Per reference with successful events: counts, first/last status, time span."""
    ok = successful_events(raw).withColumn("_name", decode_status(F.col("status_id")))
    return ok.groupBy("reference").agg(
        F.count(F.lit(1)).alias("events"),
        F.min_by("_name", "seq").alias("first_status"),
        F.max_by("_name", "seq").alias("last_status"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
        F.count_distinct("_name").alias("distinct_statuses"),
    )


def status_history_time_disorder(
    raw: DataFrame, chunk_lines: int = H.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """References whose successful events go back in time along the file.

    ``inversions`` counts adjacent pairs (file order) whose time decreases.
    Pairs are found inside blocks of ``chunk_lines`` lines, then across the
    boundaries of consecutive non-empty blocks, so no window ever spans all
    events of one reference.
    """
    ok = (
        successful_events(raw)
        .where(F.col("changed_at").isNotNull())
        .select("reference", "seq", "changed_at")
        .withColumn("_block", F.floor(F.col("seq") / chunk_lines))
    )
    in_block = Window.partitionBy("reference", "_block").orderBy("seq")
    inner = ok.withColumn("_prev", F.lag("changed_at").over(in_block)).groupBy(
        "reference", "_block"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("changed_at") < F.col("_prev")).alias("_inv"),
        F.min_by("changed_at", "seq").alias("_first"),
        F.max_by("changed_at", "seq").alias("_last"),
    )
    across = Window.partitionBy("reference").orderBy("_block")
    edges = inner.withColumn("_prev_last", F.lag("_last").over(across))
    result = edges.groupBy("reference").agg(
        F.sum("_n").cast("long").alias("events"),
        (
            F.sum("_inv") + F.count_if(F.col("_first") < F.col("_prev_last"))
        ).cast("long").alias("inversions"),
    )
    return result.where(F.col("inversions") > 0)


def resent_events(raw: DataFrame) -> DataFrame:
    """EventIds on more than one row: copies, first/last line, all copies identical.

    Two aggregation levels: copies with equal content collapse first, so a
    hot EventId never needs its rows in one place.
    """
    content = ["PartitionKey", "EventType", "Status", "Payload", "ChangedBy", "ChangedOn"]
    variants = (
        raw.where(F.col("EventId").isNotNull())
        .groupBy("EventId", *content)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("line_no").alias("_first"),
            F.max("line_no").alias("_last"),
        )
    )
    per_event = variants.groupBy(F.col("EventId").alias("event_id")).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
        (F.count(F.lit(1)) == F.lit(1)).alias("identical"),
    )
    return per_event.where(F.col("copies") > 1)


def parent_frames(claim: DataFrame, application: DataFrame) -> dict[str, DataFrame]:
    """The three parent datasets of the merge, with equal rows counted once."""
    return {
        "claims": claim.distinct(),
        "applications": application.where(F.col("type") == F.lit("EE")).distinct(),
        "owapplications": application.where(F.col("type") == F.lit("VV")).distinct(),
    }


def ranked_parents(parents: dict[str, DataFrame], *more: str) -> DataFrame:
    """All parents, with the columns ``more`` and the ``rank`` by which histories go to them, lowest first."""
    frames = [
        parents[dataset].select(
            F.lit(dataset).alias("dataset"),
            "reference",
            "createdAt",
            *more,
            H.owner_rank(F.lit(priority), F.col("createdAt"), parents[dataset].columns).alias("rank"),
        )
        for dataset, priority in DATASET_PRIORITY
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def attach_status_history(
    histories: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    """(dataset, reference, createdAt, statusHistory) for every parent row.

    Each history goes to the first parent with its reference: claims, then
    new-world, then old-world applications; within a dataset the earliest
    ``createdAt`` (ties broken by the rest of the row).
    """
    attached = H.attach_histories(ranked_parents(parents), histories, F.col("rank"))
    return attached.select("dataset", "reference", "createdAt", "statusHistory")


def parent_references(claim: DataFrame, application: DataFrame) -> DataFrame:
    """Every reference that some parent document has."""
    apps = application.where(F.col("type").isin("EE", "VV")).select("reference")
    return claim.select("reference").unionByName(apps).distinct()


def unmatched_status_histories(
    histories: DataFrame,
    claim: DataFrame,
    application: DataFrame,
    known_deleted: DataFrame | None = None,
) -> DataFrame:
    """Histories that no claim or application takes, minus known-deleted keys."""
    deleted = bounded_broadcast(known_deleted) if known_deleted is not None else None
    return H.unmatched_histories(histories, parent_references(claim, application), deleted)


def history_parents(raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per reference of the event log or of a parent, without building any history text.

    ``entries`` is the length of its history, null if the log doesn't have the
    reference; ``parents`` has the number of parents by dataset and ``owner``
    the one that receives the history, both null without a parent.
    """
    entries = ingest_status_events(raw).groupBy("reference").agg(F.count_if(H.is_success(F.col("status"))).alias("entries"))
    union = ranked_parents(parents, "createdBy")
    counts = [F.count_if(F.col("dataset") == d).alias(d) for d, _ in DATASET_PRIORITY]
    found = union.groupBy("reference").agg(
        F.min(F.struct("rank", "dataset", "createdAt", "createdBy")).alias("owner"), *counts
    )
    return entries.join(found, "reference", "full_outer")


def status_history_owners(raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Which parent received each history: (reference, dataset, createdAt, createdBy, passed_over, entries)."""
    others = sum((F.col(d) for d, _ in DATASET_PRIORITY), F.lit(-1))
    return history_parents(raw, parents).where("entries is not null").select(
        "reference", "owner.dataset", "owner.createdAt", "owner.createdBy",
        F.coalesce(others, F.lit(0)).cast("long").alias("passed_over"), "entries",
    )


def status_history_conflicts(raw: DataFrame, parents: dict[str, DataFrame], status_code: DataFrame) -> DataFrame:
    """Parents whose current status isn't that of the last entry of the history they receive.

    Only the last entry, the number of entries and the set of their statuses
    are gathered for each reference; no history is put together.
    """
    ended = successful_events(raw).withColumn("name", decode_status(F.col("status_id"))).groupBy("reference").agg(
        F.max(F.struct("seq", "name", "changed_at")).alias("last"),
        F.count("*").alias("entries"),
        F.collect_set("name").alias("names"),
    )
    owners = ranked_parents(parents, "statusId").groupBy("reference").agg(
        F.min(F.struct("rank", "dataset", "createdAt", "statusId")).alias("owner")
    )
    found = lookup_label(owners.join(ended, "reference").select("*", "owner.*"), status_code)
    return found.where(~F.col("status").eqNullSafe(F.col("last.name"))).select(
        "dataset", "reference", "createdAt", "status",
        F.col("last.name").alias("last_status"),
        F.date_trunc("millisecond", "last.changed_at").alias("last_at"),
        "entries",
        F.coalesce(F.array_contains("names", F.col("status")), F.lit(False)).alias("in_history"),
    )


def status_history_coverage(raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Per dataset: parents and those left with []; plus the log's references and those without a parent."""
    found = history_parents(raw, parents)
    sums = []
    for dataset, _ in DATASET_PRIORITY:
        total = F.coalesce(F.sum(dataset), F.lit(0))
        filled = F.count_if((F.col("owner.dataset") == dataset) & (F.col("entries") > 0))
        sums.append(F.struct(F.lit(dataset).alias("dataset"), total.alias("total"), (total - filled).alias("empty")))
    sums.append(F.struct(
        F.lit("unmatched").alias("dataset"),
        F.count("entries").alias("total"),
        F.count_if(F.col("entries").isNotNull() & F.col("owner").isNull()).alias("empty"),
    ))
    return found.agg(F.array(*sums).alias("rows")).selectExpr("inline(rows)")
