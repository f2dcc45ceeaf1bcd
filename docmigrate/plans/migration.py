"""The end-to-end migration: export, merge status histories, load, report.

``export_collections`` builds every document set lazily from the source
tables; ``merge_status_history`` attaches the event-log histories;
``run_migration`` replaces each target collection (staged, then committed),
writes the unmatched histories and the quarantined event rows, and runs
both sides' reports over what was committed.
"""

from __future__ import annotations

import os
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docmigrate.operators import history as H
from docmigrate.plans import exports as EX
from docmigrate.plans import status_events as SE
from docmigrate.plans.reconcile import reconcile_reports
from docmigrate.sources.documents import publish_documents, read_collection, replace_collection
from docmigrate.sources.events import read_optional, read_status_event_table
from docmigrate.session import ensure_checkpoint_dir, run_concurrently
from docmigrate.sources.tables import read_table

SOURCE_TABLES = [
    "application", "claim", "status_code", "herd", "application_update_history",
    "claim_update_history", "contact_history", "application_redact", "flag", "payment",
    "message_log",
]

# Loaded only where the source has them.
OPTIONAL_TABLES = ["document_log", "message_generate"]

# Collections written in creation order.
ORDERED_BY_CREATION = {"paymentrequests"}


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = {n: read_table(spark, source_dir, n) for n in SOURCE_TABLES}
    for name in OPTIONAL_TABLES:
        table = read_optional(partial(read_table, spark, source_dir, name), lambda: None)
        if table is not None:
            tables[name] = table
    return tables


def export_collections(
    t: dict[str, DataFrame], claim_dates: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Every target collection as a lazy DataFrame, before the history merge."""
    collections = {
        "claims": EX.claim_documents(t["claim"], t["status_code"], t["herd"], t["claim_update_history"]),
        "applications": EX.new_application_documents(
            t["application"], t["status_code"], t["application_update_history"],
            t["contact_history"], t["application_redact"], t["flag"],
        ),
        "owapplications": EX.old_application_documents(
            t["application"], t["status_code"], t["application_update_history"],
            t["claim_update_history"], t["contact_history"], t["application_redact"], t["flag"],
            claim_dates,
        ),
        "herds": EX.herd_documents(t["herd"]),
        "paymentrequests": EX.payment_documents(t["payment"]),
        "commsrequests": EX.comms_documents(t["message_log"]),
    }
    if "document_log" in t:
        collections["documentlog"] = EX.document_log_documents(t["document_log"])
    if "message_generate" in t:
        collections["messagegeneration"] = EX.message_documents(t["message_generate"])
    return collections


def merge_status_history(
    collections: dict[str, DataFrame], histories: DataFrame
) -> dict[str, DataFrame]:
    """Attach histories to claims, then new-world, then old-world applications.

    Every other collection is marked ``migratedRecord = true`` unchanged.
    """
    merged = H.attach_to_documents(
        [(n, collections[n]) for n in ("claims", "applications", "owapplications")], histories
    )
    out = dict(merged)
    for name, df in collections.items():
        if name not in out:
            out[name] = df.withColumn("migratedRecord", F.lit(True))
    return out


class Load(NamedTuple):
    """What a migration has read and written."""

    tables: dict[str, DataFrame]
    histories: DataFrame
    unmatched: DataFrame
    collections: dict[str, DataFrame]  # the committed versions, read back
    written: dict[str, Observation]  # documents of each collection, counted while written


def load_collections(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    known_deleted: DataFrame | None = None,
    claim_dates: DataFrame | None = None,
    fmt: str = "parquet",
) -> Load:
    """Export, merge, and replace every collection under ``target_dir``.

    Also publishes ``unmatched_status_histories``, ``status_event_rejects``
    and the event-log ingest counts as JSON documents.
    """
    ensure_checkpoint_dir(spark)
    tables = read_sources(spark, source_dir)
    raw_events = read_status_event_table(spark, source_dir)
    # Histories and the three parent collections feed several joins and
    # writes; each is materialised once in the shared checkpoint folder,
    # which also cuts the lineage a lost executor would have to replay.
    collections = export_collections(tables, claim_dates)
    shared = {"histories": SE.status_histories(raw_events)}
    shared.update({n: collections[n] for n in ("claims", "applications", "owapplications")})
    done = run_concurrently(spark, {n: df.checkpoint for n, df in shared.items()})
    histories = done.pop("histories")
    collections.update(done)
    merged = merge_status_history(collections, histories)
    observed = {}
    loads = {}
    for name, df in merged.items():
        if name in ORDERED_BY_CREATION:
            df = df.orderBy(F.col("createdAt").asc_nulls_last())
        # Count the documents while they are written, with no second pass.
        observed[name] = Observation(f"written-{name}")
        counted = df.observe(observed[name], F.count(F.lit(1)).alias("documents"))
        loads[name] = partial(replace_collection, counted, os.path.join(target_dir, name), fmt=fmt)
    unmatched = SE.unmatched_status_histories(
        histories, tables["claim"], tables["application"], known_deleted
    )
    loads["unmatched_status_histories"] = partial(
        publish_documents, unmatched, os.path.join(target_dir, "unmatched_status_histories"),
        ["statusHistory"],
    )
    loads["status_event_rejects"] = partial(
        publish_documents, SE.status_event_rejects(raw_events),
        os.path.join(target_dir, "status_event_rejects"),
    )
    loads["status_event_ingest_report"] = partial(
        publish_documents, SE.ingest_report(raw_events),
        os.path.join(target_dir, "status_event_ingest_report"),
    )
    # Every collection is staged and committed on its own, so the loads are
    # independent and run side by side; a failed one keeps its old version.
    run_concurrently(spark, loads)
    # Read back, so that whatever checks the collections checks the load itself.
    loaded = {name: read_collection(spark, os.path.join(target_dir, name), fmt=fmt) for name in merged}
    return Load(tables, histories, unmatched, loaded, observed)


def run_migration(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    known_deleted: DataFrame | None = None,
    claim_dates: DataFrame | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Load every collection, then compare both sides' reports.

    Every metric of the committed collections that differs from the source
    side is published for review as ``report_mismatches``. Returns
    (collection, documents), counted while each committed version (and the
    mismatch set) was written.
    """
    load = load_collections(spark, source_dir, target_dir, known_deleted, claim_dates, fmt)
    observed = {**load.written, "report_mismatches": Observation("report-mismatches")}
    mismatches = reconcile_reports(load.tables, load.collections, load.histories, load.unmatched).observe(
        observed["report_mismatches"], F.count(F.lit(1)).alias("documents")
    )
    publish_documents(mismatches, os.path.join(target_dir, "report_mismatches"))
    written = [(name, int(obs.get["documents"])) for name, obs in observed.items()]
    return spark.createDataFrame(written, "collection string, documents bigint")
