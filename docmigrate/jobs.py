"""One function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the source tables as ``<name>.parquet``. Each function
reads what it needs, runs the job lazily and returns the result DataFrame;
nothing is collected to the driver. Jobs with a side effect (writing a
collection) name their output folder in an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docmigrate.plans import acceptance as AC
from docmigrate.plans import checks as CK
from docmigrate.plans import document_files as DF
from docmigrate.plans import document_reports as DR
from docmigrate.plans import exports as EX
from docmigrate.plans import links as LK
from docmigrate.plans import migration as MG
from docmigrate.plans import overflow as OV
from docmigrate.plans import reconcile as RC
from docmigrate.plans import redaction as RD
from docmigrate.plans import reports as RP
from docmigrate.plans import status_events as SE
from docmigrate.plans import timeline as TL
from docmigrate.session import ensure_checkpoint_dir, run_concurrently, scratch_path
from docmigrate.sources import documents as DOC
from docmigrate.sources.events import read_status_event_table
from docmigrate.sources.tables import read_table
from docmigrate.streaming import status_stream as ST


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_status_event_table(spark, source_dir)


def _parents(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return SE.parent_frames(read_table(spark, source_dir, "claim"), read_table(spark, source_dir, "application"))


def _histories(spark: SparkSession, source_dir: str) -> DataFrame:
    return SE.status_histories(_events(spark, source_dir))


# --- status-event log -------------------------------------------------------


def status_event_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, usable events of the log (unusable rows are quarantined)."""
    return SE.ingest_status_events(_events(spark, source_dir))


def status_event_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-log rows the merge cannot use, with the reason."""
    return SE.status_event_rejects(_events(spark, source_dir))


def status_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ordered status history per entity reference."""
    return _histories(spark, source_dir)


def status_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with an unexpected type, failed status, a note or a bad time."""
    return SE.status_event_audit(_events(spark, source_dir))


def status_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, first and last status and time span of each history."""
    return SE.status_history_summary(_events(spark, source_dir))


def status_history_time_disorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histories whose file order disagrees with their event times."""
    return SE.status_history_time_disorder(_events(spark, source_dir))


def resent_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """EventIds that occur on more than one log row."""
    return SE.resent_events(_events(spark, source_dir))


def attach_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status histories handed to claims, then new-world, then old-world applications."""
    claim = read_table(spark, source_dir, "claim")
    application = read_table(spark, source_dir, "application")
    return SE.attach_status_history(
        _histories(spark, source_dir), SE.parent_frames(claim, application)
    )


def unmatched_status_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histories whose reference matches no claim or application."""
    claim = read_table(spark, source_dir, "claim")
    application = read_table(spark, source_dir, "application")
    return SE.unmatched_status_histories(_histories(spark, source_dir), claim, application)


def status_history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parents left without history per dataset, and unmatched history keys."""
    return SE.status_history_coverage(_events(spark, source_dir), _parents(spark, source_dir))


def status_history_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which dataset and parent received each status history."""
    return SE.status_history_owners(_events(spark, source_dir), _parents(spark, source_dir))


# --- exports --------------------------------------------------------------------


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def claim_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims as documents with status, cleaned payload, herd and update history."""
    return EX.claim_documents(*_t(spark, source_dir, "claim", "status_code", "herd", "claim_update_history"))


def new_application_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """New-world applications with embedded histories, redaction request and flags."""
    return EX.new_application_documents(*_t(
        spark, source_dir, "application", "status_code", "application_update_history",
        "contact_history", "application_redact", "flag",
    ))


def old_application_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old-world applications with the fourteen-key payload and merged update history."""
    return EX.old_application_documents(*_t(
        spark, source_dir, "application", "status_code", "application_update_history",
        "claim_update_history", "contact_history", "application_redact", "flag",
    ))


def herd_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every herd version as a document."""
    return EX.herd_documents(read_table(spark, source_dir, "herd"))


def payment_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment requests with null-stripped payloads."""
    return EX.payment_documents(read_table(spark, source_dir, "payment"))


def comms_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message log with renamed address key and replaced attachment bodies."""
    return EX.comms_documents(read_table(spark, source_dir, "message_log"))


def comms_payload_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which message-log rows the comms export edits."""
    return EX.comms_payload_edits(read_table(spark, source_dir, "message_log"))


def exported_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags embedded in both application exports, flattened."""
    new_docs = new_application_documents(spark, source_dir)
    old_docs = old_application_documents(spark, source_dir)
    return EX.exported_flags(new_docs, old_docs, read_table(spark, source_dir, "flag"))


# --- checks ---------------------------------------------------------------------


def status_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status names in document form."""
    return CK.status_labels(read_table(spark, source_dir, "status_code"))


def herd_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims naming a herd version that does not exist."""
    return CK.herd_lookup_misses(*_t(spark, source_dir, "claim", "herd"))


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose application is missing."""
    return CK.orphan_claims(*_t(spark, source_dir, "claim", "application"))


def orphan_update_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update-history rows that no exported document carries."""
    return CK.orphan_update_history(*_t(
        spark, source_dir, "application_update_history", "claim_update_history", "claim", "application"
    ))


def dropped_redaction_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redaction requests left out because only the first one is embedded."""
    return CK.dropped_redaction_requests(read_table(spark, source_dir, "application_redact"))


def invalid_update_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows updated before they were created."""
    return CK.invalid_update_dates(*_t(spark, source_dir, "application", "claim", "payment", "message_log"))


def unattached_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags whose application is in neither application export."""
    return CK.unattached_flags(*_t(spark, source_dir, "flag", "application"))


def invalid_claim_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose payload amount is not a JSON number."""
    return CK.invalid_claim_amounts(read_table(spark, source_dir, "claim"))


def duplicate_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References repeated among applications or claims."""
    return CK.duplicate_references(*_t(spark, source_dir, "application", "claim"))


def orphan_herds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herd versions whose application is missing."""
    return CK.orphan_herds(*_t(spark, source_dir, "herd", "application"))


def herd_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing herd fields and orphan count."""
    return CK.herd_quality(*_t(spark, source_dir, "herd", "application"))


def claims_per_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per application reference named by the claims."""
    return CK.claims_per_application(read_table(spark, source_dir, "claim"))


def application_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per new-world application, zeros included."""
    return CK.application_claim_counts(*_t(spark, source_dir, "application", "claim"))


def herds_per_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herd versions per application reference."""
    return CK.herds_per_application(read_table(spark, source_dir, "herd"))


def herds_per_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herd versions per species."""
    return CK.herds_per_species(read_table(spark, source_dir, "herd"))


def claims_per_herd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per herd id and version named in the payloads."""
    return CK.claims_per_herd(read_table(spark, source_dir, "claim"))


# --- reports --------------------------------------------------------------------


def application_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-type application profile."""
    return RP.application_metrics(read_table(spark, source_dir, "application"))


def claim_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row claim profile."""
    return RP.claim_metrics(read_table(spark, source_dir, "claim"))


def application_key_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload keys and value types per application type."""
    return RP.application_key_census(read_table(spark, source_dir, "application"))


def claim_key_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload keys and value types per claim type."""
    return RP.claim_key_census(read_table(spark, source_dir, "claim"))


def application_key_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payload key of applications: non-null rows and value types."""
    return RP.application_key_types(read_table(spark, source_dir, "application"))


def application_missing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications lacking required payload fields, per type."""
    return RP.application_missing_fields(read_table(spark, source_dir, "application"))


def claim_missing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims lacking required payload fields, per claim type."""
    return RP.claim_missing_fields(read_table(spark, source_dir, "claim"))


def flag_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row flag profile with a checksum of all notes."""
    return RP.flag_metrics(read_table(spark, source_dir, "flag"))


def payment_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row payment profile."""
    return RP.payment_metrics(read_table(spark, source_dir, "payment"))


def comms_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row message-log profile."""
    return RP.comms_metrics(read_table(spark, source_dir, "message_log"))


# --- loads, round trips and reconciliation ------------------------------------------


HERD_DOCUMENT_DDL = (
    "id string, version int, applicationReference string, name string, cph string, "
    "reasons array<string>, isCurrent boolean, species string, createdAt timestamp, "
    "updatedAt timestamp, createdBy string, updatedBy string"
)


def full_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export every collection, merge status histories and replace each target collection.

    ``target_dir`` defaults to a fresh folder below the session's checkpoint
    folder. Returns the document count of each committed collection.
    """
    target = target_dir or scratch_path(spark, "migration")
    return MG.run_migration(spark, source_dir, target)


def reload_collection(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace the herds collection with a fresh export and read it back."""
    target = target_dir or scratch_path(spark, "herds")
    DOC.replace_collection(herd_documents(spark, source_dir), target)
    return DOC.read_collection(spark, target)


def read_exported_documents(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the herd export as JSON documents with date wrappers, then read them back."""
    folder = path or scratch_path(spark, "herd-documents")
    DOC.write_documents(herd_documents(spark, source_dir), folder)
    return DOC.read_documents(spark, folder, StructType.fromDDL(HERD_DOCUMENT_DDL))


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source-side and target-side reports compared; every mismatching metric."""
    ensure_checkpoint_dir(spark)
    tables = MG.read_sources(spark, source_dir)
    # The target side is the migrated state: exports with the event-log
    # histories merged in. The nested collections and the histories feed
    # several target-side reports; materialise them once in the shared
    # checkpoint folder. The flat ones are cheap row maps whose unused
    # payload columns the optimizer prunes away.
    collections = MG.export_collections(tables)
    raw_events = _events(spark, source_dir)
    shared = {n: collections[n].checkpoint for n in ("claims", "applications", "owapplications")}
    shared["histories"] = SE.status_histories(raw_events).checkpoint
    done = run_concurrently(spark, shared)
    histories = done.pop("histories")
    collections.update(done)
    merged = MG.merge_status_history(collections, histories)
    # Ranking owners reads all three nested sets; stage the merged sets once
    # so that no report repeats it.
    merged.update(run_concurrently(spark, {n: merged[n].checkpoint for n in RC.HISTORY_SETS}))
    unmatched = SE.unmatched_status_histories(histories, tables["claim"], tables["application"])
    return RC.reconcile_reports(tables, merged, histories, unmatched)


# --- streaming ----------------------------------------------------------------------


def stream_status_histories(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the incremental history merge over the event log until it is caught up.

    ``state_dir`` keeps the stream's progress; running again with the same
    folder resumes from the last processed file.
    """
    state = state_dir or scratch_path(spark, "status-stream")
    query = ST.start_status_history_stream(spark, f"{source_dir}/status_event*.parquet", state)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError("the status-history stream failed") from None
    return ST.current_histories(spark, state)


def application_payload_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application type: missing fields, payload nullability and key statistics."""
    return RP.application_payload_profile(read_table(spark, source_dir, "application"))


def claim_payload_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claim type: missing fields, payload nullability and key statistics."""
    return RP.claim_payload_profile(read_table(spark, source_dir, "claim"))


def embedded_record_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child records of the source tables against those embedded in the migrated documents."""
    tables = MG.read_sources(spark, source_dir)
    return RC.embedded_record_balance(tables, MG.export_collections(tables))


def document_log_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document-generation log as documents."""
    return EX.document_log_documents(read_table(spark, source_dir, "document_log"))


def message_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated messages as documents, in creation order."""
    return EX.message_documents(read_table(spark, source_dir, "message_generate"))


def document_log_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals, time profiles and checksums of the document-generation log."""
    return RP.document_log_metrics(read_table(spark, source_dir, "document_log"))


def message_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals, time profiles and checksums of the generated messages."""
    return RP.message_metrics(read_table(spark, source_dir, "message_generate"))


def status_history_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and applications whose status disagrees with the end of their history."""
    return SE.status_history_conflicts(
        _events(spark, source_dir), _parents(spark, source_dir), read_table(spark, source_dir, "status_code")
    )


def link_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim and herd counts per application, species and herd, in the source and in the documents."""
    return LK.link_count_reconciliation(
        *_t(spark, source_dir, "claim", "herd", "application"), claim_documents(spark, source_dir), herd_documents(spark, source_dir)
    )


def load_generation_logs(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace the collections of the document log and the generated messages, and read them back."""
    target = target_dir or scratch_path(spark, "generation-logs")
    return DF.load_generation_logs(*_t(spark, source_dir, "document_log", "message_generate"), target)


def generation_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document log and generated messages, in the source and as loaded documents."""
    return DR.generation_log_report(
        *_t(spark, source_dir, "document_log", "message_generate"), load_generation_logs(spark, source_dir)
    )


def document_payload_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload statistics of the migrated application and claim documents."""
    return DR.document_payload_profile(
        claim_documents(spark, source_dir), new_application_documents(spark, source_dir), old_application_documents(spark, source_dir)
    )


def link_count_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, species and herds by their number of claims or herds, with running totals."""
    return LK.link_count_ranking(*_t(spark, source_dir, "claim", "herd"))


def migration_acceptance(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load every collection and check the written ones against the source, within bounds."""
    load = MG.load_collections(spark, source_dir, target_dir or scratch_path(spark, "migration"))
    return AC.migration_acceptance(load.tables, load.collections, load.unmatched)


def unredacted_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that still hold personal data although the redaction of their application succeeded."""
    places = {
        "application": ("reference", "reference"), "claim": ("reference", "applicationReference"),
        "contact_history": ("id", "applicationReference"), "document_log": ("id", "reference"),
        "message_log": ("id", "agreementReference"), "message_generate": ("id", "agreementReference"),
    }
    records = {name: (read_table(spark, source_dir, name), *columns) for name, columns in places.items()}
    redact, payment, claim = _t(spark, source_dir, "application_redact", "payment", "claim")
    return RD.unredacted_records(redact, records, payment, claim)


def application_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything that happened to each application, in order, from all source tables."""
    tables = {name: read_table(spark, source_dir, name) for name in [*TL.APPLICATION_RECORDS, "payment"]}
    return TL.application_timeline(tables, _events(spark, source_dir))


def overflow_documents(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, size: int = OV.DEFAULT_SIZE
) -> DataFrame:
    """Load documents with at most ``size`` entries in each history; the rest, in overflow documents, is returned."""
    target = target_dir or scratch_path(spark, "short-documents")
    return OV.write_with_overflow(MG.read_sources(spark, source_dir), _events(spark, source_dir), target, size)
