"""Migration reports over source tables (or over exported documents).

Each report is one small DataFrame. The same report functions run on both
sides of the move; ``plans.reconcile`` puts the two side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.functions.labels import recode_claim_type
from docmigrate.operators import profile as PR

# ``ordered_md5`` or its parallel stand-in ``row_checksum``.
Checksum = Callable[..., DataFrame]

# Required payload paths of applications.
APPLICATION_REQUIRED = [
    ["reference"], ["declaration"], ["offerStatus"], ["confirmCheckDetails"],
    ["organisation", "crn"], ["organisation", "sbi"], ["organisation", "name"],
    ["organisation", "email"], ["organisation", "address"], ["organisation", "orgEmail"],
    ["organisation", "userType"], ["organisation", "farmerName"],
]
# Required payload paths of claims.
CLAIM_REQUIRED = [
    ["amount"], ["vetsName"], ["claimType"], ["dateOfVisit"], ["testResults"],
    ["dateOfTesting"], ["laboratoryURN"], ["vetRCVSNumber"], ["typeOfLivestock"],
    ["reviewTestResults"],
]
# Claim status codes reported by name: metric -> statusId.
CLAIM_STATUS_METRICS = {
    "total_in_check": 5,
    "total_ready_to_pay": 9,
    "total_paid": 8,
    "total_rejected": 10,
    "total_on_hold": 11,
    "total_recc_pay": 12,
    "total_recc_reject": 13,
}


def _invalid_update(df: DataFrame):
    return F.coalesce(F.col("updatedAt") < F.col("createdAt"), F.lit(False))


def application_metrics(application: DataFrame) -> DataFrame:
    """Per type: totals, repeated references, time profile, lengths, bad dates, flags."""
    per_ref = application.groupBy("type", "reference").agg(
        F.count(F.lit(1)).alias("_rows"),
        *PR.time_parts("createdAt", "_c"),
        *PR.time_parts("updatedAt", "_u"),
        F.count_if(_invalid_update(application)).alias("_bad"),
        F.count_if(F.col("claimed")).alias("_claimed"),
        F.count_if(F.col("eligiblePiiRedaction")).alias("_pii"),
    ).withColumn("_len", F.length("reference"))
    return per_ref.groupBy("type").agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicates"),
        *PR.time_profile("_c", "first_created_application", "last_created_application", "avg_ts_epoch_created"),
        *PR.time_profile("_u", "first_updated_application", "last_updated_application", "avg_ts_epoch_updated"),
        F.min("_len").cast("int").alias("min_reference_length"),
        (F.sum(F.col("_len") * F.col("_rows")) / F.sum("_rows")).cast("double").alias("avg_reference_length"),
        F.max("_len").cast("int").alias("max_reference_length"),
        F.sum("_bad").cast("long").alias("invalid_update_date"),
        F.sum("_claimed").cast("long").alias("claimed"),
        F.sum("_pii").cast("long").alias("eligible_pii_redaction"),
    )


def amount_is_number(value) -> "F.Column":
    return F.coalesce(P.json_type(P.member(value, "amount")) == F.lit("number"), F.lit(False))


def claim_metrics(claim: DataFrame) -> DataFrame:
    """One row: totals by type and status, repeats, time profile, lengths, bad values."""
    v = P.parse(F.col("data"))
    status_counts = [
        F.count_if(F.col("statusId") == F.lit(code)).alias(f"_{name}")
        for name, code in CLAIM_STATUS_METRICS.items()
    ]
    known = F.col("statusId").isin(*CLAIM_STATUS_METRICS.values())
    per_ref = claim.groupBy("reference").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("type").eqNullSafe(F.lit("E"))).alias("_follow"),
        *status_counts,
        F.count_if(~F.coalesce(known, F.lit(False))).alias("_other"),
        *PR.time_parts("createdAt", "_c"),
        *PR.time_parts("updatedAt", "_u"),
        F.count_if(_invalid_update(claim)).alias("_bad"),
        F.count_if(~amount_is_number(v)).alias("_amount"),
    ).withColumn("_len", F.length("reference"))
    return per_ref.agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicates"),
        (F.sum("_rows") - F.sum("_follow")).cast("long").alias("total_reviews"),
        F.sum("_follow").cast("long").alias("total_follow_ups"),
        *[F.sum(f"_{name}").cast("long").alias(name) for name in CLAIM_STATUS_METRICS],
        F.sum("_other").cast("long").alias("total_other_statuses"),
        *PR.time_profile("_c", "first_created_claim", "last_created_claim", "avg_ts_epoch_created"),
        *PR.time_profile("_u", "first_updated_claim", "last_updated_claim", "avg_ts_epoch_updated"),
        F.min("_len").cast("int").alias("min_reference_length"),
        (F.sum(F.col("_len") * F.col("_rows")) / F.sum("_rows")).cast("double").alias("avg_reference_length"),
        F.max("_len").cast("int").alias("max_reference_length"),
        F.sum("_bad").cast("long").alias("invalid_update_date"),
        F.sum("_amount").cast("long").alias("invalid_claim_amount"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in _COUNT_COLUMNS else F.col(c)
          for c in _CLAIM_METRIC_COLUMNS]
    )


_CLAIM_METRIC_COLUMNS = [
    "total_rows", "duplicates", "total_reviews", "total_follow_ups", *CLAIM_STATUS_METRICS,
    "total_other_statuses", "first_created_claim", "last_created_claim", "avg_ts_epoch_created",
    "first_updated_claim", "last_updated_claim", "avg_ts_epoch_updated", "min_reference_length",
    "avg_reference_length", "max_reference_length", "invalid_update_date", "invalid_claim_amount",
]
_COUNT_COLUMNS = {
    "total_rows", "duplicates", "total_reviews", "total_follow_ups", *CLAIM_STATUS_METRICS,
    "total_other_statuses", "invalid_update_date", "invalid_claim_amount",
}


def application_key_census(application: DataFrame) -> DataFrame:
    return PR.key_census(application, "data", F.col("type"), "type")


def claim_key_census(claim: DataFrame) -> DataFrame:
    return PR.key_census(claim, "data", recode_claim_type(F.col("type")), "claim_type")


def application_key_types(application: DataFrame) -> DataFrame:
    return PR.key_types(application, "data")


def _missing_fields(df: DataFrame, by, by_name: str, paths) -> DataFrame:
    v = P.parse(F.col("data"))
    has_payload = F.col("data").isNotNull()
    return df.select(by.alias(by_name), v.alias("_v"), has_payload.alias("_has")).groupBy(by_name).agg(
        F.count_if(PR.missing_paths(F.col("_v"), paths, True)).alias("missing"),
        F.count_if(F.col("_has") & PR.missing_paths(F.col("_v"), paths, False)).alias("missing_keys"),
        F.count_if(~F.col("_has")).alias("data_null"),
        F.count_if(F.col("_has")).alias("data_not_null"),
    )


def application_missing_fields(application: DataFrame) -> DataFrame:
    return _missing_fields(application, F.col("type"), "type", APPLICATION_REQUIRED)


def claim_missing_fields(claim: DataFrame, paths: Sequence[Sequence[str]] = CLAIM_REQUIRED) -> DataFrame:
    return _missing_fields(claim, recode_claim_type(F.col("type")), "claim_type", paths)


def flag_metrics(flag: DataFrame, checksum: Checksum = PR.ordered_md5) -> DataFrame:
    """One row: totals, active and deleted, time profiles and a checksum of all notes."""
    counts = flag.agg(
        F.count(F.lit(1)).alias("total_flags"),
        F.count_if(F.col("deletedBy").isNull()).alias("active"),
        F.count_if(F.col("deletedBy").isNotNull()).alias("deleted"),
        *PR.single_level_time_profile("createdAt", "first_created_flag", "last_created_flag", "avg_ts_epoch_created"),
        *PR.single_level_time_profile("deletedAt", "first_deleted_flag", "last_deleted_flag", "avg_ts_epoch_deleted"),
    )
    notes = F.concat_ws(
        "|", F.nullif(F.col("note"), F.lit("")), F.nullif(F.col("deletedNote"), F.lit(""))
    )
    digest = checksum(flag, F.nullif(notes, F.lit("")), [F.col("id")], "all_notes_md5")
    return PR.one_row_join([counts, digest])


def payment_metrics(payment: DataFrame, checksum: Checksum = PR.ordered_md5) -> DataFrame:
    """One row: totals, time profile, ranges, check-count total, id checksum, statuses."""
    frn = F.col("frn").cast("string")
    main = payment.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *PR.single_level_time_profile("createdAt", "first_created_doc", "last_created_doc", "avg_ts_epoch_created"),
        F.min("applicationReference").alias("min_reference"),
        F.max("applicationReference").alias("max_reference"),
        F.min(frn).alias("min_frn"),
        F.max(frn).alias("max_frn"),
        F.coalesce(F.sum("paymentCheckCount"), F.lit(0)).cast("long").alias("payment_check_totalsum"),
    )
    digest = checksum(payment, F.col("id").cast("string"), [F.col("id")], "all_legacy_field_md5")
    statuses = PR.counts_map(payment, "status", "counts_by_status")
    return PR.one_row_join([main, digest, statuses])


def comms_metrics(message_log: DataFrame, checksum: Checksum = PR.ordered_md5) -> DataFrame:
    """One row: totals by status, time profile, reference ranges, id checksum, templates."""
    main = message_log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == F.lit("UNKNOWN")).alias("unknown_status"),
        F.count_if(F.col("status") == F.lit("REQUESTED")).alias("requested_status"),
        *PR.single_level_time_profile("createdAt", "first_created_doc", "last_created_doc", "avg_ts_epoch_created"),
        F.min("agreementReference").alias("min_agreement_reference"),
        F.max("agreementReference").alias("max_agreement_reference"),
        F.min("claimReference").alias("min_claim_reference"),
        F.max("claimReference").alias("max_claim_reference"),
    )
    digest = checksum(message_log, F.col("id").cast("string"), [F.col("id")], "all_legacy_field_md5")
    templates = PR.counts_map(message_log, "templateId", "counts_by_template")
    return PR.one_row_join([main, digest, templates])


def document_log_metrics(document_log: DataFrame) -> DataFrame:
    """One row: totals by status, time profiles, sbi range, completions, two checksums."""
    main = document_log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == F.lit("document-created")).alias("total_created"),
        F.count_if(F.col("status") == F.lit("send-failed")).alias("total_failed"),
        F.count_if(F.col("status").startswith("email")).alias("total_legacy_email_status"),
        *PR.single_level_time_profile("createdAt", "first_created_doc", "last_created_doc", "avg_ts_epoch_created"),
        *PR.single_level_time_profile("updatedAt", "first_updated_doc", "last_updated_doc", "avg_ts_epoch_updated"),
        F.min("sbi").alias("lowest_sbi"),
        F.max("sbi").alias("highest_sbi"),
        F.count_if(F.col("completed").isNotNull()).alias("count_legacy_completed"),
    )
    ids = PR.row_checksum(document_log, F.col("id"), [], "legacy_id_checksum")
    refs = PR.row_checksum(document_log, F.col("emailReference"), [], "legacy_reference_checksum")
    return PR.one_row_join([main, ids, refs])


def message_metrics(message_generate: DataFrame) -> DataFrame:
    """One row: totals by message type, time profiles, reference ranges, id checksum."""
    main = message_generate.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("messageType") == F.lit("claimCreated")).alias("total_new_claim"),
        F.count_if(F.col("messageType").isin("statusChange-5", "statusChange-IN_CHECK")).alias("total_evidence_email"),
        *PR.single_level_time_profile("createdAt", "first_created_doc", "last_created_doc", "avg_ts_epoch_created"),
        *PR.single_level_time_profile("updatedAt", "first_updated_doc", "last_updated_doc", "avg_ts_epoch_updated"),
        F.min("claimReference").alias("lowest_claim_ref"),
        F.max("claimReference").alias("highest_claim_ref"),
        F.min("agreementReference").alias("lowest_app_ref"),
        F.max("agreementReference").alias("highest_app_ref"),
    )
    ids = PR.row_checksum(message_generate, F.col("id"), [], "legacy_id_checksum")
    return PR.one_row_join([main, ids])


def _payload_profile(df: DataFrame, by, by_name: str, paths) -> DataFrame:
    missing = _missing_fields(df, by, by_name, paths)
    census = PR.key_census(df, "data", by, by_name)
    return PR.nest_report(missing, census, by_name, "key_statistics")


def application_payload_profile(application: DataFrame) -> DataFrame:
    """Per application type: payload nullability, missing fields and nested key statistics."""
    return _payload_profile(application, F.col("type"), "type", APPLICATION_REQUIRED)


def claim_payload_profile(claim: DataFrame) -> DataFrame:
    """Per claim type: payload nullability, missing fields and nested key statistics."""
    return _payload_profile(claim, recode_claim_type(F.col("type")), "claim_type", CLAIM_REQUIRED)
