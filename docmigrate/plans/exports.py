"""Export jobs: source tables -> document sets, one per target collection.

Each function returns a DataFrame with one row per document. Nested parts
(payloads, embedded children) are JSON text columns; times of the document
itself stay timestamps, and ``sources.documents.write_documents`` writes
them in the ``{"$date": ...}`` form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.functions.labels import recode_claim_type
from docmigrate.functions.times import utc_millis_text
from docmigrate.operators import nest as N
from docmigrate.operators.joins import bounded_broadcast

# Payload members the claim export moves into the embedded herd.
HERD_KEYS = ["herdId", "herdVersion", "herdAssociatedAt"]
# Payload members wrapped as {"$date": value} in claim documents.
CLAIM_DATE_KEYS = ["dateOfVisit", "dateOfTesting"]
# Payload members wrapped as {"$date": value} in old-world application documents.
APPLICATION_DATE_KEYS = ["visitDate", "dateOfClaim"]
# Payload members kept in new-world application documents.
NEW_APPLICATION_KEYS = ["confirmCheckDetails", "offerStatus", "declaration", "reference"]
# Payload members kept in old-world application documents, in addition.
OLD_APPLICATION_EXTRA_KEYS = [
    "whichReview",
    "eligibleSpecies",
    "vetName",
    "vetRcvs",
    "urnResult",
    "detailsCorrect",
    "visitDate",
    "dateOfClaim",
    "animalsTested",
    "dateOfTesting",
]

# Document members that hold child rows, as JSON text that is written here.
EMBEDDED_ARRAYS = ["updateHistory", "contactHistory", "flags"]

UPDATE_FIELDS = ["id", "note", "createdBy", "createdAt", "updatedProperty", "newValue", "oldValue", "eventType"]


def update_entry(df: DataFrame, created_at: Column | None = None) -> Column:
    """An update-history entry as JSON text; it holds no JSON values, so null members are left out at once."""
    created = created_at if created_at is not None else N.date_object(F.col("createdAt"))
    return N.document_json(
        F.struct(
            F.col("id"),
            F.col("note"),
            F.col("createdBy"),
            created.alias("createdAt"),
            F.col("updatedProperty"),
            F.col("newValue"),
            F.col("oldValue"),
            F.col("eventType"),
        ),
        strip=False,
    )


def update_history(history: DataFrame, key: str) -> N.Children:
    """updateHistory, ordered by createdAt then id, nulls last."""
    return N.Children(
        history, key, update_entry(history), [F.col("createdAt"), F.col("id")], "updateHistory",
        bucket=N.day_bucket(F.col("createdAt")),
    )


# --- claims -------------------------------------------------------------------


def claim_payload(value: Column) -> Column:
    """Claim payload: herd members removed, visit and test dates wrapped, nulls stripped."""
    without_herd = P.drop_members(value, HERD_KEYS)
    wrapped = P.merge_members(
        without_herd, {k: P.date_wrapper(P.member(value, k)) for k in CLAIM_DATE_KEYS}
    )
    return P.strip_nulls_text(P.to_text(wrapped))


def herd_versions(herd: DataFrame) -> DataFrame:
    """One row per herd (id, version); equal rows are copies of each other."""
    return herd.dropDuplicates(["id", "version"])


def distinct_claims(claim: DataFrame, status_code: DataFrame) -> DataFrame:
    """Claims with their status name, equal rows once; codes of the same name, or of none, count as equal."""
    return N.lookup_label(claim, status_code).dropDuplicates([*(c for c in claim.columns if c != "statusId"), "status"])


def claim_documents(
    claim: DataFrame, status_code: DataFrame, herd: DataFrame, claim_update_history: DataFrame, limit: int | None = None
) -> DataFrame:
    """Claims with recoded type, status name, cleaned payload, herd and (the first ``limit`` of) update history."""
    claims = distinct_claims(claim, status_code).withColumn("_v", P.parse(F.col("data")))
    claims = claims.withColumns(
        {
            "_herd_id": P.member_text(F.col("_v"), "herdId"),
            "_herd_version": P.member_text(F.col("_v"), "herdVersion"),
            "_assoc": P.member(F.col("_v"), "herdAssociatedAt"),
        }
    )
    herds = herd_versions(herd).select(
        F.col("id").alias("_hid"),
        F.col("version").cast("string").alias("_hver"),
        F.col("version").alias("_h_version"),
        F.col("herdName").alias("_h_name"),
        F.col("herdReasons").alias("_h_reasons"),
        F.col("cph").alias("_h_cph"),
    )
    joined = claims.join(
        herds,
        (F.col("_herd_id") == F.col("_hid")) & (F.col("_herd_version") == F.col("_hver")),
        "left",
    )
    herd_doc = N.document_json(
        F.struct(
            F.col("_hid").alias("id"),
            F.col("_h_version").alias("version"),
            P.date_wrapper(F.col("_assoc")).alias("associatedAt"),
            F.col("_h_name").alias("name"),
            F.col("_h_reasons").alias("reasons"),
            F.col("_h_cph").alias("cph"),
        )
    )
    docs = joined.select(
        "reference",
        "applicationReference",
        "createdAt",
        "updatedAt",
        "createdBy",
        "updatedBy",
        recode_claim_type(F.col("type")).alias("type"),
        "status",
        claim_payload(F.col("_v")).alias("data"),
        herd_doc.alias("herd"),
    )
    return N.attach(
        docs, N.embed_many(*update_history(claim_update_history, "reference"), limit), "reference", "reference",
        "updateHistory", "[]",
    )


# --- applications ---------------------------------------------------------------


def contact_history(contacts: DataFrame) -> N.Children:
    """contactHistory, ordered by createdAt then id."""
    v = P.parse(F.col("data"))
    entry = N.document_json(
        F.struct(
            F.col("id"),
            P.member(v, "field").alias("field"),
            P.member(v, "oldValue").alias("oldValue"),
            P.member(v, "newValue").alias("newValue"),
            N.date_object(F.col("createdAt")).alias("createdAt"),
        )
    )
    return N.Children(
        contacts, "applicationReference", entry, [F.col("createdAt"), F.col("id")], "contactHistory",
        bucket=N.day_bucket(F.col("createdAt")),
    )


def first_redaction(redactions: DataFrame) -> DataFrame:
    """(reference, redactionHistory): the earliest request (createdAt, then id)."""
    entry = N.document_json(
        F.struct(
            F.col("id"),
            F.col("retryCount"),
            F.col("createdBy"),
            N.guarded_date_object(F.col("createdAt")).alias("createdAt"),
            N.guarded_date_object(F.col("requestedDate")).alias("requestedDate"),
            F.col("status"),
            P.parse(F.col("data")).alias("data"),
            F.col("success"),
            F.col("redactedSbi"),
        )
    )
    return N.first_per_key(
        redactions, "reference", [F.col("createdAt"), F.col("id")], entry, "redactionHistory"
    )


def flag_entry() -> Column:
    return N.document_json(
        F.struct(
            F.col("id"),
            F.col("note"),
            F.col("createdBy"),
            N.date_object(F.col("createdAt")).alias("createdAt"),
            F.col("deletedBy"),
            N.guarded_date_object(F.col("deletedAt")).alias("deletedAt"),
            F.col("deletedNote"),
            F.col("appliesToMh"),
            F.col("deletedBy").isNotNull().alias("deleted"),
        ),
        strip=False,
    )


def flags(flag: DataFrame) -> N.Children:
    """flags, ordered by flag id; deleted flags included."""
    return N.Children(
        flag, "applicationReference", flag_entry(), [F.col("id")], "flags",
        bucket=N.prefix_bucket(F.col("id")),
    )


def organisation(value: Column) -> Column:
    got = P.member(value, "organisation")
    return F.when(~F.is_variant_null(got), P.to_text(got))


def distinct_applications(application: DataFrame, status_code: DataFrame, app_type: str,
                          extra_keys: list[str]) -> DataFrame:
    """Applications of one type with their status name and parsed payload ``_v``, equal rows once."""
    apps = application.where(F.col("type") == F.lit(app_type))
    apps = N.lookup_label(apps, status_code)
    apps = apps.withColumn("_canon", F.coalesce(P.canonical(F.col("data")), F.col("data")))
    keys = [
        "reference", "createdAt", "updatedAt", "createdBy", "updatedBy", "_canon", "status",
        "eligiblePiiRedaction", *extra_keys,
    ]
    return apps.dropDuplicates(keys).withColumn("_v", P.parse(F.col("data")))


def _embed_application_children(
    docs: DataFrame,
    updates: N.Children,
    contact: DataFrame,
    redact: DataFrame,
    flag: DataFrame,
    limit: int | None,
) -> DataFrame:
    for children in (updates, contact_history(contact), flags(flag)):
        embedded = N.embed_many(*children, limit)
        docs = N.attach(docs, embedded, "reference", "applicationReference", children.name, "[]")
    return N.attach(docs, first_redaction(redact), "reference", "reference", "redactionHistory", "{}")


APPLICATION_COLUMNS = [
    "reference", "createdAt", "updatedAt", "createdBy", "updatedBy", "data", "organisation",
    "status", "updateHistory", "contactHistory", "redactionHistory", "flags",
    "eligiblePiiRedaction",
]


def new_application_documents(
    application: DataFrame,
    status_code: DataFrame,
    application_update_history: DataFrame,
    contact_history_table: DataFrame,
    application_redact: DataFrame,
    flag: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """New-world (EE) applications with their embedded children, the first ``limit`` of each kind if given."""
    apps = distinct_applications(application, status_code, "EE", [])
    docs = apps.select(
        "reference", "createdAt", "updatedAt", "createdBy", "updatedBy",
        N.document_json(P.pick_members(F.col("_v"), NEW_APPLICATION_KEYS)).alias("data"),
        organisation(F.col("_v")).alias("organisation"),
        "status", "eligiblePiiRedaction",
    )
    docs = _embed_application_children(
        docs, update_history(application_update_history, "applicationReference"),
        contact_history_table, application_redact, flag, limit,
    )
    return docs.select(*APPLICATION_COLUMNS)


def old_application_payload(value: Column, claim_date: Column) -> Column:
    """The fourteen-key payload with wrapped visit date and back-filled claim date."""
    claim_member = P.member(value, "dateOfClaim")
    claim_text = P.member_text(value, "dateOfClaim")
    filled = F.coalesce(claim_text, utc_millis_text(claim_date))
    date_of_claim = F.when(
        claim_member.isNotNull() | claim_date.isNotNull(),
        F.to_variant_object(F.create_map(F.lit("$date"), filled.cast("variant"))),
    )

    def wrap(key: str, got: Column) -> Column:
        if key == "visitDate":
            return P.date_wrapper(got)
        if key == "dateOfClaim":
            return date_of_claim
        return got

    keys = NEW_APPLICATION_KEYS + OLD_APPLICATION_EXTRA_KEYS
    return N.document_json(P.pick_members(value, keys, wrap))


def old_update_history(
    application_update_history: DataFrame, claim_update_history: DataFrame
) -> N.Children:
    """Application and claim update history of one application, merged.

    Both are keyed by applicationReference, duplicates kept, and ordered by
    createdAt truncated to milliseconds, then id.
    """
    cols = ["id", "applicationReference", "note", "updatedProperty", "newValue", "oldValue",
            "eventType", "createdAt", "createdBy"]
    both = application_update_history.select(*cols).unionByName(claim_update_history.select(*cols))
    millis = F.date_trunc("millisecond", F.col("createdAt"))
    return N.Children(
        both, "applicationReference", update_entry(both, N.date_object(millis)),
        [millis, F.col("id")], "updateHistory", bucket=N.day_bucket(millis),
    )


def old_application_documents(
    application: DataFrame,
    status_code: DataFrame,
    application_update_history: DataFrame,
    claim_update_history: DataFrame,
    contact_history_table: DataFrame,
    application_redact: DataFrame,
    flag: DataFrame,
    claim_dates: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Old-world (VV) applications; ``claim_dates`` (reference, date_of_claim) back-fills.

    With ``limit`` only the first so many children of each kind are embedded.
    """
    apps = application.where(F.col("type") == F.lit("VV"))
    if claim_dates is not None:
        lookup = bounded_broadcast(
            claim_dates.select(F.col("reference").alias("_dref"), F.col("date_of_claim").alias("_claim_date"))
        )
        apps = apps.join(lookup, F.col("reference") == F.col("_dref"), "left").drop("_dref")
    else:
        apps = apps.withColumn("_claim_date", F.lit(None).cast("timestamp"))
    apps = distinct_applications(apps, status_code, "VV", ["claimed", "_claim_date"])
    docs = apps.select(
        "reference", "createdAt", "updatedAt", "createdBy", "updatedBy",
        old_application_payload(F.col("_v"), F.col("_claim_date")).alias("data"),
        organisation(F.col("_v")).alias("organisation"),
        "status", "eligiblePiiRedaction", "claimed",
    )
    docs = _embed_application_children(
        docs, old_update_history(application_update_history, claim_update_history),
        contact_history_table, application_redact, flag, limit,
    )
    return docs.select(*APPLICATION_COLUMNS, "claimed")


# --- herds, payments, message log -------------------------------------------------


def herd_documents(herd: DataFrame) -> DataFrame:
    """Every herd version with ``name`` and ``reasons`` renamed; text unchanged."""
    return herd.select(
        "id", "version", "applicationReference",
        F.col("herdName").alias("name"), "cph", F.col("herdReasons").alias("reasons"),
        "isCurrent", "species", "createdAt", "updatedAt", "createdBy", "updatedBy",
    )


def payment_documents(payment: DataFrame) -> DataFrame:
    """Payments with null-stripped payloads, text frn and the legacy id."""
    return payment.select(
        F.col("id").alias("legacyId"),
        F.col("applicationReference").alias("reference"),
        "status",
        P.strip_nulls(F.col("data")).alias("data"),
        P.strip_nulls(F.col("paymentResponse")).alias("paymentResponse"),
        "paymentCheckCount",
        F.col("frn").cast("string").alias("frn"),
        "createdAt",
        "updatedAt",
    )


# Paths whose attachment bodies are replaced, and the marker written there.
ATTACHMENT_PATHS = [
    ["inboundMessage", "customParams", "link_to_file"],
    ["outboundMessage", "data", "personalisation", "link_to_file"],
]
ATTACHMENT_MARKER = "Base64NotMigrated"


def comms_payload(value: Column) -> Column:
    """Rename the outbound address key, replace attachment bodies, strip nulls."""
    renamed = P.edit_at(
        value, ["outboundMessage", "data"],
        lambda m: P.rename_member(m, "commsAddress", "commsAddresses"),
    )
    redacted = renamed
    for path in ATTACHMENT_PATHS:
        redacted = P.edit_at(
            redacted, path, lambda m: P.replace_member(m, "file", P.json_string(ATTACHMENT_MARKER))
        )
    return P.strip_nulls_text(P.to_text(redacted))


def comms_documents(message_log: DataFrame) -> DataFrame:
    return message_log.select(
        F.col("id").alias("legacyId"),
        "agreementReference", "claimReference", "templateId", "status",
        comms_payload(P.parse(F.col("data"))).alias("data"),
        "createdAt", "updatedAt",
    )


def comms_payload_edits(message_log: DataFrame) -> DataFrame:
    """Which rows the comms export edits: renamed key, replaced attachment bodies."""
    v = P.parse(F.col("data"))
    return message_log.select(
        "id",
        P.has_member(v, "outboundMessage", "data", "commsAddress").alias("renamed"),
        P.has_member(v, *ATTACHMENT_PATHS[0], "file").alias("inbound_replaced"),
        P.has_member(v, *ATTACHMENT_PATHS[1], "file").alias("outbound_replaced"),
    )


def exported_flags(new_docs: DataFrame, old_docs: DataFrame, flag: DataFrame) -> DataFrame:
    """Flags as embedded in both application exports, one row per (document, flag)."""
    documents = new_docs.select(F.lit("applications").alias("collection"), "reference").unionByName(
        old_docs.select(F.lit("owapplications").alias("collection"), "reference")
    )
    flag_cols = flag.select(
        F.col("applicationReference").alias("_fref"), "id", "note", "createdBy", "createdAt",
        "deletedBy", "deletedAt", "deletedNote", "appliesToMh",
        F.col("deletedBy").isNotNull().alias("deleted"),
    )
    return documents.join(flag_cols, F.col("reference") == F.col("_fref"), "inner").select(
        "collection", "reference", "id", "note", "createdBy", "createdAt", "deletedBy",
        "deletedAt", "deletedNote", "appliesToMh", "deleted",
    )


# --- document log and generated messages ------------------------------------------

# Token of the evidence-email message type, and its document form.
EVIDENCE_TOKEN = "-5"
EVIDENCE_TOKEN_DOCUMENT = "-IN_CHECK"


def document_log_documents(document_log: DataFrame) -> DataFrame:
    """Document-generation log: legacy fields packed, payload renamed ``inputData``.

    ``legacyData`` holds emailReference, completed and the old id, null
    members removed; ``inputData`` is the payload with nulls stripped.
    """
    legacy = N.document_json(
        F.struct(F.col("emailReference"), F.col("completed"), F.col("id").alias("legacyId"))
    )
    return document_log.select(
        "reference", "createdAt", "updatedAt",
        legacy.alias("legacyData"),
        "fileName", "status",
        P.strip_nulls(F.col("data")).alias("inputData"),
    )


def message_documents(message_generate: DataFrame) -> DataFrame:
    """Generated messages with the evidence-email type token rewritten, in creation order.

    A plain text replacement of every '-5' (so '-50' becomes '-IN_CHECK0').
    """
    return message_generate.select(
        "agreementReference", "claimReference",
        F.replace(F.col("messageType"), F.lit(EVIDENCE_TOKEN), F.lit(EVIDENCE_TOKEN_DOCUMENT)).alias("messageType"),
        P.strip_nulls(F.col("data")).alias("data"),
        N.document_json(F.struct(F.col("id").alias("legacyId"))).alias("legacyData"),
        "createdAt", "updatedAt",
    ).orderBy(F.col("createdAt").asc_nulls_last())
