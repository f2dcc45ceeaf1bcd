"""Reconciliation: the same reports over source tables and exported documents.

Each report is computed on both sides with one set of functions. Document
sets are first mapped back to the source column names (type codes, status
ids, legacy ids), so a difference in the long-form comparison points at a
real difference in the data. The result lists every metric whose values
differ, null-safely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, TimestampType

from docmigrate.functions import payload as P
from docmigrate.functions.labels import normalize_label
from docmigrate.functions.times import utc_millis_text
from docmigrate.operators.bounds import Bound, within
from docmigrate.operators.joins import bounded_broadcast
from docmigrate.operators.profile import row_checksum
from docmigrate.plans import checks as CK
from docmigrate.plans import exports as EX
from docmigrate.plans import reports as RP
from docmigrate.session import run_concurrently


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, MapType):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col))))
    if isinstance(dtype, TimestampType):
        return utc_millis_text(col)
    if isinstance(dtype, DoubleType):
        return F.format_number(col, 3)
    return col.cast("string")


def long_form(df: DataFrame, report: str, group_cols: list[str]) -> DataFrame:
    """(report, group, metric, value) with every value as text."""
    metrics = [c for c in df.columns if c not in group_cols]
    group = (
        F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in group_cols])
        if group_cols else F.lit("")
    )
    wide = df.select(group.alias("group"), *[_as_text(df, m).alias(m) for m in metrics])
    return wide.unpivot("group", metrics, "metric", "value").select(
        F.lit(report).alias("report"), "group", "metric", "value"
    )


def compare(source: DataFrame, target: DataFrame, bounds: Mapping[str, Bound] | None = None) -> DataFrame:
    """Metrics whose source and target values differ (a missing side counts).

    ``bounds`` says, by metric, how far two figures may lie apart.
    """
    s = source.withColumnRenamed("value", "source_value")
    t = target.withColumnRenamed("value", "target_value")
    joined = s.join(t, ["report", "group", "metric"], "full_outer")
    same = F.col("source_value").eqNullSafe(F.col("target_value"))
    for metric, bound in (bounds or {}).items():
        figures = [F.replace(c, F.lit(",")).try_cast("double") for c in ("source_value", "target_value")]
        near = within(*figures, F.lit(bound.absolute), F.lit(bound.relative))
        same = same | ((F.col("metric") == metric) & figures[0].isNotNull() & near)
    return joined.where(~same)


def claims_as_source(claim_docs: DataFrame, status_code: DataFrame) -> DataFrame:
    """Claim documents in source form: type code and status id restored."""
    ids = bounded_broadcast(
        status_code.select(normalize_label(F.col("status")).alias("_label"), F.col("statusId").alias("_id"))
    )
    docs = claim_docs.join(ids, F.col("status") == F.col("_label"), "left")
    return docs.select(
        "reference", "applicationReference",
        F.when(F.col("type") == F.lit("FOLLOW_UP"), F.lit("E")).otherwise(F.lit("R")).alias("type"),
        F.col("_id").alias("statusId"), "data", "createdAt", "updatedAt", "createdBy", "updatedBy",
    )


def applications_as_source(new_docs: DataFrame, old_docs: DataFrame) -> DataFrame:
    """Application documents in source form, the organisation back in the payload."""
    data = P.to_text(P.merge_members(P.parse(F.col("data")), {"organisation": P.parse(F.col("organisation"))}))
    cols = ["reference", "createdAt", "updatedAt", "eligiblePiiRedaction", data.alias("data")]
    return new_docs.select(*cols, F.lit("EE").alias("type"), F.lit(None).cast("boolean").alias("claimed")).unionByName(
        old_docs.select(*cols, F.lit("VV").alias("type"), "claimed")
    )


def exported_applications(application: DataFrame, status_code: DataFrame) -> DataFrame:
    """The application rows that become documents, equal rows once."""
    new, old = (
        EX.distinct_applications(application, status_code, *kind).select(application.columns)
        for kind in (("EE", []), ("VV", ["claimed"]))
    )
    return new.unionByName(old)


def unchanged_application_keys(census: DataFrame) -> DataFrame:
    """Census rows of the payload members that application documents hold as they were."""
    new = ["organisation", *EX.NEW_APPLICATION_KEYS]
    old = [k for k in EX.OLD_APPLICATION_EXTRA_KEYS if k not in EX.APPLICATION_DATE_KEYS]
    return census.where(F.col("key").isin(*new) | ((F.col("type") == "VV") & F.col("key").isin(*old)))


def unchanged_claim_keys(census: DataFrame) -> DataFrame:
    """Census rows of the payload members that claim documents hold as they were."""
    return census.where(~F.col("key").isin(*EX.HERD_KEYS, *EX.CLAIM_DATE_KEYS))


def claims_per_embedded_herd(claim_docs: DataFrame) -> DataFrame:
    """Claim documents per (id, version) of the herd they hold, versions as text."""
    herd = P.parse(F.col("herd"))
    held = claim_docs.select(P.member_text(herd, "id").alias("id"), P.member_text(herd, "version").alias("version"))
    return held.where("id is not null").groupBy("id", "version").agg(F.count("*").alias("claims_count"))


def payments_as_source(payment_docs: DataFrame) -> DataFrame:
    return payment_docs.select(
        F.col("legacyId").alias("id"), F.col("reference").alias("applicationReference"), "status",
        "paymentCheckCount", F.col("frn").cast("long").alias("frn"), "createdAt", "updatedAt",
    )


def comms_as_source(comms_docs: DataFrame) -> DataFrame:
    return comms_docs.select(
        F.col("legacyId").alias("id"), "agreementReference", "claimReference", "templateId", "status",
        "createdAt", "updatedAt",
    )


def document_log_as_source(log_docs: DataFrame) -> DataFrame:
    """Document-log documents in source form; the payload alone still holds the sbi."""
    legacy = P.parse(F.col("legacyData"))
    return log_docs.select(
        P.member_text(legacy, "legacyId").alias("id"), "reference",
        P.member_text(P.parse(F.col("inputData")), "sbi").alias("sbi"),
        P.member_text(legacy, "emailReference").alias("emailReference"),
        P.member_text(legacy, "completed").alias("completed"),
        "fileName", "status", "createdAt", "updatedAt",
    )


def messages_as_source(message_docs: DataFrame) -> DataFrame:
    return message_docs.select(
        P.member_text(P.parse(F.col("legacyData")), "legacyId").alias("id"),
        "agreementReference", "claimReference", "messageType", "createdAt", "updatedAt",
    )


def flags_as_source(new_docs: DataFrame, old_docs: DataFrame) -> DataFrame:
    """The flags that application documents hold, in source form."""
    date = "struct<`$date`: string>"
    flag = f"struct<id: string, note: string, deletedBy: string, deletedNote: string, createdAt: {date}, deletedAt: {date}>"
    held = new_docs.select("flags").unionByName(old_docs.select("flags"))
    return held.select(F.explode(F.from_json("flags", f"array<{flag}>")).alias("f")).select(
        "f.id", "f.note", "f.deletedBy", "f.deletedNote",
        *[F.col(f"f.{c}.`$date`").cast("timestamp").alias(c) for c in ("createdAt", "deletedAt")],
    )


def _to_millis(df: DataFrame, *columns: str) -> DataFrame:
    """Times as exact as documents hold them."""
    return df.withColumns({c: F.date_trunc("millisecond", c) for c in columns})


# Metrics that one side does not carry, left out of the comparison: new-world
# application documents have no ``claimed`` flag.
NOT_COMPARABLE = [("application_metrics", "EE", "claimed")]

HISTORY_SETS = ("claims", "applications", "owapplications")


def history_totals(histories: DataFrame) -> DataFrame:
    """One row: histories holding at least one entry, and all their entries."""
    entries = F.json_array_length(F.col("statusHistory"))
    return histories.agg(
        F.count_if(entries > 0).alias("histories"),
        F.coalesce(F.sum(entries), F.lit(0)).cast("long").alias("entries"),
    )


def merged_histories(collections: dict[str, DataFrame], unmatched: DataFrame) -> DataFrame:
    """Every history on the target side: attached to a document, or unmatched."""
    parts = [collections[n].select("statusHistory") for n in HISTORY_SETS]
    parts.append(unmatched.select("statusHistory"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def reconcile_reports(
    tables: dict[str, DataFrame],
    collections: dict[str, DataFrame],
    histories: DataFrame | None = None,
    unmatched: DataFrame | None = None,
    reports: Sequence[str] | None = None,
    bounds: Mapping[str, Bound] | None = None,
) -> DataFrame:
    """Every mismatching metric: (report, group, metric, source_value, target_value).

    ``bounds`` names metrics that may differ, and by how much; all others must be equal.

    ``reports`` names the reports to compare (all of them by default). The
    ``embedded_records`` report has the child rows of each source table against
    those that the documents hold. Values of ``*_md5`` metrics are row checksums
    here, which no single task has to compute. The document log and the
    generated messages are compared where the source has them.

    With ``histories`` (the event-log histories) and ``unmatched`` (those no
    parent took), the ``status_histories`` report also checks the merge: the
    histories and entries attached to claims and applications plus the
    unmatched ones must equal those read from the log, so an entry lost or
    attached twice shows as a mismatch.
    """
    t, c = tables, collections
    groups = {
        "application_metrics": ["type"], "herds_per_species": ["species"],
        "herds_per_application": ["reference"], "claims_per_application": ["reference"],
        "claims_per_herd": ["id", "version"],
        "application_key_census": ["type", "key", "json_type"], "application_missing_fields": ["type"],
        "claim_key_census": ["claim_type", "key", "json_type"], "claim_missing_fields": ["claim_type"],
    }
    # Documents hold no null members, so absent and null ones count alike, and
    # an application without a payload has an empty one.
    claim_paths = [p for p in RP.CLAIM_REQUIRED if p[0] not in EX.CLAIM_DATE_KEYS]
    sides = {
        ("claim_metrics", "source"): lambda: RP.claim_metrics(EX.distinct_claims(t["claim"], t["status_code"])),
        ("claim_metrics", "target"): lambda: RP.claim_metrics(claims_as_source(c["claims"], t["status_code"])),
        ("application_metrics", "source"): lambda: RP.application_metrics(
            exported_applications(t["application"], t["status_code"])),
        ("application_metrics", "target"): lambda: RP.application_metrics(
            applications_as_source(c["applications"], c["owapplications"])),
        ("herds_per_species", "source"): lambda: CK.herds_per_species(t["herd"]),
        ("herds_per_species", "target"): lambda: CK.herds_per_species(c["herds"]),
        ("herds_per_application", "source"): lambda: CK.herds_per_application(t["herd"]),
        ("herds_per_application", "target"): lambda: CK.herds_per_application(c["herds"]),
        ("herd_quality", "source"): lambda: CK.herd_quality(t["herd"], t["application"]),
        ("herd_quality", "target"): lambda: CK.herd_quality(
            c["herds"].withColumnRenamed("name", "herdName"),
            applications_as_source(c["applications"], c["owapplications"])),
        ("claims_per_application", "source"): lambda: CK.claims_per_application(t["claim"]),
        ("claims_per_application", "target"): lambda: c["claims"].groupBy(
            F.col("applicationReference").alias("reference")).agg(F.count("*").alias("claims_count")),
        ("claims_per_herd", "source"): lambda: CK.claims_per_herd(t["claim"]),
        ("claims_per_herd", "target"): lambda: claims_per_embedded_herd(c["claims"]),
        ("application_key_census", "source"): lambda: unchanged_application_keys(
            RP.application_key_census(exported_applications(t["application"], t["status_code"]))),
        ("application_key_census", "target"): lambda: unchanged_application_keys(
            RP.application_key_census(applications_as_source(c["applications"], c["owapplications"]))),
        ("application_missing_fields", "source"): lambda: RP.application_missing_fields(
            exported_applications(t["application"], t["status_code"])).select("type", "missing"),
        ("application_missing_fields", "target"): lambda: RP.application_missing_fields(
            applications_as_source(c["applications"], c["owapplications"])).select("type", "missing"),
        ("claim_key_census", "source"): lambda: unchanged_claim_keys(RP.claim_key_census(t["claim"].distinct())),
        ("claim_key_census", "target"): lambda: unchanged_claim_keys(
            RP.claim_key_census(claims_as_source(c["claims"], t["status_code"]))),
        ("claim_missing_fields", "source"): lambda: RP.claim_missing_fields(
            t["claim"].distinct(), claim_paths).drop("missing_keys"),
        ("claim_missing_fields", "target"): lambda: RP.claim_missing_fields(
            claims_as_source(c["claims"], t["status_code"]), claim_paths).drop("missing_keys"),
        ("flag_metrics", "source"): lambda: RP.flag_metrics(
            _to_millis(t["flag"], "createdAt", "deletedAt"), row_checksum),
        ("flag_metrics", "target"): lambda: RP.flag_metrics(
            flags_as_source(c["applications"], c["owapplications"]), row_checksum),
        ("payment_metrics", "source"): lambda: RP.payment_metrics(t["payment"], row_checksum),
        ("payment_metrics", "target"): lambda: RP.payment_metrics(
            payments_as_source(c["paymentrequests"]), row_checksum),
        ("comms_metrics", "source"): lambda: RP.comms_metrics(t["message_log"], row_checksum),
        ("comms_metrics", "target"): lambda: RP.comms_metrics(comms_as_source(c["commsrequests"]), row_checksum),
    }
    if "document_log" in t and "documentlog" in c:
        sides[("document_log_metrics", "source")] = lambda: RP.document_log_metrics(t["document_log"])
        sides[("document_log_metrics", "target")] = lambda: RP.document_log_metrics(document_log_as_source(c["documentlog"]))
    if "message_generate" in t and "messagegeneration" in c:
        sides[("message_metrics", "source")] = lambda: RP.message_metrics(t["message_generate"])
        sides[("message_metrics", "target")] = lambda: RP.message_metrics(messages_as_source(c["messagegeneration"]))
    if histories is not None and unmatched is not None:
        sides[("status_histories", "source")] = lambda: history_totals(histories)
        sides[("status_histories", "target")] = lambda: history_totals(merged_histories(c, unmatched))
    if reports is not None:
        unknown = set(reports) - {r for r, _ in sides} - {"embedded_records"}
        if unknown:
            raise ValueError(f"unknown or unavailable reports: {sorted(unknown)}")
        sides = {k: v for k, v in sides.items() if k[0] in reports}
    # Lookups count their rows while a report is built; building the reports
    # side by side lets those jobs share the executors.
    built = run_concurrently(t["claim"].sparkSession, sides)
    found = []
    for report in dict.fromkeys(r for r, _ in sides):
        cols = groups.get(report, [])
        found.append(compare(
            long_form(built[(report, "source")], report, cols),
            long_form(built[(report, "target")], report, cols),
            bounds,
        ))
    if reports is None or "embedded_records" in reports:
        found.append(embedded_record_balance(t, c).where("lost <> 0").select(
            F.lit("embedded_records").alias("report"), F.col("source").alias("group"), F.lit("carried").alias("metric"),
            F.col("source_rows").cast("string").alias("source_value"), F.col("carried").cast("string").alias("target_value"),
        ))
    result = reduce(DataFrame.unionByName, found)
    for report, group, metric in NOT_COMPARABLE:
        result = result.where(
            ~((F.col("report") == report) & (F.col("group") == group) & (F.col("metric") == metric))
        )
    return result


def embedded_record_balance(tables: dict[str, DataFrame], collections: dict[str, DataFrame]) -> DataFrame:
    """Child rows of each source table, and how many of them the documents carry.

    Returns (source, source_rows, embedded, carried, lost): ``embedded`` counts
    a record once for each document that holds it, ``carried`` the source rows
    found in any. Records are told by id, herds by id and version. An
    old-world application's updates may come from either update table.
    """
    both = ["applications", "owapplications"]
    places = [
        ("flag", "flags", both),
        ("application_update_history", "updateHistory", both),
        ("claim_update_history", "updateHistory", ["claims", "owapplications"]),
        ("contact_history", "contactHistory", both),
        ("application_redact", "redactionHistory", both),
        ("herd", "herd", ["claims"]),
    ]
    held = []
    for name in HISTORY_SETS:
        # All members of a document in one pass, so that each set is built once.
        records = [_held_records(source, member) for source, member, names in places if name in names]
        held.append(collections[name].select(F.explode(F.concat(*records)).alias("r")).select("r.*").where("id is not null"))
    rows = []
    for source, _, _ in places:
        version = F.col("version") if source == "herd" else F.lit(None)
        rows.append(tables[source].select(F.lit(source).alias("source"), F.col("id").cast("string").alias("id"), _version(source, version)))
    keys = ["source", "id", "version"]
    held = reduce(DataFrame.unionByName, held).groupBy(*keys).agg(F.count("*").alias("held"))
    rows = reduce(DataFrame.unionByName, rows).groupBy(*keys).agg(F.count("*").alias("rows"))
    sums = rows.join(held, keys, "left").groupBy("source").agg(
        F.sum("rows").alias("source_rows"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("embedded"),
        F.coalesce(F.sum(F.when(F.col("held") > 0, F.col("rows"))), F.lit(0)).alias("carried"),
    )
    names = tables["flag"].sparkSession.createDataFrame([(p[0],) for p in places], "source string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("source_rows", "embedded", "carried")]
    return names.join(sums, "source", "left").select("source", *counts).withColumn(
        "lost", F.col("source_rows") - F.col("carried")
    )


def _held_records(source: str, member: str) -> Column:
    """The distinct records of ``source`` that a document holds in ``member``, as (source, id, version)."""
    if member in ("redactionHistory", "herd"):
        one = F.from_json(F.col(member), "struct<id: string, version: string>")
        records = F.array(_record(source, one["id"], one["version"]))
    else:
        # Distinct as texts: those are hashed, while each struct is compared with all others.
        ids = F.array_distinct(F.from_json(F.col(member), "array<struct<id: string>>")["id"])
        records = F.transform(ids, lambda id_: _record(source, id_, F.lit(None)))
    return F.coalesce(records, F.array().cast("array<struct<source: string, id: string, version: string>>"))


def _record(source: str, id_: Column, version: Column) -> Column:
    return F.struct(F.lit(source).alias("source"), id_.alias("id"), _version(source, version))


def _version(source: str, version: Column) -> Column:
    """Herd versions as text; other records have none."""
    return (F.coalesce(version.cast("string"), F.lit("")) if source == "herd" else F.lit("")).alias("version")
