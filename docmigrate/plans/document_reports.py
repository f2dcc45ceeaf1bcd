"""Reports over migrated documents: the generation logs on both sides, and the payloads of applications and claims."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.functions.times import epoch_millis_decimal, parse_iso_instant
from docmigrate.operators import profile as PR
from docmigrate.plans.reports import APPLICATION_REQUIRED, CLAIM_REQUIRED

DOCUMENT_TYPES = ["EE", "VV", "REVIEW", "FOLLOW_UP"]
# Checksum -> the column whose values it covers.
LOG_CHECKSUMS = {"all_legacy_id_md5": "id", "all_legacy_ref_md5": "emailReference"}
MESSAGE_CHECKSUMS = {"all_legacy_field_md5": "id"}


def log_from_documents(documents: DataFrame) -> DataFrame:
    """Documents (document) of the document log with the columns of its table that are reported."""
    value = P.parse(F.col("document"))
    fields = {
        "id": ("legacyData", "legacyId"), "emailReference": ("legacyData", "emailReference"), "completed": ("legacyData", "completed"),
        "status": ("status",), "sbi": ("inputData", "sbi"),
    }
    return documents.select(*(P.member_text(value, *path).alias(c) for c, path in fields.items()), *_times(value))


def messages_from_documents(documents: DataFrame) -> DataFrame:
    value = P.parse(F.col("document"))
    names = ["messageType", "claimReference", "agreementReference"]
    return documents.select(
        P.member_text(value, "legacyData", "legacyId").alias("id"), *(P.member_text(value, n).alias(n) for n in names), *_times(value)
    )


def _times(value: Column) -> list[Column]:
    return [parse_iso_instant(P.member_text(value, c, "$date")).alias(c) for c in ("createdAt", "updatedAt")]


def _map(values: dict[str, Column]) -> Column:
    return F.create_map(*(c for name, value in values.items() for c in (F.lit(name), value)))


def _side(
    rows: DataFrame, collection: str, side: str, counts: dict[str, Column], ranges: dict[str, str], checksums: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """The figures of one side, and the values that its checksums cover."""
    named = [F.lit(collection).alias("collection"), F.lit(side).alias("side")]
    cut = rows.withColumns({c: F.date_trunc("millisecond", c) for c in ("createdAt", "updatedAt")})
    profile = [
        column
        for name in ("created", "updated")
        for column in (
            F.min(f"{name}At").alias(f"first_{name}_doc"),
            F.max(f"{name}At").alias(f"last_{name}_doc"),
            F.avg(epoch_millis_decimal(F.col(f"{name}At"))).cast("double").alias(f"avg_ts_epoch_{name}"),
        )
    ]
    ends = {f"{end}_{name}": f(F.col(c)) for name, c in ranges.items() for end, f in (("lowest", F.min), ("highest", F.max))}
    figures = cut.agg(
        F.count("*").alias("total_rows"), *profile,
        _map({name: F.count_if(condition) for name, condition in counts.items()}).alias("counts"), _map(ends).alias("ranges"),
    )
    # One null for each checksum, so that it has a value where there are no rows.
    covered = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(c).alias("text")) for n, c in checksums.items())))
    none = rows.sparkSession.createDataFrame([(collection, side, n, None) for n in checksums], "collection string, side string, name string, text string")
    values = rows.select(*named, covered.alias("v")).select("collection", "side", "v.*").unionByName(none)
    return figures.select(*named, "*"), values


def generation_log_report(document_log: DataFrame, message_generate: DataFrame, documents: DataFrame) -> DataFrame:
    """Totals, times, ranges and checksums of both generation logs, in the source and in their documents.

    ``documents`` (collection, document) are the loaded ones. One row for each
    collection and side, in the same columns, so that sides compare at a glance.
    """
    status, message = F.col("status"), F.col("messageType")
    log_counts = {
        "total_created": status == "document-created", "total_failed": status == "send-failed",
        "total_legacy_email_status": status.startswith("email"), "count_legacy_completed": F.col("completed").isNotNull(),
    }

    def message_counts(evidence: str) -> dict[str, Column]:
        return {"total_new_claim": message == "claimCreated", "total_evidence_email": message == evidence}

    logs, messages = (documents.where(F.col("collection") == c) for c in ("documentlog", "messagegeneration"))
    log, sent = ({"sbi": "sbi"}, LOG_CHECKSUMS), ({"claim_ref": "claimReference", "app_ref": "agreementReference"}, MESSAGE_CHECKSUMS)
    sides = [
        _side(document_log, "documentlog", "source", log_counts, *log),
        _side(log_from_documents(logs), "documentlog", "target", log_counts, *log),
        _side(message_generate, "messagegeneration", "source", message_counts("statusChange-5"), *sent),
        _side(messages_from_documents(messages), "messagegeneration", "target", message_counts("statusChange-IN_CHECK"), *sent),
    ]
    figures, values = (reduce(DataFrame.unionByName, part) for part in zip(*sides))
    digests = PR.sorted_digests(values, ["collection", "side", "name"]).groupBy("collection", "side").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "md5"))).alias("checksums")
    )
    return figures.join(digests, ["collection", "side"])


def document_payload_profile(claim_docs: DataFrame, new_docs: DataFrame, old_docs: DataFrame) -> DataFrame:
    """Payload nullability, missing fields and key statistics of each type of document, in one pass.

    Each document adds one entry for itself and one for each payload member, so
    all sets and both kinds of statistics share an aggregation. Types without
    documents have zeros.
    """
    def entries(docs: DataFrame, kind: Column, organisation: Column, paths: list[list[str]]) -> DataFrame:
        both = F.struct(P.parse(F.col("data")).alias("data"), P.parse(organisation).alias("organisation"))
        parsed = docs.select(kind.alias("document_type"), both.alias("v"), F.col("data").isNull().alias("bare"))
        lacks = reduce(Column.__or__, (_lacks(P.member(F.col(f"v.{part}"), *path)) for part, *path in paths))
        keys = F.map_entries(F.transform_values(P.as_object(F.col("v.data")), lambda _k, v: P.json_type(v)))
        members = F.transform(keys, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("type"), F.lit(False).alias("bare"), F.lit(False).alias("lacks")))
        own = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("type"), "bare", lacks.alias("lacks"))
        all_entries = F.concat(F.array(own), F.coalesce(members, F.array().cast("array<struct<key:string,type:string,bare:boolean,lacks:boolean>>")))
        return parsed.select("document_type", F.explode(all_entries).alias("e")).select("document_type", "e.*")

    application_paths = [p if p[0] == "organisation" else ["data", *p] for p in APPLICATION_REQUIRED]
    sets = [
        entries(new_docs, F.lit("EE"), F.col("organisation"), application_paths),
        entries(old_docs, F.lit("VV"), F.col("organisation"), application_paths),
        entries(claim_docs, F.col("type"), F.lit(None).cast("string"), [["data", *p] for p in CLAIM_REQUIRED]),
    ]
    counted = reduce(DataFrame.unionByName, sets).where("type is null or type <> 'null'").groupBy("document_type", "key", "type").agg(
        F.count("*").alias("n"), F.count_if("bare").alias("bare"), F.count_if("lacks").alias("lacks")
    )
    own = F.col("type").isNull()
    statistic = F.when(~own, F.struct((-F.col("n")).alias("order"), "key", "type"))
    found = counted.groupBy("document_type").agg(
        F.sum(F.when(own, F.col("bare"))).alias("null_data"),
        F.sum(F.when(own, F.col("n") - F.col("bare"))).alias("non_null_data"),
        F.sum(F.when(own, F.col("lacks"))).alias("missing_payload_fields"),
        F.sort_array(F.collect_list(statistic)).alias("statistics"),
    )
    types = claim_docs.sparkSession.createDataFrame([(t,) for t in DOCUMENT_TYPES], "document_type string")
    listed = F.transform("statistics", lambda s: F.struct(s["key"].alias("key"), s["type"].alias("type"), (-s["order"]).alias("occurrences")))
    nothing = F.array().cast("array<struct<key:string,type:string,occurrences:bigint>>")
    return types.join(found, "document_type", "left").select(
        "document_type", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("null_data", "non_null_data", "missing_payload_fields")),
        F.coalesce(listed, nothing).alias("json_key_statistics"),
    )


def _lacks(member: Column) -> Column:
    return member.isNull() | F.coalesce(F.is_variant_null(member), F.lit(False))
