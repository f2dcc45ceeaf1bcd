"""Pre-migration checks: rows that the export would drop, lose or mangle.

Every check is an anti-join or a filter over whole tables; parents are
reduced to their distinct keys before joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.functions.labels import normalize_label, recode_claim_type


def application_keys(application: DataFrame, types: tuple[str, ...] | None = ("EE", "VV")) -> DataFrame:
    """Distinct non-null references of applications (of the given types)."""
    apps = application if types is None else application.where(F.col("type").isin(*types))
    return apps.select(F.col("reference").alias("_key")).where(F.col("_key").isNotNull()).distinct()


def _without_parent(df: DataFrame, col: Column, keys: DataFrame) -> DataFrame:
    return df.join(keys, col == F.col("_key"), "left_anti")


def status_labels(status_code: DataFrame) -> DataFrame:
    return status_code.select("statusId", normalize_label(F.col("status")).alias("status"))


def herd_lookup_misses(claim: DataFrame, herd: DataFrame) -> DataFrame:
    """Claims naming a herd (id, version) that no herd row has; whether the id exists."""
    v = P.parse(F.col("data"))
    herd_id = P.member(v, "herdId")
    named = claim.distinct().select(
        "reference", "createdAt",
        P.member_text(v, "herdId").alias("herd_id"),
        P.member_text(v, "herdVersion").alias("herd_version"),
        (herd_id.isNotNull() & ~F.is_variant_null(herd_id)).alias("_named"),
    ).where(F.col("_named")).drop("_named")
    versions = herd.select(F.col("id").alias("_hid"), F.col("version").cast("string").alias("_hver")).distinct()
    misses = named.join(
        versions,
        (F.col("herd_id") == F.col("_hid")) & (F.col("herd_version") == F.col("_hver")),
        "left_anti",
    )
    ids = herd.select(F.col("id").alias("_known")).distinct()
    return misses.join(ids, F.col("herd_id") == F.col("_known"), "left").select(
        "reference", "createdAt", "herd_id", "herd_version",
        F.col("_known").isNotNull().alias("id_known"),
    )


def orphan_claims(claim: DataFrame, application: DataFrame) -> DataFrame:
    """Distinct claims whose application reference is null or names no application."""
    rows = claim.distinct()
    return _without_parent(rows, F.col("applicationReference"), application_keys(application, None)).select(
        "reference", "applicationReference", "createdAt"
    )


def orphan_update_history(
    application_update_history: DataFrame,
    claim_update_history: DataFrame,
    claim: DataFrame,
    application: DataFrame,
) -> DataFrame:
    """Update-history rows that no exported document carries."""
    apps = _without_parent(
        application_update_history, F.col("applicationReference"), application_keys(application)
    ).select(F.lit("application_update_history").alias("source"), "id")
    claim_keys = claim.select(F.col("reference").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    claims = _without_parent(claim_update_history, F.col("reference"), claim_keys)
    claims = _without_parent(claims, F.col("applicationReference"), application_keys(application, ("VV",)))
    return apps.unionByName(claims.select(F.lit("claim_update_history").alias("source"), "id"))


def rank_within_key(
    df: DataFrame, key: str, ts: str, tiebreak: str, bucket_seconds: int = 86_400
) -> DataFrame:
    """Add ``rank`` (1-based) of each row within its key, by ``ts`` then ``tiebreak``.

    Rows are ranked inside (key, time bucket) windows, and each bucket is
    offset by the row count of the key's earlier buckets, so no window ever
    holds every row of a hot key. Null times rank last.
    """
    bucket = F.when(
        F.col(ts).isNull(), F.lit(None).cast("long")
    ).otherwise(F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        F.col(key).alias("_okey"), F.col("_bucket").alias("_obucket"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    inner = Window.partitionBy(key, "_bucket").orderBy(
        F.col(ts).asc_nulls_last(), F.col(tiebreak).asc_nulls_last()
    )
    ranked = with_bucket.withColumn("_inner", F.row_number().over(inner))
    same = F.col(key).eqNullSafe(F.col("_okey")) & F.col("_bucket").eqNullSafe(F.col("_obucket"))
    return ranked.join(offsets, same, "inner").withColumn(
        "rank", (F.col("_offset") + F.col("_inner")).cast("int")
    ).drop("_bucket", "_okey", "_obucket", "_offset", "_inner")


def dropped_redaction_requests(application_redact: DataFrame) -> DataFrame:
    """Redaction requests after the first of their reference (only one is embedded)."""
    ranked = rank_within_key(
        application_redact.select("id", "reference", "createdAt").where(F.col("reference").isNotNull()),
        "reference", "createdAt", "id",
    )
    return ranked.where(F.col("rank") >= 2).select("id", "reference", "rank")


def invalid_update_dates(
    application: DataFrame, claim: DataFrame, payment: DataFrame, message_log: DataFrame
) -> DataFrame:
    """Rows updated before they were created, across four tables."""
    def bad(df: DataFrame, dataset: str, record: Column) -> DataFrame:
        return df.where(F.col("updatedAt") < F.col("createdAt")).select(
            F.lit(dataset).alias("dataset"),
            record.alias("record"),
            "createdAt",
            "updatedAt",
            F.floor(
                (F.unix_micros(F.col("createdAt")) - F.unix_micros(F.col("updatedAt"))) / F.lit(1000)
            ).cast("long").alias("gap_ms"),
        )

    return (
        bad(application, "application", F.col("reference"))
        .unionByName(bad(claim, "claim", F.col("reference")))
        .unionByName(bad(payment, "payment", F.col("id").cast("string")))
        .unionByName(bad(message_log, "message_log", F.col("id").cast("string")))
    )


def unattached_flags(flag: DataFrame, application: DataFrame) -> DataFrame:
    """Flags of no exported application, so they are not migrated."""
    return _without_parent(flag, F.col("applicationReference"), application_keys(application)).select(
        "id", "applicationReference", F.col("deletedBy").isNotNull().alias("deleted")
    )


def invalid_claim_amounts(claim: DataFrame) -> DataFrame:
    """Distinct claims whose payload amount is not a JSON number, with its type."""
    v = P.parse(F.col("data"))
    amount_type = F.coalesce(P.json_type(P.member(v, "amount")), F.lit("absent"))
    return (
        claim.distinct()
        .select("reference", "createdAt", amount_type.alias("amount_type"))
        .where(F.col("amount_type") != F.lit("number"))
    )


def duplicate_references(application: DataFrame, claim: DataFrame) -> DataFrame:
    """References occurring more than once per table, with row and distinct-row counts."""
    def repeats(df: DataFrame, dataset: str) -> DataFrame:
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_ref = variants.groupBy("reference").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        return per_ref.where(F.col("rows") > 1).select(
            F.lit(dataset).alias("dataset"), "reference", "rows", "distinct_rows"
        )

    return repeats(application, "application").unionByName(repeats(claim, "claim"))


def _missing_text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")) == F.lit("")


def orphan_herds(herd: DataFrame, application: DataFrame) -> DataFrame:
    """Herd versions whose application reference is missing or matches no application."""
    return _without_parent(herd, F.col("applicationReference"), application_keys(application)).select(
        "id", "version", "applicationReference"
    )


def herd_quality(herd: DataFrame, application: DataFrame) -> DataFrame:
    """One row: herd count, missing fields and orphans."""
    keys = application_keys(application)
    marked = herd.join(keys, F.col("applicationReference") == F.col("_key"), "left")
    return marked.agg(
        F.count(F.lit(1)).alias("herd_flock_count"),
        F.count_if(_missing_text("applicationReference")).alias("missing_application_reference"),
        F.count_if(_missing_text("herdName")).alias("missing_herd_name"),
        F.count_if(_missing_text("cph")).alias("missing_cph"),
        F.count_if(_missing_text("species")).alias("missing_species"),
        F.count_if(F.col("_key").isNull()).alias("orphaned_count"),
    )


def claims_per_application(claim: DataFrame) -> DataFrame:
    return claim.distinct().groupBy(F.col("applicationReference").alias("reference")).agg(
        F.count(F.lit(1)).alias("claims_count")
    )


def application_claim_counts(application: DataFrame, claim: DataFrame) -> DataFrame:
    """Every new-world application reference with its claim count (0 when none)."""
    refs = application.where(F.col("type") == F.lit("EE")).select("reference").distinct()
    counts = claims_per_application(claim).withColumnRenamed("reference", "_ref")
    return refs.join(counts, F.col("reference") == F.col("_ref"), "left").select(
        "reference", F.coalesce(F.col("claims_count"), F.lit(0)).cast("long").alias("claims_count")
    )


def herds_per_application(herd: DataFrame) -> DataFrame:
    return herd.groupBy(F.col("applicationReference").alias("reference")).agg(
        F.count(F.lit(1)).alias("herd_count")
    )


def herds_per_species(herd: DataFrame) -> DataFrame:
    return herd.groupBy("species").agg(F.count(F.lit(1)).alias("herd_count"))


def claims_per_herd(claim: DataFrame) -> DataFrame:
    """Claims per (herd id, version) named in the payloads, versions compared as text."""
    v = P.parse(F.col("data"))
    herd_id = P.member(v, "herdId")
    named = claim.distinct().select(
        P.member_text(v, "herdId").alias("id"),
        P.member_text(v, "herdVersion").alias("version"),
        (herd_id.isNotNull() & ~F.is_variant_null(herd_id)).alias("_named"),
    )
    return named.where(F.col("_named")).groupBy("id", "version").agg(
        F.count(F.lit(1)).alias("claims_count")
    )


def claim_types(claim: DataFrame) -> DataFrame:
    return claim.select(recode_claim_type(F.col("type")).alias("claim_type")).distinct()
