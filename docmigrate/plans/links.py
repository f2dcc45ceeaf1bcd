"""Claims and herds per application, species and herd, in the source and in the migrated documents.

Every row adds one to a few counts of its side. All counts of both sides are
one tally: rows name what they count for, and one aggregation adds them up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.operators.ranking import rank_by_count
from docmigrate.plans import checks as CK
from docmigrate.plans.checks import application_keys

HERD_FIELDS = {
    "missing_application_reference": "applicationReference", "missing_herd_name": "herdName",
    "missing_cph": "cph", "missing_species": "species",
}
HERD_COUNTS = ["herd_flock_count", *HERD_FIELDS, "orphaned_count"]


def _entry(report: str, name: Column, version: Column | None = None) -> Column:
    version = F.lit(None) if version is None else version
    return F.struct(F.lit(report).alias("report"), name.alias("id"), version.cast("string").alias("version"))


def _tally(rows: DataFrame, entries: list[Column], side: str) -> DataFrame:
    """One row for each entry that isn't null, counted for ``side``."""
    sides = [F.lit(int(side == s)).alias(s) for s in ("source", "target")]
    return rows.select(F.explode(F.array_compact(F.array(*entries))).alias("entry"), *sides).select("entry.*", "source", "target")


def _claims(claims: DataFrame, herd_id: Column, version: Column, side: str) -> DataFrame:
    herd = F.when(herd_id.isNotNull(), _entry("claims_per_herd", herd_id, version))
    return _tally(claims, [_entry("claims_per_application", F.col("applicationReference")), herd], side)


def _herds(herds: DataFrame, applications: DataFrame, side: str) -> DataFrame:
    def counted(name: str, condition: Column) -> Column:
        return F.when(condition, _entry("herd_quality", F.lit(name)))

    marked = herds.join(applications, F.col("applicationReference") == F.col("_key"), "left")
    return _tally(marked, [
        _entry("herds_per_application", F.col("applicationReference")),
        _entry("herds_per_species", F.col("species")),
        counted("herd_flock_count", F.lit(True)),
        *(counted(name, F.coalesce(F.col(c), F.lit("")) == "") for name, c in HERD_FIELDS.items()),
        counted("orphaned_count", F.col("_key").isNull()),
    ], side)


def link_count_reconciliation(
    claim: DataFrame, herd: DataFrame, application: DataFrame, claim_docs: DataFrame, herd_docs: DataFrame
) -> DataFrame:
    """(report, id, version, source_count, target_count, matches) of every count that either side has.

    Equal counts are listed too. A claim that names a herd version without a row
    has lost its herd on the way and shows as a difference. All counts of the
    herd quality report are listed, zeros included.
    """
    named, held, keys = P.parse(F.col("data")), P.parse(F.col("herd")), application_keys(application)
    columns = ["applicationReference", "herdName", "cph", "species"]
    sides = [
        _claims(claim.distinct(), P.member_text(named, "herdId"), P.member_text(named, "herdVersion"), "source"),
        _claims(claim_docs, P.member_text(held, "id"), P.member_text(held, "version"), "target"),
        _herds(herd.select(columns), keys, "source"),
        _herds(herd_docs.withColumnRenamed("name", "herdName").select(columns), keys, "target"),
    ]
    always = claim.sparkSession.createDataFrame([("herd_quality", c, None, 0, 0) for c in HERD_COUNTS], sides[0].schema)
    keys = ["report", "id", "version"]
    counts = reduce(DataFrame.unionByName, [*sides, always]).groupBy(*keys).agg(
        F.sum("source").alias("source_count"), F.sum("target").alias("target_count")
    )
    return counts.withColumn("matches", F.col("source_count") == F.col("target_count"))


def link_count_ranking(claim: DataFrame, herd: DataFrame) -> DataFrame:
    """(report, position, id, version, count, running_total): where claims and herds pile up, highest counts first.

    Ties go to the higher id, then the higher version, as text; rows without an id keep a position.
    """
    reports = {
        "claims_per_application": (CK.claims_per_application(claim), "reference", F.lit(None)),
        "claims_per_herd": (CK.claims_per_herd(claim), "id", F.col("version")),
        "herds_per_application": (CK.herds_per_application(herd), "reference", F.lit(None)),
        "herds_per_species": (CK.herds_per_species(herd), "species", F.lit(None)),
    }
    counts = [
        df.select(
            F.lit(report).alias("report"), F.col(name).cast("string").alias("id"), version.cast("string").alias("version"),
            F.col(df.columns[-1]).alias("count"),
        )
        for report, (df, name, version) in reports.items()
    ]
    ranked = rank_by_count(reduce(DataFrame.unionByName, counts), "report", "count", ["id", "version"])
    return ranked.select("report", F.col("position").cast("long").alias("position"), "id", "version", "count", "running_total")
