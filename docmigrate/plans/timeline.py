"""Everything that happened to an application, across all source tables and its claims."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.operators.ranking import number_rows
from docmigrate.plans.status_events import successful_events

# Tables whose records name their application, with the column that does and what identifies a record.
APPLICATION_RECORDS = {
    "application": ("reference", "reference"),
    "claim": ("applicationReference", "reference"),
    "herd": ("applicationReference", "concat(id, '/', version)"),
    "application_update_history": ("applicationReference", "id"),
    "claim_update_history": ("applicationReference", "id"),
    "contact_history": ("applicationReference", "id"),
    "application_redact": ("reference", "id"),
    "flag": ("applicationReference", "id"),
    "message_log": ("agreementReference", "id"),
    "document_log": ("reference", "id"),
    "message_generate": ("agreementReference", "id"),
}
# Only these tables repeat whole rows; the others number their records.
REPEATING = ("application", "claim")


def application_timeline(tables: dict[str, DataFrame], raw_events: DataFrame) -> DataFrame:
    """(reference, position, at, kind, record): the records of each application in the order of their times.

    ``tables`` holds those of ``APPLICATION_RECORDS`` and ``payment``. A payment
    belongs to the application of its claim, and so does a successful status event
    that names a claim. A deleted flag has a second row, ``flag_deleted``. Records
    without a time come last; ties go by kind, then record. Records of no known
    application are left out, equal rows count once.
    """
    tables = tables | {name: tables[name].distinct() for name in REPEATING}

    def records(df: DataFrame, kind: str, reference: str, record: str, at: str = "createdAt") -> DataFrame:
        return df.select(
            F.col(reference).alias("reference"), F.col(at).alias("at"), F.lit(kind).alias("kind"),
            F.expr(record).cast("string").alias("record"),
        )

    parts = [records(tables[name], name, *columns) for name, columns in APPLICATION_RECORDS.items()]
    parts.append(records(tables["flag"].where("deletedAt is not null"), "flag_deleted", "applicationReference", "id", "deletedAt"))

    applications = tables["application"].select("reference").where("reference is not null").distinct()
    claims = tables["claim"].select(F.col("reference").alias("_entity"), F.col("applicationReference").alias("_application")).distinct()
    entities = claims.unionByName(applications.select(F.col("reference").alias("_entity"), F.col("reference").alias("_application"))).distinct()
    payments = tables["payment"].join(claims, F.col("applicationReference") == F.col("_entity"))
    events = successful_events(raw_events).join(entities, F.col("reference") == F.col("_entity"))
    parts.append(records(payments, "payment", "_application", "id"))
    parts.append(records(events, "status_event", "_application", "seq", "changed_at"))

    known = reduce(DataFrame.unionByName, parts).join(applications, "reference", "left_semi")
    ordered = number_rows(known, ["reference"], [F.col("at").asc_nulls_last(), F.col("kind").asc(), F.col("record").asc_nulls_last()])
    return ordered.select("reference", F.col("position").cast("long").alias("position"), "at", "kind", "record")
