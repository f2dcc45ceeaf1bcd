"""Personal data that is still there although the redaction of its application succeeded."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.operators.joins import bounded_broadcast

# Payload members that hold personal data, at any depth.
PERSONAL_MEMBERS = (
    "crn", "sbi", "name", "email", "address", "orgEmail", "farmerName", "commsAddress", "oldValue", "newValue",
)


def filled_members(text: Column, names: Sequence[str]) -> Column:
    """The sorted ``names`` that a JSON text holds at any depth with a value other than null and empty text.

    Text that is null or no JSON holds none.
    """
    # In compact JSON a string is taken whole, so that nothing inside one looks like a member.
    wanted = "|".join(re.escape(json.dumps(n, ensure_ascii=False)[1:-1]) for n in names)
    token = rf'"(?:({wanted})":(?!null|"")|(?:[^"\\]++|\\.)*+")'
    found = F.regexp_extract_all(P.canonical(text), F.lit(token), F.lit(1))
    return F.coalesce(F.array_sort(F.array_remove(F.array_distinct(found), "")), F.array().cast("array<string>"))


def unredacted_records(
    application_redact: DataFrame, records: dict[str, tuple[DataFrame, str, str]], payment: DataFrame, claim: DataFrame,
    members: Sequence[str] = PERSONAL_MEMBERS,
) -> DataFrame:
    """(source, record, reference, members, created_after) of every record with personal data left.

    ``records`` names the tables that carry an application's reference, each with
    its id column and the column of that reference; a payment belongs to the
    applications of the claim it names. Equal rows count once. ``created_after``
    says whether the record is younger than the last successful request, null
    where either time is.
    """
    redacted = application_redact.where("success").groupBy(F.col("reference").alias("_redacted")).agg(
        F.max("createdAt").alias("_at")
    )
    redacted = bounded_broadcast(redacted)
    # Only records of redacted applications are compared and parsed.
    found = {
        name: (table.join(redacted, F.col(reference) == F.col("_redacted")).distinct(), record)
        for name, (table, record, reference) in records.items()
    }
    claims = claim.join(redacted, F.col("applicationReference") == F.col("_redacted")).select(
        F.col("reference").alias("_claim"), "_redacted", "_at"
    ).distinct()
    found["payment"] = (payment.join(claims, F.col("applicationReference") == F.col("_claim")).distinct(), "id")
    rows = [
        df.select(
            F.lit(name).alias("source"), F.col(record).cast("string").alias("record"), F.col("_redacted").alias("reference"),
            filled_members(F.col("data"), members).alias("members"), (F.col("createdAt") > F.col("_at")).alias("created_after"),
        )
        for name, (df, record) in found.items()
    ]
    return reduce(DataFrame.unionByName, rows).where(F.size("members") > 0)
