"""ISO-8601 instants: reading loose event-log text and writing document text.

Document times are written in UTC with exactly three fraction digits and a
``Z`` suffix, whatever the session time zone is. Reading accepts a date, a
date-time with or without fraction digits, and an optional ``Z`` or numeric
offset; text without an offset is taken as UTC and a bare date as midnight
UTC. Anything else reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Options for to_json so that every timestamp inside a document is UTC text
# with milliseconds, independent of spark.sql.session.timeZone.
JSON_TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": UTC_MILLIS_FORMAT}

_FULL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Date, hours, minutes, seconds with fraction, offset hours (or Z) and offset minutes.
_LOOSE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:T(\d{2})(?::(\d{2})(?::(\d{2}(?:\.\d{1,9})?))?)?)?"
    r"(?:([Zz]|[+-]\d{2})(?::?(\d{2}))?)?$"
)


def parse_iso_instant(text: Column) -> Column:
    """ISO text -> TimestampType; no offset means UTC, a date means midnight UTC."""
    trimmed = F.trim(text)

    def part(number: int, missing: str) -> Column:
        found = F.regexp_extract(trimmed, _LOOSE, number)
        return F.when(found == "", F.lit(missing)).otherwise(found)

    offset = F.upper(part(5, "Z"))
    completed = F.concat(
        part(1, ""), F.lit("T"), part(2, "00"), F.lit(":"), part(3, "00"), F.lit(":"), part(4, "00"),
        F.when(offset == "Z", "Z").otherwise(F.concat(offset, F.lit(":"), part(6, "00"))),
    )
    return F.when(trimmed.rlike(_FULL), F.try_to_timestamp(trimmed)).when(
        trimmed.rlike(_LOOSE), F.try_to_timestamp(completed)
    )


def utc_millis_text(ts: Column) -> Column:
    """TimestampType -> 'YYYY-MM-DDTHH:MM:SS.mmmZ' in UTC (null stays null)."""
    wrapped = F.to_json(F.struct(ts.alias("t")), JSON_TIME_OPTIONS)
    return F.get_json_object(wrapped, "$.t")


def epoch_millis_decimal(ts: Column) -> Column:
    """Epoch milliseconds (fraction truncated) as an exact decimal for averaging."""
    return F.unix_millis(ts).cast("decimal(28,0)")
