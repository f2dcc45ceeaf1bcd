"""Readers for the status-event log.

The log exists as a CSV export (header row, optional BOM, quoted JSON
payloads, possibly embedded newlines) or as a table with an explicit
``line_no``. Both readers return the table form: ``line_no`` plus the eight
text columns, all strings, so that file order survives every shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from docmigrate.sources.tables import conform, empty_table, table_path

EVENT_COLUMNS = [
    "PartitionKey",
    "RowKey",
    "EventId",
    "EventType",
    "Status",
    "Payload",
    "ChangedBy",
    "ChangedOn",
]

# Lower bits of monotonically_increasing_id() hold the record number inside
# one partition; a multi-line CSV file is never split, so that is the line
# position within the file.
_RECORD_BITS = 33
_FILE_SHIFT = 40


def read_status_event_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event log stored as a table with its ``line_no`` column.

    Without that table the log is read from ``status_event*.csv`` in the same
    folder; without either it has no events.
    """
    return read_optional(
        lambda: conform(spark.read.parquet(table_path(source_dir, "status_event")), "status_event"),
        lambda: read_status_event_csv(spark, os.path.join(source_dir, "status_event*.csv")),
    )


def read_status_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """The event log as exported to CSV, in file order.

    Blank lines and malformed records are skipped. ``line_no`` orders files
    by name and records by their position in the file.
    """

    def load() -> DataFrame:
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "DROPMALFORMED")
            .option("encoding", "UTF-8")
            .schema(", ".join(f"`{c}` string" for c in EVENT_COLUMNS))
            .csv(path)
        )
        files = sorted(raw.inputFiles())
        file_rank = F.create_map(
            *[c for i, f in enumerate(files) for c in (F.lit(f), F.lit(i))]
        ) if files else F.create_map().cast("map<string,int>")
        rank = F.coalesce(F.try_element_at(file_rank, F.input_file_name()), F.lit(0))
        record = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
        line_no = F.shiftleft(rank.cast("long"), _FILE_SHIFT) + record + F.lit(1)
        return raw.select(line_no.alias("line_no"), *EVENT_COLUMNS)

    return read_optional(load, lambda: empty_table(spark, "status_event"))


def read_optional(load: Callable[[], DataFrame], otherwise: Callable[[], DataFrame | None]) -> DataFrame | None:
    """What ``load`` reads, or ``otherwise`` if its path doesn't exist."""
    try:
        return load()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return otherwise()
        raise
