"""Incremental status histories from a growing event log (Structured Streaming).

New event-log files (Parquet, in table form with ``line_no``) are picked up
as they arrive. Each micro-batch types its rows and
stores their history entries and the quarantined rows in folders named by the
batch id: a batch replayed after a failure overwrites its own folders, so no
event is lost or counted twice, and its work depends on its own rows alone.
Histories are put together from the stored entries when they are read.

Progress lives in the checkpoint folder, so a stopped stream resumes where it
left off.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docmigrate.operators import history as H
from docmigrate.sources.tables import schema_of

ENTRIES = "entries"
REJECTS = "rejects"
CHECKPOINT = "checkpoint"


def _batch_writer(state_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        typed = H.type_events(batch).persist()
        try:
            for name, rows in (
                (ENTRIES, H.history_entries(H.usable_events(typed))),
                (REJECTS, H.rejected_events(typed)),
            ):
                rows.write.mode("overwrite").parquet(os.path.join(state_dir, name, f"batch={batch_id}"))
        finally:
            typed.unpersist()

    return process


def start_status_history_stream(
    spark: SparkSession,
    events_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental merge over the event-log files at ``events_path``.

    The path may be a folder or a pattern that matches files or folders of
    files, which are processed in arrival order.

    ``state_dir`` (a folder the stream owns) keeps stored events, histories
    and the checkpoint. With ``available_now`` the stream processes what is
    there and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(schema_of("status_event"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_path)
    writer = events.writeStream.foreachBatch(_batch_writer(state_dir)).option(
        "checkpointLocation", os.path.join(state_dir, CHECKPOINT)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_histories(
    spark: SparkSession, state_dir: str, chunk_lines: int = H.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """(reference, statusHistory) of all events processed so far; none before the first batch."""
    schema = "reference string, seq bigint, entry string"
    try:
        stored = spark.read.schema(schema).parquet(os.path.join(state_dir, ENTRIES))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    return H.join_entries(stored, chunk_lines)


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """(seq, reference, reason) of every quarantined row seen so far."""
    return spark.read.parquet(os.path.join(state_dir, REJECTS)).drop("batch")
