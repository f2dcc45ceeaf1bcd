"""The incremental status-history stream equals the batch merge, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from docmigrate.plans import status_events as SE
from docmigrate.sources.events import read_status_event_table
from docmigrate.streaming import status_stream as ST


def test_stream_resumes_and_matches_batch(spark, sf_small):
    raw = read_status_event_table(spark, sf_small)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="state-")
    total = raw.count()
    cuts = [0, total // 3, 2 * total // 3, total + 1]
    for i in range(3):
        part = raw.where((F.col("line_no") > cuts[i]) & (F.col("line_no") <= cuts[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(incoming, f"part{i}"))
    files = {}
    for i in range(3):
        folder = os.path.join(incoming, f"part{i}")
        files[i] = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    landing = tempfile.mkdtemp(prefix="landing-")
    # First run sees one file, the restart sees the rest.
    os.link(files[0][0], os.path.join(landing, "events-0.parquet"))
    ST.start_status_history_stream(spark, landing, state).awaitTermination()
    for i in (1, 2):
        os.link(files[i][0], os.path.join(landing, f"events-{i}.parquet"))
    ST.start_status_history_stream(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    streamed = {r.reference: r.statusHistory for r in ST.current_histories(spark, state).collect()}
    batch = {r.reference: r.statusHistory for r in SE.status_histories(raw).collect()}
    assert streamed == batch
    assert ST.quarantined_rows(spark, state).count() == SE.status_event_rejects(raw).count()
