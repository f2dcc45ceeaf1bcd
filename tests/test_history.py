"""Status histories: CSV reading, file order, success filter, owners, audit."""

import json
import os
import tempfile

from docmigrate import jobs
from docmigrate.operators import history as H
from docmigrate.plans import status_events as SE
from docmigrate.sources.events import read_status_event_csv, read_status_event_table

# A made-up event log for the test, with a BOM, a quoted payload holding a
# comma, a blank line and a malformed short row.
CSV = (
    "﻿PartitionKey,RowKey,EventId,EventType,Status,Payload,ChangedBy,ChangedOn\n"
    'CLM-1,r1,e1,status-updated,success,"{""statusId"":9,""note"":""checked, fine""}",user-a,2024-06-02T10:00:00+01:00\n'
    'CLM-1,r2,e2,status-updated,success,"{""statusId"":5}",user-b,2024-06-01T08:00:00.123Z\n'
    "\n"
    'CLM-2,r3,e3,status-updated,failed,"{""statusId"":8}",user-a,2024-06-03T08:00:00Z\n'
    'APP-1,r4,e4,other,success,"{""statusId"":17}",user-a,2024-06-03T09:00:00Z\n'
    'LOST-1,r5,e5,status-updated,failed,"{""statusId"":1}",user-a,2024-06-04T08:00:00Z\n'
    'GONE-1,r6,e6,status-updated,success,"{""statusId"":2}",user-a,2024-06-05T08:00:00Z\n'
)


def load(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    with open(os.path.join(folder, "events.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV)
    return read_status_event_csv(spark, folder)


def test_histories_follow_file_order_and_keep_failed_keys(spark):
    raw = load(spark)
    hist = {r.reference: json.loads(r.statusHistory) for r in SE.status_histories(raw).collect()}
    assert [e["status"] for e in hist["CLM-1"]] == ["READY_TO_PAY", "IN_CHECK"]
    assert hist["CLM-1"][0] == {"status": "READY_TO_PAY", "note": "checked, fine",
                                "createdBy": "user-a", "createdAt": "2024-06-02T09:00:00.000Z"}
    assert hist["CLM-2"] == []
    assert hist["APP-1"] == [{"createdBy": "user-a", "createdAt": "2024-06-03T09:00:00.000Z"}]
    assert hist["LOST-1"] == []


def test_attach_gives_each_history_to_one_parent(spark):
    raw = load(spark)
    histories = SE.status_histories(raw)
    claims = spark.createDataFrame(
        [("CLM-1", "2024-01-01"), ("CLM-1", "2023-01-01"), ("CLM-2", "2024-01-01")],
        "reference string, createdAt string",
    ).selectExpr("reference", "cast(createdAt as timestamp) createdAt")
    apps = spark.createDataFrame(
        [("CLM-1", "2020-01-01", "EE"), ("APP-1", "2024-01-01", "EE")],
        "reference string, createdAt string, type string",
    ).selectExpr("reference", "cast(createdAt as timestamp) createdAt", "type")
    parents = {"claims": claims, "applications": apps.where("type = 'EE'"), "owapplications": apps.where("type = 'VV'")}
    rows = SE.attach_status_history(histories, parents).collect()
    got = sorted((r.dataset, r.reference, str(r.createdAt)[:10], len(json.loads(r.statusHistory))) for r in rows)
    assert got == [
        ("applications", "APP-1", "2024-01-01", 1),
        ("applications", "CLM-1", "2020-01-01", 0),
        ("claims", "CLM-1", "2023-01-01", 2),
        ("claims", "CLM-1", "2024-01-01", 0),
        ("claims", "CLM-2", "2024-01-01", 0),
    ]
    unmatched = H.unmatched_histories(
        histories, claims.select("reference").unionByName(apps.select("reference")),
        spark.createDataFrame([("GONE-1",)], "reference string"),
    )
    assert [r.reference for r in unmatched.collect()] == ["LOST-1"]


def test_audit_lists_every_broken_rule(spark):
    raw = load(spark)
    rows = sorted((r.reference, r.rule) for r in SE.status_event_audit(raw).collect())
    assert rows == [("APP-1", "unexpected_type"), ("CLM-1", "note"), ("CLM-2", "not_success"), ("LOST-1", "not_success")]


def test_rejects_and_strict_mode(spark):
    raw = spark.createDataFrame(
        [(1, None, "{}", "2024-01-01"), (2, "K", "  ", "x"), (3, "K", "{bad", "x"),
         (4, "K", "null", "x"), (5, "K", "[1]", "x"), (6, "K", '{"statusId":5.0}', "2024-01-01")],
        "line_no long, PartitionKey string, Payload string, ChangedOn string",
    ).selectExpr("line_no", "PartitionKey", "'r' RowKey", "'e' EventId", "'status-updated' EventType",
                 "'success' Status", "Payload", "'u' ChangedBy", "ChangedOn")
    reasons = sorted((r.seq, r.reason) for r in SE.status_event_rejects(raw).collect())
    assert reasons == [(1, "missing_key"), (2, "missing_payload"), (3, "invalid_json"),
                       (4, "not_object"), (5, "not_object")]
    ok = SE.ingest_status_events(raw).collect()
    assert [(r.seq, r.status_id, str(r.changed_at)) for r in ok] == [(6, 5, "2024-01-01 00:00:00")]
    try:
        SE.ingest_status_events(raw, strict=True)
    except SE.RejectedEventsError:
        pass
    else:
        raise AssertionError("strict mode accepted quarantined rows")


def test_hot_key_blocks_give_same_history(spark, sf_small):
    raw = read_status_event_table(spark, sf_small)
    whole = {r.reference: r.statusHistory for r in SE.status_histories(raw, chunk_lines=10**9).collect()}
    split = {r.reference: r.statusHistory for r in SE.status_histories(raw, chunk_lines=7).collect()}
    assert whole == split
    disorder_whole = sorted(map(tuple, SE.status_history_time_disorder(raw, chunk_lines=10**9).collect()))
    disorder_split = sorted(map(tuple, SE.status_history_time_disorder(raw, chunk_lines=3).collect()))
    assert disorder_whole == disorder_split


def test_every_history_is_attached_once_or_unmatched(spark, sf_mid):
    from pyspark.sql import functions as F

    from docmigrate.sources.tables import read_table

    raw = read_status_event_table(spark, sf_mid)
    claim = read_table(spark, sf_mid, "claim")
    application = read_table(spark, sf_mid, "application")
    histories = SE.status_histories(raw)
    attached = SE.attach_status_history(histories, SE.parent_frames(claim, application))
    unmatched = SE.unmatched_status_histories(histories, claim, application)
    keys = {r.reference for r in histories.collect()}
    lost = {r.reference for r in unmatched.collect()}
    given = attached.where(F.col("statusHistory") != "[]").groupBy("reference").count().collect()
    assert all(r["count"] == 1 for r in given)
    taken = {r.reference for r in given}
    parents = {r.reference for r in attached.select("reference").distinct().collect()}
    assert not (taken & lost)
    assert keys == (keys & parents) | lost
    non_empty = {r.reference for r in histories.where(F.col("statusHistory") != "[]").collect()}
    assert non_empty & parents == taken
    # The number of parents is unchanged by attaching.
    frames = SE.parent_frames(claim, application)
    assert attached.count() == sum(df.count() for df in frames.values())


def test_histories_from_a_csv_log_equal_those_from_the_table(spark, sf_small, tmp_path):
    log = read_status_event_table(spark, sf_small).toPandas().sort_values("line_no").drop(columns="line_no")
    half = len(log) // 2
    log[:half].to_csv(tmp_path / "status_event_1.csv", index=False)
    log[half:].to_csv(tmp_path / "status_event_2.csv", index=False)
    expected = {tuple(r) for r in jobs.status_histories(spark, sf_small).collect()}
    assert {tuple(r) for r in jobs.status_histories(spark, str(tmp_path)).collect()} == expected


def test_a_missing_log_has_no_histories(spark, tmp_path):
    assert jobs.status_histories(spark, str(tmp_path)).count() == 0
