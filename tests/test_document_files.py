"""Merged document files, loaded logs and reports over documents; all rows are made up for the tests."""

import hashlib
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docmigrate import jobs
from docmigrate.operators.profile import sorted_digests
from docmigrate.plans import exports as EX
from docmigrate.plans import links as LK
from docmigrate.plans import status_events as SE
from docmigrate.sources.tables import SCHEMAS, read_table

HEADER = "PartitionKey,RowKey,EventId,EventType,Status,Payload,ChangedBy,ChangedOn"


def write_lines(spark, lines, path):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)


def test_event_payloads(spark):
    payloads = {
        '{"statusId":9}': 9, ' {"statusId":9.0} ': 9, '{"statusId":1,"statusId":2}': 2, '{"statusId":1e-30}': None, '{"statusId":"9"}': None,
        '{"statusId":9}]': "invalid_json", '{"statusId":9}] x': "invalid_json", '{"statusId":9}}': "invalid_json", '{"a":1},{"b":2}': "invalid_json",
        "[1]": "not_object", "null": "not_object", " ": "missing_payload",
    }
    rows = [(i, "A", None, None, "t", "success", p, "x", "2024-01-01Z") for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, SCHEMAS["status_event"])
    found = {r.seq: r.status_id for r in SE.ingest_status_events(raw).collect()} | {r.seq: r.reason for r in SE.status_event_rejects(raw).collect()}
    assert [found[i] for i in range(len(payloads))] == list(payloads.values())
    # A date with a zone but no time is midnight there.
    assert SE.ingest_status_events(raw).first().changed_at.isoformat() == "2024-01-01T00:00:00"


def test_claims_are_told_apart_by_the_name_of_their_status(spark):
    claim = spark.createDataFrame([("C1", "A1", "R", s, "{}", None, None, None, None) for s in (17, None, 9, 9)], SCHEMAS["claim"])
    codes = spark.createDataFrame([(9, "READY TO PAY")], SCHEMAS["status_code"])
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("herd", "claim_update_history")]
    assert Counter(r.status for r in EX.claim_documents(claim, codes, *empty).collect()) == {None: 1, "READY_TO_PAY": 1}


def test_statuses_that_disagree_with_histories(spark):
    def event(line, reference, status):
        return (line, reference, None, None, "t", "success", json.dumps({"statusId": status}), "x", "2024-01-01T00:00:00.0019Z")

    raw = spark.createDataFrame(
        [event(1, "A", 9), event(2, "A", 8), event(3, "B", 99), event(4, "C", 99), event(5, "D", 8), event(6, "E", 8)], SCHEMAS["status_event"]
    )
    # A was 9 before it became 8; B and C end without a status, and C has none itself; D repeats; E agrees.
    rows = [("A", 9), ("B", 9), ("C", None), ("D", None), ("D", None), ("E", 8), ("F", 1)]
    claim = spark.createDataFrame([(r, "X", "R", s, None, None, None, None, None) for r, s in rows], SCHEMAS["claim"])
    codes = spark.createDataFrame([(9, "READY TO PAY"), (8, "PAID")], SCHEMAS["status_code"])
    parents = SE.parent_frames(claim, spark.createDataFrame([], SCHEMAS["application"]))
    found = SE.status_history_conflicts(raw, parents, codes).collect()
    assert {(r.reference, r.status, r.last_status, r.entries, r.in_history) for r in found} == {
        ("A", "READY_TO_PAY", "PAID", 2, True), ("B", "READY_TO_PAY", None, 1, False), ("D", None, "PAID", 1, False),
    }
    assert len(found) == 3 and {r.last_at.microsecond for r in found} == {1000}


def test_link_counts(spark, sf_small):
    claim, herd, application = (read_table(spark, sf_small, t) for t in ("claim", "herd", "application"))
    docs, herds = jobs.claim_documents(spark, sf_small).cache(), jobs.herd_documents(spark, sf_small)
    rows = LK.link_count_reconciliation(claim, herd, application, docs, herds).collect()
    for report in ("claims_per_application", "herds_per_application", "herds_per_species", "claims_per_herd"):
        expected = {tuple(r)[:-1]: r[-1] for r in getattr(jobs, report)(spark, sf_small).collect()}
        found = {(r.id, r.version) if report == "claims_per_herd" else (r.id,): r.source_count for r in rows if r.report == report and r.source_count}
        assert found == expected
    quality = jobs.herd_quality(spark, sf_small).first().asDict()
    assert {r.id: r.source_count for r in rows if r.report == "herd_quality"} == quality
    assert all(r.matches for r in rows if r.report not in ("claims_per_herd", "claims_per_application"))
    bare = LK.link_count_reconciliation(claim, herd, application, docs.withColumn("herd", F.lit("{}")), herds.limit(0)).collect()
    assert {r.target_count for r in bare if r.report != "claims_per_application"} == {0}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_generation_logs(spark, request, which):
    source = request.getfixturevalue(which)
    log, sent = (read_table(spark, source, t).collect() for t in ("document_log", "message_generate"))
    loaded = {(r.collection, r.legacyId): json.loads(r.document) for r in jobs.load_generation_logs(spark, source).collect()}
    assert len(loaded) == len(log) + len(sent)
    for row in sent:
        document = loaded["messagegeneration", row.id]
        assert document["messageType"] == (row.messageType and row.messageType.replace("-5", "-IN_CHECK")) and document["legacyData"] == {"legacyId": row.id}
        assert document["migratedRecord"] is True and set(document["updatedAt"]) == {"$date"}
    report = {(r.collection, r.side): r for r in jobs.generation_log_report(spark, source).collect()}

    def md5(values):
        return hashlib.md5("|".join(sorted(v for v in values if v is not None)).encode()).hexdigest()

    for side in ("source", "target"):
        found = report["documentlog", side]
        assert found.checksums == {"all_legacy_id_md5": md5(r.id for r in log), "all_legacy_ref_md5": md5(r.emailReference for r in log)}
        assert found.counts["count_legacy_completed"] == sum(r.completed is not None for r in log) and found.total_rows == len(log)
        assert report["messagegeneration", side].checksums == {"all_legacy_field_md5": md5(r.id for r in sent)}
    one, other = (report["messagegeneration", s].asDict() for s in ("source", "target"))
    assert {**one, "side": 0, "counts": 0} == {**other, "side": 0, "counts": 0}


def test_digests_of_groups(spark):
    rows = [("a", "x", v) for v in ("b", None, "ä", "a", "b", "")] + [("b", "x", None)]
    found = {r.k: r.md5 for r in sorted_digests(spark.createDataFrame(rows, "k string, l string, text string"), ["k", "l"]).collect()}
    assert found == {"a": hashlib.md5("|a|b|b|ä".encode()).hexdigest(), "b": hashlib.md5(b"").hexdigest()}


def test_payload_profile(spark, sf_small):
    docs = [f(spark, sf_small) for f in (jobs.claim_documents, jobs.new_application_documents, jobs.old_application_documents)]
    found = {r.document_type: r for r in jobs.DR.document_payload_profile(*docs).collect()}
    claims = docs[0].collect()
    for kind in ("REVIEW", "FOLLOW_UP"):
        payloads = [json.loads(r.data) if r.data else None for r in claims if r.type == kind]
        names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
        counts = Counter((k, names[type(v)]) for p in payloads if p for k, v in p.items() if v is not None)
        required = [p[0] for p in jobs.RP.CLAIM_REQUIRED]
        assert [tuple(s) for s in found[kind].json_key_statistics] == [(*k, n) for k, n in sorted(counts.items(), key=lambda c: (-c[1], c[0]))]
        assert found[kind].missing_payload_fields == sum(any((p or {}).get(k) is None for k in required) for p in payloads)
        assert (found[kind].null_data, found[kind].non_null_data) == (payloads.count(None), len(payloads) - payloads.count(None))
    empty = jobs.DR.document_payload_profile(*(d.limit(0) for d in docs)).collect()
    assert {tuple(r)[1:4] for r in empty} == {(0, 0, 0)} and len(empty) == 4 and all(r.json_key_statistics == [] for r in empty)
