"""Typing of odd event-log rows, and who receives a status history; all rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from docmigrate import jobs
from docmigrate.functions.times import parse_iso_instant
from docmigrate.operators import history as H
from docmigrate.plans import migration as MG
from docmigrate.plans import reconcile as RC
from docmigrate.plans import status_events as SE
from docmigrate.sources.tables import schema_of


def log(spark, rows):
    """Event-log rows from (key, status, payload)."""
    full = [(i, k, None, f"e{i}", "status-updated", s, p, "someone", "2024-01-01T10:00Z") for i, (k, s, p) in enumerate(rows)]
    columns = "line_no long, PartitionKey string, RowKey string, EventId string, EventType string, Status string, Payload string, ChangedBy string, ChangedOn string"
    return spark.createDataFrame(full, columns)


@pytest.mark.parametrize(
    "text, seconds",
    [("2024-01-01T10:00Z", 0), ("2024-01-01T10:00:00z", 0), ("2024-01-01T10", 0), ("2024-01-01T11:30:05+0130", 5), ("2024-01-01", -36000), ("2024-01-32", None), ("10:00", None)],
)
def test_times(spark, text, seconds):
    found = spark.range(1).select(F.unix_timestamp(parse_iso_instant(F.lit(text))).alias("t")).first().t
    assert found == (None if seconds is None else int(datetime.fromisoformat("2024-01-01T10:00:00+00:00").timestamp()) + seconds)


def test_payloads(spark):
    cases = {
        '{"statusId":5.0}': (5, None),
        '{"statusId":5.0000000001}': (None, None),
        '{"statusId":"5"}': (None, None),
        "\t\n ": (None, "missing_payload"),
        '{"statusId":9} trailing': (None, "invalid_json"),
        '{"statusId":9} {"statusId":9}': (None, "invalid_json"),
        "null": (None, "not_object"),
        "[{}]": (None, "not_object"),
    }
    typed = H.type_events(log(spark, [("k", "success", p) for p in cases])).orderBy("seq").collect()
    assert [(r.status_id, r.reject_reason) for r in typed] == list(cases.values())


def test_equal_documents_share_one_history(spark):
    twice = spark.createDataFrame([("R1", datetime(2024, 1, 1))] * 2, "reference string, createdAt timestamp")
    none = twice.limit(0)
    histories = spark.createDataFrame([("R1", "[1]")], "reference string, statusHistory string")
    merged = H.attach_to_documents([("claims", twice), ("applications", none)], histories)
    assert sorted(r.statusHistory for r in merged["claims"].collect()) == ["[1]", "[]"]


def test_owners_and_coverage(spark):
    def table(name, rows):
        given = spark.createDataFrame(rows, "reference string, type string, createdAt timestamp, createdBy string")
        return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of(name)])

    claim = table("claim", [("A", "R", datetime(2024, 1, 2), "late"), ("A", "R", datetime(2024, 1, 1), "early"), ("Q", "R", None, "q")])
    application = table("application", [("A", "EE", datetime(2023, 1, 1), "app"), ("B", "VV", datetime(2023, 1, 1), "old")])
    parents = SE.parent_frames(claim, application)
    raw = log(spark, [("A", "success", "{}"), ("A", "success", "{}"), ("B", "failed", "{}"), ("C", "success", "{}")])
    owners = {r.reference: (r.dataset, r.createdBy, r.passed_over, r.entries) for r in SE.status_history_owners(raw, parents).collect()}
    assert owners == {"A": ("claims", "early", 2, 2), "B": ("owapplications", "old", 0, 0), "C": (None, None, 0, 1)}
    coverage = {r.dataset: (r.total, r.empty) for r in SE.status_history_coverage(raw, parents).collect()}
    assert coverage == {"claims": (3, 2), "applications": (1, 1), "owapplications": (1, 1), "unmatched": (3, 1)}


def test_stream_reads_a_folder_of_files(spark, sf_small, tmp_path):
    events = spark.read.parquet(f"{sf_small}/status_event.parquet")
    events.repartition(3).write.parquet(str(tmp_path / "status_event.parquet"))
    streamed = jobs.stream_status_histories(spark, str(tmp_path))
    expected = jobs.status_histories(spark, sf_small)
    assert streamed.count() == expected.count() > 0
    assert streamed.exceptAll(expected).isEmpty()


def test_emptied_members_show_in_the_balance(spark, sf_small):
    tables = MG.read_sources(spark, sf_small)
    whole = MG.export_collections(tables)

    def carried(collections):
        return {r.source: r.carried for r in RC.embedded_record_balance(tables, collections).collect()}

    before = carried(whole)
    emptied = whole | {
        "claims": whole["claims"].withColumn("herd", F.lit("{}")).withColumn("updateHistory", F.lit("[]")),
        "applications": whole["applications"].withColumn("flags", F.lit("[]")),
    }
    after = carried(emptied)
    assert after["herd"] == 0 < before["herd"]
    assert after["flag"] < before["flag"]
    assert after["claim_update_history"] < before["claim_update_history"]
    assert after["contact_history"] == before["contact_history"]
