"""Reconciliation names the metric that an injected fault changes."""

import time

import pytest
from pyspark.sql import functions as F

from docmigrate.plans import checks as CK
from docmigrate.plans import migration as MG
from docmigrate.plans import reconcile as RC
from docmigrate.plans import status_events as SE
from docmigrate.session import ensure_checkpoint_dir
from docmigrate.sources.events import read_status_event_table


def mismatches(tables, collections, report):
    rows = RC.reconcile_reports(tables, collections, reports=[report]).collect()
    return {r.metric for r in rows}


def test_faults_in_target_documents_are_named(spark, sf_mid):
    tables = MG.read_sources(spark, sf_mid)
    collections = MG.export_collections(tables)
    clean = mismatches(tables, collections, "payment_metrics")
    assert clean == set()

    dropped = dict(collections)
    dropped["paymentrequests"] = collections["paymentrequests"].where(F.col("legacyId") != 1)
    assert {"total_rows", "all_legacy_field_md5"} <= mismatches(tables, dropped, "payment_metrics")

    altered = dict(collections)
    altered["paymentrequests"] = collections["paymentrequests"].withColumn(
        "paymentCheckCount", F.col("paymentCheckCount") + F.when(F.col("legacyId") == 2, 1).otherwise(0)
    )
    assert mismatches(tables, altered, "payment_metrics") == {"payment_check_totalsum"}

    repeated = dict(collections)
    repeated["commsrequests"] = collections["commsrequests"].unionByName(
        collections["commsrequests"].where(F.col("legacyId") == 3)
    )
    assert "total_rows" in mismatches(tables, repeated, "comms_metrics")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_merge_is_checked_against_the_log(spark, request, which):
    source = request.getfixturevalue(which)
    tables = MG.read_sources(spark, source)
    histories = SE.status_histories(read_status_event_table(spark, source))
    merged = MG.merge_status_history(MG.export_collections(tables), histories)
    unmatched = SE.unmatched_status_histories(histories, tables["claim"], tables["application"])

    def history_mismatches(collections, unmatched_set):
        rows = RC.reconcile_reports(
            tables, collections, histories, unmatched_set, reports=["status_histories"]
        )
        return {r.metric for r in rows.where(F.col("report") == "status_histories").collect()}

    assert history_mismatches(merged, unmatched) == set()

    # One attached history goes missing from the claims.
    owner = merged["claims"].where(F.json_array_length("statusHistory") > 0).select("reference").first()
    assert owner is not None
    lost = dict(merged)
    lost["claims"] = merged["claims"].withColumn(
        "statusHistory",
        F.when(F.col("reference") == owner.reference, F.lit("[]")).otherwise(F.col("statusHistory")),
    )
    assert history_mismatches(lost, unmatched) == {"histories", "entries"}

    # An unmatched history counted twice.
    twice = unmatched.unionByName(unmatched.where(F.json_array_length("statusHistory") > 0).limit(1))
    assert "entries" in history_mismatches(merged, twice)


def test_new_world_claimed_flag_is_not_compared(spark, sf_mid):
    tables = MG.read_sources(spark, sf_mid)
    rows = RC.reconcile_reports(tables, MG.export_collections(tables), reports=["application_metrics"])
    assert rows.where((F.col("group") == "EE") & (F.col("metric") == "claimed")).count() == 0


def test_unknown_reports_are_refused(spark, sf_small):
    tables = MG.read_sources(spark, sf_small)
    with pytest.raises(ValueError, match="status_histories"):
        RC.reconcile_reports(tables, MG.export_collections(tables), reports=["status_histories"])


def test_lost_embedded_records_are_named(spark, sf_small):
    ensure_checkpoint_dir(spark)
    tables = MG.read_sources(spark, sf_small)
    collections = {n: df.checkpoint() for n, df in MG.export_collections(tables).items() if n in RC.HISTORY_SETS}

    def found(member=None, empty="[]"):
        docs = {n: df.withColumn(member, F.lit(empty)) if member in df.columns else df for n, df in collections.items()}
        rows = RC.reconcile_reports(tables, docs, reports=["embedded_records", "flag_metrics"]).collect()
        return {(r.report, r.group, r.metric): r.target_value for r in rows}

    clean = found()
    for member, empty, sources in (
        ("flags", "[]", ["flag"]),
        ("herd", "{}", ["herd"]),
        ("updateHistory", "[]", ["application_update_history", "claim_update_history"]),
    ):
        lost = found(member, empty)
        for source in sources:
            key = ("embedded_records", source, "carried")
            assert lost[key] == "0" != clean.get(key)
    assert found("flags")[("flag_metrics", "", "total_flags")] == "0"


def test_lost_herds_and_payload_members_are_named(spark, sf_small):
    ensure_checkpoint_dir(spark)
    tables = MG.read_sources(spark, sf_small)
    collections = {n: df.checkpoint() for n, df in MG.export_collections(tables).items() if n in RC.HISTORY_SETS}
    payload = ["application_key_census", "application_missing_fields", "claim_key_census", "claim_missing_fields"]

    def found(reports, **changed):
        rows = RC.reconcile_reports(tables, {**collections, **changed}, reports=reports).collect()
        return {(r.report, r.group, r.metric): (r.source_value, r.target_value) for r in rows}

    # Claims that name a herd version without a row are what the comparison finds missing.
    misses = CK.herd_lookup_misses(tables["claim"], tables["herd"]).count()
    lost = found(["claims_per_herd"])
    assert misses > 0 and sum(int(s or 0) - int(t or 0) for s, t in lost.values()) == misses

    assert found(payload) == {}
    claims = collections["claims"].withColumn("data", F.replace("data", F.lit('"vetsName"'), F.lit('"vet"')))
    groups = {k[:2] for k in found(payload, claims=claims)}
    assert {("claim_key_census", "REVIEW|vetsName|string"), ("claim_missing_fields", "REVIEW")} <= groups
    bare = collections["applications"].withColumn("organisation", F.lit(None).cast("string"))
    assert ("application_key_census", "EE|organisation|object") in {k[:2] for k in found(payload, applications=bare)}


def test_lost_log_rows_and_messages_are_named(spark, sf_small):
    tables = MG.read_sources(spark, sf_small)
    collections = MG.export_collections(tables)
    for name, report in (("documentlog", "document_log_metrics"), ("messagegeneration", "message_metrics")):
        assert mismatches(tables, collections, report) == set()
        one = collections[name].select("legacyData").first().legacyData
        lost = {**collections, name: collections[name].where(F.col("legacyData") != one)}
        assert {"total_rows", "legacy_id_checksum"} <= mismatches(tables, lost, report)


def test_a_document_with_very_many_records_is_counted_in_time(spark, sf_small):
    tables = MG.read_sources(spark, sf_small)
    collections = MG.export_collections(tables)
    # Made-up ids, each of them twice; comparing every pair of them would take minutes.
    ids = F.transform(F.sequence(F.lit(0), F.lit(199_999)), lambda i: F.concat(F.lit('{"id":"f'), (i % 100_000).cast("string"), F.lit('"}')))
    flags = F.concat(F.lit("["), F.array_join(ids, ","), F.lit("]"))
    applications = collections["applications"].limit(1).withColumn("flags", flags)
    flag = spark.range(100_000).select(F.concat(F.lit("f"), F.col("id").cast("string")).alias("id"))
    nothing = {name: collections[name].limit(0) for name in ("claims", "owapplications")}
    start = time.monotonic()
    balance = RC.embedded_record_balance({**tables, "flag": flag}, {**nothing, "applications": applications})
    row = balance.where("source = 'flag'").first()
    assert (row.source_rows, row.embedded, row.carried, row.lost) == (100_000, 100_000, 100_000, 0)
    assert time.monotonic() - start < 120
