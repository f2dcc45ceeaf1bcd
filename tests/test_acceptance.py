"""Ranking, bounds, acceptance and document-by-document verification, with rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from docmigrate import jobs
from docmigrate.operators.bounds import Bound
from docmigrate.operators.ranking import rank_by_count
from docmigrate.plans import acceptance as AC
from docmigrate.plans import migration as MG
from docmigrate.plans import reconcile as RC
from docmigrate.plans.damage import damaged_documents


def test_positions_and_totals_run_on_across_partitions(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([1, 1, 1, 2, 50]), f"k{i:04d}") for g in ("a", "b") for i in range(700)]
    rows += [("a", 1, None), ("c", 3, "only")]
    df = spark.createDataFrame(rows, "kind string, n bigint, id string")
    ranked = rank_by_count(df, "kind", "n", ["id"])
    found = sorted((r.kind, r.position, r.id, r.running_total) for r in ranked.collect())

    expected = []
    for group in ("a", "b", "c"):
        total = 0
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[2] is not None, r[2] or ""), reverse=True)
        for position, (_, n, key) in enumerate(own, 1):
            total += n
            expected.append((group, position, key, total))
    assert found == expected


def test_ranking_an_empty_table_gives_no_rows(spark):
    assert rank_by_count(spark.createDataFrame([], "kind string, n bigint, id string"), "kind", "n", ["id"]).count() == 0


def test_metrics_within_their_bound_are_no_mismatch(spark):
    schema = "report string, group string, metric string, value string"
    source = spark.createDataFrame(
        [("r", "", "mean", "1,000.000"), ("r", "", "total", "10"), ("r", "", "name", "x"), ("r", "", "lost", "5")], schema
    )
    target = spark.createDataFrame([("r", "", "mean", "1,000.900"), ("r", "", "total", "11"), ("r", "", "name", "y")], schema)

    def differing(**bounds):
        return {r.metric for r in RC.compare(source, target, bounds).collect()}

    assert differing() == {"mean", "total", "name", "lost"}
    assert differing(mean=Bound(absolute=1), total=Bound(relative=0.1)) == {"name", "lost"}
    assert differing(mean=Bound(absolute=0.5), total=Bound(relative=0.05)) == {"mean", "total", "name", "lost"}
    # Text and missing values have no distance.
    assert {"name", "lost"} <= differing(name=Bound(absolute=1e9), lost=Bound(absolute=1e9))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_acceptance_reads_the_written_collections(spark, request, tmp_path, which):
    source = request.getfixturevalue(which)
    load = MG.load_collections(spark, source, str(tmp_path / "target"))

    def checks(**changed):
        collections = {**load.collections, **changed}
        rows = AC.migration_acceptance(load.tables, collections, load.unmatched).collect()
        assert len(rows) == len({(r.collection, r.check) for r in rows}) == 22
        return {(r.collection, r.check): r for r in rows}

    clean = checks()
    assert all(r.passed for r in clean.values() if r.check not in ("without_history", "unmatched"))
    # The share without a history is that of the coverage report.
    for r in jobs.status_history_coverage(spark, source).where("dataset <> 'unmatched'").collect():
        share = r.empty / r.total if r.total else 0
        found = clean[r.dataset, "without_history"]
        assert found.actual == pytest.approx(share) and found.passed == (share <= 0.01)

    payments = load.collections["paymentrequests"]
    late = payments.withColumn("createdAt", F.col("createdAt") + F.expr("interval 5 milliseconds"))
    timeless = load.collections["herds"].withColumn("updatedAt", F.lit(None).cast("timestamp"))
    one = load.collections["claims"].where("reference is not null").first().reference
    found = checks(paymentrequests=late, herds=timeless, claims=load.collections["claims"].where(F.col("reference") != one))
    failed = {k for k, r in found.items() if not r.passed} - {k for k, r in clean.items() if not r.passed}
    assert failed >= {("paymentrequests", "mean_created"), ("herds", "mean_updated"), ("claims", "references")}
    assert found["herds", "mean_updated"].actual is None and found["paymentrequests", "rows"].passed


def test_unknown_checks_are_refused(spark):
    with pytest.raises(ValueError, match="row"):
        AC.migration_acceptance({}, {}, None, {"row": 1})


def test_each_kind_of_damage_is_named(spark):
    schema = "collection string, legacyId string, document string"
    text = '{"id":%d,"at":{"$date":"2024-01-01T00:00:00.000Z"},"data":{"a":1,"b":[2]}}'
    expected = spark.range(20_000).select(
        F.lit("log").alias("collection"), F.col("id").cast("string").alias("legacyId"), F.format_string(text, "id").alias("document")
    )
    odd = spark.createDataFrame([("log", None, "{}"), ("log", "text", "not json"), ("log", "none", None)], schema)
    expected = expected.unionByName(odd)
    assert damaged_documents(expected, expected).count() == 0

    number = F.col("legacyId")
    document = (
        F.when(number == "7", '{"data":{"b":[2],"a":1},"id":7,"at":{"$date":"2024-01-01T00:00:00.000Z"}}')  # reordered only
        .when(number == "8", '{"id":8,"at":{"$date":null},"data":{"a":1,"b":[3]},"new":true}')
        .otherwise(F.col("document"))
    )
    target = expected.where("legacyId is null or legacyId <> '5'").withColumn("document", document)
    target = target.unionByName(expected.where("legacyId = '6'")).unionByName(
        spark.createDataFrame([("log", "6x", "{}"), ("other", "5", "{}")], schema)
    )
    found = {(r.collection, r.legacyId): (r.problem, r.found, r.fields) for r in damaged_documents(expected, target, 64).collect()}
    assert found == {
        ("log", "5"): ("missing", 0, []),
        ("log", "6"): ("repeated", 2, []),
        ("log", "8"): ("altered", 1, ["at", "data", "new"]),
        ("log", "6x"): ("unexpected", 1, []),
        ("other", "5"): ("unexpected", 1, []),
    }


def test_damage_of_texts_that_are_no_objects_names_no_members(spark):
    schema = "collection string, legacyId string, document string"
    before, after = (spark.createDataFrame([("log", "1", t)], schema) for t in ("not json", "{}"))
    assert [tuple(r) for r in damaged_documents(before, after).collect()] == [("log", "1", "altered", 1, [])]
