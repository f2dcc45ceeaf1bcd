"""Checks on rows that the given tables don't have; all rows are made up for the tests."""

from docmigrate.plans.checks import dropped_redaction_requests


def test_redaction_requests_without_a_time_rank_last(spark):
    rows = [("a", "r", None), ("b", "r", "2024-01-02"), ("c", "r", "2024-01-01"), ("d", "r", None), ("e", "s", None)]
    requests = spark.createDataFrame(rows, "id string, reference string, createdAt string")
    requests = requests.withColumn("createdAt", requests.createdAt.cast("timestamp"))
    assert {(r.id, r.rank) for r in dropped_redaction_requests(requests).collect()} == {("b", 2), ("a", 3), ("d", 4)}
