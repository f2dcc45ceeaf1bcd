"""Export edge cases built from small rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from docmigrate.plans import exports as EX
from docmigrate.sources.tables import empty_table, schema_of

UTC = dt.timezone.utc


def app_rows(spark, rows):
    schema = schema_of("application")
    full = [dict.fromkeys(schema.fieldNames()) | r for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in full], schema)


def test_old_application_claim_date_backfill(spark):
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=UTC)
    apps = app_rows(spark, [
        {"reference": "A", "type": "VV", "data": '{"dateOfClaim":"2023-01-01","visitDate":null}', "createdAt": t},
        {"reference": "B", "type": "VV", "data": '{"dateOfClaim":null}', "createdAt": t},
        {"reference": "C", "type": "VV", "data": '{"dateOfClaim":null}', "createdAt": t},
        {"reference": "D", "type": "VV", "data": "{}", "createdAt": t},
        {"reference": "E", "type": "VV", "data": "{}", "createdAt": t},
        {"reference": "F", "type": "VV", "data": None, "createdAt": t},
    ])
    lookup = spark.createDataFrame([("B", t), ("D", t)], "reference string, date_of_claim timestamp")
    codes = spark.createDataFrame([(1, "in check")], "statusId int, status string")
    docs = EX.old_application_documents(
        apps, codes, empty_table(spark, "application_update_history"), empty_table(spark, "claim_update_history"),
        empty_table(spark, "contact_history"), empty_table(spark, "application_redact"),
        empty_table(spark, "flag"), lookup,
    )
    data = {r.reference: json.loads(r.data) for r in docs.collect()}
    assert data["A"] == {"dateOfClaim": {"$date": "2023-01-01"}, "visitDate": {}}
    assert data["B"] == {"dateOfClaim": {"$date": "2024-01-02T03:04:05.678Z"}}
    assert data["C"] == {"dateOfClaim": {}}
    assert data["D"] == {"dateOfClaim": {"$date": "2024-01-02T03:04:05.678Z"}}
    assert data["E"] == {}
    assert data["F"] == {}
    row = docs.where("reference = 'A'").first()
    assert (row.updateHistory, row.contactHistory, row.redactionHistory, row.flags) == ("[]", "[]", "{}", "[]")


def test_claim_documents_embed_herd_and_history(spark):
    t = dt.datetime(2024, 5, 1, tzinfo=UTC)
    claim = spark.createDataFrame(
        [("C1", "A1", "E", 5, '{"herdId":"H","herdVersion":"2","herdAssociatedAt":"2024-01-01","amount":1}', t, None, "u", None),
         ("C1", "A1", "E", 5, '{"herdId":"H","herdVersion":"2","herdAssociatedAt":"2024-01-01","amount":1}', t, None, "u", None),
         ("C2", "A1", None, 99, '{"herdId":"X","herdVersion":1}', t, None, "u", None)],
        schema_of("claim"),
    )
    herd = spark.createDataFrame(
        [("H", 2, "A1", "Name", "01/234/5678", ["a", None], True, "beef", t, None, "u", None)], schema_of("herd")
    )
    history = spark.createDataFrame(
        [("u2", "x", "C1", None, "p", "n", "o", "e", t, "u"), ("u1", "x", "C1", "note", "p", "n", None, "e", t, "u"),
         ("u0", "x", "C1", None, None, None, None, None, None, None)],
        schema_of("claim_update_history"),
    )
    codes = spark.createDataFrame([(5, "in check")], "statusId int, status string")
    docs = {r.reference: r for r in EX.claim_documents(claim, codes, herd, history).collect()}
    assert len(docs) == 2
    c1 = docs["C1"]
    assert (c1.type, c1.status) == ("FOLLOW_UP", "IN_CHECK")
    assert json.loads(c1.herd) == {"id": "H", "version": 2, "associatedAt": {"$date": "2024-01-01"},
                                   "name": "Name", "reasons": ["a", None], "cph": "01/234/5678"}
    assert json.loads(c1.data) == {"amount": 1}
    assert [e["id"] for e in json.loads(c1.updateHistory)] == ["u1", "u2", "u0"]
    assert json.loads(c1.updateHistory)[0]["createdAt"] == {"$date": "2024-05-01T00:00:00.000Z"}
    c2 = docs["C2"]
    assert (c2.type, c2.status, json.loads(c2.herd), c2.updateHistory) == ("REVIEW", None, {}, "[]")


def test_document_log_and_message_exports(spark):
    t = dt.datetime(2024, 5, 1, tzinfo=UTC)
    log = spark.createDataFrame(
        [("1", "R1", "106", "E1", None, "f.pdf", "email-sent", '{"a":null,"b":1}', t, t)], schema_of("document_log")
    )
    doc = EX.document_log_documents(log).first()
    assert json.loads(doc.legacyData) == {"emailReference": "E1", "legacyId": "1"}
    assert json.loads(doc.inputData) == {"b": 1}
    msgs = spark.createDataFrame(
        [("2", "A", "C", "statusChange-50", None, t, t), ("1", "A", "C", "statusChange-5", '{"x":null}', t - dt.timedelta(1), t)],
        schema_of("message_generate"),
    )
    out = EX.message_documents(msgs).collect()
    assert [r.messageType for r in out] == ["statusChange-IN_CHECK", "statusChange-IN_CHECK0"]
    assert json.loads(out[0].data) == {} and out[1].data is None


def test_bucketed_embedding_equals_single_group(spark, sf_mid):
    from docmigrate.operators import nest as N
    from docmigrate.sources.tables import read_table

    history = read_table(spark, sf_mid, "claim_update_history")
    entry = EX.update_entry(history)
    order = [F.col("createdAt"), F.col("id")]
    plain = N.embed_many(history, "reference", entry, order, "h")
    split = N.embed_many(history, "reference", entry, order, "h", bucket=N.day_bucket(F.col("createdAt")))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
    flags = read_table(spark, sf_mid, "flag")
    a = N.embed_many(flags, "applicationReference", EX.flag_entry(), [F.col("id")], "f")
    b = N.embed_many(flags, "applicationReference", EX.flag_entry(), [F.col("id")], "f",
                     bucket=N.prefix_bucket(F.col("id"), 1))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
