"""Payload operators: null stripping, member picks, renames and redactions."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.plans import exports as EX


def strip_model(value):
    """Plain recursive model: drop null object members at every depth."""
    if isinstance(value, dict):
        return {k: strip_model(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [strip_model(v) for v in value]
    return value


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-1000, 1000)
    | st.text(alphabet='ab"\\:{},[] null', max_size=8),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(alphabet='ab"\\:{}, null', max_size=6), children, max_size=4),
    max_leaves=20,
)


@settings(max_examples=1, deadline=None)
@given(st.lists(json_values, min_size=40, max_size=60))
def test_strip_nulls_matches_recursive_model(spark, docs):
    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "i int, t string")
    got = {r.i: r.s for r in df.select("i", P.strip_nulls(F.col("t")).alias("s")).collect()}
    for i, doc in enumerate(docs):
        assert json.loads(got[i]) == strip_model(doc)


def test_strip_nulls_is_idempotent(spark):
    df = spark.createDataFrame([('{"a":null,"b":{"c":null,"d":[null,{"e":null}]},"s":"x:null,"}',)], "t string")
    once = df.select(P.strip_nulls(F.col("t")).alias("t"))
    twice = once.select(P.strip_nulls(F.col("t")).alias("t"))
    assert once.first().t == twice.first().t
    assert json.loads(once.first().t) == {"b": {"d": [None, {}]}, "s": "x:null,"}


def test_members_keep_absent_null_and_value_apart(spark):
    df = spark.createDataFrame([('{"a":null,"b":1}',), ("not json",), (None,)], "t string")
    v = P.parse(F.col("t"))
    rows = df.select(
        P.has_member(v, "a").alias("has_a"), P.has_member(v, "z").alias("has_z"),
        P.json_type(P.member(v, "a")).alias("ta"), P.json_type(P.member(v, "b")).alias("tb"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, False, "null", "number"), (False, False, None, None), (False, False, None, None)
    ]


def test_comms_payload_renames_redacts_and_strips(spark):
    # Made-up message payloads for the test.
    docs = [
        {"outboundMessage": {"data": {"commsAddress": "a@x.test", "commsAddresses": ["old"],
                                      "personalisation": {"link_to_file": {"file": "abcd", "n": None}}}},
         "inboundMessage": {"customParams": {"link_to_file": {"file": None}}}},
        {"outboundMessage": {"data": {"commsAddress": None}}},
        {"outboundMessage": None, "inboundMessage": {"customParams": {"crn": "1"}}},
        {"outboundMessage": {"data": "text"}},
    ]
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)] + [(9, None)], "id long, data string")
    out = {r.id: r.data for r in df.select("id", EX.comms_payload(P.parse(F.col("data"))).alias("data")).collect()}
    assert json.loads(out[0]) == {
        "outboundMessage": {"data": {"commsAddresses": "a@x.test",
                                     "personalisation": {"link_to_file": {"file": "Base64NotMigrated"}}}},
        "inboundMessage": {"customParams": {"link_to_file": {"file": "Base64NotMigrated"}}},
    }
    assert json.loads(out[1]) == {"outboundMessage": {"data": {}}}
    assert json.loads(out[2]) == {"inboundMessage": {"customParams": {"crn": "1"}}}
    assert json.loads(out[3]) == {"outboundMessage": {"data": "text"}}
    assert out[9] is None


def test_claim_payload_moves_herd_keys_and_wraps_dates(spark):
    docs = [
        {"amount": 1, "herdId": "h", "herdVersion": 2, "herdAssociatedAt": "t",
         "dateOfVisit": "2024-01-01", "dateOfTesting": None, "x": {"y": None}},
        {"amount": "10"},
    ]
    df = spark.createDataFrame([(json.dumps(d),) for d in docs] + [(None,)], "data string")
    rows = [r.p for r in df.select(EX.claim_payload(P.parse(F.col("data"))).alias("p")).collect()]
    assert json.loads(rows[0]) == {"amount": 1, "dateOfVisit": {"$date": "2024-01-01"}, "dateOfTesting": {}, "x": {}}
    assert json.loads(rows[1]) == {"amount": "10"}
    assert rows[2] is None


def test_join_text_arrays_drops_null_and_empty(spark):
    df = spark.createDataFrame([([["a", "", None], None, ["b"]],)], "x array<array<string>>")
    assert df.select(P.join_text_arrays(F.col("x"), "|").alias("j")).first().j == "a|b"


def test_payloads_are_parsed_once(spark):
    df = spark.createDataFrame([(None,)], "data string")
    for edited in (P.parse(F.col("data")), EX.comms_payload(P.parse(F.col("data"))), P.member_text(P.parse(F.col("data")), "a")):
        plan = df.select(edited.alias("v"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


def test_parse_takes_whole_texts_alone(spark):
    texts = ['{"a":1}', " [1, 2] ", '{"a":1}]', "1,2", "", "null", '{"a":1} x', '{"a":1,"a":2}', '"x"', "[]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.orderBy("i").select(P.canonical(F.col("t")).alias("v")).collect()]
    assert got == ['{"a":1}', "[1,2]", None, None, None, "null", None, '{"a":2}', '"x"', "[]"]
