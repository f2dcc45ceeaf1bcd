"""Refreshed collections, schemas and overflow documents; rows that aren't read from tables are made up for the tests."""

import json
from docmigrate.plans import overflow as OV
from docmigrate.plans import refresh as RF
from docmigrate.plans.schemas import collection_schemas

DOCUMENTS = "collection string, id string, document string"


def test_schemas_of_documents_at_all_depths(spark):
    documents = [
        {"at": {"$date": "2024-01-01T00:00:00.000Z"}, "flags": [{"id": 1, "x.y": None}, {"id": "a"}, 7, None], "data": {}, "Data": True},
        {"at": {"$date": None}, "flags": [], "data": {"deep": [[1.5], []], "$date": 1}},
        {"at": None, "flags": [{"id": 2}], "data": None},
    ]
    rows = [("c", json.dumps(d)) for d in documents] + [("other", "{}"), ("other", None), ("d", '{"a":1}')]
    found = {
        (r.collection, r.path): (r.types, r.occurrences, r.nulls, r.documents, r.required)
        for r in collection_schemas(spark.createDataFrame(rows, "collection string, document string").repartition(3)).collect()
    }
    assert found == {
        ("c", "at"): (["date"], 3, 2, 3, True),
        ("c", "flags"): (["array"], 3, 0, 3, True),
        ("c", "flags[]"): (["number", "object"], 5, 1, 2, None),
        ("c", "flags[].id"): (["number", "string"], 3, 0, 2, True),
        ("c", "flags[].x\\.y"): ([], 1, 1, 1, False),
        ("c", "data"): (["object"], 3, 1, 3, True),
        ("c", "Data"): (["boolean"], 1, 0, 1, False),
        ("c", "data.deep"): (["array"], 1, 0, 1, False),
        ("c", "data.deep[]"): (["array"], 2, 0, 1, None),
        ("c", "data.deep[][]"): (["number"], 1, 0, 1, None),
        ("c", "data.$date"): (["number"], 1, 0, 1, False),
        ("d", "a"): (["number"], 1, 0, 1, True),
    }


def test_pages_of_no_entries(spark):
    empty = spark.createDataFrame([], "collection string, reference string, member string, line bigint, time timestamp, id string, element string")
    assert OV.overflow_pages(empty).count() == 0


def test_embedded_arrays_are_part_of_a_document_as_they_are(spark):
    # Made up: an array that is no JSON shows that nothing parses it.
    docs = spark.sql("""select 'a' reference, '{"z": 1, "b": 2.0}' data, '[as it is]' updateHistory, cast(null as string) flags, timestamp'2024-01-01' createdAt""")
    ids = {"herds": "id string, version int", "paymentrequests": "legacyId long", "commsrequests": "legacyId long"}
    others = {n: spark.createDataFrame([], ids.get(n, "reference string")) for n in RF.COLLECTIONS}
    rows = RF.identified_documents(others | {"claims": docs}).collect()
    assert [tuple(r) for r in rows] == [("claims", "a", (
        '{"createdAt":{"$date":"2024-01-01T00:00:00.000Z"},"data":{"b":2,"z":1},"reference":"a",'
        '"flags":null,"updateHistory":[as it is]}'
    ))]
