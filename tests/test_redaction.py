"""Members with personal data are found at any depth; the payloads are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from docmigrate.plans.redaction import PERSONAL_MEMBERS, filled_members


@pytest.mark.parametrize(("text", "expected"), [
    ('{"sbi": 1, "a": [{"email": "x@example.org"}, {"b": {"name": false}}]}', ["email", "name", "sbi"]),
    ('{"sbi": null, "email": "", "crn": "null", "address": {}, "Name": "x"}', ["address", "crn"]),
    (json.dumps({"text": '"sbi":1, \\"email":"x"', "name": '"'}), ["name"]),
    ('["sbi", "email"]', []),
    ('{"s\\u0062i": "coded"}', ["sbi"]),
    (json.dumps({"long": 'a"\\' * 20_000, "crn": 1}), ["crn"]),
    ("not json", []),
    ("", []),
    (None, []),
])
def test_filled_members_are_found_at_any_depth(spark, text, expected):
    df = spark.createDataFrame([(text,)], "data string")
    assert df.select(filled_members(F.col("data"), PERSONAL_MEMBERS)).first()[0] == expected
