"""Flattened flags and payload profiles agree with what they summarise."""

import json
from collections import Counter

import pytest

from docmigrate import jobs

FLAG_FIELDS = ["id", "note", "createdBy", "deletedBy", "deletedNote", "appliesToMh", "deleted"]


def embedded_flags(spark, source_dir):
    """(collection, reference, fields..., createdAt text) parsed from the documents' flags JSON."""
    rows = Counter()
    for collection, docs in (
        ("applications", jobs.new_application_documents(spark, source_dir)),
        ("owapplications", jobs.old_application_documents(spark, source_dir)),
    ):
        for doc in docs.select("reference", "flags").collect():
            for entry in json.loads(doc.flags):
                fields = tuple(entry.get(f) for f in FLAG_FIELDS)
                rows[(collection, doc.reference, *fields, entry["createdAt"]["$date"])] += 1
    return rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_exported_flags_match_the_embedded_arrays(spark, request, which):
    source = request.getfixturevalue(which)
    flat = jobs.exported_flags(spark, source).collect()
    got = Counter(
        (
            r.collection, r.reference, *(r[f] for f in FLAG_FIELDS),
            r.createdAt.strftime("%Y-%m-%dT%H:%M:%S.") + f"{r.createdAt.microsecond // 1000:03d}Z",
        )
        for r in flat
    )
    expected = embedded_flags(spark, source)
    assert expected, "the test tables should embed some flags"
    assert got == expected


@pytest.mark.parametrize(
    "profile, missing, census, by",
    [
        ("application_payload_profile", "application_missing_fields", "application_key_census", "type"),
        ("claim_payload_profile", "claim_missing_fields", "claim_key_census", "claim_type"),
    ],
)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_payload_profile_nests_the_missing_fields_and_key_census(
    spark, request, which, profile, missing, census, by
):
    source = request.getfixturevalue(which)
    rows = getattr(jobs, profile)(spark, source).collect()
    counts = {r[by]: r.asDict() for r in getattr(jobs, missing)(spark, source).collect()}
    keys = Counter()
    for r in getattr(jobs, census)(spark, source).collect():
        keys[(r[by], r.key, r.json_type)] += r["count"]

    assert {r[by] for r in rows} == set(counts)
    nested = Counter()
    for r in rows:
        plain = r.asDict()
        statistics = json.loads(plain.pop("key_statistics"))
        assert plain == counts[r[by]]
        for s in statistics:
            nested[(r[by], s["key"], s["json_type"])] += s["count"]
    assert nested == keys
