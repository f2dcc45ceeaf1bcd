"""Each job that has oracle SQL beside its code matches it on the test tables."""

import pytest

from docmigrate import jobs
from docmigrate.plans import oracle
from tests.oracle_compare import assert_matches

# Columns holding JSON text, compared as parsed values.
JSON_COLUMNS = {
    "statusHistory", "data", "herd", "updateHistory", "organisation", "contactHistory",
    "redactionHistory", "flags", "paymentResponse", "note",
}

NAMES = sorted(oracle.all_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_oracle(spark, request, name, which):
    source = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, source)
    assert_matches(df, oracle.sql_for(name), source, JSON_COLUMNS)
