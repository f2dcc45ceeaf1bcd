"""Document sets on storage: round trips, staged replacement, rejects."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docmigrate import jobs


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_exported_documents_read_back_to_millisecond_times(spark, sf_mid):
    back = jobs.read_exported_documents(spark, sf_mid, tempfile.mkdtemp(prefix="docs-") + "/herds")
    herds = jobs.herd_documents(spark, sf_mid).select(
        *[F.date_trunc("millisecond", F.col(c)).alias(c) if c in ("createdAt", "updatedAt") else F.col(c)
          for c in jobs.herd_documents(spark, sf_mid).columns]
    )
    assert rows(back) == rows(herds)
