"""Checksums over ordered text, against hashlib over the same values sorted in Python."""

import hashlib
import random

from pyspark.sql import functions as F

from docmigrate.operators.profile import ordered_md5, row_checksum


def test_ordered_md5_equals_one_pass_over_the_sorted_values(spark):
    rng = random.Random(7)
    ids = list(range(20_000))
    rng.shuffle(ids)
    # Some values are null or empty: nulls are skipped, empty text is kept.
    rows = [(i, None if i % 97 == 0 else ("" if i % 89 == 0 else f"v{i}")) for i in ids]
    df = spark.createDataFrame(rows, "id long, text string").repartition(16)
    got = ordered_md5(df, F.col("text"), [F.col("id")], "digest").first()["digest"]
    kept = [t for _, t in sorted(rows) if t is not None]
    assert got == hashlib.md5("|".join(kept).encode("utf-8")).hexdigest()


def test_ordered_md5_orders_by_text_in_binary_order(spark):
    values = ["b", "B", "a", "ä", "a b", "10", "9"]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    got = ordered_md5(df, F.col("v"), [F.col("v")], "digest").first()["digest"]
    ordered = sorted(values, key=lambda v: v.encode("utf-8"))
    assert got == hashlib.md5("|".join(ordered).encode("utf-8")).hexdigest()


def test_ordered_md5_of_nothing_is_the_md5_of_empty_text(spark):
    df = spark.createDataFrame([(1, None)], "id long, text string")
    got = ordered_md5(df, F.col("text"), [F.col("id")], "digest").first()["digest"]
    assert got == hashlib.md5(b"").hexdigest()


def test_row_checksum_depends_on_content_not_partitioning(spark):
    rows = [(i, f"v{i}") for i in range(5_000)] + [(5_000, None)]
    one = spark.createDataFrame(rows, "id long, text string").repartition(3)
    other = spark.createDataFrame(list(reversed(rows)), "id int, text string").repartition(11)

    def digest(df):
        return row_checksum(df, F.col("text"), [F.col("id")], "d").first()["d"]

    changed = one.withColumn("text", F.when(F.col("id") == 42, F.lit("x")).otherwise(F.col("text")))
    swapped = one.withColumn("id", F.when(F.col("id") < 2, 1 - F.col("id")).otherwise(F.col("id")))
    repeated = one.unionByName(one.where("id = 7"))
    assert digest(one) == digest(other)
    assert len({digest(df) for df in (one, changed, swapped, repeated)}) == 4
    assert digest(one.where("text is null")) == "0"
