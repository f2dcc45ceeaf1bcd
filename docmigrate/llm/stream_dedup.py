"""Exact deduplication as a stateful stream.

Documents arrive as rows of (digest, doc_id, file). A stream keeps, for each
digest it has ever seen, the id of the document that stays, the file its text
lies in and the number of copies. This state is on disk (RocksDB) and never
expires, so later arrivals meet all earlier ones. A digest only proposes
copies: where it was seen more than once, whole texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmigrate.llm.common import keep_marked, sha256, staged
from docmigrate.operators.joins import bounded_broadcast
from docmigrate.session import scratch_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def seen_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``digest``, ``keep_id``, ``file`` and ``copies`` over all rows that have arrived in ``folder``.

    Takes in what arrived since the last call. ``folder`` holds the arrivals,
    the stream's state and its output, and must be shared by all executors.
    """
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Without it each partition's store sets aside megabytes of disk for its logs.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    arrivals = session.readStream.schema("digest string, doc_id bigint, file string").parquet(f"{folder}/arrivals")
    state = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "file")).alias("kept"), F.count("*").alias("copies")
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/seen/batch={batch}")

    query = state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").foreachBatch(save)
    query.trigger(availableNow=True).start().awaitTermination()
    seen = spark.read.schema("digest string, kept struct<doc_id: bigint, file: string>, copies bigint").parquet(f"{folder}/seen")
    # Of a digest that came up in several batches, the last state has the most copies.
    latest = seen.groupBy("digest").agg(F.max(F.struct("copies", "kept")).alias("last"))
    return latest.select("digest", F.col("last.kept.doc_id").alias("keep_id"), F.col("last.kept.file").alias("file"), "last.copies")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``copies`` and ``digest`` of every row of ``docs``.

    Texts are equal if all their bytes are; a null text counts as empty. The
    largest doc_id of equal texts stays. Rows that repeat an id share its
    decision, and a group of null ids has a null ``keep_id``. Texts that differ
    under one digest are told apart.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "dedup")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"), F.input_file_name().alias("file"))
    rows.select("digest", F.col("doc_id").cast("bigint").alias("doc_id"), "file").write.parquet(f"{folder}/arrivals")
    seen = staged(seen_digests(spark, folder), "digests")
    hits = bounded_broadcast(seen.where("copies > 1").select("digest", "keep_id", F.col("file").alias("keep_file")))
    # One row for each different text under a repeated digest, with the document it would keep.
    texts = rows.join(hits, "digest").groupBy("digest", "text", "keep_id", "keep_file").agg(
        F.max(F.struct("doc_id", "file")).alias("own"), F.count("*").alias("copies")
    )
    stored = F.col("own").eqNullSafe(F.struct(F.col("keep_id").alias("doc_id"), F.col("keep_file").alias("file")))
    clashes = staged(texts.where(~stored).select("digest").distinct(), "digest-clashes")
    found = spark.read.schema("digest string, doc_id bigint").parquet(f"{folder}/arrivals").join(
        seen.select("digest", "keep_id", "copies"), "digest"
    )
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest").groupBy("digest", "text").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")
        )
        found = found.join(clashes, "digest", "left_anti").unionByName(
            rows.select("digest", "text", "doc_id").join(apart, ["digest", "text"]).drop("text")
        )
    return found.select("doc_id", "keep_id", "copies", "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with the largest doc_id that has it."""
    found = exact_duplicates(docs).where("copies > 1")
    return keep_marked(docs, found.select("doc_id", "digest", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))
