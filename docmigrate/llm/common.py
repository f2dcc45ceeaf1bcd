"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmigrate.session import scratch_path


# Rows, and bytes of them, that a task turns into Python objects at once.
ROWS = 1024
BYTES = 8 << 20
# Bits by which a task knows a set of ids, at most some 30 MB as a table.
ID_BITS = 1 << 25


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows re-reads the files when an executor is
    lost, and never repeats the work before them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sliced(batches: Iterable[pa.RecordBatch], rows: int = ROWS, size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows and, beyond one row, ``size`` bytes.

    This bounds what a task holds as Python objects.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            parts = [batch.slice(start, rows)]
            while parts:
                part = parts.pop()
                if part.num_rows > 1 and part.nbytes > size:
                    half = part.num_rows // 2
                    parts += [part.slice(half), part.slice(0, half)]
                else:
                    yield part


def map_texts(
    df: DataFrame,
    keep: list[str],
    schema: str,
    compute: Callable[[], Callable[[list[bytes]], Iterable[pa.Array]]],
    rows: int = ROWS,
    size: int = BYTES,
) -> DataFrame:
    """Columns ``keep`` plus those that ``compute`` makes from the texts as UTF-8 bytes.

    ``compute`` runs once per task and returns the function for up to ``rows``
    texts of ``size`` bytes in all, so a task can hold a cache. A null text is
    passed on as None.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema]
    source = df.select(*keep, F.col("text").cast("binary").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_batch = compute()
        for part in sliced(batches, rows, size):
            made = on_batch(part.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *made], names=[*keep, *names])

    names = [part.split()[0] for part in schema.split(",")]
    return source.mapInArrow(run, ", ".join([*fields, schema]))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may have one of the ``ids`` (column ``id``), and those that surely have none.

    The ids are known by one bit each of ``ID_BITS``, which every task holds. So
    most rows that a later join wouldn't match need not be shuffled for it.
    """

    def bit(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(ID_BITS))

    words = ids.select(bit("id").alias("__bit")).groupBy(F.expr("__bit div 64").alias("__word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(__bit % 64 as int)))").alias("__bits")
    )
    known = docs.withColumn("__bit", bit("doc_id")).join(F.broadcast(words), F.expr("__bit div 64 = __word"), "left")
    found = F.expr("coalesce(getbit(__bits, cast(__bit % 64 as int)), 0) = 1")
    return known.where(found).select(docs.columns), known.where(~found).select(docs.columns)


def keep_marked(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``rows`` doesn't keep, and one row of those equal in id and text.

    ``rows`` has ``doc_id``, ``digest`` (SHA-256 of the text, a null one as
    empty) and ``kept``. Rows of ``docs`` that it doesn't name stay.
    """
    keys = rows.groupBy(F.col("doc_id").alias("__id"), F.col("digest").alias("__key"), "kept").agg(F.count("*").alias("rows"))
    keys = staged(keys.where("not kept or rows > 1"), "copies")
    named, others = split_by_id(docs, keys.select(F.col("__id").alias("id")))
    marked = named.withColumn("__digest", sha256(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__key"))
    left = marked.join(keys, same, "left_anti")
    repeated = keys.where("kept")
    if not repeated.isEmpty():
        left = left.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "__digest"]))
    return left.select(docs.columns).unionByName(others)


def total_bytes(df: DataFrame) -> int:
    """Bytes of all texts, to size partitions by."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
