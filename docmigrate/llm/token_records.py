"""Token ids in length-delimited binary record files, with an offset index beside them.

A record is ``length`` (8 bytes) and its masked CRC-32, then ``length`` bytes of
payload and their masked CRC-32, then a line feed. The payload is a flag byte
(1: the document has an id; 2: tokens take four bytes instead of two), the
doc_id and the tokens. All numbers are little-endian. Files are sorted by
doc_id, and so are their names. Spark's text writer commits them, so a lost
executor leaves no half-written file behind.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmigrate.llm.common import sliced, total_bytes
from docmigrate.llm.word_tokens import WordEncoder

# Bytes of text that go to one file.
FILE_BYTES = 16 << 20
# Files whose tokens are added up together.
FILES = 4096
HEAD = struct.Struct("<QI")
ID = struct.Struct("<Bq")
CHECK = struct.Struct("<I")
HAS_ID, WIDE = 1, 2


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data with checksums in it stay sound."""
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, tokens: bytes, wide: bool) -> bytes:
    payload = ID.pack(HAS_ID * (doc_id is not None) | WIDE * wide, doc_id or 0) + tokens
    length = struct.pack("<Q", len(payload))
    return b"".join([length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload)), b"\n"])


def frames(content: bytes, offsets: Iterable[int] | None = None) -> Iterator[tuple[int, int, int | None, bytes]]:
    """(offset, length, doc_id, tokens as 32-bit integers) of the records at ``offsets``, or of all in turn.

    A wrong checksum raises ValueError.
    """

    def one(at: int) -> tuple[int, int, int | None, bytes]:
        length, check = HEAD.unpack_from(content, at)
        payload = content[at + HEAD.size : at + HEAD.size + length]
        if check != masked_crc(content[at : at + 8]) or CHECK.unpack_from(content, at + HEAD.size + length)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        flags, doc_id = ID.unpack_from(payload)
        tokens = payload[ID.size :]
        if not flags & WIDE:
            tokens = np.frombuffer(tokens, "<u2").astype("<u4").tobytes()
        return at, HEAD.size + length + CHECK.size + 1, doc_id if flags & HAS_ID else None, tokens

    if offsets is not None:
        yield from map(one, offsets)
        return
    at = 0
    while at < len(content):
        yield (found := one(at))
        at += found[1]


def write_token_records(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> None:
    """Write the tokens of each text, and ``end_id`` after them, to ``folder``/records and an index to ``folder``/index.

    Null and empty texts have the end token alone. Null ids come first; rows
    that repeat an id are sorted by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        end, wide = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize == 4
        for part in sliced(batches):
            tokens = encoder.encode([(t or b"").decode() for t in part.column(1).to_pylist()])
            made = [frame(i, t + end, wide)[:-1] for i, t in zip(part.column(0).to_pylist(), tokens)]
            yield pa.record_batch([pa.array(made, pa.binary())], ["value"])

    files = total_bytes(docs) // FILE_BYTES + 1
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    records = ordered.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "value binary")
    # A cast keeps the bytes; the text writer adds the line feed.
    records.select(F.col("value").cast("string")).write.option("lineSep", "\n").text(f"{folder}/records")
    index = read_token_records(docs.sparkSession, folder).select("file", "offset", "length", "doc_id", "first_token", "n_tokens")
    index.write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, picks: DataFrame | None = None) -> DataFrame:
    """``file``, ``offset``, ``length``, ``doc_id``, ``first_token`` (in its file), ``n_tokens`` and ``ids`` of all records.

    ``picks``, rows (file, offset) of the index in any choice, limits the work
    to these records: a shuffled read sorts the index at random and reads it in
    slices. ``first_token`` is then null.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/records").select(F.substring_index("path", "/", -1).alias("file"), "content")
    if picks is not None:
        chosen = picks.groupBy("file").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
        files = files.join(chosen, "file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, *offsets in zip(*batch.columns):
                found = list(frames(content.as_py(), offsets[0].as_py() if offsets else None))
                at, length, ids, tokens = zip(*found) if found else [()] * 4
                counts = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
                first = [None] * len(at) if offsets else counts.cumsum() - counts
                columns = [pa.array([name.as_py()] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.int64())]
                columns += [pa.array(first, pa.int64()), pa.array(counts), pa.array(tokens, pa.binary())]
                yield pa.record_batch(columns, ["file", "offset", "length", "doc_id", "first_token", "n_tokens", "ids"])

    return files.mapInArrow(run, "file string, offset bigint, length bigint, doc_id bigint, first_token bigint, n_tokens bigint, ids binary")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` and ``tokens_before``, the tokens of all files before it. One row for each file."""
    return starts_of(spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("n")))


def starts_of(files: DataFrame) -> DataFrame:
    """``file`` and ``tokens_before`` of rows (file, n), in the order of the numbers in their names.

    Sums of blocks of files come first, so no task sees all files.
    """
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("bigint")
    numbered = files.withColumn("number", number).withColumn("block", F.floor(F.col("number") / FILES))
    blocks = numbered.groupBy("block").agg(F.sum("n").alias("all"))
    blocks = blocks.select("block", (F.sum("all").over(Window.orderBy("block")) - F.col("all")).alias("before"))
    inner = F.sum("n").over(Window.partitionBy("block").orderBy("number")) - F.col("n")
    return numbered.withColumn("inner", inner).join(blocks, "block").select("file", (F.col("before") + F.col("inner")).alias("tokens_before"))
