"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmigrate.llm.bpe_merge import encode_and_check
from docmigrate.llm.common import read_documents, staged
from docmigrate.llm.mixing import take_mix
from docmigrate.llm.quality import drop_poor_quality
from docmigrate.llm.queries import RANK_FILE, tokenizer_file
from docmigrate.llm.simhash import drop_near_duplicates
from docmigrate.llm.stream_dedup import drop_exact_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels table doesn't reject."""
    return drop_poor_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of each text.

    ``decoded_sha256`` is the checksum of the text that the ids decode to. A null text has no tokens.
    """
    encoded = encode_and_check(docs, tokenizer_file(RANK_FILE), keep=("doc_id", "source"))
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded_sha256")


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of ``sf_dir``.

    A document without text is judged, told apart and mixed as an empty one,
    and rows equal in id and text count once. Empty tables give an empty corpus.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
