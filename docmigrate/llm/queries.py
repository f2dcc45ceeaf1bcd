"""The training-data operators applied to whole tables of a folder of Parquet files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmigrate.llm.bpe_merge import encode_and_check
from docmigrate.llm.common import held_out, read_documents
from docmigrate.llm.host_reputation import judge_urls, parse_rule
from docmigrate.llm.language_id import fit_language_model, predict_languages
from docmigrate.llm.mixing import mix_sources
from docmigrate.llm.quality import fit_quality_model
from docmigrate.llm.set_join import jaccard_components
from docmigrate.llm.shard_tree import assign_shards
from docmigrate.llm.simhash import near_duplicate_components
from docmigrate.llm.stream_dedup import exact_duplicates
from docmigrate.llm.token_records import file_starts, read_token_records, write_token_records
from docmigrate.llm.vector_search import top_matches
from docmigrate.session import scratch_path

PAGE_RULES = [
    parse_rule("allow", "org/"),
    parse_rule("block", "example.org/es/"),
    parse_rule("block", "example.org/en/1"),
    parse_rule("allow", "com/fr/"),
    parse_rule("block", "com/de/"),
]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = read_documents(spark, folder).select("doc_id", "lang", "text", held_out(F.col("doc_id")).alias("held_out"))
    return predict_languages(docs, fit_language_model(docs.where("not held_out")), ["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels that aren't held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), fit_quality_model(docs, labels).score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicate_components(read_documents(spark, folder))


def document_set_links(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document by the similarity of its word n-gram set."""
    return jaccard_components(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    mixed = mix_sources(read_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    placed = assign_shards(read_documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    found = exact_duplicates(read_documents(spark, folder))
    return found.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules, or else its host's reputation, let a page in."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES).drop("blocked_rate")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's byte-level BPE tokens and of the text they decode to."""
    encoded = encode_and_check(read_documents(spark, folder), tokenizer_file(RANK_FILE, tokenizers))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def document_token_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place and checksum of every document's tokens in binary record files, as read back from them."""
    target = scratch_path(spark, "token-records")
    write_token_records(read_documents(spark, folder), tokenizer_file(WORD_TOKENIZER, tokenizers).decode(), END_ID, target)
    records = read_token_records(spark, target).select("file", "doc_id", "first_token", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return records.join(file_starts(spark, target), "file").select(
        "doc_id", (F.col("tokens_before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )
