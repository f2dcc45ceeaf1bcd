"""Document-by-document verification of loaded collections.

Both sides are summed up by buckets of document ids first. Documents are put
side by side only in buckets whose sums differ, so a clean collection costs two
scans and no shuffle of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.operators.joins import bounded_broadcast
from docmigrate.session import ensure_checkpoint_dir
from docmigrate.sources.documents import document_text

BUCKETS = 65_536


def collection_texts(docs: DataFrame, collection: str, legacy_id: Column, json_columns: Sequence[str]) -> DataFrame:
    """(collection, legacyId, document): the documents as JSON text, null members included."""
    return docs.select(
        F.lit(collection).alias("collection"), legacy_id.cast("string").alias("legacyId"),
        document_text(docs, json_columns, keep_nulls=True).alias("document"),
    )


def _side(docs: DataFrame, sign: int, buckets: int) -> DataFrame:
    text = F.coalesce(P.canonical(F.col("document")), F.col("document"))
    return docs.select("collection", "legacyId", text.alias("document")).select(
        "*", F.lit(sign).alias("sign"),
        F.pmod(F.xxhash64("legacyId"), F.lit(buckets)).alias("bucket"),
        (F.xxhash64("document").cast("decimal(28,0)") * sign).cast("decimal(28,0)").alias("hash"),
    )


def differing_buckets(rows: DataFrame) -> DataFrame:
    """(collection, bucket) where the two sides' counts or checksums don't cancel out."""
    sums = rows.groupBy("collection", "bucket").agg(F.sum("sign").alias("rows"), F.sum("hash").alias("checksum"))
    return sums.where("rows <> 0 or checksum <> 0").select("collection", "bucket")


def damaged_documents(expected: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(collection, legacyId, problem, found, fields) of every document that the target doesn't hold as expected.

    Both sides are (collection, legacyId, document), documents as JSON text.
    ``problem`` is ``unexpected`` for an unknown id, ``missing`` if the target has
    fewer documents of the id than expected, ``repeated`` if it has several,
    else ``altered``, with the top-level members that differ in ``fields``.
    ``found`` counts the target's documents of the id. JSON is compared by value.
    Null ids are an id of their own.
    """
    rows = _side(expected, 1, buckets).unionByName(_side(target, -1, buckets))
    ensure_checkpoint_dir(expected.sparkSession)
    differing = differing_buckets(rows).checkpoint()
    suspects = rows.join(bounded_broadcast(differing), ["collection", "bucket"], "left_semi")
    own, other = F.col("sign") == 1, F.col("sign") == -1
    ids = suspects.groupBy("collection", "legacyId").agg(
        F.count_if(own).alias("wanted"), F.count_if(other).alias("found"), F.sum("hash").alias("checksum"),
        F.min(F.when(own, F.col("document"))).alias("before"), F.min(F.when(other, F.col("document"))).alias("after"),
    ).where("wanted <> found or checksum <> 0")
    problem = (
        F.when(F.col("wanted") == 0, "unexpected").when(F.col("found") < F.col("wanted"), "missing")
        .when(F.col("found") > 1, "repeated").otherwise("altered")
    )
    before, after = (P.key_entries(P.parse(F.col(c))) for c in ("before", "after"))
    members = F.array_union(F.map_keys(before), F.map_keys(after))
    changed = F.filter(members, lambda m: ~F.to_json(F.try_element_at(before, m)).eqNullSafe(F.to_json(F.try_element_at(after, m))))
    return ids.withColumn("problem", problem).select(
        "collection", "legacyId", "problem", "found",
        F.when(F.col("problem") == "altered", F.coalesce(F.array_sort(changed), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("fields"),
    )
