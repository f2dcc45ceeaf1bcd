"""Later loads of collections that are already there: only what changed is sent."""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docmigrate.plans.exports import EMBEDDED_ARRAYS
from docmigrate.session import ensure_checkpoint_dir, run_concurrently
from docmigrate.sources.documents import document_text, read_collection, replace_collection

STORED = StructType([StructField("id", StringType()), StructField("document", StringType())])

# What identifies the documents of each collection, and their members with JSON text.
COLLECTIONS = {
    "claims": ("reference", ["data", "herd"]),
    "applications": ("reference", ["data", "organisation", "redactionHistory"]),
    "owapplications": ("reference", ["data", "organisation", "redactionHistory"]),
    "herds": ("concat(id, '/', version)", []),
    "paymentrequests": ("legacyId", ["data", "paymentResponse"]),
    "commsrequests": ("legacyId", ["data"]),
}


def identified_documents(collections: dict[str, DataFrame]) -> DataFrame:
    """(collection, id, document) of the exported ``collections``, equal documents as the same JSON text.

    Exports write the entries of embedded arrays in one form, so these are not parsed again.
    """
    parts = []
    for name, (key, json_columns) in COLLECTIONS.items():
        docs = collections[name]
        text = document_text(docs.select(*sorted(docs.columns)), json_columns, True, EMBEDDED_ARRAYS)
        parts.append(docs.select(F.lit(name).alias("collection"), F.expr(key).cast("string").alias("id"), text.alias("document")))
    return reduce(DataFrame.unionByName, parts)


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """(collection, id, action, before, after) of every id whose documents differ between the two sides.

    Both are (collection, id, document) as ``identified_documents`` makes them. An
    id's documents are compared together, whatever their order; repeats count.
    ``action`` is insert, delete or replace, ``before`` and ``after`` the numbers of
    documents. Null ids are an id of their own. Only digests are shuffled.
    """

    def side(df: DataFrame, own: int) -> DataFrame:
        digest = F.sha2(F.coalesce("document", F.lit("")), 256)
        return df.select("collection", "id", digest.alias("digest"), F.lit(1 - own).alias("before"), F.lit(own).alias("after"))

    sums = [F.sum("before").alias("before"), F.sum("after").alias("after")]
    texts = side(before, 0).unionByName(side(after, 1)).groupBy("collection", "id", "digest").agg(*sums)
    ids = texts.groupBy("collection", "id").agg(*sums, F.bool_or(F.col("before") != F.col("after")).alias("differs"))
    action = F.when(F.col("before") == 0, "insert").when(F.col("after") == 0, "delete").otherwise("replace")
    return ids.where("differs").select("collection", "id", action.alias("action"), "before", "after")


def stored_documents(like: DataFrame, target: str) -> DataFrame:
    """(collection, id, document) of the collections stored under ``target``; one that isn't there is empty."""
    spark = like.sparkSession
    stored = run_concurrently(spark, {
        name: partial(read_collection, spark, os.path.join(target, name), schema=STORED) for name in COLLECTIONS
    })
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("collection"), "id", "document") for name, df in stored.items()
    ])


def _by_change(docs: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    """The ``docs`` whose ids changed (``left_semi``) or didn't (``left_anti``)."""
    keys = changes.select(F.col("collection").alias("_collection"), F.col("id").alias("_id"))
    return docs.join(keys, (F.col("collection") == F.col("_collection")) & F.col("id").eqNullSafe(F.col("_id")), how)


def refresh_collections(documents: DataFrame, target: str) -> DataFrame:
    """Bring the collections under ``target`` to ``documents`` and return the changes.

    The documents of inserted and replaced ids are written to ``changes`` as a
    collection of its own, with a row without document for each deleted id:
    this is all that another store needs. The stored collections
    take the same changes, each as a new version. Running it again changes nothing.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    # The comparison and the changes must see the same documents.
    documents = documents.checkpoint()
    stored = stored_documents(documents, target)
    changes = changed_documents(stored, documents).checkpoint()
    sent = _by_change(documents, changes, "left_semi").unionByName(
        changes.where("action = 'delete'").select("collection", "id", F.lit(None).cast("string").alias("document"))
    )
    replace_collection(sent, os.path.join(target, "changes"))
    sent = read_collection(spark, os.path.join(target, "changes")).where("document is not null")
    result = _by_change(stored, changes, "left_anti").unionByName(sent)
    touched = [r.collection for r in changes.select("collection").distinct().collect()]
    run_concurrently(spark, {
        name: partial(replace_collection, result.where(F.col("collection") == name).select("id", "document"), os.path.join(target, name))
        for name in touched
    })
    return changes
