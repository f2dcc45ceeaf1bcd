"""The schema of document collections at all depths, from the documents themselves."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.session import ensure_checkpoint_dir

PATH_COUNTS = (
    "collection string, path string, parent string, element boolean, occurrences bigint, nulls bigint, "
    "documents bigint, objects bigint, types array<string>"
)


def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of each batch of (collection, document), counted; the document itself has a null path."""

    def kind(value: object) -> str | None:
        if isinstance(value, dict):
            if len(value) == 1 and "$date" in value:
                return None if value["$date"] is None else "date"
            return "object"
        if value is None:
            return None
        if isinstance(value, bool):
            return "boolean"
        return {str: "string", list: "array"}.get(type(value), "number")

    fields = ["collection", "path", "parent", "element", "occurrences", "nulls", "documents", "objects", "types"]
    types = [pa.string(), pa.string(), pa.string(), pa.bool_(), *[pa.int64()] * 4, pa.list_(pa.string())]
    for batch in batches:
        found: dict[tuple, dict] = {}
        for number, (collection, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
            document = json.loads(text)
            todo = [(None, None, False, document, "object" if isinstance(document, dict) else kind(document))]
            while todo:
                path, parent, element, value, type_ = todo.pop()
                at = found.setdefault((collection, path), {
                    "parent": parent, "element": element, "occurrences": 0, "nulls": 0, "documents": 0, "objects": 0, "types": set(), "last": -1,
                })
                at["occurrences"] += 1
                at["documents"] += at["last"] != number
                at["last"] = number
                if type_ is None:
                    at["nulls"] += 1
                    continue
                at["types"].add(type_)
                if type_ == "object":
                    at["objects"] += 1
                    start = "" if path is None else path + "."
                    todo += [(start + k.replace(".", "\\."), path, False, v, kind(v)) for k, v in value.items()]
                elif type_ == "array":
                    todo += [((path or "") + "[]", path, True, v, kind(v)) for v in value]
        rows = [{"collection": c, "path": p, **at, "types": sorted(at["types"])} for (c, p), at in found.items()]
        yield pa.record_batch([pa.array([r[f] for r in rows], t) for f, t in zip(fields, types)], fields)


def collection_schemas(documents: DataFrame) -> DataFrame:
    """(collection, path, types, occurrences, nulls, documents, required) of every path in (collection, document).

    ``document`` is JSON text. A path joins member names by ``.`` (``\\.`` within a
    name), with ``[]`` for the elements of an array. ``{"$date": ...}`` is one value of
    type date, or a null. ``required`` says whether every object at the parent path
    has the member; it is null for elements. Null documents don't count. Each
    task sums up its documents, so only counts of paths are shuffled.
    """
    counted = documents.select("collection", "document").where("document is not null").mapInArrow(count_paths, PATH_COUNTS)
    paths = counted.groupBy("collection", "path").agg(
        F.min("parent").alias("parent"), F.max("element").alias("element"),
        *[F.sum(c).alias(c) for c in ("occurrences", "nulls", "documents", "objects")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
    )
    # Joined with itself below; the documents are read once.
    ensure_checkpoint_dir(documents.sparkSession)
    paths = paths.checkpoint()
    parents = paths.select(F.col("collection").alias("_collection"), F.col("path").alias("_path"), F.col("objects").alias("_objects"))
    same = (F.col("collection") == F.col("_collection")) & F.col("parent").eqNullSafe(F.col("_path"))
    return paths.where("path is not null").join(parents, same).select(
        "collection", "path", "types", "occurrences", "nulls", "documents",
        F.when(~F.col("element"), F.col("occurrences") == F.col("_objects")).alias("required"),
    )
