"""Source tables of the grant service, with their declared schemas.

Every table is read with an explicit schema: fixed columns are cast to their
declared types, and JSON payload columns stay text (no struct is inferred,
which would lose rare keys and mixed value types). Projection happens at the
scan, so Parquet reads only the columns a job uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "application": (
        "reference string, type string, statusId int, data string, claimed boolean, "
        "eligiblePiiRedaction boolean, createdAt timestamp, updatedAt timestamp, "
        "createdBy string, updatedBy string"
    ),
    "claim": (
        "reference string, applicationReference string, type string, statusId int, "
        "data string, createdAt timestamp, updatedAt timestamp, createdBy string, "
        "updatedBy string"
    ),
    "status_code": "statusId int, status string",
    "herd": (
        "id string, version int, applicationReference string, herdName string, "
        "cph string, herdReasons array<string>, isCurrent boolean, species string, "
        "createdAt timestamp, updatedAt timestamp, createdBy string, updatedBy string"
    ),
    "application_update_history": (
        "id string, applicationReference string, note string, updatedProperty string, "
        "newValue string, oldValue string, eventType string, createdAt timestamp, "
        "createdBy string"
    ),
    "claim_update_history": (
        "id string, applicationReference string, reference string, note string, "
        "updatedProperty string, newValue string, oldValue string, eventType string, "
        "createdAt timestamp, createdBy string"
    ),
    "contact_history": (
        "id string, applicationReference string, data string, createdAt timestamp"
    ),
    "application_redact": (
        "id string, reference string, retryCount int, status string, data string, "
        "success boolean, redactedSbi string, requestedDate timestamp, "
        "createdAt timestamp, createdBy string"
    ),
    "flag": (
        "id string, applicationReference string, note string, appliesToMh boolean, "
        "createdAt timestamp, createdBy string, deletedAt timestamp, deletedBy string, "
        "deletedNote string"
    ),
    "payment": (
        "id bigint, applicationReference string, status string, data string, "
        "paymentResponse string, paymentCheckCount int, frn bigint, "
        "createdAt timestamp, updatedAt timestamp"
    ),
    "message_log": (
        "id bigint, agreementReference string, claimReference string, templateId string, "
        "status string, data string, createdAt timestamp, updatedAt timestamp"
    ),
    "status_event": (
        "line_no bigint, PartitionKey string, RowKey string, EventId string, "
        "EventType string, Status string, Payload string, ChangedBy string, "
        "ChangedOn string"
    ),
    "document_log": (
        "id string, reference string, sbi string, emailReference string, "
        "completed timestamp, fileName string, status string, data string, "
        "createdAt timestamp, updatedAt timestamp"
    ),
    "message_generate": (
        "id string, agreementReference string, claimReference string, "
        "messageType string, data string, createdAt timestamp, updatedAt timestamp"
    ),
}


_PARSED: dict[str, StructType] = {}


def schema_of(name: str) -> StructType:
    if name not in _PARSED:
        _PARSED[name] = StructType.fromDDL(SCHEMAS[name])
    return _PARSED[name]


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types.

    Columns already of the declared type are selected as they are.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            f.name if actual.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema_of(name).fields
        ]
    )


def read_table(
    spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Scan one source table and conform it to its declared schema.

    ``fmt`` and ``options`` select another connector (for example ``jdbc``
    with partitioning options); the default reads ``<source_dir>/<name>.parquet``.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(table_path(source_dir, name))
    else:
        raw = spark.read.format(fmt).options(**options).load()
    return conform(raw, name)


def read_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))
