"""Status histories: typing events, building ordered histories, attaching them.

An entity's status history is the ordered list of its successful status
events, in event-log order (``line_no``), not time order. Repeated events
stay. Events are grouped *before* the success filter, so a reference whose
events all failed still has a history -- an empty one.

Histories are built in two levels so that a reference holding a large share
of the log never puts all of its rows into one sort: level one groups by
(reference, block of ``chunk_lines`` consecutive lines) and serialises each
block in order; level two concatenates the few block texts of a reference by
block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.functions import payload as P
from docmigrate.functions.labels import decode_status, integral_json_number
from docmigrate.functions.times import JSON_TIME_OPTIONS, parse_iso_instant

DEFAULT_CHUNK_LINES = 100_000

TYPED_EVENT_COLUMNS = [
    "seq",
    "reference",
    "event_id",
    "event_type",
    "status",
    "status_id",
    "note",
    "changed_by",
    "changed_at",
]

MISSING_KEY = "missing_key"
MISSING_PAYLOAD = "missing_payload"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"


def type_events(raw: DataFrame) -> DataFrame:
    """Type every event-log row and give unusable rows a ``reject_reason``.

    A row is usable when it has a key and its payload is a JSON object.
    ``status_id`` is the payload ``statusId`` when it is a JSON number equal
    to an integer; ``note`` is the payload ``note`` as JSON text (absent ->
    null, JSON null -> 'null'); ``changed_at`` is the parsed ``ChangedOn``.
    """
    value = P.parse(F.col("Payload"))
    reason = (
        F.when(F.col("PartitionKey").isNull(), F.lit(MISSING_KEY))
        .when(
            F.col("Payload").isNull() | F.col("Payload").rlike(r"^\s*$"),
            F.lit(MISSING_PAYLOAD),
        )
        .otherwise(P.once(F.col("_payload"), lambda v: F.when(v.isNull(), INVALID_JSON).when(~P.is_object(v), NOT_OBJECT)))
    )
    return (
        raw.withColumn("_payload", value)
        .withColumn("_members", P.as_object(F.col("_payload")))
        .select(
            F.col("line_no").cast("long").alias("seq"),
            F.col("PartitionKey").alias("reference"),
            F.col("EventId").alias("event_id"),
            F.col("EventType").alias("event_type"),
            F.col("Status").alias("status"),
            P.once(F.try_element_at("_members", F.lit("statusId")), integral_json_number).alias("status_id"),
            P.to_text(F.try_element_at("_members", F.lit("note"))).alias("note"),
            F.col("ChangedBy").alias("changed_by"),
            parse_iso_instant(F.col("ChangedOn")).alias("changed_at"),
            reason.alias("reject_reason"),
        )
    )


def usable_events(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull()).select(*TYPED_EVENT_COLUMNS)


def rejected_events(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reject_reason").isNotNull()).select(
        "seq", "reference", F.col("reject_reason").alias("reason")
    )


def is_success(status: Column) -> Column:
    """Only the exact text 'success' counts (case matters)."""
    return F.coalesce(status == F.lit("success"), F.lit(False))


def history_entry(wrapped_time: bool = False) -> Column:
    """One history entry as JSON text: {status?, note?, createdBy, createdAt}.

    ``status`` is omitted when the code has no name; ``note`` is present
    whenever the payload has it, even as null; ``createdAt`` is UTC text with
    milliseconds, or null when the time could not be read; with
    ``wrapped_time`` it is the ``$date`` member of an object.
    """
    time = F.struct(F.col("changed_at").alias("$date")) if wrapped_time else F.col("changed_at")
    tail = F.to_json(
        F.struct(F.col("changed_by").alias("createdBy"), time.alias("createdAt")),
        {**JSON_TIME_OPTIONS, "ignoreNullFields": "false"},
    )
    status_part = F.concat(F.lit('"status":"'), decode_status(F.col("status_id")), F.lit('"'))
    note_part = F.concat(F.lit('"note":'), F.col("note"))
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", status_part, note_part, F.substring(tail, 2, 1 << 30)),
    )


def history_entries(events: DataFrame, wrapped_time: bool = False) -> DataFrame:
    """(reference, seq, entry) of every usable event; ``entry`` is null unless the event succeeded."""
    entry = F.when(is_success(F.col("status")), history_entry(wrapped_time))
    return events.select("reference", "seq", entry.alias("entry"))


def build_histories(
    events: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, wrapped_time: bool = False
) -> DataFrame:
    """One row per reference of a usable event: (reference, statusHistory)."""
    return join_entries(history_entries(events, wrapped_time), chunk_lines)


def join_entries(entries: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Histories from ``history_entries``: a JSON array of the entries by ``seq``, ``[]`` when there is none."""
    blocks = (
        entries.groupBy("reference", F.floor(F.col("seq") / chunk_lines).alias("_block"))
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("entry").isNotNull(), F.struct("seq", "entry")))
            ).alias("_items")
        )
        .select(
            "reference",
            "_block",
            F.array_join(F.transform("_items", lambda x: x["entry"]), ",").alias("_text"),
        )
    )
    return blocks.groupBy("reference").agg(
        F.concat(
            F.lit("["),
            F.array_join(
                F.filter(
                    F.transform(
                        F.sort_array(F.collect_list(F.struct("_block", "_text"))),
                        lambda b: b["_text"],
                    ),
                    lambda t: t != F.lit(""),
                ),
                ",",
            ),
            F.lit("]"),
        ).alias("statusHistory")
    )


def owner_rank(priority: Column, created_at: Column, columns: Sequence[str]) -> Column:
    """Rank key of a parent: dataset priority, createdAt (nulls last), row fingerprint.

    The fingerprint separates distinct rows that tie on the first fields; it
    is 96 bits wide, so two distinct rows sharing a reference never collide
    in practice.
    """
    cols = [F.col(c) for c in columns]
    return F.struct(
        priority.alias("p"),
        created_at.isNull().alias("n"),
        created_at.alias("t"),
        F.xxhash64(*cols).alias("h1"),
        F.hash(*cols).alias("h2"),
    )


def attach_histories(
    parents: DataFrame, histories: DataFrame, rank: Column, key: str = "reference"
) -> DataFrame:
    """Give each history to exactly one parent: the one with the smallest ``rank``.

    Returns ``parents`` with a ``statusHistory`` column (JSON text), ``[]`` for
    every parent that received nothing; any existing ``statusHistory`` is
    replaced. Owners are found with a partial aggregation (no per-key window),
    and only the owner row is joined to the history text.
    """
    ranked = parents.drop("statusHistory").withColumn("_rank", rank).withColumn("_copy", _copy_number(key))
    owners = ranked.groupBy(key).agg(F.min("_rank").alias("_rank"))
    owned = owners.join(histories.select(key, "statusHistory"), key, "inner")
    return ranked.join(owned, [key, "_rank"], "left").select(
        *[c for c in parents.columns if c != "statusHistory"], received_history()
    )


def _copy_number(key: str) -> Column:
    """1 for one of the rows that are equal in every column, which share a rank."""
    return F.row_number().over(Window.partitionBy(key, "_rank").orderBy(key))


def received_history() -> Column:
    """The joined history for the first of equal rows, ``[]`` for all that receive none."""
    own = F.when(F.col("_copy") == 1, F.col("statusHistory"))
    return F.coalesce(own, F.lit("[]")).alias("statusHistory")


def unmatched_histories(
    histories: DataFrame, parent_keys: DataFrame, known_deleted: DataFrame | None = None,
    key: str = "reference",
) -> DataFrame:
    """Histories whose key no parent has, minus keys known to be deleted."""
    left = histories.join(parent_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    if known_deleted is not None:
        left = left.join(known_deleted.select(key), key, "left_anti")
    return left


def is_truthy(value: Column) -> Column:
    """JavaScript truthiness of a JSON value: non-empty string, non-zero number,
    true, object or array. Absent and JSON null are falsy."""
    kind = P.json_type(value)
    return F.coalesce(
        F.when(kind == F.lit("string"), F.try_variant_get(value, "$", "string") != F.lit(""))
        .when(kind == F.lit("number"), F.try_variant_get(value, "$", "double") != F.lit(0.0))
        .when(kind == F.lit("boolean"), F.try_variant_get(value, "$", "boolean"))
        .when(kind.isin("object", "array"), F.lit(True)),
        F.lit(False),
    )


AUDIT_RULES = ["unexpected_type", "not_success", "note", "invalid_time"]


def audit_events(events: DataFrame, expected_type: str = "status-updated") -> DataFrame:
    """One row per (event, broken rule): (seq, reference, rule)."""
    checks = [
        ("unexpected_type", ~F.coalesce(F.col("event_type") == F.lit(expected_type), F.lit(False))),
        ("not_success", ~is_success(F.col("status"))),
        ("note", is_truthy(P.parse(F.col("note")))),
        ("invalid_time", F.col("changed_at").isNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return events.select("seq", "reference", F.explode(broken).alias("rule"))


def attach_to_documents(
    documents: Sequence[tuple[str, DataFrame]], histories: DataFrame, key: str = "reference"
) -> dict[str, DataFrame]:
    """Attach histories across several document sets, in the given priority order.

    Each history goes to one document: the first set that has its key, and
    within a set the earliest ``createdAt`` (ties broken by the rest of the
    document). Every document gets ``statusHistory`` (JSON text, ``[]`` when
    it received nothing) and ``migratedRecord = true``.
    """
    ranked = {}
    for priority, (name, df) in enumerate(documents):
        cols = [c for c in df.columns if c != "statusHistory"]
        ranked[name] = df.drop("statusHistory").withColumn(
            "_rank", owner_rank(F.lit(priority), F.col("createdAt"), cols)
        ).withColumn("_copy", _copy_number(key))
    keys = None
    for df in ranked.values():
        part = df.select(key, "_rank")
        keys = part if keys is None else keys.unionByName(part)
    owners = keys.groupBy(key).agg(F.min("_rank").alias("_rank"))
    owned = owners.join(histories.select(key, "statusHistory"), key, "inner")
    result = {}
    for name, df in ranked.items():
        joined = df.join(owned, [key, "_rank"], "left")
        result[name] = joined.select(
            *[c for c in df.columns if c not in ("_rank", "_copy")],
            received_history(),
            F.lit(True).alias("migratedRecord"),
        )
    return result
