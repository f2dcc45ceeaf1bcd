"""Schemaless JSON payload operations on Spark Variant values.

Payloads travel between operators as JSON text, because Variant values cannot
be grouped, sorted or compared. Inside an operator the text is parsed once
with ``try_parse_json`` and edited with built-in Variant, map and
higher-order functions, so everything stays in the JVM.

A payload key has three states -- absent, JSON null, or a value -- and the
helpers keep them apart: an untyped ``variant_get`` gives SQL null for an
absent key and a Variant null for a JSON null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A whole JSON string token, including escapes; matching strings as units keeps
# their contents safe from the null-stripping patterns below.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Pass 1: drop `"key":null` with its trailing comma, skipping string tokens.
_NULL_MEMBER = _JSON_STRING + r":null,?|(" + _JSON_STRING + r")"
# Pass 2: drop a comma left dangling before a closing brace.
_DANGLING_COMMA = r"(" + _JSON_STRING + r")|,(?=\})"

OBJECT_MAP = "map<string,variant>"
REPEATED_MEMBERS = "spark.sql.variant.allowDuplicateKeys"
# Follows a text while it is parsed, to see that the text ends where its value does.
_END = "end of the text"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse(text: Column) -> Column:
    """JSON text -> Variant; null for null, empty or malformed text.

    The parser stops after the first value, so the text is read as an element
    of an array with a mark after it: whatever else follows the value, stray
    brackets too, moves or hides the mark and makes the text malformed. Of
    members that repeat a key the last one counts; the session is set so.
    """
    SparkSession.active().conf.set(REPEATED_MEMBERS, "true")

    def whole(parts: Column) -> Column:
        ended = F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == _END
        return F.when((F.size(parts) == 2) & ended, F.get(parts, F.lit(0)))

    # Looking up an element that isn't there is slow, so the array is taken apart instead.
    return once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))).try_cast("array<variant>"), whole)


def to_text(value: Column) -> Column:
    """Variant -> compact JSON text (null stays null)."""
    return F.to_json(value)


def canonical(text: Column) -> Column:
    """Compact JSON text with sorted keys, or null when the text is not JSON."""
    return F.to_json(parse(text))


def json_null() -> Column:
    return F.parse_json(F.lit("null"))


def json_string(value: str) -> Column:
    """A Variant holding one JSON string."""
    return F.lit(value).cast("variant")


def json_type(value: Column) -> Column:
    """JSON type name of a Variant: null, boolean, number, string, array, object.

    SQL null (an absent member) gives SQL null.
    """
    return once(
        F.schema_of_variant(value),
        lambda schema: F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number")),
    )


def member(value: Column, *path: str) -> Column:
    """Untyped member lookup: SQL null if absent, Variant null if JSON null."""
    json_path = "$" + "".join(f"['{p}']" for p in path)
    return F.try_variant_get(value, json_path, "variant")


def member_text(value: Column, *path: str) -> Column:
    """A member as text: strings unquoted, other values as JSON, JSON null as null."""
    return once(
        member(value, *path),
        lambda got: F.when(got.isNull() | F.is_variant_null(got), F.lit(None).cast("string"))
        .when(F.schema_of_variant(got) == F.lit("STRING"), F.try_variant_get(got, "$", "string"))
        .otherwise(F.to_json(got)),
    )


def has_member(value: Column, *path: str) -> Column:
    """True when the path exists (even with a JSON null value); never null."""
    return F.coalesce(member(value, *path).isNotNull(), F.lit(False))


def as_object(value: Column) -> Column:
    """Variant object -> map<string,variant>; null for anything else."""
    return value.try_cast(OBJECT_MAP)


def is_object(value: Column) -> Column:
    return F.coalesce(as_object(value).isNotNull(), F.lit(False))


def strip_nulls_text(text: Column) -> Column:
    """Remove null object members at every depth from compact JSON text.

    Array elements, emptied objects and the contents of strings are kept. The
    input must be compact (as produced by ``to_json``): two regex passes,
    each skipping whole string tokens, where there is a null member at all.
    """
    def without(found: Column) -> Column:
        stripped = F.regexp_replace(F.regexp_replace(found, _NULL_MEMBER, "$1"), _DANGLING_COMMA, "$1")
        return F.when(found.contains('":null'), stripped).otherwise(found)

    return once(text, without)


def strip_nulls(text: Column) -> Column:
    """Parse JSON text, then remove null object members at every depth."""
    return strip_nulls_text(canonical(text))


def pick_members(value: Column, keys: Sequence[str], wrap: Callable | None = None) -> Column:
    """A new object of the listed top-level members, keeping value types.

    Absent members stay absent; JSON-null ones are kept as null (strip later
    if needed). ``wrap`` may map a key to a function editing its value.
    """
    fields = []
    for key in keys:
        got = member(value, key)
        if wrap is not None:
            got = wrap(key, got)
        fields.append(got.alias(key))
    return F.struct(*fields)


def date_wrapper(value: Column) -> Column:
    """{"$date": value} as a Variant; null when the member is absent."""
    return once(value, lambda date: F.when(date.isNotNull(), F.to_variant_object(F.create_map(F.lit("$date"), date))))


def _edit_object(value: Column, edit: Callable[[Column], Column]) -> Column:
    """An object with ``edit`` applied to its map; other values stay as they are."""

    def edited(given: Column) -> Column:
        return once(as_object(given), lambda obj: F.when(obj.isNull(), given).otherwise(F.to_variant_object(edit(obj))))

    return once(value, edited)


def drop_members(value: Column, keys: Sequence[str]) -> Column:
    """The object without the listed top-level members (non-objects unchanged)."""
    return _edit_object(value, lambda obj: F.map_filter(obj, lambda k, _v: ~k.isin(*keys)))


def merge_members(value: Column, updates: dict[str, Column]) -> Column:
    """Shallow merge in which the right side wins; SQL-null updates are dropped.

    A null or non-object payload stays as it is.
    """
    keys = list(updates)
    extra = F.map_filter(
        F.create_map(*[c for k in keys for c in (F.lit(k), updates[k])]),
        lambda _k, v: v.isNotNull(),
    )
    return _edit_object(value, lambda obj: F.map_concat(F.map_filter(obj, lambda k, _v: ~k.isin(*keys)), extra))


def edit_at(value: Column, path: Sequence[str], edit: Callable[[Column], Column]) -> Column:
    """Apply ``edit`` to the object map found at ``path``; never creates a path.

    ``edit`` receives the map<string,variant> at the end of the path and
    returns a new map. Values on the way that are not objects, and paths
    that do not exist, are left unchanged.
    """
    def edited(obj: Column) -> Column:
        if not path:
            return edit(obj)
        head, rest = path[0], list(path[1:])
        return F.transform_values(obj, lambda k, v: F.when(k == F.lit(head), edit_at(v, rest, edit)).otherwise(v))

    return _edit_object(value, edited)


def rename_member(obj: Column, old: str, new: str) -> Column:
    """Map edit: move key ``old`` to ``new`` (replacing it) when ``old`` exists."""
    moved = F.map_concat(
        F.map_filter(obj, lambda k, _v: ~k.isin(old, new)),
        F.create_map(F.lit(new), F.element_at(obj, F.lit(old))),
    )
    return F.when(F.map_contains_key(obj, F.lit(old)), moved).otherwise(obj)


def replace_member(obj: Column, key: str, replacement: Column) -> Column:
    """Map edit: give an existing key (even a JSON-null one) a new value."""
    return F.transform_values(
        obj, lambda k, v: F.when(k == F.lit(key), replacement).otherwise(v)
    )


def key_entries(value: Column) -> Column:
    """Top-level (key, value) pairs of an object as a map; null for non-objects."""
    return as_object(value)


def join_text_arrays(arrays: Column, sep: str) -> Column:
    """Flatten an array of text arrays, drop null and empty texts, join with ``sep``."""
    flat = F.flatten(F.filter(arrays, lambda a: a.isNotNull()))
    return F.array_join(F.filter(flat, lambda t: t.isNotNull() & (t != F.lit(""))), sep)
