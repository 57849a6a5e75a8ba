"""Unwrapping the JSON text fields of an exported record.

Two parsings are used:

* ``json_fields`` parses only the named keys into a struct of strings. It is
  the fast path (no map is built) used on every row by preparation. A text
  that is not a JSON object gives all-null fields.
* ``json_map`` parses every key into ``map<string,string>``: null when the
  text is not a JSON object, and a key holding JSON null maps to a null value,
  so key presence stays visible. Validation reports use it.

In both, non-string values (numbers, nested objects) arrive as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.config import UNKNOWN_SYMBOL

_MAP = "map<string,string>"

ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_map(text: Column | str) -> Column:
    """The top-level keys of a JSON object as a string map; null if not an object."""
    return F.from_json(_col(text), _MAP)


def json_fields(text: Column | str, keys: list[str] | tuple[str, ...]) -> Column:
    """The named top-level keys of a JSON object as a struct of strings.

    A key that is absent or holds JSON null, and every key of a text that is
    not a JSON object, is null.
    """
    schema = ", ".join(f"`{k}` string" for k in keys)
    return F.from_json(_col(text), schema)


def has_key(text: Column | str, key: str) -> Column:
    """True when ``text`` is a JSON object holding ``key`` (also with a null value)."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(text)), F.lit(key)), F.lit(False))


def object_id(text: Column | str) -> Column:
    """The ``$oid`` of an ``{"$oid": ...}`` object; null when absent or not an object."""
    return json_fields(text, ["$oid"])["$oid"]


def iso_instant(text: Column) -> Column:
    """The instant of an ISO-8601 date and time; null for anything less, such as a year or a time of day."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def wrapped_date(text: Column | str) -> Column:
    """The instant of a ``{"$date": "<ISO-8601>"}`` object, honouring its offset.

    Null when the field is null, not an object, has no ``$date`` or the value
    is not a full date and time.
    """
    return iso_instant(json_fields(text, ["$date"])["$date"])


def strict_number(text: Column) -> Column:
    """A number read from JSON text: trimmed, exponents allowed; null if not numeric.

    A type suffix, as in ``1d`` or ``5f``, is no part of a number here, and ``0x1p3`` is none.
    """
    return F.when(~text.rlike(r"[0-9.]\s*[dDfF]\s*$|[xX]"), F.trim(text).try_cast("double"))


def payload_has(payload: Column, key: str) -> Column:
    """True when ``payload`` (a parsed map) is an object holding ``key``.

    False for an object without the key, null when the payload is not an object.
    """
    return F.map_contains_key(payload, F.lit(key))


def payload_number(payload: Column, key: str) -> Column:
    """``payload[key]`` as a double, 0 when absent, null, empty, non-numeric
    or when the payload is not an object."""
    return F.coalesce(strict_number(payload[key]), F.lit(0.0))


def payload_text(payload: Column, key: str, default: str = UNKNOWN_SYMBOL) -> Column:
    """``payload[key]`` of a parsed map exactly as given (null and empty kept);
    ``default`` when the key is absent or the payload is not an object."""
    return F.when(F.coalesce(payload_has(payload, key), F.lit(False)), payload[key]).otherwise(
        F.lit(default)
    )


def field_text(fields: Column, text: Column | str, key: str, default: str = UNKNOWN_SYMBOL) -> Column:
    """Like ``payload_text`` for a ``json_fields`` struct parsed from ``text``.

    A null field means the key is absent or holds JSON null; only then is the
    text's key list consulted to tell the two apart.
    """
    value = fields[key]
    return (
        F.when(value.isNotNull(), value)
        .when(has_key(text, key), F.lit(None).cast("string"))
        .otherwise(F.lit(default))
    )
