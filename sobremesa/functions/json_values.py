"""Strictly typed JSON accessors. Values of the wrong JSON type become null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sobremesa.functions import as_column
from sobremesa.sources.schemas import ITEMS_SCHEMA

# Variant types accepted for each column type.
_ACCEPTED_VARIANT_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "string": "STRING",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap JSON text in an array, followed by a sentinel: a single-item list containing the text's hash.

    Spark's parsers ignore trailing content after a top-level value. Inside the array, that content is
    detectable: it causes a syntax error, adds an element or closes the array before the sentinel.
    """
    return F.concat(
        F.lit("["),
        as_column(text),
        F.lit(',[{"menu_id":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]]"),
    )


def _unwrap_if_sentinel_matches(wrapped: Column, text: Column | str) -> Column:
    """Return the first element of the parsed array if only the matching sentinel follows it, otherwise null."""

    def has_valid_sentinel(elements: Column) -> Column:
        sentinel_hash = F.get(F.get(elements, 1).try_cast(ITEMS_SCHEMA), 0)["menu_id"]
        return (F.size(elements) == 2) & (sentinel_hash == F.xxhash64(text))

    return F.get(F.get(F.filter(F.array(wrapped), has_valid_sentinel), 0), 0)


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant, returning null if it is truncated or malformed."""
    return _unwrap_if_sentinel_matches(
        F.try_parse_json(_wrap_with_sentinel(text)).try_cast("array<variant>"), text
    )


def get_field(value: Column | str, name: str) -> Column:
    """Return a field of a JSON object, or null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def is_object(value: Column | str) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def scalar(value: Column, column_type: str) -> Column:
    """Cast to ``column_type``, returning null on a JSON type mismatch: ``"2"`` and ``2.0`` are not integers."""
    type_matches = F.schema_of_variant(value).rlike(
        f"^({_ACCEPTED_VARIANT_TYPES[column_type]})"
    )
    return F.when(type_matches, value.try_cast(column_type))


def timestamp(value: Column) -> Column:
    """Parse an Extended JSON timestamp such as ``{"$date": "2025-03-01T12:00:00Z"}``."""
    text = scalar(get_field(value, "$date"), "string")
    return F.regexp_substr(text, F.lit(_TIMESTAMP_PATTERN)).try_cast("timestamp")


def date(value: Column) -> Column:
    """Parse an ISO date such as ``"2025-03-01"``, or extract the UTC date from a ``$date`` timestamp."""
    iso_date = F.regexp_substr(
        scalar(value, "string"), F.lit(_DATE_PATTERN + r"\z")
    ).try_cast("date")
    return F.coalesce(iso_date, timestamp(value).cast("date"))


def _as_array(value: Column) -> Column:
    return F.coalesce(
        value.try_cast("array<variant>"), F.when(is_object(value), F.array(value))
    )


def _item(element: Column) -> Column:
    return F.struct(
        scalar(get_field(element, "menu_id"), "bigint").alias("menu_id"),
        scalar(get_field(element, "cantidad"), "int").alias("cantidad"),
    )


def nested_items(value: Column) -> Column:
    """Parse items from the objects in a JSON array or from a single object; other values yield an empty array."""
    return F.coalesce(
        F.transform(F.filter(_as_array(value), is_object), _item),
        F.array().cast(ITEMS_SCHEMA),
    )


def parse_items(text: Column | str = "items") -> Column:
    """Parse an order's items JSON into one ``(menu_id, cantidad)`` struct per element, preserving positions.

    A single object yields a one-element array; other non-array input yields null. Nearly all inputs are arrays
    of objects and are parsed directly with the declared schema; the rest fall back to slower, lenient parsing.
    """
    fast_path_items = _unwrap_if_sentinel_matches(
        F.from_json(
            _wrap_with_sentinel(text), f"array<{ITEMS_SCHEMA}>", _STRICT_JSON_OPTIONS
        ),
        text,
    )
    return F.coalesce(fast_path_items, F.transform(_as_array(parse(text)), _item))
