"""Parsing of JSON payloads from app store responses."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class PayloadField(NamedTuple):
    """Mapping from a JSON key to a typed output column, with a default for when the key is missing."""

    key: str
    column: str
    data_type: str
    default: str | int | float | None

    def read(self, record: Column) -> Column:
        """Extract this field from a parsed record. Returns null for a JSON null or a value of an incompatible type."""
        value = record[self.key]
        typed_value = F.try_variant_get(value, "$", self.data_type)
        return (
            F.when(F.isnull(value), self.default)
            .otherwise(typed_value)
            .alias(self.column)
        )


def _record_schema(fields: Iterable[PayloadField]) -> str:
    """Build a struct schema of variant fields, which unlike typed fields distinguish a JSON null from a missing key."""
    return "struct<" + ", ".join(f"`{field.key}`: variant" for field in fields) + ">"


def _parse_json_strict(payload: Column | str, data_type: str) -> Column:
    """Parse the payload, returning null unless all of it is a single JSON value of ``data_type``.

    By itself, ``from_json`` ignores trailing text and coerces a single error object to a one-element array.
    Wrapping the payload as the first element of an array enforces its type and rejects trailing text.
    """
    wrapped = F.from_json(
        F.concat(F.lit("["), payload, F.lit(",null]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return let(wrapped, lambda values: F.when(F.size(values) == 2, F.get(values, 0)))


def parse_record(payload: Column | str, fields: Iterable[PayloadField]) -> Column:
    """Parse the payload as a single record. Returns null unless it is a well-formed JSON object."""
    return _parse_json_strict(payload, _record_schema(fields))


def parse_records(payload: Column | str, fields: Iterable[PayloadField]) -> Column:
    """Parse the payload as an array of records. Returns null unless it is a well-formed JSON array of objects."""
    parsed = _parse_json_strict(payload, f"array<{_record_schema(fields)}>")
    return let(parsed, lambda records: F.when(F.forall(records, F.isnotnull), records))
