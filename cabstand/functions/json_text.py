"""Strict JSON parsing and type checks for variant values."""

from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Spark's JSON parsers ignore trailing content after the first value. To detect it, the input is parsed as the first
# element of an array whose second element is a sentinel. Both keys are random so that the input cannot spoof them.
_ARRAY = f"a{token_hex(12)}"
_END = f"e{token_hex(12)}"


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in JSON where the sentinel is the second element if and only if ``text`` is exactly one value."""
    return concat(lit(f'{{"{_ARRAY}":['), text, lit(f',{{"{_END}":true}}]}}'))


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse ``fields``, a mapping of name to type, from a JSON object in one pass, skipping all other fields.

    Pass the result to ``is_valid_object`` and ``get_fields``. A string field captures any JSON value as text. A variant
    field preserves the type and distinguishes an explicit null from a missing key.
    """
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    return from_json(
        _wrap_with_sentinel(text),
        f"{_ARRAY} array<struct<{fields_ddl}, {_END}: boolean>>, unread string",
        _STRICT_JSON_OPTIONS,
    )


def get_fields(parsed: Column) -> Column:
    """Return the fields extracted by ``parse_object`` as a struct."""
    return get(parsed[_ARRAY], 0)


def is_valid_object(parsed: Column) -> Column:
    """Return whether the input to ``parse_object`` was a single well-formed JSON object. Never null."""
    return (
        parsed["unread"].isNull()
        & get(parsed[_ARRAY], 1)[_END].isNotNull()
        & get_fields(parsed).isNotNull()
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is a single well-formed JSON value of any type."""
    return try_variant_get(
        try_parse_json(_wrap_with_sentinel(text)), f"$.{_ARRAY}[1].{_END}", "boolean"
    ).isNotNull()


def get_string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, or null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
