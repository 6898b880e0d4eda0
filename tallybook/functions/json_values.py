"""Strict JSON parsing.

Spark's JSON functions stop after the first value and coerce freely between types. Audit data needs
strict validation: anything but a single complete value is malformed, and "12" is not a number.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Appended to the input. The parser reaches it only if the input is a single complete value.
_END_SENTINEL = "_end_of_value"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value."""
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def parse_object_as_variant(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is a single JSON object with no duplicate keys.

    Returns a single-row generator, so the text is parsed once however often the result is used.
    """

    def get_first_if_valid(items: Column) -> Column:
        is_valid = try_variant_get(items, "$[1]", "string") == _END_SENTINEL
        return when(is_valid, try_variant_get(items, "$[0]", "variant"))

    wrapped = when(
        text.rlike(r"\A\s*\{"), concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    )
    return explode(transform(array(try_parse_json(wrapped)), get_first_if_valid))


def is_json_null(text: Column) -> Column:
    """Check whether ``text`` is SQL NULL or the JSON literal ``null``."""
    return text.isNull() | (btrim(text, lit(" \t\r\n")) == "null")


def parse_object_fields(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of variants; null unless ``text`` is a single JSON object.

    Returns a single-row generator, so the text is parsed once however often the result is used.
    """
    ddl = ", ".join(f"`{name}`: VARIANT" for name in (*fields, _END_SENTINEL))
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":1}}]}}'))
    parsed = from_json(
        wrapped, f"items ARRAY<STRUCT<{ddl}>>, error STRING", _STRICT_JSON_OPTIONS
    )

    def get_first_if_valid(result: Column) -> Column:
        is_valid = (
            result["error"].isNull()
            & get(result["items"], 1)[_END_SENTINEL].isNotNull()
        )
        return when(is_valid, get(result["items"], 0))

    return explode(transform(array(parsed), get_first_if_valid))


def cast_json_scalar(variant_col: str, data_type: str) -> Column:
    """Cast the named variant column to string, bigint or decimal; null on a type mismatch."""
    variant_type = f"schema_of_variant({variant_col})"
    if data_type.startswith("decimal"):
        type_matches = f"substring_index({variant_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    else:
        type_matches = f"{variant_type} = '{data_type.upper()}'"
    return expr(
        f"IF({type_matches}, try_variant_get({variant_col}, '$', '{data_type}'), NULL)"
    )
