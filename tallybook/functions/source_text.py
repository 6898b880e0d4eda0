"""Parse values in PostgreSQL's text format into Spark types."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    replace,
    timestamp_add,
    try_parse_json,
    unix_micros,
    when,
)

from tallybook.functions.json_values import is_json

# PostgreSQL type OIDs, grouped by target Spark type. All other types remain strings.
TYPE_OIDS = {
    "boolean": (16,),
    "bigint": (20, 23),
    "double": (701,),
    "decimal(38,9)": (1700,),
    "timestamp": (1184,),
}
JSONB_TYPE_OID = 3802
# The narrowest Spark type for each type OID.
SPARK_TYPES_BY_OID = {
    oid: spark_type for spark_type, oids in TYPE_OIDS.items() for oid in oids
}
SPARK_TYPES_BY_OID |= {23: "int", JSONB_TYPE_OID: "variant"}

# Accepted formats for each type. A plain cast would also accept "yes", " 7" or "today".
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_FLOAT_PATTERN = rf"{_NUMBER_PATTERN}|NaN|-?Infinity"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    "boolean": "[tf]",
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "float": _FLOAT_PATTERN,
    "double": _FLOAT_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d){{0,2}})",
}


def parse_text(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; null if invalid, e.g. NaN decimals or infinite times."""
    base_type = data_type.partition("(")[0].lower()
    if base_type == "string":
        return text
    if base_type == "variant":
        return when(is_json(text), try_parse_json(text))
    if base_type not in _PATTERNS_BY_TYPE:
        raise ValueError(f"source text can't be read as {data_type}")
    return when(
        text.rlike(rf"\A({_PATTERNS_BY_TYPE[base_type]})\z"), text.try_cast(data_type)
    )


def json_value(text: Column, type_id: Column) -> Column:
    """Convert ``text`` to a variant holding the JSON value that matches its source type.

    Timestamps become ISO 8601 strings in UTC. Values that JSON can't represent, such as NaN,
    remain strings.
    """
    as_json = try_parse_json(text)
    micros = unix_micros(parse_text(text, "timestamp"))
    utc_time = timestamp_add("MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01'"))
    iso_ts = concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))
    typed = (
        when(
            type_id.isin(*TYPE_OIDS["boolean"]),
            parse_text(text, "boolean").cast("variant"),
        )
        .when(
            type_id.isin(*TYPE_OIDS["bigint"]),
            parse_text(text, "bigint").cast("variant"),
        )
        .when(type_id.isin(*TYPE_OIDS["timestamp"]), iso_ts.cast("variant"))
        .when(type_id == JSONB_TYPE_OID, parse_text(text, "variant"))
        .when(
            type_id.isin(*TYPE_OIDS["double"], *TYPE_OIDS["decimal(38,9)"]),
            when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), as_json),
        )
    )
    return coalesce(typed, text.cast("variant"))


def to_snake_case(name: str) -> str:
    """Convert a record field name to its column name: TeamID to team_id, HTTPCode to http_code."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=.)(?=[A-Z][a-z])", "_", name).lower()
