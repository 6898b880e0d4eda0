"""Transformations on decoded change events.

An event's ``data`` maps column names to text values. An absent column is unchanged, which is not
the same as a column set to null. Rows with the same ``lsn`` are duplicate deliveries of one event.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from tallybook.functions.source_text import parse_text, to_snake_case

_SOURCE_COLUMNS = (
    "source_metadata.schema AS schema_name",
    "source_metadata.table AS table_name",
)


@dataclass(frozen=True)
class RecordField:
    """A field of a typed record, read from ``column`` (default: ``name`` in snake case)."""

    name: str
    data_type: str
    column: str | None = None

    @property
    def source(self) -> str:
        """The key to read from ``data``, also used as the output column name."""
        return self.column or to_snake_case(self.name)


def changes_for(events: DataFrame, table: str, schema: str | None = None) -> DataFrame:
    """Filter events by table and, optionally, by schema."""
    filtered = events.filter(col("source_metadata.table") == table)
    return (
        filtered
        if schema is None
        else filtered.filter(col("source_metadata.schema") == schema)
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``lsn``. Each task drops its own duplicates before the shuffle."""
    return events.dropDuplicates(["lsn"])


def summarize_events(events: DataFrame) -> DataFrame:
    """Return each event's source table, change type, row id, field count and receive time."""
    return events.selectExpr(
        "lsn",
        *_SOURCE_COLUMNS,
        "mod_type",
        "data['id'] AS row_id",
        "size(data) AS field_count",
        "timestamp_micros(timestamp) AS received_at",
    )


def field_changes(events: DataFrame) -> DataFrame:
    """Return one row per update and column whose new text value differs from the old one."""
    fields = events.filter("mod_type = 'update' AND old_data IS NOT NULL").selectExpr(
        "lsn",
        *_SOURCE_COLUMNS,
        "data['id'] AS row_id",
        "old_data",
        "explode(data) AS (field, new_value)",
    )
    return (
        fields.filter(
            "NOT old_data[field] <=> new_value AND map_contains_key(old_data, field)"
        )
        .selectExpr(
            "lsn",
            "field",
            "schema_name",
            "table_name",
            "row_id",
            "old_data[field] AS old_value",
            "new_value",
        )
        .distinct()
    )


def to_typed_records(events: DataFrame, fields: Sequence[RecordField]) -> DataFrame:
    """Deduplicate events and parse them into typed records, listing parse errors in ``misfits``."""
    raw_records = events.select(
        "lsn",
        "mod_type",
        *(col("data")[field.source].alias(field.source) for field in fields),
    ).distinct()
    values, parse_errors = [], []
    for field in fields:
        text = col(f"`{field.source}`")
        value = parse_text(text, field.data_type)
        parse_error = struct(lit(field.name).alias("field"), text.alias("text"))
        values.append(value.alias(field.source))
        parse_errors.append(when(text.isNotNull() & value.isNull(), parse_error))
    return raw_records.select(
        "lsn", "mod_type", *values, array_compact(array(*parse_errors)).alias("misfits")
    )
