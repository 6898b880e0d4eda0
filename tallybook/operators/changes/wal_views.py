"""Views over a decoded replication log: cells, typed values, events, schemas and transactions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    current_timestamp,
    desc,
    element_at,
    expr,
    lag,
    lit,
    make_valid_utf8,
    map_from_entries,
    min_by,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from tallybook.functions.json_values import is_json
from tallybook.functions.source_text import (
    JSONB_TYPE_OID,
    TYPE_OIDS,
    json_value,
    parse_text,
)
from tallybook.operators.changes.wal import ReplicationLog
from tallybook.operators.keyed import latest_per_key
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize

# Maps each Spark type to its output column in `to_typed_values`.
VALUE_COLUMNS = {
    "boolean": "bool_value",
    "bigint": "long_value",
    "double": "double_value",
    "decimal(38,9)": "decimal_value",
    "timestamp": "time_value",
}

JSON_EVENT_SCHEMA = """
    source_metadata STRUCT<table: STRING, schema: STRING, database: STRING>, mod_type STRING,
    data MAP<STRING, VARIANT>, old_data MAP<STRING, VARIANT>, timestamp BIGINT, lsn BIGINT
"""

ROW_KEY = ("row_id", "schema_name", "table_name")

_CELL_TEXT = "make_valid_utf8(string(content)) AS cell_text"


def explode_change_cells(changes: DataFrame) -> DataFrame:
    """Explode decoded changes into one row per column present in each change."""
    return changes.selectExpr("*", "inline(cells)").selectExpr(
        "lsn",
        "column_no",
        "relation.schema_name",
        "relation.table_name",
        "mod_type",
        "relation.column_names[column_no - 1] AS column_name",
        _CELL_TEXT,
        "relation.type_ids[column_no - 1] AS type_id",
    )


def to_typed_values(cells: DataFrame) -> DataFrame:
    """Parse each non-null cell into the column for its source type, setting ``failed`` on error."""
    text = col("cell_text")
    type_id = col("type_id")
    values = {
        name: when(type_id.isin(*TYPE_OIDS[dtype]), parse_text(text, dtype))
        for dtype, name in VALUE_COLUMNS.items()
    }
    is_text = when(type_id == JSONB_TYPE_OID, is_json(text)).otherwise(
        ~type_id.isin(*(oid for oids in TYPE_OIDS.values() for oid in oids))
    )
    values["text_value"] = when(is_text, text)
    typed = cells.filter("cell_text IS NOT NULL").withColumns(values)
    failed = " AND ".join(f"{name} IS NULL" for name in values)
    return typed.selectExpr(
        "lsn", "column_no", "type_id", *values, f"{failed} AS failed"
    )


def to_text_events(changes: DataFrame) -> DataFrame:
    """Convert decoded changes to the ``change_events`` table schema, with all values as text."""
    return _build_events(changes, lambda text, _: text)


def json_events(changes: DataFrame) -> DataFrame:
    """Convert decoded changes to events, mapping each value's source type to a JSON type."""
    return _build_events(changes, json_value)


def _build_events(
    changes: DataFrame, convert: Callable[[Column, Column], Column]
) -> DataFrame:
    """Build events stamped with processing time, using ``convert(text, type_id)`` for values."""

    def to_map_entry(cell: Column) -> Column:
        name = element_at("relation.column_names", cell["column_no"])
        type_id = element_at("relation.type_ids", cell["column_no"])
        return struct(
            name, convert(make_valid_utf8(cell["content"].cast("string")), type_id)
        )

    source = "struct(relation.table_name AS table, relation.schema_name AS schema, '' AS database)"
    return changes.select(
        expr(source).alias("source_metadata"),
        "mod_type",
        map_from_entries(transform("cells", to_map_entry)).alias("data"),
        map_from_entries(transform("old_cells", to_map_entry)).alias("old_data"),
        unix_micros(current_timestamp()).alias("timestamp"),
        "lsn",
    )


def to_cell_writes(changes: DataFrame) -> DataFrame:
    """Convert decoded changes to cell-level writes, keyed by the row's ``id``.

    A delete becomes a tombstone with a null ``column_name``. Only the latest change per row and
    column set matters. Earlier ones are dropped before the shuffle, so a frequently updated row
    produces no more writes than any other.
    """
    id_cell = "get(cells, int(array_position(cells.column_no, id_no)) - 1)"
    with_row_id = changes.selectExpr(
        "*", "array_position(relation.column_names, 'id') AS id_no"
    ).selectExpr(
        f"make_valid_utf8(string({id_cell}.content)) AS row_id",
        "relation.schema_name",
        "relation.table_name",
        "relation.column_names",
        "IF(mod_type = 'delete', NULL, cells.column_no) AS column_no",
        "cells.content",
        "lsn",
    )
    dedup_keys = [*ROW_KEY, "column_names", "column_no"]
    latest = latest_per_key(with_row_id.filter("row_id IS NOT NULL"), dedup_keys, "lsn")
    cells = latest.selectExpr(
        *ROW_KEY, "column_names", "lsn", "inline_outer(arrays_zip(column_no, content))"
    )
    return cells.selectExpr(
        *ROW_KEY, "column_names[column_no - 1] AS column_name", _CELL_TEXT, "lsn"
    )


def compact_cell_writes(writes: DataFrame) -> DataFrame:
    """Keep each row's latest tombstone and the latest subsequent write to each column.

    The tombstone is retained because a streamed transaction can commit older writes later.
    """
    window = Window.partitionBy(*ROW_KEY).orderBy(
        asc_nulls_first("column_name"), desc("lsn")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    column = struct("column_name")
    flagged = writes.withColumns(
        {
            "_overwritten": lag(column).over(window).eqNullSafe(column),
            "_deleted_at": expr("max(IF(column_name IS NULL, lsn, NULL))").over(
                running_window
            ),
        }
    )
    is_current = "NOT _overwritten AND (_deleted_at IS NULL OR lsn >= _deleted_at)"
    return flagged.filter(is_current).select(*writes.columns)


def relation_versions(messages: DataFrame) -> DataFrame:
    """Return each relation's schema versions, one row per column, with their LSN validity range."""
    log = ReplicationLog(messages)
    schema = col("definition").dropFields("is_key").alias("layout")
    schemas = log.definitions().select("relation_id", "lsn", schema)
    window = SlicedWindow(("relation_id",), ("lsn",), log.slices)
    lagged = window.running(schemas, previous={"earlier": "layout"})
    schema_changes = lagged.filter("NOT layout <=> earlier").drop("earlier")
    versions = window.running(schema_changes, following={"valid_to_lsn": "lsn"})
    columns = versions.selectExpr(
        "*", "posexplode(layout.column_names) AS (place, column_name)"
    )
    return columns.selectExpr(
        "relation_id",
        "lsn AS valid_from_lsn",
        "place + 1 AS column_no",
        "valid_to_lsn",
        "layout.schema_name",
        "layout.table_name",
        "column_name",
        "layout.type_ids[place] AS type_id",
    )


def transactions(messages: DataFrame) -> DataFrame:
    """Return each transaction with its outcome and its counts of kept and dropped row changes."""
    log = ReplicationLog(messages)
    txn_keys = log.change_owners()
    counts = materialize(
        txn_keys.groupBy(*txn_keys.columns).agg(count("*").alias("sent"))
    )
    non_streamed = _summarize_non_streamed_transactions(
        log, counts.filter("segment_xid IS NULL")
    )
    streamed = _summarize_streamed_transactions(
        log, counts.filter("segment_xid IS NOT NULL")
    )
    return non_streamed.unionByName(streamed)


def _summarize_non_streamed_transactions(
    log: ReplicationLog, counts: DataFrame
) -> DataFrame:
    combined = union_by_name(
        log.begins(), counts.selectExpr("begin_lsn AS lsn", "sent").dropna()
    )
    return combined.groupBy(col("lsn").alias("first_lsn")).agg(
        F.max("xid").alias("xid"),
        lit(False).alias("streamed"),
        lit("committed").alias("outcome"),
        F.max("commit_time").alias("commit_time"),
        zeroifnull(F.sum("sent")).alias("kept_changes"),
        lit(0).cast("bigint").alias("dropped_changes"),
    )


def _summarize_streamed_transactions(
    log: ReplicationLog, counts: DataFrame
) -> DataFrame:
    aborted = log.aborts().selectExpr("xid", "true AS aborted").distinct()
    subtransaction_counts = counts.groupBy("segment_xid", "xid").agg(
        F.sum("sent").alias("sent")
    )
    combined = union_by_name(
        subtransaction_counts.join(aborted, "xid", "left").selectExpr(
            "segment_xid AS xid", "sent", "IF(aborted, 0, sent) AS standing"
        ),
        log.segment_starts().selectExpr("segment_xid AS xid", "lsn AS start_lsn"),
        log.stream_commits().selectExpr(
            "segment_xid AS xid", "lsn AS commit_lsn", "commit_time"
        ),
        aborted,
    )
    is_committed = count("commit_lsn") > 0
    outcome = (
        when(is_committed, "committed")
        .when(F.max("aborted"), "aborted")
        .otherwise("open")
    )
    committed_count = zeroifnull(when(is_committed, F.sum("standing")))
    totals = combined.groupBy("xid").agg(
        F.min("start_lsn").alias("first_lsn"),
        lit(True).alias("streamed"),
        outcome.alias("outcome"),
        min_by("commit_time", "commit_lsn").alias("commit_time"),
        committed_count.alias("kept_changes"),
        (zeroifnull(F.sum("sent")) - committed_count).alias("dropped_changes"),
    )
    return totals.filter("first_lsn IS NOT NULL")
