"""Merge new rows into published tables, reading only the affected partitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.operators.keyed import (
    DELETED_COLUMN,
    as_upserts,
    aggregate_by_key,
    diff_snapshots,
    merge_revisions,
    latest_value_aggs,
)
from tallybook.sinks.tables import KeyedTable, TableSet


def compute_merged_revisions(
    target: TableSet,
    table: KeyedTable,
    updates_df: DataFrame,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Return the changes to ``table`` from merging in ``updates_df`` by key using ``aggs``.

    The aggregates are applied in stages, so they must be re-aggregatable, like sum and max.
    """
    if not target.has_rows(table):
        return merge_revisions(target.read(table), updates_df, table.keys, aggs)
    probe = table.probe(aggregate_by_key(updates_df, table.keys, aggs))
    return merge_revisions(
        probe.candidates(target.read_around(table, probe)), probe.rows, table.keys, aggs
    )


def compute_latest_revisions(
    target: TableSet, table: KeyedTable, updates_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Return the changes to ``table`` from keeping each key's latest row by ``sequence_col``."""
    return compute_merged_revisions(
        target,
        table,
        updates_df,
        latest_value_aggs(table.value_columns(), sequence_col),
    )


def upsert_latest(
    target: TableSet, table: KeyedTable, updates_df: DataFrame, sequence_col: str
) -> int:
    """Upsert each key's latest update by ``sequence_col`` and return the number of changed keys.

    Duplicate batches and stale, out-of-order updates have no effect.
    """
    upserts_df = as_upserts(
        compute_latest_revisions(target, table, updates_df, sequence_col)
    )
    return target.commit(upsert={table: upserts_df})[table.name]


def filter_new_or_changed(
    target: TableSet, table: KeyedTable, df: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` that are new or differ from ``table``. Keys must be unique."""
    if not target.has_rows(table):
        return df
    probe = table.probe(df)
    existing_df = probe.matches(target.read_around(table, probe))
    return as_upserts(diff_snapshots(existing_df, probe.rows, table.keys))


def compute_total_upserts(
    target: TableSet, table: KeyedTable, weighted_df: DataFrame, count_col: str
) -> DataFrame:
    """Return upserts adding ``weighted_df`` to a table of sums; a zero count deletes the group."""
    measures = table.value_columns()
    deltas_df = weighted_df.selectExpr(
        *table.keys, *(f"weight * {name} AS {name}" for name in measures)
    )
    revisions_df = compute_merged_revisions(
        target, table, deltas_df, {name: F.sum(name) for name in measures}
    )
    return as_upserts(revisions_df).withColumn(DELETED_COLUMN, col(count_col) == 0)
