"""Queries that convert metrics between table rows and a counter store's key-value cells."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.functions.metric_keys import (
    DAY_SHOP_ACCOUNT,
    DAY_TEAM_ACCOUNT,
    DAY_TEAM_TO_TEAM,
)
from tallybook.jobs.merging import upsert_latest
from tallybook.jobs.metric_export import (
    EXPORTED_FAMILIES,
    export_metrics,
    get_export_table,
)
from tallybook.operators.ledger import cells
from tallybook.operators.ledger.metrics import daily_team_account
from tallybook.operators.paging import filter_id_range, compute_load_bounds
from tallybook.operators.stacking import union_by_name
from tallybook.plans.inputs import (
    NUM_LOADS,
    PERIOD_END,
    create_target,
    read_postings,
    read_postings_with_shop,
    read_table,
)
from tallybook.session import materialize, new_work_dir
from tallybook.sinks.partitions import partition_by_embedded_date
from tallybook.sinks.retention import RetentionPolicy, vacuum_table
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import FolderSource

logger = logging.getLogger(__name__)

READER_OPENS_AT = datetime(2025, 10, 1, tzinfo=UTC)
READERS_GRACE = timedelta(days=1)

CURRENT_CELLS = KeyedTable(
    "current_cells",
    ("cell_key",),
    "cell_key STRING, seq BIGINT, cell_value DECIMAL(18,2), updated_at TIMESTAMP",
    partition_by_embedded_date("cell_key"),
)


def metric_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path key and stable numeric ID of every ledger metric row."""
    return cells.metric_row_ids(read_postings_with_shop(spark, data_dir))


def metric_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily team account metrics into cells for loading into a counter store."""
    return cells.rows_to_cells(
        daily_team_account(read_postings(spark, data_dir)), DAY_TEAM_ACCOUNT
    )


def metric_cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the counter store's daily shop cells into one row per metric key."""
    return cells.cells_to_rows(
        read_table(spark, data_dir, "metric_cells"), DAY_SHOP_ACCOUNT
    )


def metric_upsert(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS
) -> DataFrame:
    """Upsert the counter store's writes into the current cells table in batches."""
    updates = read_table(spark, data_dir, "metric_cells")
    target = create_target(spark, "cells")
    _upsert_in_batches(target, updates, loads)
    return target.read(CURRENT_CELLS)


def metric_table_retention(
    spark: SparkSession,
    data_dir: str,
    reader_opened_at: datetime = READER_OPENS_AT,
    grace_period: timedelta = READERS_GRACE,
    loads: int = NUM_LOADS,
) -> DataFrame:
    """Upsert cells under a retention policy while a slow reader uses an older table snapshot.

    Returns each cell's state after the grace period, alongside its state in the reader's snapshot.
    """
    updates = read_table(spark, data_dir, "metric_cells")
    warehouse = new_work_dir(spark, "cells")
    target = TableSet(
        spark, warehouse, "stats", after_commit=[RetentionPolicy(grace_period)]
    )
    is_before_open = (col("updated_at") < reader_opened_at).eqNullSafe(True)
    upsert_latest(target, CURRENT_CELLS, updates.filter(is_before_open), "seq")
    snapshot = TableSet(spark, warehouse, "stats", "reader").read(CURRENT_CELLS.name)
    _upsert_in_batches(target, updates.filter(~is_before_open), loads)
    reader_cells = materialize(snapshot.drop("updated_at")).toDF(
        "cell_key", "reader_seq", "reader_value"
    )
    logger.info(
        "%s",
        vacuum_table(
            target,
            CURRENT_CELLS.name,
            grace_period,
            now=datetime.now(UTC) + grace_period,
        ),
    )
    return (
        target.read(CURRENT_CELLS)
        .drop("updated_at")
        .join(reader_cells, "cell_key", "left")
    )


def metric_snapshot_export(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END
) -> DataFrame:
    """Export the team metrics changed in the past year and return the union of the three tables."""
    target = create_target(spark, "metric-export")
    export_metrics(FolderSource(spark, data_dir), target, run_time)
    tables = [
        target.read(get_export_table(family)).selectExpr(
            "*", f"'{family.name}' AS family"
        )
        for family in EXPORTED_FAMILIES
    ]
    return union_by_name(*tables).select(
        "metric_key", "family", *DAY_TEAM_TO_TEAM.dimensions, *DAY_TEAM_TO_TEAM.measures
    )


def _upsert_in_batches(target: TableSet, updates: DataFrame, loads: int) -> None:
    lower_bound = None
    for upper_bound in compute_load_bounds(updates, loads, "seq"):
        upsert_latest(
            target,
            CURRENT_CELLS,
            filter_id_range(updates, lower_bound, upper_bound, "seq"),
            "seq",
        )
        lower_bound = upper_bound
