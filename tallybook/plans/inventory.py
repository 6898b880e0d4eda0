"""Queries on the inventory audit log and product sales."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import typed_audit_log
from tallybook.operators import inventory, sales
from tallybook.operators.paging import compute_load_bounds, with_cursor
from tallybook.plans.inputs import create_target, read_table
from tallybook.session import new_work_dir
from tallybook.sources.folder import FolderSource
from tallybook.streaming import inventory as streams
from tallybook.streaming.runner import CATCH_UP

STOCKTAKE = datetime(2026, 4, 1, tzinfo=UTC)
SALES_SINCE = date(1995, 8, 1)


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the audit log's JSON before and after images into typed columns."""
    return inventory.typed_changes(read_table(spark, data_dir, "inventory_log"))


def inventory_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the audit log with a schema inferred from its row images and return the fields."""
    target = create_target(spark, "typed-inventory")
    typed_audit_log.publish_typed_log(
        read_table(spark, data_dir, "inventory_log"), target
    )
    return target.read(typed_audit_log.FIELDS)


def inventory_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = STOCKTAKE
) -> DataFrame:
    """Return a point-in-time snapshot of the stock lots at ``as_of``."""
    return inventory.stock_as_of(read_table(spark, data_dir, "inventory_log"), as_of)


def inventory_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each inventory update."""
    return inventory.field_changes(read_table(spark, data_dir, "inventory_log"))


def inventory_daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inbound and outbound units per product and warehouse."""
    return inventory.compute_daily_movement(
        read_table(spark, data_dir, "inventory_log")
    )


def inventory_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audit rows that are inconsistent with the previous row for the same lot."""
    return inventory.find_log_gaps(read_table(spark, data_dir, "inventory_log"))


def inventory_log_archive(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Stream the audit log into an archive across restarts and return it with its cursor."""
    source = FolderSource(spark, data_dir)
    archive = streams.inventory_archive(spark, new_work_dir(spark, "inventory-archive"))
    for upper_bound in compute_load_bounds(source.table("inventory_log"), runs):
        streams.stream_inventory_log(
            source, archive, upper_bound, CATCH_UP
        ).awaitTermination()
    return with_cursor(archive.read(), archive.cursor())


def stream_inventory_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock units and value per team and warehouse by streaming the audit log."""
    target = create_target(spark, "stock")
    streams.stream_stock_totals(
        FolderSource(spark, data_dir), target, CATCH_UP
    ).awaitTermination()
    return target.read(streams.STOCK_TOTALS)


def stream_stock_from_archive(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Build stock totals from the audit log archive, restarting the stream after each load."""
    source = FolderSource(spark, data_dir)
    target = create_target(spark, "stock")
    archive = streams.inventory_archive(spark, new_work_dir(spark, "inventory-archive"))
    for upper_bound in compute_load_bounds(source.table("inventory_log"), runs):
        archive.append(source.load("inventory_log", archive.cursor(), upper_bound))
        streams.stream_stock_totals(archive, target, CATCH_UP).awaitTermination()
    return target.read(streams.STOCK_TOTALS)


def daily_sku_sales(
    spark: SparkSession, data_dir: str, since: date = SALES_SINCE
) -> DataFrame:
    """Return each product's name with its daily order count and quantity sold."""
    tables = FolderSource(spark, data_dir).snapshot("lineitem", "orders", "part")
    return sales.daily_sku_sales(*tables, since)
