"""Queries on the decoded change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs.quarantine import validate_change_records
from tallybook.jobs.replica_sync import StoredReplica
from tallybook.operators.changes import events
from tallybook.operators.changes.events import RecordField
from tallybook.operators.changes.replica import ORDERS, STATUS_LOG
from tallybook.operators.orders.analysis import aggregate_holds
from tallybook.operators.orders.holds import build_order_facts
from tallybook.operators.paging import compute_load_bounds
from tallybook.plans.inputs import NUM_LOADS, create_target, read_table
from tallybook.session import new_work_dir
from tallybook.sources.folder import FolderSource
from tallybook.streaming.changes import open_event_archive, stream_deduplicated_events
from tallybook.streaming.orders import stream_open_order_totals, open_order_totals
from tallybook.streaming.runner import CATCH_UP

ORDER_RECORD = (
    RecordField("ID", "bigint"),
    RecordField("TeamID", "bigint"),
    RecordField("OrderMpID", "bigint"),
    RecordField("CreatedByID", "bigint"),
    RecordField("CreatedAt", "timestamp"),
    RecordField("OrderMpTotal", "decimal(18,2)"),
    RecordField("Status", "string"),
    RecordField("IsPartial", "boolean"),
    RecordField("IsOrderFake", "boolean"),
)


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new values."""
    return events.field_changes(read_table(spark, data_dir, "change_events"))


def typed_order_changes(
    spark: SparkSession,
    data_dir: str,
    table: str = ORDERS.table,
    fields: Sequence[RecordField] = ORDER_RECORD,
) -> DataFrame:
    """Return one table's events as typed records, quarantining those that fail to convert."""
    target = create_target(spark, "typed-changes")
    return validate_change_records(FolderSource(spark, data_dir), target, table, fields)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's team, status and total history from the snapshot and the change feed."""
    snapshot, feed = FolderSource(spark, data_dir).snapshot(
        "shop_orders", "change_events"
    )
    history = ORDERS.only("team_id", "status", "order_mp_total").history(snapshot, feed)
    return history.withColumnRenamed("id", "order_id")


def change_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order change events that are inconsistent with the snapshot and preceding events."""
    snapshot, feed = FolderSource(spark, data_dir).snapshot(
        "shop_orders", "change_events"
    )
    return (
        ORDERS.without("note")
        .problems(snapshot, feed)
        .withColumnRenamed("id", "order_id")
    )


def holds_from_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current holds per team and shop from snapshots and the feed, without the database."""
    orders, status_log, feed = FolderSource(spark, data_dir).snapshot(
        "shop_orders", "order_timestamps", "change_events"
    )
    facts = build_order_facts(
        ORDERS.apply(orders, feed), STATUS_LOG.apply(status_log, feed)
    )
    return aggregate_holds(facts.filter("settled_at IS NULL"), "team_id", "shop_id")


def change_feed_backfill(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS
) -> DataFrame:
    """Backfill an orders replica from the snapshot, then apply the change feed incrementally."""
    snapshot, feed = FolderSource(spark, data_dir).snapshot(
        "shop_orders", "change_events"
    )
    replica = StoredReplica(create_target(spark, "order-replica"), ORDERS)
    replica.backfill(snapshot)
    for through_lsn in compute_load_bounds(feed, loads, "lsn"):
        replica.sync(feed, through_lsn)
    return replica.rows()


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deduplicated change feed into an archive and summarise each event."""
    archive = open_event_archive(spark, new_work_dir(spark, "distinct-events"))
    stream_deduplicated_events(
        FolderSource(spark, data_dir), archive, CATCH_UP
    ).awaitTermination()
    return events.summarize_events(archive.read())


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build open-order totals per team and shop from the snapshot and the streamed change feed."""
    target = create_target(spark, "open-orders")
    stream_open_order_totals(
        FolderSource(spark, data_dir), target, every=CATCH_UP
    ).awaitTermination()
    return open_order_totals(target)
