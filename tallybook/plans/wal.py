"""Queries on the binary replication log (WAL)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.functions.source_text import parse_text
from tallybook.jobs.quarantine import validate_replication_log
from tallybook.jobs.typed_replica import profile_columns
from tallybook.operators.changes import events, wal_views
from tallybook.operators.changes.replica import STATUS_LOG
from tallybook.operators.changes.wal import ReplicationLog
from tallybook.plans.inputs import NUM_LOADS, create_target, read_table
from tallybook.session import new_work_dir
from tallybook.sources.folder import FolderSource
from tallybook.streaming import changes as streams
from tallybook.streaming.runner import CATCH_UP


def wal_decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed changes of all tables, exploded to one row per column."""
    return _load_committed_cells(spark, data_dir).drop("type_id")


def wal_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of committed changes, parsed from text according to their source type."""
    return wal_views.to_typed_values(_load_committed_cells(spark, data_dir))


def wal_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each committed update that has a before image in the log."""
    log = ReplicationLog(read_table(spark, data_dir, "wal_messages"))
    with_before_image_df = log.committed_changes().filter("old_cells IS NOT NULL")
    return events.field_changes(wal_views.to_text_events(with_before_image_df))


def wal_relation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema history of every replicated table, with the LSN range of each version."""
    return wal_views.relation_versions(read_table(spark, data_dir, "wal_messages"))


def wal_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each WAL transaction with its outcome and its kept and dropped row changes."""
    return wal_views.transactions(read_table(spark, data_dir, "wal_messages"))


def wal_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that can't be decoded and return them with their rejection reasons."""
    source = FolderSource(spark, data_dir)
    target = create_target(spark, "wal-check")
    rejected_df = validate_replication_log(source, target)
    return rejected_df.selectExpr(
        "lsn", "reason", "length(payload) AS payload_bytes", "deliveries"
    )


def change_feed_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status log's changes from the WAL to JSON Lines and read them back."""
    source = FolderSource(spark, data_dir)
    archive = streams.open_json_event_archive(spark, new_work_dir(spark, "json-events"))
    streams.stream_wal_to_json(
        source, STATUS_LOG.table, archive, CATCH_UP
    ).awaitTermination()

    def parse_field(column: str, data_type: str) -> Column:
        return parse_text(col("data")[column].cast("string"), data_type)

    return archive.read().select(
        "lsn",
        col("source_metadata.schema").alias("schema_name"),
        "mod_type",
        parse_field("id", "bigint").alias("id"),
        parse_field("order_id", "bigint").alias("order_id"),
        parse_field("order_status", "string").alias("order_status"),
        parse_field("timestamp", "timestamp").alias("status_time"),
    )


def stream_wal_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the WAL into a replica of every table and return the replica's column values."""
    source = FolderSource(spark, data_dir)
    target = create_target(spark, "wal-replica")
    streams.stream_wal_to_replica(source, target, CATCH_UP).awaitTermination()
    return streams.replica_cells(target)


def wal_typed_tables(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS
) -> DataFrame:
    """Replicate every table in the WAL as a typed table and profile each stored column."""
    source = FolderSource(spark, data_dir)
    target = create_target(spark, "typed-replica")
    streams.stream_wal_to_tables(source, target, CATCH_UP, loads).awaitTermination()
    return profile_columns(target)


def _load_committed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    log = ReplicationLog(read_table(spark, data_dir, "wal_messages"))
    return wal_views.explode_change_cells(log.committed_changes())
