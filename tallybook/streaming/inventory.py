"""Streaming jobs that archive the raw inventory audit log and aggregate it into stock totals."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.files import Folder
from tallybook.jobs.backlog import inventory_loads
from tallybook.jobs.merging import compute_total_upserts, compute_latest_revisions
from tallybook.jobs.polling import HORIZON
from tallybook.operators.inventory import get_lot_states, stock_contributions
from tallybook.operators.keyed import as_upserts, as_weighted
from tallybook.operators.paging import filter_id_range
from tallybook.session import materialize, new_work_dir
from tallybook.sinks.archive import Archive
from tallybook.sinks.partitions import partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import FolderSource, Source
from tallybook.sources.schemas import SCHEMAS
from tallybook.streaming.runner import EVERY_MINUTE, poll, start

LOTS = KeyedTable(
    "stock_lots",
    ("lot_id",),
    """lot_id BIGINT, warehouse_id BIGINT, team_id BIGINT, quantity BIGINT, price DECIMAL(18,2),
       log_id BIGINT, gone BOOLEAN""",
    partition_by_id_range("lot_id"),
    internal=True,
)
STOCK_TOTALS = KeyedTable(
    "stock_totals",
    ("team_id", "warehouse_id"),
    """team_id BIGINT, warehouse_id BIGINT, lot_count BIGINT, units BIGINT,
       stock_value DECIMAL(28,2)""",
    partition_by_id_range("team_id"),
)


def inventory_archive(spark: SparkSession, path: str) -> Archive:
    """Return the archive of raw audit rows at ``path``."""
    return Archive(spark, path, SCHEMAS["inventory_log"])


def stream_inventory_log(
    source: Source,
    archive: Archive,
    max_id: int | None = None,
    every: str = EVERY_MINUTE,
    horizon: timedelta = HORIZON,
) -> StreamingQuery:
    """Append new audit rows to the archive, skipping those already archived.

    A database source is polled by id in batches, and id gaps are retried until ``horizon``
    expires. A folder source is streamed, and its files may arrive in any order. A restart needs
    only the archive: the checkpoint stored with it just avoids rereading old files.

    Args:
        max_id: for a folder source, the highest id to archive. When set, the checkpoint is not
            reused, since the run may have processed only part of a file.
    """
    name, spark = "inventory_log", archive.spark
    if not isinstance(source, FolderSource):
        run_loads = partial(inventory_loads, source, archive, horizon=horizon)
        return poll(name, spark, lambda: sum(run_loads()), every)

    def append_batch(batch_df: DataFrame) -> None:
        archive.extend(archive.unseen(batch_df))

    base_dir = (
        archive.folder if max_id is None else Folder(spark, new_work_dir(spark, name))
    )
    return start(
        name,
        filter_id_range(source.stream(name), None, max_id),
        append_batch,
        base_dir,
        every,
    )


def stream_stock_totals(
    source: FolderSource | Archive, target: TableSet, every: str = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain lot count, units and value per team and warehouse, regardless of arrival order.

    The log is read from a folder or from its archive. Reading the archive supports logs polled
    from a database, and the cost per trigger does not grow with the size of the archive.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        revisions = materialize(
            compute_latest_revisions(target, LOTS, batch_df, "log_id")
        )
        deltas = stock_contributions(as_weighted(revisions))
        totals = compute_total_upserts(target, STOCK_TOTALS, deltas, "lot_count")
        target.commit(upsert={LOTS: as_upserts(revisions), STOCK_TOTALS: totals})

    log_df = (
        source.stream()
        if isinstance(source, Archive)
        else source.stream("inventory_log")
    )
    lot_states = get_lot_states(log_df).select(*LOTS.keys, *LOTS.value_columns())
    return start(STOCK_TOTALS.name, lot_states, merge_batch, target.folder, every)
