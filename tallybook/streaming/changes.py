"""CDC streams: deduplicate change events, and decode the write-ahead log to JSON or a replica.

Each write-ahead log (WAL) micro-batch takes all available files and processes them by ``lsn``
range, so file order doesn't matter. A message that first arrives after later ones were decoded
can no longer be applied. It is quarantined as 'late', with a warning.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.wal_tuples import CELLS_TYPE
from tallybook.jobs import typed_replica
from tallybook.jobs.replica_sync import StoredReplica
from tallybook.jobs.typed_replica import TYPE_MISMATCHES, REPLICA_CELLS
from tallybook.operators.changes import wal_views
from tallybook.operators.changes.events import distinct_events
from tallybook.operators.changes.wal import RELATION_TYPE, ReplicationLog
from tallybook.operators.keyed import (
    DELETED_COLUMN,
    as_upserts,
    diff_snapshots,
    latest_per_key,
)
from tallybook.operators.paging import (
    filter_id_range,
    compute_load_bounds,
    get_next_load,
)
from tallybook.operators.stacking import union_by_name
from tallybook.operators.steps import Chain, run_chain
from tallybook.session import materialize
from tallybook.sinks.archive import Archive, open_seen_positions_archive
from tallybook.sinks.partitions import partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import FolderSource
from tallybook.sources.schemas import SCHEMAS
from tallybook.streaming.runner import EVERY_MINUTE, start

logger = logging.getLogger(__name__)

Upserts = dict[KeyedTable, DataFrame]

# An LSN is a byte offset, so each partition covers 1 GiB of the WAL.
_LSN_PARTITIONING = partition_by_id_range("lsn", width=1024**3)

# Decoder state carried from one WAL batch to the next.
RELATION_DEFINITIONS = KeyedTable(
    "wal_definitions",
    ("relation_id",),
    f"relation_id BIGINT, lsn BIGINT, definition {RELATION_TYPE}",
    partition_by_id_range("relation_id"),
    internal=True,
)
PENDING_CHANGES = KeyedTable(
    "wal_pending_changes",
    ("segment_xid", "lsn"),
    f"""segment_xid BIGINT, lsn BIGINT, xid BIGINT, relation {RELATION_TYPE}, mod_type STRING,
        cells {CELLS_TYPE}, old_cells {CELLS_TYPE}""",
    _LSN_PARTITIONING,
    internal=True,
)
PENDING_ABORTS = KeyedTable(
    "wal_pending_aborts",
    ("segment_xid", "xid"),
    "segment_xid BIGINT, xid BIGINT",
    partition_by_id_range("segment_xid"),
    internal=True,
)

REJECTED_MESSAGES = KeyedTable(
    "wal_rejected",
    ("lsn",),
    "lsn BIGINT, reason STRING, payload BINARY",
    _LSN_PARTITIONING,
)


@dataclass(frozen=True)
class _BatchWrites:
    """The table writes that one WAL load commits in addition to the decoder's own state."""

    replace: Upserts = field(default_factory=dict)
    upsert: Upserts = field(default_factory=dict)


def open_event_archive(spark: SparkSession, path: str) -> Archive:
    """Open the Parquet archive of decoded change events at ``path``."""
    return Archive(spark, path, SCHEMAS["change_events"], position="lsn")


def open_json_event_archive(spark: SparkSession, path: str) -> Archive:
    """Open the JSON Lines archive that `stream_wal_to_json` writes, with values as variants."""
    return Archive(
        spark, path, wal_views.JSON_EVENT_SCHEMA, position="lsn", file_format="json"
    )


def stream_deduplicated_events(
    source: FolderSource, output: Archive, trigger_interval: str = EVERY_MINUTE
) -> StreamingQuery:
    """Write each change event exactly once, no matter how late a duplicate is delivered.

    Events are deduplicated against the output itself, so there is no state to grow or expire.
    """

    def write_batch(events_df: DataFrame) -> None:
        output.append(distinct_events(events_df))

    return start(
        "distinct_events",
        source.stream("change_events"),
        write_batch,
        output.folder,
        trigger_interval,
    )


def stream_events_to_replica(
    source: FolderSource, replica: StoredReplica, trigger_interval: str = EVERY_MINUTE
) -> StreamingQuery:
    """Merge change events into a typed replica. Events may arrive out of order."""
    events_df = source.stream("change_events")
    return start(
        replica.table.name,
        events_df,
        replica.merge,
        replica.target.folder,
        trigger_interval,
    )


def stream_wal_to_json(
    source: FolderSource,
    table: str,
    output: Archive,
    trigger_interval: str = EVERY_MINUTE,
    steps: Chain = (),
) -> StreamingQuery:
    """Write one table's committed changes, from any schema, to a JSON event archive.

    The caller's ``steps`` are applied first; a failing step stops the stream before its batch is
    written. See `open_json_event_archive` for the output, and `open_decoder_tables` for rejected
    messages and open transactions.
    """

    def write_batch(
        committed_df: DataFrame, _definitions_df: DataFrame
    ) -> _BatchWrites:
        output.append(run_chain(wal_views.json_events(committed_df), steps, key="lsn"))
        return _BatchWrites()

    return _start_wal_stream(
        source, open_decoder_tables(output), write_batch, trigger_interval, table
    )


def stream_wal_to_events(
    source: FolderSource,
    output: Archive,
    trigger_interval: str = EVERY_MINUTE,
    steps: Chain = (),
) -> StreamingQuery:
    """Write all committed changes to an archive as ``change_events``, after applying ``steps``.

    See `open_event_archive` for the output.
    """

    def write_batch(
        committed_df: DataFrame, _definitions_df: DataFrame
    ) -> _BatchWrites:
        output.append(
            run_chain(wal_views.to_text_events(committed_df), steps, key="lsn")
        )
        return _BatchWrites()

    return _start_wal_stream(
        source, open_decoder_tables(output), write_batch, trigger_interval
    )


def open_decoder_tables(output: Archive) -> TableSet:
    """Open the decoder's state tables, stored alongside an archive of WAL events."""
    return TableSet(output.spark, output.folder / "_state", "decoder")


def stream_wal_to_replica(
    source: FolderSource, target: TableSet, trigger_interval: str = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain every replicated table at cell level, so that schemas can evolve freely."""

    def merge_batch(
        committed_df: DataFrame, _definitions_df: DataFrame
    ) -> _BatchWrites:
        merged_cells = typed_replica.merge_cells(target, committed_df)
        return _BatchWrites(upsert=typed_replica.build_cell_upserts(*merged_cells))

    return _start_wal_stream(source, target, merge_batch, trigger_interval)


def stream_wal_to_tables(
    source: FolderSource,
    target: TableSet,
    trigger_interval: str = EVERY_MINUTE,
    loads: int = 1,
) -> StreamingQuery:
    """Maintain every replicated table as a separate typed table; see `typed_replica`.

    Args:
        loads: the number of commits per micro-batch, unless the source sets ``files_per_batch``.
    """

    def merge_batch(committed_df: DataFrame, definitions_df: DataFrame) -> _BatchWrites:
        return _BatchWrites(
            *typed_replica.merge_typed_tables(target, committed_df, definitions_df)
        )

    return _start_wal_stream(source, target, merge_batch, trigger_interval, loads=loads)


def replica_cells(target: TableSet) -> DataFrame:
    """Return the cells of the live rows in the replica maintained by `stream_wal_to_replica`."""
    cells_df = target.read(REPLICA_CELLS).filter("column_name IS NOT NULL")
    return cells_df.select(
        "schema_name", "table_name", "row_id", "column_name", "cell_text", "lsn"
    )


def _start_wal_stream(
    source: FolderSource,
    state: TableSet,
    handle_changes: Callable[[DataFrame, DataFrame], _BatchWrites],
    trigger_interval: str,
    table: str | None = None,
    loads: int = 1,
) -> StreamingQuery:
    """Start a stream that decodes the WAL and commits the writes returned by ``handle_changes``.

    The handler receives each load's committed changes and relation definitions. If ``table`` is
    given, changes to other tables are still validated but not passed to the handler.
    """
    table_filter = lit(True) if table is None else col("relation.table_name") == table
    seen_lsns = open_seen_positions_archive(state.spark, state.folder / "_seen/wal")

    def commit_writes(
        writes: _BatchWrites, state_upserts: Upserts, cursors: dict[str, int | None]
    ) -> None:
        row_counts = state.commit(
            writes.replace, writes.upsert | state_upserts, cursors
        )
        for kind, table_name in (
            ("messages", REJECTED_MESSAGES.name),
            ("values", TYPE_MISMATCHES.name),
        ):
            if count := row_counts.get(table_name):
                logger.warning(
                    "quarantined %d %s in %s", count, kind, state.folder / table_name
                )

    def process_load(messages_df: DataFrame, end_lsn: int | None) -> None:
        cursor = state.cursors.get("lsn")
        new_messages_df, last_lsn = get_next_load(messages_df, cursor, end_lsn, "lsn")
        if last_lsn == cursor:
            return
        seen_lsns.append(new_messages_df.select("lsn").distinct())
        wal = ReplicationLog(
            new_messages_df,
            state.cursors.get("open_segment"),
            state.read(RELATION_DEFINITIONS),
        )
        changes_df = materialize(
            wal.changes().filter(table_filter | isnotnull("problem"))
        )
        committed_df, state_upserts = _resolve_transactions(
            state, wal, changes_df.filter("problem IS NULL")
        )
        state_upserts[RELATION_DEFINITIONS] = latest_per_key(
            wal.definitions(), RELATION_DEFINITIONS.keys, "lsn"
        )
        state_upserts[REJECTED_MESSAGES] = wal.rejected(changes_df)
        cursors = {"lsn": last_lsn, "open_segment": wal.open_segment}
        commit_writes(
            handle_changes(committed_df, wal.definitions()), state_upserts, cursors
        )

    def process_batch(batch_df: DataFrame) -> None:
        messages_df = batch_df.drop("file")
        num_loads = loads
        if (cursor := state.cursors.get("lsn")) is not None:
            late_df = seen_lsns.unseen(
                filter_id_range(messages_df, None, cursor, "lsn")
            ).distinct()
            commit_writes(
                _BatchWrites(),
                {REJECTED_MESSAGES: late_df.withColumn("reason", lit("late"))},
                {},
            )
        if source.files_per_batch:
            num_loads = math.ceil(
                batch_df.select("file").distinct().count() / source.files_per_batch
            )
        unprocessed_df = filter_id_range(messages_df, cursor, None, "lsn")
        for end_lsn in (
            compute_load_bounds(unprocessed_df, num_loads, "lsn")
            if num_loads > 1
            else [None]
        ):
            process_load(messages_df, end_lsn)

    raw_stream_df = replace(source, files_per_batch=None).stream("wal_messages")
    stream_df = raw_stream_df.withColumn("file", xxhash64("_metadata.file_path"))
    return start("wal", stream_df, process_batch, state.folder, trigger_interval)


def _resolve_transactions(
    state: TableSet, wal: ReplicationLog, changes_df: DataFrame
) -> tuple[DataFrame, Upserts]:
    """Return the committed changes, and the state upserts that buffer open transactions.

    A buffered change is re-evaluated only when its transaction ends, however many batches that
    takes.
    """
    aborted_xids_df = wal.aborts().filter("xid = segment_xid").select("segment_xid")
    ended_xids_df = wal.stream_commits().select("segment_xid").union(aborted_xids_df)
    buffered_df = state.matching(PENDING_CHANGES, ended_xids_df)
    previous_aborts_df = state.read(PENDING_ABORTS)

    candidates_df = union_by_name(
        buffered_df.withColumn("waited", lit(True)),
        changes_df.select(*buffered_df.columns),
    )
    outcomes_df = wal.with_outcome(candidates_df, previous_aborts_df).fillna(
        {"waited": False}
    )
    # Buffer new changes whose transaction is open, and delete buffered ones that are now resolved.
    pending_upserts_df = outcomes_df.withColumn(
        DELETED_COLUMN, col("outcome") != "open"
    ).filter(f"waited = {DELETED_COLUMN}")
    pending_aborts_df = (
        previous_aborts_df.union(wal.aborts())
        .distinct()
        .join(ended_xids_df, "segment_xid", "left_anti")
    )
    state_upserts = {
        PENDING_CHANGES: pending_upserts_df,
        PENDING_ABORTS: as_upserts(
            diff_snapshots(previous_aborts_df, pending_aborts_df, PENDING_ABORTS.keys)
        ),
    }
    return outcomes_df.filter("outcome = 'committed'"), state_upserts
