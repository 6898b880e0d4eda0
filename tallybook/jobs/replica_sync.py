"""A persisted replica of a source table: an initial snapshot with CDC events merged on top.

Events can arrive out of order, so a cursor can't identify the new ones. Instead, a digest is
computed for each file and each LSN range it covers, and the applied digests are stored. Only ranges
with a new digest are read in full; for the rest only the LSNs are read, so redelivered files are
skipped too. When syncing a folder, previously synced files aren't opened at all.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, shiftright, to_date, xxhash64

from tallybook.jobs.merging import filter_new_or_changed, compute_merged_revisions
from tallybook.operators.changes.replica import Replica
from tallybook.operators.id_sets import semi_join_ids
from tallybook.operators.joins import filter_by_keys
from tallybook.operators.keyed import as_upserts
from tallybook.operators.paging import find_covering_ranges, filter_id_range, in_ranges
from tallybook.session import materialize
from tallybook.sinks.partitions import partition_by_days, partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import FolderSource

CHANGE_FEED = "change_events"
# LSNs that differ only in this many low bits form one range, which spans 16 MB of the source log.
RANGE_BITS = 24


@dataclass(frozen=True)
class StoredReplica:
    """The row states of a `Replica`, persisted in ``target`` with the highest applied LSN."""

    target: TableSet
    replica: Replica

    @property
    def table(self) -> KeyedTable:
        """The state table. It keeps tombstones so that late events can't restore deleted rows."""
        name = f"replica_{self.replica.schema}_{self.replica.table}"
        return KeyedTable(
            name, ("id",), self.replica.state_schema(), partition_by_id_range("id")
        )

    def rows(self) -> DataFrame:
        """Return the current rows of the replicated table."""
        return self.replica.rows(self.target.read(self.table))

    def backfill(self, snapshot: DataFrame) -> None:
        """Load a snapshot that predates all events, preserving changes already applied."""
        states = self.replica.snapshot_states(snapshot)
        if self.table.name in self.target.names():
            states = self._changed_by(states)
        self.target.commit(upsert={self.table: states})

    def sync(self, events: DataFrame, through: int | None = None) -> None:
        """Merge all unapplied events, including late arrivals, up to LSN ``through``."""
        self._sync(filter_id_range(events, None, through, "lsn"), {})

    def sync_folder(self, source: FolderSource) -> None:
        """Sync the change feed files that were added or modified since the last call."""
        files_table = self._synced_files
        all_files = source.files(CHANGE_FEED).withColumn("day", to_date("modified"))
        new_files = filter_by_keys(
            all_files, self.target.read(files_table), files_table.keys[1:], "left_anti"
        )
        new_files = materialize(new_files)
        # Collecting is fine here: Spark needs the input paths on the driver anyway.
        if paths := [row.path for row in new_files.select("path").collect()]:
            self._sync(source.part(CHANGE_FEED, paths), {files_table: new_files})

    def merge(self, events: DataFrame) -> None:
        """Apply ``events``, which may include duplicates and out-of-order events."""
        self.target.commit(
            upsert={self.table: self._changed_by(self.replica.event_states(events))}
        )

    @property
    def _synced_files(self) -> KeyedTable:
        keys = ("day", "path", "length", "modified")
        schema = "day DATE, path STRING, length BIGINT, modified TIMESTAMP"
        return KeyedTable(
            f"{self.table.name}_files", keys, schema, partition_by_days(), internal=True
        )

    @property
    def _applied_digests(self) -> KeyedTable:
        name = f"{self.table.name}_digests"
        keys = ("range_no", "digest")
        schema = (
            "range_no BIGINT, digest DECIMAL(38), first_lsn BIGINT, last_lsn BIGINT"
        )
        return KeyedTable(
            name, keys, schema, partition_by_id_range("range_no"), internal=True
        )

    def _sync(self, events: DataFrame, upserts: Mapping[KeyedTable, DataFrame]) -> None:
        digests_table = self._applied_digests
        name = self.table.name
        cursors = {}
        events = events.withColumn("range_no", shiftright("lsn", RANGE_BITS))
        new_digests = materialize(
            filter_new_or_changed(self.target, digests_table, _digests(events))
        )
        if ranges := find_covering_ranges(new_digests, "last_lsn", since="first_lsn"):
            candidates = events.filter(in_ranges("lsn", ranges))
            batch = semi_join_ids(
                candidates, new_digests.select("range_no"), spread="lsn"
            )
            changed_states = self._changed_by(self.replica.event_states(batch))
            upserts = {
                **upserts,
                self.table: changed_states,
                digests_table: new_digests,
            }
            max_lsn = max(high for _, high in ranges)
            cursors[name] = max(max_lsn, self.target.cursors.get(name, max_lsn))
        self.target.commit(upsert=upserts, cursors=cursors)

    def _changed_by(self, states: DataFrame) -> DataFrame:
        return as_upserts(
            compute_merged_revisions(
                self.target, self.table, states, self.replica.merged()
            )
        )


def _digests(events: DataFrame) -> DataFrame:
    """Compute a digest (the sum of LSN hashes) per file and LSN range, and deduplicate them."""
    lsns_with_file = events.select("range_no", "lsn", input_file_name().alias("file"))
    file_digests = lsns_with_file.groupBy("range_no", "file").agg(
        F.sum(xxhash64("lsn").cast("decimal(28)")).alias("digest"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
    )
    return file_digests.drop("file").distinct()
