"""Published tables, stored as partitioned Parquet and committed atomically through a manifest.

Every write goes to a new folder. A small manifest, written last, lists the folder of each
partition along with the job's cursors, so an interrupted run leaves the previous tables and
cursors unchanged. An upsert rewrites only the affected partitions, and large partitions are
divided into splits (see `pieces`), so the cost of a small batch doesn't grow with the table.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, struct
from pyspark.sql.types import StructType

from tallybook.files import Folder
from tallybook.operators.id_sets import IdSet
from tallybook.operators.joins import KeyProbe
from tallybook.operators.keyed import DELETED_COLUMN, as_upserts, diff_snapshots
from tallybook.session import run_concurrently
from tallybook.sinks.manifests import ConcurrentWriteError, ManifestLog
from tallybook.sinks.partitions import Partitioning, get_day_partition
from tallybook.sinks.pieces import (
    PART_COLUMN,
    TARGET_SPLIT_BYTES,
    PartitionSplits,
    get_split_partition,
    start_of,
)
from tallybook.sources.schemas import SOURCE_SCHEMA

logger = logging.getLogger(__name__)

_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


@dataclass(frozen=True)
class KeyedTable:
    """The definition of a table that is maintained by upserts. Keys may be null.

    Attributes:
        row_id: a SQL expression over the keys. It is stored as the extra column ``id``, the
            table's primary key.
        internal: whether the table is a job's working state rather than one of its outputs.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    partitioning: Partitioning
    row_id: str | None = None
    internal: bool = False

    def value_columns(self) -> list[str]:
        """Return the names of the non-key columns."""
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.keys
        ]

    def probe(
        self, df: DataFrame, keys: Collection[str] | None = None, staged: bool = False
    ) -> KeyProbe:
        """Build a `KeyProbe` from ``df``, which must be unique on ``keys`` (default: all keys)."""
        keys = list(keys or self.keys)
        partition_column, partition_expr, *_ = self.partitioning
        return KeyProbe.measure(
            df, keys, partition_expr if partition_column in keys else None, staged
        )

    def pieces(self, labels: Iterable[str] = ()) -> PartitionSplits:
        """Return the table's split layout, given the ``labels`` of its splits."""
        declared_schema = StructType.fromDDL(self.schema)
        key_exprs = [
            f"CAST(`{key}` AS {declared_schema[key].dataType.simpleString()})"
            for key in self.keys
        ]
        return PartitionSplits(
            self.partitioning, key_exprs, frozenset(map(start_of, labels))
        )


class _TableEntry(TypedDict):
    """A table's manifest entry. ``folders`` maps each split's label to its folder."""

    schema: str
    keys: list[str]
    partitioning: str | None
    has_id: bool
    internal: bool
    revision: int
    folders: dict[str, str]


class TableSet:
    """The tables of one schema in a warehouse folder, as of this handle's last refresh or commit.

    Several jobs can share a schema. Each has its own manifests and owns the tables that it
    published first. A handle can read the tables of all jobs, but only write those of ``job``.

    Args:
        after_commit: hooks called with this handle after every commit. See
            `retention.RetentionPolicy` and `catalog_names.CatalogPublisher`.
        piece_bytes: the size on disk above which a partition or existing split is subdivided.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        schema: str,
        job: str = "main",
        after_commit: Sequence[Callable[["TableSet"], object]] = (),
        piece_bytes: int = TARGET_SPLIT_BYTES,
    ):
        self.spark = spark
        self.schema = validate_target_schema(schema)
        self.folder = Folder(spark, f"{warehouse}/{schema}")
        self.job = _validate_name(job)
        self._after_commit = after_commit
        self._piece_bytes = piece_bytes
        self.refresh()

    def refresh(self) -> None:
        """Reload the manifests to pick up commits made through other handles."""
        manifest_root = Folder(self.spark, self.folder / "_manifests")
        jobs = {*filter(_NAME_PATTERN.fullmatch, manifest_root.names()), self.job}
        self._jobs = {
            job: ManifestLog(Folder(self.spark, manifest_root / job))
            for job in sorted(jobs)
        }

    @property
    def cursors(self) -> Mapping[str, Any]:
        """The cursor values that this job committed along with its tables."""
        return self._jobs[self.job].content["cursors"]

    def names(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted(
            {
                name
                for manifest_log in self._jobs.values()
                for name in manifest_log.content["tables"]
            }
        )

    def own_names(self) -> list[str]:
        """Return the names of the tables owned by this handle's job."""
        return sorted(self._jobs[self.job].content["tables"])

    def manifests(self, name: str) -> ManifestLog:
        """Return the manifest log of the job that owns a table."""
        match self._owners(name):
            case []:
                raise LookupError(f"no table '{name}' in {self.folder.path}")
            case [owner]:
                return self._jobs[owner]
            case owners:
                raise ConcurrentWriteError(
                    f"jobs {owners} all created a table '{name}'"
                )

    def columns(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromDDL(self._stored(name)["schema"])

    def path_pattern(self, name: str) -> str | None:
        """Return a glob matching all of a table's current folders, or None if it has none."""
        folders = ",".join(self._stored(name)["folders"].values())
        return self.folder / f"{{{folders}}}" if folders else None

    def keys(self, name: str) -> list[str]:
        """Return a table's key columns, or an empty list if it is only ever overwritten."""
        return self._stored(name)["keys"]

    def has_id(self, name: str) -> bool:
        """Return whether a table has a stable ``id`` column as its primary key."""
        return self._stored(name)["has_id"]

    def is_internal(self, name: str) -> bool:
        """Return whether a table is a job's internal working state."""
        return self._stored(name)["internal"]

    def has_rows(self, table: KeyedTable) -> bool:
        """Return whether a table is non-empty, using only the manifest."""
        return bool(self._folders(table))

    def revision(self, name: str) -> int:
        """Return the version of the last manifest that changed a table, or 0 if there is none."""
        return self._stored(name)["revision"] if self._owners(name) else 0

    def read(self, table: KeyedTable | str) -> DataFrame:
        """Read a table by name with all its columns, or a `KeyedTable` with its declared columns.

        A `KeyedTable` that was never written reads as empty.
        """
        if isinstance(table, str):
            entry = self._stored(table)
            return self._scan(entry["schema"], entry["folders"].values())
        return self._scan(table.schema, self._folders(table).values())

    def read_since(self, table: KeyedTable, start_date: date) -> DataFrame:
        """Read a date-partitioned table from ``start_date`` on, pruning earlier partitions."""
        first_partition = get_day_partition(start_date)
        folders = self._folders(table)
        recent_folders = (
            folders[label]
            for label in folders
            if get_split_partition(label) >= first_partition
        )
        return self._scan(table.schema, recent_folders).filter(
            col(table.partitioning.column) >= start_date
        )

    def read_around(self, table: KeyedTable, probe: KeyProbe) -> DataFrame:
        """Read the splits of ``table`` that may contain the keys in ``probe``, built for it."""
        return self._scan(table.schema, self._touched(table, probe).values())

    def matching(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Semi-join ``table`` with ``keys_df``, whose columns are a subset of the table's keys."""
        if not self.has_rows(table):
            return self.read(table)
        probe = table.probe(keys_df.distinct(), keys_df.columns)
        return probe.matches(self.read_around(table, probe))

    def register_views(self) -> None:
        """Register every table as a temporary view under its own name, for ``spark.sql``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def changes_since(self, name: str, revision: int) -> DataFrame | None:
        """Return the upserts that update a copy at ``revision``, or None if it needs a full reload.

        Only partitions rewritten since then are compared, and their old files must still exist.
        """
        current_entry = self._stored(name)
        previous_entry = self.manifests(name).read(revision)["tables"].get(name)
        if (
            not current_entry["keys"]
            or previous_entry is None
            or previous_entry["schema"] != current_entry["schema"]
        ):
            return None
        old_folders = set(previous_entry["folders"].values())
        new_folders = set(current_entry["folders"].values())
        if not all(map(self.folder.exists, old_folders - new_folders)):
            return None
        before_df, after_df = (
            self._scan(current_entry["schema"], folders)
            for folders in (old_folders - new_folders, new_folders - old_folders)
        )
        return as_upserts(diff_snapshots(before_df, after_df, current_entry["keys"]))

    def commit(
        self,
        replace: Mapping[KeyedTable | str, DataFrame] | None = None,
        upsert: Mapping[KeyedTable, DataFrame] | None = None,
        cursors: Mapping[str, Any] | None = None,
        staged: Collection[KeyedTable] = (),
    ) -> dict[str, int]:
        """Atomically publish tables and cursors, and return the input row count per table.

        Args:
            replace: tables to overwrite in full.
            upsert: rows to insert or update by key, at most one per key. Where the optional
                ``DELETED_COLUMN`` is true, the key is deleted instead.
            cursors: values to store with the tables, such as a source's read offset.
            staged: the tables whose upserts are read directly from files; see `session.staging`.

        Raises:
            ConcurrentWriteError: if another job owns a table, or this job is running twice.
        """
        writers = {}
        for table, df in (replace or {}).items():
            if isinstance(table, str):
                writers[table] = partial(self._write_whole, table, df)
            else:
                writers[table.name] = partial(
                    self._write_pieces, table, _conform_to_schema(table, df)
                )
        for table, df in (upsert or {}).items():
            writers[table.name] = partial(
                self._upsert, table, _conform_to_schema(table, df), table in staged
            )
        self._check_ownership(writers)
        results = dict(
            zip(writers, run_concurrently(self.spark, *writers.values()), strict=True)
        )
        self._check_ownership(writers)
        entries = {name: entry for name, (entry, _) in results.items()}
        self._jobs[self.job].append(entries, dict(cursors or {}))
        row_counts = {name: row_count for name, (_, row_count) in results.items()}
        logger.info(
            "published to %s: rows %s, cursors %s",
            self.folder.path,
            row_counts,
            cursors,
        )
        for hook in self._after_commit:
            hook(self)
        return row_counts

    def _owners(self, name: str) -> list[str]:
        return [
            job
            for job, manifest_log in self._jobs.items()
            if name in manifest_log.content["tables"]
        ]

    def _check_ownership(self, names: Collection[str]) -> None:
        if any(not self._owners(name) for name in names):
            own_manifest_log = self._jobs[self.job]
            self.refresh()
            self._jobs[self.job] = own_manifest_log
        for name in names:
            if other_owners := [job for job in self._owners(name) if job != self.job]:
                raise ConcurrentWriteError(
                    f"table '{name}' belongs to job '{other_owners[0]}'"
                )

    def _stored(self, name: str) -> _TableEntry:
        return self.manifests(name).content["tables"][name]

    def _folders(self, table: KeyedTable) -> dict[str, str]:
        if not self._owners(table.name):
            return {}
        entry = self._stored(table.name)
        if entry["partitioning"] != table.partitioning.number:
            raise ValueError(
                f"table '{table.name}' is partitioned differently; replace it first"
            )
        return entry["folders"]

    def _touched(self, table: KeyedTable, probe: KeyProbe) -> dict[str, str]:
        folders = self._folders(table)
        if probe.partitions is None:
            return folders
        labels = {
            label for label in folders if get_split_partition(label) in probe.partitions
        }
        splits = table.pieces(labels)
        if splits.cuts and set(probe.keys) == set(table.keys):
            labels &= splits.labels_of(probe.rows)
        return {label: folders[label] for label in labels}

    def _scan(self, schema: str, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder / name for name in folders]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _new_folder(self, name: str) -> tuple[str, int]:
        revision = self._jobs[self.job].version + 1
        return (
            self.folder.draft_name(f"{_validate_name(name)}/{revision:010d}"),
            revision,
        )

    def _write_whole(self, name: str, df: DataFrame) -> tuple[_TableEntry, int]:
        (folder, revision), observation = self._new_folder(name), Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            self.folder / folder
        )
        entry = _TableEntry(
            schema=df.schema.toNullable().toDDL(),
            keys=[],
            partitioning=None,
            has_id=False,
            internal=False,
            revision=revision,
            folders={"0": folder},
        )
        return entry, observation.get["rows"]

    def _write_pieces(
        self, table: KeyedTable, changes_df: DataFrame, labels: Iterable[str] = ()
    ) -> tuple[_TableEntry, int]:
        """Write rows to the splits with these ``labels``, then subdivide any oversized splits."""
        splits = table.pieces(labels)
        entry, row_count = self._write(
            table,
            changes_df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN),
            splits,
        )
        folders = entry["folders"]
        sizes = {label: self.folder.size(folder) for label, folder in folders.items()}
        if oversized_labels := [
            label for label, size in sizes.items() if size > self._piece_bytes
        ]:
            oversized_folders = [folders.pop(label) for label in oversized_labels]
            oversized_df = self._scan(table.schema, oversized_folders)
            target_split_count = (
                2 * sum(sizes[label] for label in oversized_labels) // self._piece_bytes
            )
            folders |= self._write(
                table, oversized_df, splits.split(oversized_df, target_split_count)
            )[0]["folders"]
            for oversized_folder in oversized_folders:
                self.folder.discard(oversized_folder)
        return entry, row_count

    def _write(
        self, table: KeyedTable, df: DataFrame, splits: PartitionSplits
    ) -> tuple[_TableEntry, int]:
        (folder, revision), observation = self._new_folder(table.name), Observation()
        if table.row_id:
            df = df.selectExpr(f"{table.row_id} AS id", "*")
        (
            splits.labelled(df)
            .hint("rebalance", PART_COLUMN)
            .sortWithinPartitions(PART_COLUMN, *table.keys)
            .observe(
                observation,
                count("*").alias("rows"),
                collect_set(PART_COLUMN).alias("parts"),
            )
            .write.parquet(self.folder / folder, partitionBy=PART_COLUMN)
        )
        entry = _TableEntry(
            schema=df.schema.toNullable().toDDL(),
            keys=list(table.keys),
            partitioning=table.partitioning.number,
            has_id=bool(table.row_id),
            internal=table.internal,
            revision=revision,
            folders={
                label: f"{folder}/{PART_COLUMN}={label}"
                for label in observation.get["parts"]
            },
        )
        return entry, observation.get["rows"]

    def _upsert(
        self, table: KeyedTable, changes_df: DataFrame, staged: bool
    ) -> tuple[_TableEntry, int]:
        if not self._owners(table.name):
            return self._write_pieces(table, changes_df)
        batch = table.probe(changes_df, staged=staged)
        if not batch.row_count:
            return self._stored(table.name), 0
        folders = self._folders(table)
        affected_folders = self._touched(table, batch)
        unchanged_df = _get_unchanged_rows(
            self._scan(table.schema, affected_folders.values()), batch
        )
        merged_df = unchanged_df.withColumn(DELETED_COLUMN, lit(False)).unionByName(
            batch.rows
        )
        entry, _ = self._write_pieces(table, merged_df, affected_folders)
        entry["folders"] |= {
            label: folders[label] for label in folders.keys() - affected_folders.keys()
        }
        return entry, batch.row_count


def validate_target_schema(schema: str) -> str:
    """Return ``schema`` if it is a valid target. Jobs must never overwrite the source tables."""
    if _validate_name(schema).lower() == SOURCE_SCHEMA:
        raise ValueError(
            f"'{SOURCE_SCHEMA}' holds the source tables and can't be a target"
        )
    return schema


def _get_unchanged_rows(existing_df: DataFrame, batch: KeyProbe) -> DataFrame:
    """Anti-join ``existing_df`` with a batch, using an `IdSet` for ids too many to broadcast."""
    if batch.is_small or not batch.is_by_id:
        return batch.others(existing_df)
    id_col = col(batch.keys[0]).alias("id")
    keyed_df = existing_df.select(id_col, struct("*").alias("row"))
    return (
        IdSet.of(batch.rows.select(id_col), "id")
        .others(keyed_df, spread="id")
        .select("row.*")
    )


def _conform_to_schema(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table's declared schema, plus ``DELETED_COLUMN`` (false by default)."""
    declared_schema = StructType.fromDDL(table.schema)
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in declared_schema
        ),
        (
            DELETED_COLUMN
            if DELETED_COLUMN in df.columns
            else f"false AS {DELETED_COLUMN}"
        ),
    )


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"'{name}' is not a valid name for a schema, table or job")
    return name
