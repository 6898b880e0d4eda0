"""Vacuum superseded table versions after a grace period that lets their readers finish.

A reader that opened a table within the grace period sees either the manifest that was current
when the period began, or a later one. Later manifests only add folders written since then. It is
therefore enough to *mark* the folders referenced by that one manifest, and to *sweep* the
unreferenced folders written up to that version.

A run only deletes folders that it wrote itself. Expired folders from earlier runs are reported
instead, for the storage administrator to delete. For a job that vacuums as it runs, this leaves
one copy of its tables plus one grace period's writes per restart.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tallybook.sinks.pieces import PART_COLUMN
from tallybook.sinks.tables import TableSet

logger = logging.getLogger(__name__)

# A job's working state is read only by the job itself and for ad hoc inspection.
WORKING_STATE_GRACE_PERIOD = timedelta(days=1)


@dataclass(frozen=True)
class VacuumStats:
    """The result of vacuuming one table.

    Attributes:
        kept_bytes: the total size still stored, including the ``left_over`` folders.
        left_over: the paths of expired folders that were kept because another run wrote them.
    """

    kept_bytes: int
    reclaimed_bytes: int
    left_over: list[str]


def vacuum_table(
    target: TableSet,
    table_name: str,
    grace_period: timedelta,
    now: datetime | None = None,
) -> VacuumStats:
    """Delete table data that was superseded more than ``grace_period`` before ``now``.

    Data that a reader or writer can still reach is never touched, so this is safe to run
    concurrently with them, to interrupt and to retry.
    """
    reclaimed_bytes, skipped_paths = _delete_unreferenced_folders(
        target,
        table_name,
        _get_oldest_retained_version(target, table_name, grace_period, now),
    )
    return VacuumStats(target.folder.size(table_name), reclaimed_bytes, skipped_paths)


def superseded(target: TableSet, table_name: str, grace_period: timedelta) -> list[str]:
    """List the paths of data superseded more than ``grace_period`` ago, without deleting it."""
    unreferenced = _find_unreferenced_folders(
        target,
        table_name,
        _get_oldest_retained_version(target, table_name, grace_period, None),
    )
    return sorted(target.folder / folder for _, folder in unreferenced)


@dataclass(frozen=True)
class RetentionPolicy:
    """An ``after_commit`` hook for `TableSet` that vacuums its job's tables and manifests."""

    grace: timedelta

    def __call__(self, target: TableSet) -> None:
        if not (table_names := target.own_names()):
            return
        oldest_version = _get_oldest_retained_version(
            target, table_names[0], self.grace, None
        )
        reclaimed_bytes = sum(
            _delete_unreferenced_folders(target, name, oldest_version)[0]
            for name in table_names
        )
        target.manifests(table_names[0]).forget_before(oldest_version)
        logger.info("reclaimed %d bytes in %s", reclaimed_bytes, target.folder.path)


def open_working_state(
    spark: SparkSession, path: str, schema: str, job: str = "main"
) -> TableSet:
    """Open the state tables stored alongside a job's output, vacuumed after every commit."""
    return TableSet(
        spark,
        path,
        schema,
        job,
        after_commit=[RetentionPolicy(WORKING_STATE_GRACE_PERIOD)],
    )


def _get_oldest_retained_version(
    target: TableSet, table_name: str, grace_period: timedelta, now: datetime | None
) -> int:
    if grace_period < timedelta(0):
        raise ValueError("a grace period can't be negative")
    return target.manifests(table_name).in_force_at(
        ((now or datetime.now(UTC)) - grace_period).timestamp()
    )


def _delete_unreferenced_folders(
    target: TableSet, table_name: str, oldest_version: int
) -> tuple[int, list[str]]:
    current_run_folders = target.folder.made_by_this_run()
    reclaimed_bytes = 0
    skipped_paths = []
    for write_folder, folder in _find_unreferenced_folders(
        target, table_name, oldest_version
    ):
        if write_folder in current_run_folders:
            reclaimed_bytes += target.folder.size(folder)
            target.folder.discard(folder)
        else:
            skipped_paths.append(target.folder / folder)
    return reclaimed_bytes, sorted(skipped_paths)


def _find_unreferenced_folders(
    target: TableSet, table_name: str, oldest_version: int
) -> Iterator[tuple[str, str]]:
    """Yield ``(write folder, unreferenced folder)`` pairs for writes up to ``oldest_version``.

    The second item is a split's subfolder, or the write folder itself if none of it is referenced.
    """
    if (
        entry := target.manifests(table_name)
        .read(oldest_version)["tables"]
        .get(table_name)
    ) is None:
        return
    referenced = set(entry["folders"].values())
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    for child in target.folder.child(table_name).names():
        write_folder = f"{table_name}/{child}"
        revision = child.partition("-")[0]
        if (
            write_folder in referenced
            or not revision.isdigit()
            or int(revision) > oldest_version
        ):
            continue
        if write_folder not in referenced_parents:
            yield write_folder, write_folder
            continue
        for split_folder in target.folder.child(write_folder).names():
            if (
                split_folder.startswith(PART_COLUMN)
                and f"{write_folder}/{split_folder}" not in referenced
            ):
                yield write_folder, f"{write_folder}/{split_folder}"
