"""Storage overhead and update cost stay bounded regardless of update count or table size."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tallybook import files
from tallybook.files import Folder
from tallybook.operators.keyed import DELETED_COLUMN
from tallybook.sinks.manifests import ConcurrentWriteError
from tallybook.sinks.partitions import (
    partition_by_days,
    partition_by_hash,
    partition_by_id_range,
)
from tallybook.sinks.retention import RetentionPolicy, vacuum_table, superseded
from tallybook.sinks.tables import KeyedTable, TableSet
from tests.support import assert_same_rows, day, make_df, reopened

COUNTS = KeyedTable(
    "counts",
    ("key",),
    "key BIGINT, value BIGINT",
    partition_by_id_range("key", width=500),
)
AT_ONCE, HOUR = timedelta(0), timedelta(hours=1)


def get_stored_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*") if file.is_file())


def sizes(target: TableSet, table: KeyedTable) -> dict[str, int]:
    paths = target.read(table).inputFiles()
    return {path: Path(path.removeprefix("file://")).stat().st_size for path in paths}


def fill(target: TableSet) -> None:
    target.commit(
        upsert={COUNTS: target.spark.range(1000).selectExpr("id AS key", "0 AS value")}
    )


def upsert_row(target: TableSet, key: int, value: int) -> None:
    target.commit(
        upsert={COUNTS: target.spark.sql(f"SELECT {key} AS key, {value} AS value")}
    )


def test_storage_stays_bounded_over_repeated_upserts(spark, tmp_path):
    target = TableSet(
        spark, str(tmp_path), "stats", after_commit=[RetentionPolicy(AT_ONCE)]
    )
    disk_usage = []
    fill(target)
    stale_writer = reopened(target)
    for value in range(100):
        upsert_row(target, 700 * (value % 2), value)
        disk_usage.append(get_stored_bytes(tmp_path))
    assert max(disk_usage) < 1.1 * disk_usage[1]
    assert_same_rows(
        reopened(target).read(COUNTS).filter("value > 0"), [(0, 98), (700, 99)]
    )
    assert target.changes_since(COUNTS.name, 1) is None
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(cursors={"at": 1})


def test_snapshots_stay_readable_during_grace_period(spark, tmp_path):
    target = TableSet(
        spark, str(tmp_path), "stats", after_commit=[RetentionPolicy(HOUR)]
    )
    fill(target)
    for count in (1, 2):
        target.commit(replace={"other": spark.range(count)})
    first_snapshot_df = reopened(target).read(COUNTS)
    other_table_bytes = get_stored_bytes(tmp_path / "stats/other")
    upsert_row(target, 0, 1)
    first_superseded_at = datetime.now(UTC)
    second_snapshot_df = reopened(target).read(COUNTS)
    upsert_row(target, 0, 2)
    assert vacuum_table(target, COUNTS.name, HOUR).reclaimed_bytes == 0
    assert first_snapshot_df.filter("value = 0").count() == 1000

    bytes_before = get_stored_bytes(tmp_path / "stats/counts")
    report = vacuum_table(target, COUNTS.name, HOUR, now=first_superseded_at + HOUR)
    assert (
        0
        < report.reclaimed_bytes
        <= bytes_before - get_stored_bytes(tmp_path / "stats/counts")
    )
    assert second_snapshot_df.filter("value = 1").count() == 1
    report = vacuum_table(target, COUNTS.name, AT_ONCE)
    assert report.kept_bytes == sum(sizes(target, COUNTS).values())
    assert get_stored_bytes(tmp_path / "stats/other") == other_table_bytes


def test_vacuum_reports_but_keeps_files_from_previous_run(target, monkeypatch):
    fill(target)
    (first_partition_file,) = (
        path for path in sizes(target, COUNTS) if "part_no=0" in path
    )
    monkeypatch.setattr(files, "_MADE", {})
    upsert_row(target, 0, 1)
    upsert_row(target, 0, 2)
    report = vacuum_table(target, COUNTS.name, AT_ONCE)
    assert report.reclaimed_bytes > 0
    assert report.left_over == superseded(target, COUNTS.name, AT_ONCE)
    assert [list(Path(path).glob("*.parquet")) for path in report.left_over] == [
        [Path(first_partition_file.removeprefix("file://"))]
    ]


def test_interrupted_vacuum_can_be_retried(target, monkeypatch):
    def discard_then_fail(folder, name):
        original_discard(folder, name)
        raise InterruptedError

    fill(target)
    for value in (1, 2, 3):
        upsert_row(target, 0, value)
    original_discard = Folder.discard
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "discard", discard_then_fail)
        vacuum_table(target, COUNTS.name, AT_ONCE)
    upsert_row(target, 1, 4)
    assert vacuum_table(target, COUNTS.name, AT_ONCE).kept_bytes == sum(
        sizes(target, COUNTS).values()
    )
    assert vacuum_table(target, COUNTS.name, AT_ONCE).reclaimed_bytes == 0
    assert_same_rows(target.read(COUNTS).filter("value > 0"), [(0, 3), (1, 4)])


@pytest.mark.parametrize(
    "partitioning",
    [partition_by_days(), partition_by_id_range("team"), partition_by_hash("name", 2)],
)
def test_large_partition_is_split_even_with_single_day_and_team(
    spark, tmp_path, partitioning
):
    schema = "day DATE, team BIGINT, name STRING, value BIGINT"
    rng = random.Random(1)
    table = KeyedTable("wide", ("day", "team", "name"), schema, partitioning)
    keys = [(day("2026-01-05"), 31, str(i)) for i in range(8000)] + [(None, None, None)]
    target = TableSet(spark, str(tmp_path), "stats", piece_bytes=20_000)
    expected = {}

    def upsert(batch_keys, deleted=False):
        batch = [(*key, rng.getrandbits(63), deleted) for key in batch_keys]
        target.commit(
            upsert={table: make_df(spark, f"{schema}, {DELETED_COLUMN} BOOLEAN", batch)}
        )
        expected.update({row[:3]: None if deleted else row[3] for row in batch})

    upsert(keys[:2000])
    upsert(keys[1000:])
    upsert(rng.sample(keys, 3), deleted=True)
    sizes_before = sizes(target, table)
    upsert(keys[77:78])
    sizes_after = sizes(target, table)

    assert len(sizes_after) >= 6 and max(sizes_after.values()) <= 20_000
    assert (
        len(sizes_after.keys() - sizes_before.keys())
        == 1
        == len(sizes_before.keys() - sizes_after.keys())
    )
    live_rows = [(*key, value) for key, value in expected.items() if value is not None]
    assert_same_rows(reopened(target).read(table), live_rows)
