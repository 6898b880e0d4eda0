"""Tests for published tables: upserts, atomic commits, concurrent writers and partitioning."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tallybook.jobs.merging import upsert_latest
from tallybook.operators.keyed import DELETED_COLUMN
from tallybook.sinks.manifests import ConcurrentWriteError
from tallybook.sinks.partitions import (
    DAYS_PER_PARTITION,
    partition_by_days,
    partition_by_id_range,
)
from tallybook.sinks.retention import vacuum_table
from tallybook.sinks.tables import KeyedTable, TableSet
from tests.support import assert_same_rows, day, make_df, reopened

SCORES_TABLE = KeyedTable(
    "scores",
    ("team", "name"),
    "team BIGINT, name STRING, seq BIGINT",
    partition_by_id_range("team", width=1),
)
DAILY_TABLE = KeyedTable(
    "daily", ("shop", "day"), "shop BIGINT, day DATE, seq BIGINT", partition_by_days()
)


def changes(spark, rows):
    return make_df(spark, f"{SCORES_TABLE.schema}, {DELETED_COLUMN} BOOLEAN", rows)


@pytest.mark.parametrize("schema", ["public", "PUBLIC", "../public", "", "a/b"])
def test_rejects_source_schema_and_invalid_schema_names(spark, tmp_path, schema):
    with pytest.raises(ValueError):
        TableSet(spark, str(tmp_path), schema)


def test_missing_tables(target):
    assert target.read(SCORES_TABLE).isEmpty()
    with pytest.raises(LookupError):
        target.read("scores")


def test_upserts_and_deletes_match_reference_dict(spark, target):
    rng, expected = random.Random(2), {}
    keys = [(team, name) for team in (None, 0, 1) for name in (None, "", "a")]
    for seq in range(6):
        batch = [(*key, seq, rng.random() < 0.3) for key in rng.sample(keys, 4)]
        target.commit(upsert={SCORES_TABLE: changes(spark, batch)})
        expected |= {
            (team, name): None if deleted else seq for team, name, _, deleted in batch
        }
        live_rows = [(*key, seq) for key, seq in expected.items() if seq is not None]
        assert_same_rows(reopened(target).read(SCORES_TABLE), live_rows)
    assert vacuum_table(target, SCORES_TABLE.name, timedelta(0)).reclaimed_bytes > 0
    assert_same_rows(reopened(target).read(SCORES_TABLE), live_rows)


def test_failed_commit_changes_nothing_and_can_be_retried(spark, target):
    target.commit(replace={"a": spark.range(1), "b": spark.range(1)}, cursors={"at": 1})
    failing_df = spark.range(5).filter(assert_true(col("id") < 4).isNull())
    with pytest.raises(PySparkException):
        target.commit(replace={"a": spark.range(5), "b": failing_df}, cursors={"at": 5})

    reopened_target = reopened(target)
    assert (reopened_target.read("a").count(), reopened_target.read("b").count()) == (
        1,
        1,
    )
    assert reopened_target.cursors == {"at": 1}
    reopened_target.commit(
        replace={"a": spark.range(5), "b": spark.range(5)}, cursors={"at": 5}
    )
    assert (reopened_target.read("a").count(), reopened_target.cursors) == (
        5,
        {"at": 5},
    )


def test_single_day_upsert_reads_and_rewrites_one_partition(spark, target):
    day_expr = "date_add(DATE '2025-01-01', int(id DIV 10)) AS day"
    year_df = spark.range(3650).selectExpr("id % 10 AS shop", day_expr, "1L AS seq")
    target.commit(upsert={DAILY_TABLE: year_df})
    before = set(target.read(DAILY_TABLE).inputFiles())

    batch_df = year_df.filter("day = '2025-06-15'").withColumn("seq", lit(2))
    pruned_df = target.read_around(DAILY_TABLE, DAILY_TABLE.probe(batch_df))
    assert upsert_latest(target, DAILY_TABLE, batch_df, "seq") == 10
    after = set(target.read(DAILY_TABLE).inputFiles())

    assert pruned_df.count() == 10 * DAYS_PER_PARTITION
    assert (
        before - after == set(pruned_df.inputFiles())
        and len(after - before) == 1 < len(after) / 50
    )
    assert_same_rows(
        target.read(DAILY_TABLE).groupBy("seq").count(), [(1, 3640), (2, 10)]
    )
    assert len(target.read_since(DAILY_TABLE, day("2025-12-31")).inputFiles()) == 1


def test_jobs_share_a_schema_but_not_a_table(spark, tmp_path):
    job_a, job_b, stale_job_a = (
        TableSet(spark, str(tmp_path), "stats", job) for job in "aba"
    )
    job_a.commit(replace={"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError, match="belongs to job 'a'"):
        job_b.commit(replace={"a": spark.range(3)})
    with pytest.raises(ConcurrentWriteError, match="another run"):
        stale_job_a.commit(replace={"a": spark.range(3)})
    job_b.commit(replace={"b": spark.range(2)})
    job_a.refresh()
    assert [job_a.read(name).count() for name in job_a.names()] == [1, 2]


@pytest.mark.parametrize(
    "jobs", ["abc", "aaa"], ids=["three jobs", "one job run three times"]
)
def test_concurrent_writers_lose_no_acknowledged_commits(spark, tmp_path, jobs):
    def run_writer(writer_id):
        tables = TableSet(spark, str(tmp_path), "stats", jobs[writer_id])
        acknowledged = []
        for attempt in range(100):
            try:
                tables.commit(cursors={f"{writer_id}/{attempt}": attempt})
                acknowledged.append(f"{writer_id}/{attempt}")
            except ConcurrentWriteError:
                tables.refresh()
        return acknowledged

    with ThreadPoolExecutor(3) as pool:
        acknowledged = {
            name for names in pool.map(run_writer, range(3)) for name in names
        }
    persisted = {
        name
        for job in jobs
        for name in TableSet(spark, str(tmp_path), "stats", job).cursors
    }
    assert persisted == acknowledged and (len(persisted) == 300 or jobs == "aaa")


def test_reopened_table_set_reads_latest_commit(target):
    for position in range(1, 20):
        target.commit(cursors={"at": position})
        assert reopened(target).cursors == {"at": position}


@pytest.mark.usefixtures("either_join")
def test_key_matching_is_null_safe(spark, target):
    rows = [(team, name, 1) for team in (None, 0, 5, 10) for name in "ab"]
    target.commit(upsert={SCORES_TABLE: make_df(spark, SCORES_TABLE.schema, rows)})
    keys_df = make_df(spark, "team BIGINT", [(None,), (5,), (5,), (10,), (11,)])
    assert_same_rows(
        target.matching(SCORES_TABLE, keys_df), [row for row in rows if row[0] != 0]
    )


def test_upsert_keeps_latest_record_regardless_of_batch_order(spark, target):
    newer_df = make_df(
        spark, SCORES_TABLE.schema, [(1, "a", 7), (1, "a", 7), (1, "a", 5), (2, "b", 6)]
    )
    older_df = make_df(spark, SCORES_TABLE.schema, [(1, "a", 3), (3, None, 2)])
    change_counts = [
        upsert_latest(target, SCORES_TABLE, df, "seq")
        for df in (newer_df, older_df, newer_df)
    ]
    assert (change_counts, target.revision(SCORES_TABLE.name)) == ([2, 1, 0], 2)
    assert_same_rows(
        target.read(SCORES_TABLE), [(1, "a", 7), (2, "b", 6), (3, None, 2)]
    )
    assert_same_rows(target.changes_since(SCORES_TABLE.name, 1), [(3, None, 2, False)])


@pytest.mark.parametrize("key", [64, None])
def test_large_upsert_by_id_replaces_only_matching_keys(
    spark, target, no_broadcast, key
):
    table = KeyedTable(
        "words", ("word",), "word BIGINT, bits STRING", partition_by_id_range("word")
    )
    existing = dict.fromkeys([None, -1, 0, 63, 64], "old")
    updates = dict.fromkeys([-1, 5, key], "new")
    for rows in (existing, updates):
        target.commit(upsert={table: make_df(spark, table.schema, list(rows.items()))})
    assert_same_rows(target.read(table), list((existing | updates).items()))
