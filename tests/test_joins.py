"""Tests for lookup joins: equivalence to plain joins, skew handling and scan pruning."""

import random

import pytest
from pyspark.sql.functions import repeat, spark_partition_id

from tallybook.operators.id_sets import (
    anti_join_ids,
    semi_join_ids,
    pack_ids,
    unpack_ids,
)
from tallybook.operators.joins import KeyProbe, join_lookup
from tallybook.operators.ledger.journal import with_account
from tallybook.operators.paging import find_covering_ranges, in_ranges
from tallybook.plans import ledger, orders
from tallybook.session import session_settings
from tests.support import assert_same_rows, make_df, explain_plan, tuples

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_lookup_handles_skewed_null_and_unmatched_keys(spark, how):
    rng = random.Random(3)
    rows = [(rng.choice([7, None, rng.randrange(60)]), row_id) for row_id in range(900)]
    names = {key: f"name {key}" for key in range(50)}
    facts = make_df(spark, "key BIGINT, id BIGINT", rows)
    lookup = make_df(
        spark, "key BIGINT, name STRING", [*names.items(), (None, "never matched")]
    )

    expected = [(key, row_id, names.get(key)) for key, row_id in rows]
    if how != "left":
        expected = [row if how == "inner" else row[:2] for row in expected if row[2]]
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], spread="id", how=how), expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_join_key_is_distributed_across_partitions(spark):
    facts = spark.range(40_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = join_lookup(
            facts, spark.range(40_000).toDF("key"), ["key"], spread="id"
        )
        sizes = [
            size for _, size in tuples(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(sizes) == 40_000 and max(sizes) < 10_000


def test_accounts_without_statistics_are_broadcast_based_on_byte_size(spark, books):
    entries, accounts = books.source.snapshot("journal_entries", "accounts")
    accounts_no_stats = spark.createDataFrame(accounts.collect(), accounts.schema)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for width, broadcast in ((1, True), (100, False)):
            widened = accounts_no_stats.withColumn(
                "account_key", repeat("account_key", width)
            )
            assert (
                "BroadcastExchange" in explain_plan(with_account(entries, widened))
            ) == broadcast


@pytest.mark.usefixtures("either_join")
def test_anti_join_ids_keeps_unmatched_and_null_keys(spark):
    facts = make_df(spark, "id BIGINT, key BIGINT", enumerate([*BOUNDARY_IDS, None]))
    unmatched = anti_join_ids(
        facts,
        make_df(spark, "key BIGINT", [(i,) for i in BOUNDARY_IDS[::2]]),
        spread="id",
    )
    assert_same_rows(
        unmatched.select("key"), [(i,) for i in [*BOUNDARY_IDS[1::2], None]]
    )


def test_pack_and_unpack_ids_round_trip_in_order(spark):
    bitmaps = pack_ids(make_df(spark, "id BIGINT", [(i,) for i in BOUNDARY_IDS]), "id")
    ranks = [0, 0, 0, 1, 0, 1, 2, 0, 1, 0]
    assert_same_rows(
        unpack_ids(bitmaps).select("id", "place"), zip(BOUNDARY_IDS, ranks, strict=True)
    )


@pytest.mark.usefixtures("either_join")
def test_semi_join_ids_distinguishes_ids_in_same_bitmap_word(spark):
    rows = list(enumerate([*BOUNDARY_IDS, *BOUNDARY_IDS, None]))
    filter_ids = BOUNDARY_IDS[::2]
    facts = make_df(spark, "id BIGINT, key BIGINT", rows)
    matched = semi_join_ids(
        facts,
        make_df(spark, "key BIGINT", [(key,) for key in filter_ids * 2]),
        spread="id",
    )
    assert_same_rows(
        matched.select("id", "key"), [row for row in rows if row[1] in filter_ids]
    )


def test_id_set_above_broadcast_threshold_is_broadcast_after_packing(spark):
    ids = spark.range(0, 100_000, 2).toDF("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        matched = semi_join_ids(
            spark.range(10).selectExpr("id", "id AS key"), ids, spread="id"
        )
        assert "hashpartitioning" not in explain_plan(matched)
        assert matched.count() == 5


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None], []),
        ([5, 5], [(5, 5)]),
        ([3, None, 9_000_001, 9_000_040], [(3, 3), (9_000_001, 9_000_040)]),
        ([-(2**63), 2**63 - 1], [(-(2**63),) * 2, (2**63 - 1,) * 2]),
    ],
)
def test_covering_ranges_stay_narrow_with_outliers(spark, values, expected):
    df = make_df(spark, "key BIGINT", [(value,) for value in values])
    assert find_covering_ranges(df, "key") == expected
    assert_same_rows(df.filter(in_ranges("key", expected)), df.dropna())


def test_small_key_probe_pushes_down_filter_and_avoids_shuffle(spark, tmp_path):
    spark.range(1_000).write.parquet(str(tmp_path / "table"))
    probe = KeyProbe.measure(spark.range(10, 30, 10), ["id"])
    matched = probe.matches(spark.read.parquet(str(tmp_path / "table")))
    plan = explain_plan(matched)
    assert "GreaterThanOrEqual(id,10)" in plan and "hashpartitioning" not in plan
    assert_same_rows(matched, [(10,), (20,)])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    holds_plan = explain_plan(orders.daily_team_holds(spark, data_dir))
    assert "GreaterThan(created_at" in holds_plan and "In(order_status" in holds_plan
    assert "created_by_id" not in holds_plan

    cash_plan = explain_plan(ledger.daily_cash_flow(spark, data_dir))
    assert "GreaterThan(created," in cash_plan and "In(account_key" in cash_plan
    assert cash_plan.count("hashpartitioning") == 1
