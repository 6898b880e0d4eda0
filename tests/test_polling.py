"""Polling by id picks up every late-arriving row and reports ids that never arrive."""

import random
from itertools import groupby

import pytest

from tallybook.jobs import polling
from tallybook.jobs.polling import IdCursor
from tallybook.jobs.stat_tables import refresh_stat_tables
from tallybook.operators.intervals import (
    MIN_ID,
    count_per_interval,
    filter_in_intervals,
)
from tallybook.session import session_settings
from tallybook.streaming.inventory import inventory_archive
from tests.support import assert_same_rows, make_df, explain_plan, reopened, tuples

MAX_ID = 2**63 - 1


def make_log_rows(ids):
    return [(i, "INSERT", None, None, None) for i in ids]


def entries(ids):
    return [(i, 1, 1, 100, "2026-01-10", 10**i, 0) for i in ids]


def runs(ids) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(ids)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1]) for run in (list(group) for _, group in groups)]


def test_late_entry_is_applied_to_stat_tables_exactly_once(books, target):
    books.landing.add("ledger_transactions", [(1, "2026-01-15")])
    for ids, balance in [([1, 3], 1010), ([0, 2], 1111), ([], 1111)]:
        books.landing.add("journal_entries", entries(ids))
        refresh_stat_tables(books.source, reopened(target))
        assert tuples(
            reopened(target).read("daily_team_account").select("balance")
        ) == [(balance,)]


def test_poll_requests_only_missing_id_ranges(landing, target, monkeypatch):
    requested_ranges = []
    in_ranges = polling.in_ranges
    monkeypatch.setattr(
        polling,
        "in_ranges",
        lambda *args: requested_ranges.extend(args[1]) or in_ranges(*args),
    )
    landing.add("inventory_log", make_log_rows([1, 2, 5, 900]))
    cursor = IdCursor(target, "inventory_log")
    cursor.advance(cursor.poll(landing.source))
    assert cursor.poll(landing.source).upserts == {}
    assert_same_rows(requested_ranges, [(MIN_ID, 0), (3, 4), (6, 899)])


@pytest.mark.usefixtures("no_broadcast")
def test_polling_out_of_order_ids_matches_reference_set(
    spark, landing, target, monkeypatch
):
    monkeypatch.setattr(polling, "ASKED_RANGES", 4)
    rng, seen_ids = random.Random(5), set()
    ids = {*rng.sample(range(-300, 300), 400), *range(1000, 1400), MIN_ID, MAX_ID}
    batch_by_id = {
        i: rng.randrange(3) for i in ids | {rng.getrandbits(bits) for bits in range(64)}
    }
    for batch in range(3):
        arrived_ids = {i for i in batch_by_id if batch_by_id[i] == batch}
        landing.add("inventory_log", make_log_rows(arrived_ids))
        cursor = IdCursor(reopened(target), "inventory_log")
        poll = cursor.poll(landing.source)
        assert_same_rows(poll.rows.select("id"), [(i,) for i in arrived_ids])
        cursor.advance(poll)
        seen_ids |= arrived_ids

    seen_ranges = runs(seen_ids)
    gaps = [
        (a[1] + 1, b[0] - 1, "gap", 0)
        for a, b in zip(seen_ranges, seen_ranges[1:], strict=False)
    ]
    even_counts = [
        (a, b, "seen", sum(i % 2 == 0 for i in range(a, b + 1))) for a, b in seen_ranges
    ]
    stored_df = landing.source.table("inventory_log").filter("id % 2 = 0")
    assert_same_rows(cursor.coverage(stored_df), gaps + even_counts)


def test_empty_source_has_no_coverage(landing, target):
    cursor = IdCursor(target, "inventory_log")
    cursor.advance(cursor.poll(landing.source))
    assert cursor.coverage(landing.source.table("inventory_log")).isEmpty()


@pytest.mark.parametrize("repeated", [[], [0, 0, 200]])
def test_filters_by_many_intervals_without_shuffle(spark, repeated):
    ids = [MIN_ID, *range(-130, 400), MAX_ID, *repeated]
    ranges = [(MIN_ID, -70), *((i, i + 1) for i in range(-66, 130, 3)), (191, MAX_ID)]
    df = make_df(spark, "id BIGINT", [(i,) for i in ids])
    gaps_df = make_df(spark, "first_id BIGINT, last_id BIGINT", ranges)
    rows_by_gap = {low: [(i,) for i in ids if low <= i <= high] for low, high in ranges}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        result_df = filter_in_intervals(df, gaps_df)
        assert "hashpartitioning" not in explain_plan(result_df)
        assert_same_rows(result_df, sum(rows_by_gap.values(), []))
        assert_same_rows(
            count_per_interval(df, gaps_df),
            [(low, len(rows_by_gap[low])) for low in rows_by_gap],
        )
