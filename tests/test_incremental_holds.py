"""Test that incrementally merged holds match a full rebuild."""

from tallybook.jobs.incremental_holds import IncrementalHolds
from tallybook.plans import orders_sql
from tallybook.streaming.orders import stream_daily_holds
from tallybook.streaming.runner import CATCH_UP
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    day,
    pieces,
    reopened,
    sample,
)


def test_earlier_terminal_event_restates_settlement_and_removes_stale_day(
    landing, target
):
    holds = IncrementalHolds(target, "shop")

    def load_and_read():
        holds.load(landing.source)
        return target.read(holds.daily).select("day", "completed_count", "hold_amount")

    landing.add("order_timestamps", [(1, 1, "completed", "2025-10-09")])
    assert load_and_read().isEmpty()

    landing.add(
        "shop_orders",
        [
            (1, 1, 10, 7, "2025-10-01", 100, "completed", False, False),
            (2, 1, 10, 7, "2025-10-05", 20, "created", False, False),
            (3, 1, None, 7, "2025-10-05", 999, "created", False, False),
        ],
    )
    first_day = (day("2025-10-01"), 0, 100)
    assert_same_rows(
        load_and_read(),
        [first_day, (day("2025-10-05"), 0, 120), (day("2025-10-09"), 1, 20)],
    )

    landing.add(
        "order_timestamps", [(2, 1, "cancel", "2025-10-03"), (3, 2, "cancel", None)]
    )
    previous_revision = target.revision(holds.daily.name)
    restated = [first_day, (day("2025-10-03"), 1, 0), (day("2025-10-05"), 0, 20)]
    assert_same_rows(load_and_read(), restated)
    assert target.changes_since(holds.daily.name, previous_revision).count() == 3

    assert_same_rows(load_and_read(), restated)
    assert target.revision(holds.daily.name) == previous_revision + 1
    assert sorted(reopened(target).cursors.values()) == [3, 3]


def test_stream_handles_restarts_crash_and_out_of_order_data(
    landing, target, data_root
):
    def run_stream():
        holds = IncrementalHolds(reopened(target), "team")
        stream_daily_holds(landing.source, holds, CATCH_UP).awaitTermination()
        return holds.target.read(holds.daily)

    data_dir = data_root / "sf0.001"
    early_orders, late_orders = pieces(sample(data_dir, "shop_orders"), 2)
    early_events, late_events = pieces(sample(data_dir, "order_timestamps"), 2)
    landing.add("shop_orders", early_orders)
    landing.add("order_timestamps", late_events)
    run_stream()
    landing.add("shop_orders", late_orders)
    landing.add("order_timestamps", early_events)
    with crash_at_commit("after"):
        run_stream()
    assert_matches_sql(run_stream(), data_dir, orders_sql.STREAM_TEAM_HOLDS)
