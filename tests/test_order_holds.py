"""Tests for order holds, using datasets small enough to verify by hand."""

from dataclasses import replace
from pathlib import Path

import pytest

from tallybook.jobs.hold_refresh import refresh_order_holds, refresh_team_holds
from tallybook.operators.orders import holds
from tallybook.plans import orders
from tallybook.rules import ORDER_RULES
from tests.support import assert_same_rows, at, day, tuples

RUN_TIME = at("2025-10-01")


def september_day(day_of_month):
    return day(f"2025-09-{day_of_month}")


@pytest.fixture
def shop(landing):
    landing.add(
        "shop_orders",
        [
            (1, 1, 10, 7, "2025-09-10T12:00", 100, "return", False, False),
            (2, 1, 10, 7, "2025-09-10T18:00", 50, "created", False, False),
            (3, 1, 10, 7, "2025-09-12T12:00", 30, "problem", False, False),
            (4, 2, 20, 8, "2025-09-10T12:00", 70, "cancel", False, False),
            # Untracked orders: one with a null flag, one fake, and one exactly at the cutoff.
            (5, 1, 10, 7, "2025-09-10T12:00", 999, "created", None, False),
            (6, 1, 10, 7, "2025-09-10T12:00", 999, "created", False, True),
            (7, 1, 10, 7, "2025-09-09T00:00", 999, "created", False, False),
        ],
    )
    landing.add(
        "order_timestamps",
        [
            (1, 1, "completed", "2025-09-11T12:00"),
            (2, 1, "return", "2025-09-13T12:00"),
            (3, 3, "problem", "2025-09-13T12:00"),
            (4, 4, "cancel", "2025-09-10T12:00"),
            (5, 99, "completed", "2025-09-10T12:00"),
        ],
    )
    return landing


def test_refresh_order_holds_publishes_seventeen_consistent_tables(shop, target):
    counts = refresh_order_holds(shop.source, target, RUN_TIME)

    assert len(target.names()) == 17
    daily_team_rows = [
        (1, september_day(10), 2, 150, 0, 0, 2, 150, RUN_TIME),
        (1, september_day(11), 0, 0, 1, 100, 1, 50, RUN_TIME),
        (1, september_day(12), 1, 30, 0, 0, 2, 80, RUN_TIME),
        (2, september_day(10), 1, 70, 1, 70, 0, 0, RUN_TIME),
    ]
    expected_team_tables = {
        "{}_created_log": [
            (1, september_day(10), 2, 150),
            (1, september_day(12), 1, 30),
            (2, september_day(10), 1, 70),
        ],
        "{}_completed_log": [
            (1, september_day(11), 1, 100),
            (2, september_day(10), 1, 70),
        ],
        "{}_order_holds_log": [row[:6] for row in daily_team_rows],
        "daily_{}_holds": daily_team_rows,
        "last_daily_{}_holds": daily_team_rows[2:],
        "created_{}_order_holds": [(1, 1, 50)],
        "{}_hold_err": [(1, 1, 30, RUN_TIME), (2, None, None, RUN_TIME)],
    }
    for name, rows in expected_team_tables.items():
        assert_same_rows(target.read(name.format("team")), rows)
        assert_same_rows(
            target.read(name.format("shop")), [(10 * r[0], *r[1:]) for r in rows]
        )
    settled = target.read("order_completed_log").select(
        "order_id", "at", "change_count"
    )
    assert_same_rows(
        settled, [(1, at("2025-09-11T12:00"), 2), (4, at("2025-09-10T12:00"), 1)]
    )
    assert_same_rows(
        target.read("created_daily_order_holds"), [(september_day(10), 1, 10, 7, 1, 50)]
    )

    assert refresh_order_holds(shop.source, target, RUN_TIME) == counts
    assert_same_rows(target.read("daily_team_holds"), daily_team_rows)


def test_refresh_team_holds_publishes_five_tables_and_two_reports(shop, target):
    reports = refresh_team_holds(shop.source, target, report_team=1)

    assert len(target.names()) == 5
    assert_same_rows(target.read("team_hold_err"), [(1, 1, 30), (2, None, None)])
    assert tuples(reports["open_orders"]) == [(1, september_day(10), 1, "50,00")]
    (report_path,) = Path(target.folder.path).glob("_reports/*/hold_history/*.csv")
    assert report_path.read_text().splitlines()[1:] == [
        '1,2025-09-10,2,"150,00",0,"0,00",2,"150,00"',
        '2,2025-09-11,0,"0,00",1,"100,00",1,"50,00"',
        '3,2025-09-12,1,"30,00",0,"0,00",2,"80,00"',
    ]


def test_snapshot_excludes_rows_added_later(shop):
    snapshot, _ = shop.source.snapshot("shop_orders", "order_timestamps")
    shop.add("shop_orders", [(8, 1, 10, 7, "2025-09-20", 1, "created", False, False)])
    assert (snapshot.count(), shop.source.table("shop_orders").count()) == (7, 8)


def test_null_team_splits_created_and_completed_rows_and_null_dates_sort_last(
    spark, landing
):
    landing.add(
        "shop_orders",
        [
            (i, None, None, None, "2025-09-10T01:00", 10 * i, "x", False, False)
            for i in (1, 2)
        ],
    )
    landing.add(
        "order_timestamps",
        [(1, 1, "cancel", "2025-09-10T02:00"), (2, 2, "cancel", None)],
    )
    assert_same_rows(
        orders.daily_team_holds(spark, landing.path).drop("team_id", "sync_at"),
        [
            (september_day(10), 2, 30, 0, 0, 1, 20),
            (september_day(10), 0, 0, 1, 10, 1, 20),
            (None, 0, 0, 1, 20, 0, 0),
        ],
    )


def test_custom_rules_override_cutoff_terminal_statuses_and_time_zone(shop):
    rules = replace(
        ORDER_RULES,
        cutoff=at("2025-09-10T12:00"),
        terminal_statuses=("problem",),
        zone="Asia/Jakarta",
    )
    facts = holds.build_order_facts(
        *shop.source.snapshot("shop_orders", "order_timestamps"), rules
    )
    daily = holds.compute_daily_holds(facts, ["team_id"], rules).select(
        "day", "hold_amount"
    )
    assert_same_rows(
        daily,
        [(september_day(11), 50), (september_day(12), 80), (september_day(13), 50)],
    )


def test_reverse_holds_count_all_events_and_null_amount_on_one_sided_days(spark, shop):
    shop.add(
        "order_timestamps",
        [(6, 6, "created", "2025-09-11"), (7, 1, "created", "2025-09-12")],
    )
    assert_same_rows(
        orders.reverse_team_holds(spark, shop.path),
        [
            (1, september_day(12), 1, 100, 0, None, 1, None),
            (1, september_day(11), 1, 999, 1, 100, 1, 899),
            (2, september_day(10), 0, None, 1, 70, -1, None),
        ],
    )
