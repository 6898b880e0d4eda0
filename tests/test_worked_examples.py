"""Tests for reports, using small synthetic datasets with hand-calculated results."""

import json
from datetime import date
from decimal import Decimal

from tallybook.plans import (
    changes,
    interteam,
    inventory,
    ledger,
    metric_cells,
    orders,
    reconciliation,
)
from tests.books import make_entry
from tests.support import assert_same_rows, at, day, make_change_event

BALANCE_HISTORY_TABLE = "balance_account_histories"


def order(
    order_id, created_at="2025-10-01", total=10, status="created", shop=10, team=1
):
    return order_id, team, shop, 7, created_at, total, status, False, False


def add_status_log(landing, *rows):
    landing.add("order_timestamps", [(row_id, *row) for row_id, row in enumerate(rows)])


def lot(lot_id, count, team=1, price=2):
    return json.dumps({"id": lot_id, "team_id": team, "count": count, "price": price})


def test_hold_errors_include_reason(spark, landing):
    statuses = ["problem", None, "cancel", "shipped", "created", "Cancel"]
    rows = [
        order(i, total=i or None, status=status) for i, status in enumerate(statuses)
    ]
    landing.add("shop_orders", rows)
    add_status_log(landing, (2, "cancel", None), (3, "return", "2025-10-02"))
    assert_same_rows(
        orders.hold_error_orders(spark, landing.path).drop(
            "team_id", "shop_id", "status"
        ),
        [
            (0, "problem", 1, 0),
            (1, "no_status", 1, 1),
            (2, "no_terminal_event", 1, 2),
            (3, "reopened", -1, -3),
        ],
    )


def test_aging_counts_whole_weeks_with_exclusive_cutoff(spark, landing):
    created_times = [
        "2026-04-24",
        "2026-04-24T00:00:01",
        "2026-04-30",
        "2026-05-01",
        "2026-04-29",
    ]
    landing.add(
        "shop_orders", [order(i, ts, i or None) for i, ts in enumerate(created_times)]
    )
    add_status_log(
        landing, (2, "cancel", "2026-05-01"), (4, "cancel", "2026-04-30T23:59:59")
    )
    assert_same_rows(
        orders.held_order_aging(spark, landing.path),
        [
            (1, 10, 1, 1, 0, at(created_times[0])),
            (1, 10, 0, 2, 3, at(created_times[1])),
        ],
    )


def test_top_ten_holds_break_ties_by_shop_and_include_inactive_shops(spark, landing):
    landing.add(
        "shop_orders", [order(i, "2026-03-31", shop=i or None) for i in range(12)]
    )
    add_status_log(landing, (1, "completed", "2026-04-01"))
    assert_same_rows(
        orders.largest_shop_holds_by_month(spark, landing.path),
        [
            (date(2026, 3 + offset, 1), rank, rank + offset, 1, 10)
            for offset in (0, 1)
            for rank in range(1, 11)
        ],
    )


def test_transitions_skip_incomplete_rows_and_keep_repeated_statuses(spark, landing):
    landing.add("shop_orders", [order(1, team=None)])
    status_hours = [("a", 4), ("a", 0), (None, 2), ("a", 1), ("A", 4)]
    add_status_log(
        landing,
        *((1, s, f"2025-10-01T0{hour}:00") for s, hour in status_hours),
        (1, "b", None),
    )
    assert_same_rows(
        orders.order_status_transitions(spark, landing.path),
        [(None, "a", "a", 2, 1, 2.0, 3.0), (None, "a", "A", 1, 1, 0.0, 0.0)],
    )


def test_trial_balance_fills_inactive_months_and_ignores_account_side(spark, books):
    credits_by_time = {
        "2026-02-28T23:59": 5,
        "2026-04-01": 2,
        "2026-05-01": 99,
        None: 99,
    }
    books.post(
        *(
            make_entry("payable", None, credit, on=ts)
            for ts, credit in credits_by_time.items()
        )
    )
    assert_same_rows(
        ledger.monthly_trial_balance(spark, books.path).drop("team_id", "account"),
        [
            (day("2026-02-01"), 0, 0, 5, -5),
            (day("2026-03-01"), -5, 0, 0, -5),
            (day("2026-04-01"), -5, 0, 2, -7),
        ],
    )


def test_statement_sorts_null_dates_last_and_breaks_ties_by_id(spark, books):
    books.post(
        make_entry("cash", 1, on=None),
        make_entry("cash", 10),
        make_entry("cash", None, 4, side="credit"),
    )
    statement_df = ledger.account_statement(spark, books.path)
    assert_same_rows(
        statement_df.select("entry_id", "line_no", "running_balance"),
        [(2, 1, 10), (3, 2, 6), (1, 3, 7)],
    )


def test_only_days_with_backdated_entries_are_restated(spark, books):
    books.post(
        make_entry("cash", 5, on="2026-01-10T23:00"),
        make_entry("cash", 1, on="2026-01-15"),
    )
    books.landing.add("ledger_transactions", [(9, "2026-01-10T23:59")])
    books.landing.add("journal_entries", [(9, 9, 1, 100, "2026-01-10", None, 2)])
    restated_df = ledger.backdated_restatements(spark, books.path)
    assert_same_rows(restated_df, [(day("2026-01-10"), 1, "cash", 1, 5, -2, 3)])


def test_duplicate_lines_unbalance_transaction(spark, landing):
    landing.add(
        "ledger_transactions", [(1, "2026-01-02"), (2, "2026-01-02"), (3, "2026-01-01")]
    )
    lines = [
        (1, 5, None),
        (1, 5, None),
        (1, 5, 0),
        (1, 0, 5),
        (2, 3, 0),
        (2, None, 3),
        (3, 1, 0),
    ]
    rows = [
        (i, txn_id, None, 1, None, debit, credit)
        for i, (txn_id, debit, credit) in enumerate(lines)
    ]
    landing.add("journal_entries", rows)
    unbalanced_df = ledger.unbalanced_transactions(spark, landing.path)
    assert_same_rows(unbalanced_df, [(1, at("2026-01-02"), 4, 1, 15, 5, 10)])


def test_latest_reading_is_selected_by_time_then_id_and_determines_team(spark, landing):
    noon = "1970-01-01T12:00:00.0019"
    morning = "1970-01-01T06:00"
    readings = [(1, 7, 10, noon), (2, 7, -20, noon), (1, 7, 30, morning)]
    readings += [(1, 7, None, "1970-01-02"), (2, 8, 5, morning)]
    landing.add(
        BALANCE_HISTORY_TABLE, [(i, *row, None) for i, row in enumerate(readings)]
    )
    history_df = ledger.account_balance_history(spark, landing.path)
    assert_same_rows(history_df.select("account_id", "reading_id"), [(7, 1), (8, 4)])
    assert_same_rows(
        ledger.team_last_balance(spark, landing.path), [(2, 43_200_001, -15, 2)]
    )


def test_interteam_positions_net_both_directions_and_exclude_own_accounts(spark, books):
    books.post(
        make_entry("payable", credit=40, owner=2),
        make_entry("receivable", debit=30, team=2, owner=1, on=None),
        make_entry("payable", credit=15, team=2, owner=1),
        make_entry("payable", credit=99),
    )
    positions_df = interteam.interteam_positions(spark, books.path)
    assert_same_rows(positions_df, [(1, 2, 40, 30, -10, 25), (2, 1, 15, 0, -15, -25)])


def test_unmatched_transactions_report_first_applicable_reason(spark, books):
    books.landing.add(
        "ledger_transactions", [(txn_id, "2026-01-02") for txn_id in range(5)]
    )
    payables = [(txn_id, 1, 205, "2026-01-02", 0, 5) for txn_id in (0, 2, 3, 4)]
    receivables = [
        (1, "2026-01-02", 0),
        (2, None, 6),
        (3, None, 5),
        (4, "2026-01-02T23:00", 5),
    ]
    lines = [
        *payables,
        *((txn_id, 2, 103, ts, debit, None) for txn_id, ts, debit in receivables),
    ]
    books.landing.add("journal_entries", [(i, *line) for i, line in enumerate(lines)])
    unmatched_df = interteam.interteam_unmatched_transactions(spark, books.path)
    reasons = ["no_receivable", "no_payable", "amount", "day"]
    assert_same_rows(
        unmatched_df.select("transaction_id", "reason"), enumerate(reasons)
    )


def test_skips_metric_keys_with_null_components(spark, books):
    books.post(
        make_entry("sales_revenue", on=None, shop=4),
        make_entry("cash", team=None, owner=2, shop=4),
    )
    rows = metric_cells.metric_row_ids(spark, books.path).collect()
    assert sorted(row.metric_key for row in rows) == [
        "shop_account/4/sales_revenue",
        "team_account/1/40",
        "team_account/1/sales_revenue",
    ]


def test_inventory_uses_last_log_row_before_cutoff_per_lot(spark, landing):
    rows = [
        ("UPDATE", None, lot(1, 5), "2026-03-20"),
        ("UPDATE", None, lot(1, "n/a", price=2.345), "2026-03-01"),
        ("DELETE", lot(1, 5), None, "2026-04-01"),
        ("INSERT", None, lot(2, 1), "2026-03-01"),
        ("DELETE", lot(2, 1), None, "2026-02-01"),
        ("INSERT", None, lot(3, 1), None),
    ]
    landing.add("inventory_log", [(i, *row) for i, row in enumerate(rows)])
    lots_df = inventory.inventory_as_of(spark, landing.path)
    assert_same_rows(
        lots_df.select("lot_id", "quantity", "price"), [(1, None, Decimal("2.35"))]
    )


def test_reconciles_orders_with_ledger_per_shop(spark, books):
    books.landing.add(
        "shop_orders",
        [
            order(1, "2025-12-31", 1),
            order(2, "2026-01-10", 20),
            order(3, "2026-01-10", shop=None),
        ],
    )
    add_status_log(books.landing, (1, "cancel", None), (2, "completed", "2026-01-11"))
    books.post(
        make_entry("sales_revenue", 3, 20, shop=10),
        make_entry("sales_revenue", None, 7, shop=11, side=""),
        make_entry("selling_receivable", 9, shop=11, on=None),
    )
    assert_same_rows(
        reconciliation.shop_revenue_reconciliation(spark, books.path).drop("day"),
        [(10, 20, 20, 3, 0), (11, 0, 7, 0, -7)],
    )
    assert_same_rows(
        reconciliation.shop_hold_vs_receivable(spark, books.path),
        [(10, 1, 1, 0, 1), (11, 0, 0, 9, -9)],
    )


def test_daily_overview_includes_opening_balances_and_inactive_teams(spark, books):
    books.landing.add("shop_orders", [order(1, "2025-12-01", 50)])
    add_status_log(books.landing, (1, "completed", "2026-01-02"))
    books.post(
        make_entry("shopeepay", 8, on="2025-12-31"),
        make_entry("stock_ready", 3, on="2026-01-02"),
        make_entry("cash", 9, on=None, team=2),
    )
    overview_df = reconciliation.team_daily_overview(
        spark, books.path, day("2026-01-02")
    )
    assert_same_rows(
        overview_df.drop("day"), [(1, 50, 8, 0), (1, 0, 8, 3), *[(2, 0, 0, 0)] * 2]
    )


def test_cash_reconciles_regardless_of_opening_balance(spark, books):
    balances = [(1, 1000, "2025-12-20"), (1, 1030, "2026-04-30"), (1, 7, "2026-05-01")]
    balances += [(2, 500, "2025-12-31"), (2, 545, "2026-02-01")]
    books.landing.add(
        "bank_readings", [(i, row[0], *row, None) for i, row in enumerate(balances)]
    )
    books.post(
        make_entry("cash", 9, on="2025-12-01"),
        *(make_entry("cash", 30, team=t) for t in (1, 2, 3)),
    )
    assert_same_rows(
        reconciliation.team_cash_vs_bank(spark, books.path),
        [(1, 1000, 1030, 30, 0), (2, 500, 545, 30, 15), (3, None, None, 30, None)],
    )


def test_stock_reconciles_regardless_of_opening_balance(spark, books):
    rows = [
        ("INSERT", None, lot(1, 100), "2025-12-20"),
        ("UPDATE", None, lot(1, 115), "2026-01-10"),
        ("INSERT", None, lot(2, 20, team=2), "2026-01-10"),
    ]
    books.landing.add("stock_lot_log", [(i, *row) for i, row in enumerate(rows)])
    books.post(*(make_entry("stock_ready", 30, team=team) for team in (1, 2, 3)))
    assert_same_rows(
        reconciliation.team_stock_vs_ledger(spark, books.path),
        [(1, 200, 230, 30, 0), (2, 0, 40, 30, 10), (3, None, None, 30, None)],
    )


def test_validates_change_events_against_previous_row_state(spark, landing):
    landing.add("shop_orders", [order(1)])
    before_image = {"id": "1", "order_mp_total": "10.0", "note": "not compared"}
    landing.add(
        "change_events",
        [
            *[
                make_change_event(
                    1, "update", {"id": "1", "order_mp_total": "NaN"}, before_image
                )
            ]
            * 2,
            make_change_event(
                2, "update", {"id": "1"}, before_image | {"id": "5", "team_id": "1"}
            ),
            make_change_event(3, "insert", {"id": "1"}),
            make_change_event(4, "delete", {"id": "1"}),
            make_change_event(5, "update", {"id": "1"}, before_image),
            make_change_event(
                6, "update", {"id": "1"}, {"status": None, "created_at": "infinity"}
            ),
            make_change_event(7, "delete", {"id": "x"}),
        ],
    )
    assert_same_rows(
        changes.change_feed_validation(spark, landing.path).drop(
            "order_id", "mod_type"
        ),
        [
            (2, "old_mismatch", 2),
            (3, "double_insert", 0),
            (5, "missing_row", 0),
            (7, "no_id", 0),
        ],
    )


def test_daily_sku_sales_counts_distinct_orders_per_product(spark, landing):
    landing.add(
        "orders", [(1, "1995-08-01"), (2, "1995-08-01T23:00"), (3, "1995-07-31T23:00")]
    )
    landing.add("part", [(7, "bolt")])
    line_items = [
        (1, 7, 2),
        (1, 7, 2),
        (2, 7, None),
        (3, 7, 9),
        (4, 7, 9),
        (1, None, None),
    ]
    landing.add("lineitem", line_items)
    sales_df = inventory.daily_sku_sales(spark, landing.path)
    assert_same_rows(sales_df.drop("day"), [(7, "bolt", 2, 4.0), (None, None, 1, 0.0)])
