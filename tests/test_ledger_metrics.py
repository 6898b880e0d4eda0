"""Tests for ledger metrics, using datasets small enough to verify by hand."""

import logging

import pytest

from tallybook.jobs.quarantine import validate_daily_shop_movements, validate_journal
from tallybook.operators.keyed import KeyedMetric
from tallybook.plans import interteam, ledger
from tests.books import make_entry
from tests.support import assert_same_rows, at, day, tuples

JAN_10 = day("2026-01-10")


def test_balance_signs_account_groups_and_interteam_debts(spark, books):
    books.post(
        make_entry("cash", debit=100),
        make_entry("shopeepay", debit=None, credit=30),
        make_entry("stock_ready", debit=40),
        make_entry("payable", credit=40, owner=2),
        make_entry("receivable", debit=35, team=2, owner=1),
    )
    totals = ledger.team_account_totals(spark, books.path).select(
        "team_id", "account", "balance"
    )
    assert_same_rows(
        totals,
        [
            (1, "cash", 100),
            (1, "shopeepay", -30),
            (1, "stock_ready", 40),
            (1, "payable", 40),
            (2, "receivable", 35),
            (1, "10", 110),
            (1, "20", -40),
            (2, "10", 35),
        ],
    )
    groups = ledger.daily_cash_and_stock(spark, books.path).select(
        "account_group", "balance"
    )
    assert_same_rows(groups, [("all_cash_account", 70), ("all_stock", 40)])
    assert_same_rows(
        interteam.payable_diff(spark, books.path), [(JAN_10, 1, 2, 75, -5)]
    )
    assert_same_rows(
        interteam.receivable_diff(spark, books.path), [(JAN_10, 2, 1, 75, -5)]
    )


def test_latest_entry_with_balance_side_determines_group_sign(spark, books):
    books.post(
        make_entry("cash", debit=10, side="debit"),
        make_entry("cash", debit=5, side="credit"),
        make_entry("cash", debit=1, side=""),
        make_entry("cash", debit=9, side="", team=2),
    )
    daily = ledger.daily_team_account(spark, books.path).select(
        "team_id", "debit", "balance"
    )
    assert_same_rows(daily, [(1, 16, -16), (2, 9, 0)])


def test_debts_with_null_date_do_not_match_counterparty(spark, books):
    books.post(
        make_entry("payable", credit=40, owner=2, on=None),
        make_entry("receivable", debit=40, team=2, owner=1, on=None),
    )
    assert_same_rows(interteam.payable_diff(spark, books.path), [(None, 1, 2, 40, -40)])


def test_backdated_entry_carries_forward_to_later_closing_balances(spark, books):
    amounts = {"2026-01-08": 250, "2026-01-09": 250, "2026-01-10": 140, "2026-01-05": 1}
    sales = [
        make_entry("selling_receivable", debit, on=date, shop=1)
        for date, debit in amounts.items()
    ]
    books.post(*sales)

    balances = ledger.shop_closing_balance(spark, books.path, as_of=JAN_10).orderBy(
        "day"
    )
    assert [row[-1] for row in tuples(balances)] == [1, 1, 1, 251, 501, 641]
    latest = ledger.shop_last_updated(spark, books.path).select(
        "last_entry_id", "last_updated"
    )
    assert_same_rows(latest, [(4, 1000 * int(at("2026-01-05").timestamp()))])


def test_shop_entries_without_balance_side_are_quarantined_and_logged(
    books, target, caplog
):
    books.post(
        make_entry("sales_revenue", credit=5, shop=1),
        make_entry("sales_revenue", credit=7, side="", shop=1),
        make_entry("sales_revenue", credit=9, side=""),
    )
    with caplog.at_level(logging.WARNING):
        daily = validate_daily_shop_movements(books.source, target)
    assert_same_rows(daily, [(JAN_10, 1, "sales_revenue", 0, 5, 5)])
    assert_same_rows(target.read("unsided_shop_entries").select("id"), [(2,)])
    assert "quarantined 1 rows" in caplog.text


def test_validation_quarantines_full_entry_for_each_failed_check(books, target):
    books.post(
        make_entry("cash", debit=1), make_entry("sales_revenue", credit=1, shop=4)
    )
    books.landing.add("transaction_shops", [(2, 5), (None, 6)])
    books.landing.add("journal_entries", [(9, *[None] * 6)])

    validate_journal(books.source, target)

    quarantined = target.read("journal_quarantine")
    errors = ("no_transaction", "no_account", "no_team", "no_entry_time", "no_amount")
    assert quarantined.columns == [
        *books.source.table("journal_entries").columns,
        "problem",
    ]
    assert_same_rows(
        quarantined.select("id", "problem"),
        [(2, "several_shops"), *((9, name) for name in errors)],
    )


def test_custom_metric_aggregates_sums_and_latest_values(spark, books):
    books.post(make_entry("cash", debit=3), make_entry("cash", credit=1, on=None))
    metric = KeyedMetric(["account"], {"net": "debit - credit"}, {"last_day": "day"})
    assert_same_rows(
        ledger.custom_keyed_metric(spark, books.path, metric), [("cash", 2, None)]
    )
    with pytest.raises(ValueError, match="measure"):
        ledger.custom_keyed_metric(spark, books.path, KeyedMetric(["account"]))
