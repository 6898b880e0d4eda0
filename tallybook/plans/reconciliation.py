"""Queries that reconcile orders, bank balances and stock with the ledger."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.operators import inventory, reconciliation
from tallybook.operators.ledger.readings import latest_readings
from tallybook.operators.orders.holds import build_hold_events
from tallybook.plans.inputs import (
    LAST_DAY,
    PERIOD_END,
    read_order_facts,
    read_postings,
    read_postings_with_shop,
    read_table,
    read_tracked_orders,
)
from tallybook.rules import LEDGER_RULES

_BOOKED_PERIOD = (LEDGER_RULES.cutoff, PERIOD_END)


def shop_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shop's daily order revenue with the sales revenue credited in the ledger."""
    return reconciliation.shop_revenue_reconciliation(
        read_tracked_orders(spark, data_dir), read_postings_with_shop(spark, data_dir)
    )


def shop_hold_vs_receivable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shop's hold amount with its selling receivable in the ledger."""
    return reconciliation.shop_hold_vs_receivable(
        read_order_facts(spark, data_dir), read_postings_with_shop(spark, data_dir)
    )


def team_cash_vs_bank(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = _BOOKED_PERIOD,
) -> DataFrame:
    """Reconcile the change in each team's bank and wallet balances with its cash postings."""
    readings = read_table(spark, data_dir, "bank_readings")
    opening, closing = (
        latest_readings(readings.filter(col("at") < as_of)) for as_of in period
    )
    return reconciliation.reconcile_holdings_with_ledger(
        opening,
        closing,
        read_postings(spark, data_dir),
        LEDGER_RULES.cash_accounts,
        period,
    )


def team_stock_vs_ledger(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = _BOOKED_PERIOD,
) -> DataFrame:
    """Reconcile the change in each team's lot value, per the audit log, with its stock postings."""
    audit_log = read_table(spark, data_dir, "stock_lot_log")
    opening, closing = (
        inventory.lot_values_as_of(audit_log, as_of) for as_of in period
    )
    return reconciliation.reconcile_holdings_with_ledger(
        opening,
        closing,
        read_postings(spark, data_dir),
        LEDGER_RULES.stock_accounts,
        period,
    )


def team_daily_overview(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Return each team's daily hold, cash and stock balances since the ledger cutoff."""
    events = build_hold_events(read_order_facts(spark, data_dir))
    postings = read_postings(spark, data_dir)
    first_day = LEDGER_RULES.cutoff.date()
    return reconciliation.team_daily_overview(events, postings, first_day, last_day)
