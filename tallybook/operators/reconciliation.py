"""Reconciliation of orders, bank balances and stock against the ledger.

Each comparison unions its inputs and aggregates once. This yields the rows of a full outer join
with a single shuffle of partially aggregated rows.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from tallybook.functions.days import to_local_date
from tallybook.functions.money import TOTAL_TYPE, net, total, sum_or_null
from tallybook.operators.periods import fill_gaps
from tallybook.operators.stacking import union_by_name
from tallybook.rules import LEDGER_RULES, SALES_REVENUE, SELLING_RECEIVABLE, LedgerRules


def shop_revenue_reconciliation(
    orders: DataFrame, postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Compare each shop's daily order revenue with its booked sales, since the ledger cutoff."""
    order_revenue = orders.select(
        "shop_id",
        to_local_date("created_at", rules.zone).alias("day"),
        "revenue_amount",
    )
    sales_postings = postings.filter(col("account") == SALES_REVENUE)
    return (
        union_by_name(
            order_revenue, sales_postings.select("shop_id", "day", "credit", "debit")
        )
        .filter("shop_id IS NOT NULL")
        .filter(col("day") >= to_local_date(lit(rules.cutoff), rules.zone))
        .groupBy("shop_id", "day")
        .agg(
            total("revenue_amount").alias("order_revenue"),
            total("credit").alias("booked_revenue"),
            total("debit").alias("reversed_revenue"),
        )
        .withColumn("difference", net("order_revenue", "booked_revenue"))
    )


def shop_hold_vs_receivable(facts: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare each shop's hold amount with its receivable balance in the ledger."""
    held_orders = facts.filter("settled_at IS NULL").select(
        "shop_id", "order_id", "revenue_amount"
    )
    receivable_postings = postings.filter(col("account") == SELLING_RECEIVABLE)
    return (
        union_by_name(
            held_orders,
            receivable_postings.selectExpr("shop_id", "debit - credit AS owed"),
        )
        .filter("shop_id IS NOT NULL")
        .groupBy("shop_id")
        .agg(
            count("order_id").alias("hold_count"),
            total("revenue_amount").alias("hold_amount"),
            total("owed").alias("receivable"),
        )
        .withColumn("difference", net("hold_amount", "receivable"))
    )


def reconcile_holdings_with_ledger(
    opening_balances: DataFrame,
    closing_balances: DataFrame,
    postings: DataFrame,
    accounts: Sequence[str],
    period: tuple[datetime, datetime],
) -> DataFrame:
    """Compare the change in each team's holdings over a period with its postings in that period.

    Comparing changes avoids the need for an opening balance in the ledger. ``difference`` is the
    unbooked amount. If a team has no opening or closing balance, both that column and
    ``difference`` are null.

    Args:
        opening_balances: ``team_id`` and ``amount`` of each item, such as a bank account, at the
            start of the period.
        closing_balances: the same columns at the end of the period, which is exclusive.
    """
    in_period = (col("entry_time") >= period[0]) & (col("entry_time") < period[1])
    period_postings = postings.filter(col("account").isin(*accounts) & in_period)
    combined = union_by_name(
        opening_balances.selectExpr("team_id", "amount AS opening"),
        closing_balances.selectExpr("team_id", "amount AS closing"),
        period_postings.selectExpr("team_id", "debit - credit AS change"),
    )
    balance_aggs = (sum_or_null(name).alias(name) for name in ("opening", "closing"))
    return (
        combined.filter("team_id IS NOT NULL")
        .groupBy("team_id")
        .agg(*balance_aggs, total("change").alias("booked_change"))
        .withColumn("difference", net("closing - opening", "booked_change"))
    )


def team_daily_overview(
    hold_events: DataFrame,
    postings: DataFrame,
    first_day: date,
    last_day: date,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Compute each team's end-of-day hold, cash and stock balances for every day of a period."""
    account = col("account")
    net_change = expr("debit - credit")
    hold_movements = hold_events.selectExpr(
        "team_id", "day", "IF(created, revenue_amount, -revenue_amount) AS hold_amount"
    )
    asset_movements = postings.select(
        "team_id",
        "day",
        when(account.isin(*rules.cash_accounts), net_change).alias("cash"),
        when(account.isin(*rules.stock_accounts), net_change).alias("stock"),
    )
    measures = ("hold_amount", "cash", "stock")
    # Movements before the period form the opening balance. Later and undated ones add no amount
    # and only ensure that their team appears in the output.
    is_included = col("day") <= last_day
    report_day = greatest(when(is_included, col("day")), lit(first_day))
    movements = (
        union_by_name(hold_movements, asset_movements)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id", report_day.alias("day"))
        .agg(*(total(when(is_included, col(name))).alias(name) for name in measures))
    )
    running_window = Window.partitionBy("team_id").orderBy("day")
    return fill_gaps(
        movements, ["team_id"], "day", last_day, since=first_day
    ).withColumns(
        {name: F.sum(name).over(running_window).cast(TOTAL_TYPE) for name in measures}
    )
