"""Period-close reports: trial balances, account statements and restatements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from tallybook.functions.days import to_local_date, month_start
from tallybook.functions.money import TOTAL_TYPE, net, total
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.periods import fill_gaps
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import materialize


def monthly_trial_balance(postings: DataFrame, last_month: date) -> DataFrame:
    """Compute the opening balance, movement and closing balance per team, account and month."""
    keys = ["team_id", "account"]
    monthly_totals = (
        postings.withColumn("month", month_start("day"))
        .filter(col("month") <= last_month)
        .groupBy(*keys, "month")
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
    )
    closing_balance = F.sum(net("debit", "credit")).over(
        Window.partitionBy(*keys).orderBy("month")
    )
    return (
        fill_gaps(monthly_totals, keys, "month", last_month)
        .withColumn("closing", closing_balance.cast(TOTAL_TYPE))
        .withColumn("opening", net("closing + credit", "debit"))
        .select(*keys, "month", "opening", "debit", "credit", "closing")
    )


def account_statement(postings: DataFrame) -> DataFrame:
    """Number the postings of each team account and add a running balance of debit minus credit."""
    lines = materialize(
        postings.selectExpr(
            "id AS entry_id", "team_id", "account", "entry_time", "debit", "credit"
        )
    )
    account_window = SlicedWindow.measure(
        lines, ["team_id", "account"], ["entry_time", "entry_id"]
    )
    numbered = account_window.running(
        lines, sums={"line_no": "1", "running_balance": "debit - credit"}
    )
    return numbered.withColumn(
        "running_balance", col("running_balance").cast(TOTAL_TYPE)
    )


def backdated_restatements(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return the days restated by backdated entries, with their original and final net amounts."""
    days_late = datediff(to_local_date("transaction_created", rules.zone), "day")
    return (
        postings.filter("day IS NOT NULL")
        .withColumn("days_late", days_late)
        .groupBy("day", "team_id", "account")
        .agg(
            expr("count_if(days_late > 0) AS late_count"),
            F.max("days_late").alias("max_days_late"),
            total(expr("IF(days_late > 0, 0, debit - credit)")).alias("first_net"),
            total(expr("debit - credit")).alias("final_net"),
        )
        .filter("late_count > 0")
    )
