"""Forecasting of each team's daily cash receipts.

A team's *level* is the mean of its recent and long-run daily averages, with outliers capped. The
long-run average is exponentially weighted over all earlier days. The level is then multiplied by
the team's day-of-week seasonality, which is shrunk toward uniform when there is little history.
Every step works on daily totals, so the data per team is small.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    median,
    try_divide,
    when,
)

from tallybook.functions.days import date_range, to_local_date
from tallybook.functions.money import TOTAL_TYPE, total
from tallybook.rules import LEDGER_RULES, LedgerRules

RECENT_DAYS = 28
HALF_LIFE_DAYS = 112
# Daily receipts are capped at this multiple of the team's median over days with positive receipts.
OUTLIER_CAP_FACTOR = 8
# Weight of the uniform day-of-week prior, as a pseudo-count of days.
WEEKDAY_PRIOR = 112


def compute_daily_receipts(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Sum the debits to cash accounts per team and day, skipping rows where either is null."""
    cash_postings = postings.filter(col("account").isin(*rules.cash_accounts))
    valid_postings = cash_postings.dropna(subset=["team_id", "day"])
    return valid_postings.groupBy("team_id", "day").agg(
        total("debit").alias("receipts")
    )


def forecast_receipts(
    receipts: DataFrame,
    first_day: date,
    horizon_days: int,
    rules: LedgerRules = LEDGER_RULES,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast receipts per team and day from ``first_day`` on, using only earlier receipts.

    Args:
        half_life_days: the half-life of the exponential weights in the long-run average.
    """
    start = lit(first_day)
    decay_rate = math.log(2) / half_life_days
    # Days before the ledger's cutoff hold only backdated entries and would bias the average down.
    days_since_cutoff = datediff(start, to_local_date(lit(rules.cutoff), rules.zone))
    history = receipts.filter(col("day") < start).withColumn(
        "age", datediff(start, "day")
    )
    team_patterns = _fit_team_patterns(
        _cap_outliers(history), days_since_cutoff, decay_rate
    )

    forecast_dates = date_range(
        start, lit(first_day + timedelta(days=horizon_days - 1))
    )
    raw_weekday_factor = coalesce(7 * get("weekday_shares", F.weekday("day")), lit(1))
    weekday_factor = 1 + col("trust") * (raw_weekday_factor - 1)
    return team_patterns.withColumn("day", explode(forecast_dates)).select(
        "team_id", "day", (col("level") * weekday_factor).alias("forecast_receipts")
    )


def _cap_outliers(history: DataFrame) -> DataFrame:
    """Add ``usual``, the receipts capped at a multiple of the team's median positive receipts."""
    positive_receipts = when(col("receipts") > 0, col("receipts"))
    cap = (
        OUTLIER_CAP_FACTOR
        * median(positive_receipts).over(Window.partitionBy("team_id"))
    ).cast(TOTAL_TYPE)
    return history.withColumn("usual", least("receipts", cap))


def _fit_team_patterns(
    history: DataFrame, days_since_cutoff: Column, decay_rate: float
) -> DataFrame:
    """Estimate each team's ``level``, ``weekday_shares`` and those shares' weight (``trust``)."""
    capped_receipts = col("usual")
    age = col("age")
    weighted_receipts = (capped_receipts * exp(-decay_rate * age)).cast(TOTAL_TYPE)
    observed_days = greatest(least(F.max(age), days_since_cutoff), lit(RECENT_DAYS))
    total_weight = -expm1(-decay_rate * observed_days) / math.expm1(decay_rate)
    recent_avg = _sum(when(age <= RECENT_DAYS, capped_receipts)) / RECENT_DAYS
    long_run_avg = _sum(weighted_receipts) / total_weight
    inflow = when(capped_receipts > 0, weighted_receipts)
    weekday_totals = (
        _sum(when(F.weekday("day") == weekday, inflow)) for weekday in range(7)
    )
    return history.groupBy("team_id").agg(
        greatest((recent_avg + long_run_avg) / 2, lit(0)).alias("level"),
        array(
            *(try_divide(subtotal, _sum(inflow)) for subtotal in weekday_totals)
        ).alias("weekday_shares"),
        (count(capped_receipts) / (count(capped_receipts) + WEEKDAY_PRIOR)).alias(
            "trust"
        ),
    )


def _sum(amount: Column) -> Column:
    """Sum exactly and then cast to double, so that the result is deterministic."""
    return total(amount).cast("double")
