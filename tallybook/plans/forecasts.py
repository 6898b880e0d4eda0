"""Queries that fit models to historical data. Forecasts include actuals alongside predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.functions.money import TOTAL_TYPE, coalesce_zero
from tallybook.operators.ledger import anomalies, cash_forecast
from tallybook.operators.orders import forecasts
from tallybook.plans.inputs import (
    read_order_facts,
    read_postings,
    read_postings_with_transaction,
    read_tracked_orders,
)
from tallybook.session import materialize

TRAIN_BEFORE = datetime(2026, 3, 1, tzinfo=UTC)
FORECAST_FROM = date(2026, 4, 17)


def settlement_days_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict days on hold for newer orders, training on those settled before ``train_before``."""
    facts = read_order_facts(spark, data_dir)
    is_holdout = col("created_at") >= train_before
    training_orders = facts.filter(~is_holdout & (col("settled_at") < train_before))
    return forecasts.predict_days_on_hold(
        training_orders, facts.filter(is_holdout)
    ).select(
        "order_id",
        "shop_id",
        forecasts.days_on_hold().alias("actual_days"),
        "predicted_days",
    )


def order_loss_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each newer order's cancellation or return probability, training on earlier orders."""
    orders = read_tracked_orders(spark, data_dir)
    is_holdout = col("created_at") >= train_before
    scored = forecasts.predict_loss_risk(
        orders.filter(~is_holdout), orders.filter(is_holdout)
    )
    return scored.select(
        "order_id", "shop_id", forecasts.is_lost().alias("lost"), "risk"
    )


def team_cash_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM, days: int = 14
) -> DataFrame:
    """Forecast each team's daily cash receipts from ``first_day``, training on earlier days."""
    receipts = materialize(
        cash_forecast.compute_daily_receipts(read_postings(spark, data_dir))
    )
    forecast = cash_forecast.forecast_receipts(receipts, first_day, days)
    return forecast.join(receipts, ["team_id", "day"], "left").select(
        "team_id",
        "day",
        coalesce_zero("receipts", TOTAL_TYPE).alias("actual_receipts"),
        "forecast_receipts",
    )


def journal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score journal entries against their team's posting patterns and rank them per team."""
    patterns = anomalies.fit_posting_patterns(read_postings(spark, data_dir))
    scores = anomalies.score_anomalies(
        read_postings_with_transaction(spark, data_dir), patterns
    )
    return anomalies.build_review_queue(scores)
