"""Predictions for new orders: hold duration and risk of loss.

Shops vary widely and most have few orders. Both models therefore shrink each per-shop estimate
towards that of a parent group, more strongly for shops with less data. They are fitted from counts
alone, so they need a single pass over the orders and are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    when,
    zeroifnull,
)

from tallybook.functions.days import MICROS_PER_DAY, micros_between
from tallybook.operators.joins import join_lookup
from tallybook.operators.sizes import total_bytes
from tallybook.rules import ORDER_RULES, OrderRules
from tallybook.session import materialize, materialize_with_metrics

# Histogram bins per unit of log(1 + days). Each bin is about 0.5% wide.
BINS_PER_LOG_DAY = 200
# Prior weights: the number of orders that the parent group's estimate is equivalent to.
TEAM_DURATION_PRIOR = 10
SHOP_DURATION_PRIOR = 2
LOSS_PRIOR = 20


def days_on_hold() -> Column:
    """Return the days from an order's creation to its settlement, or null if it is still held."""
    return micros_between("created_at", "settled_at") / MICROS_PER_DAY


def is_lost(rules: OrderRules = ORDER_RULES) -> Column:
    """Return whether an order ended without payment, or null if its status is not terminal."""
    status = col("status")
    return when(status.isin(*rules.terminal_statuses), status != rules.paid_status)


def predict_days_on_hold(settled_facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to ``orders``, using a model fitted on ``settled_facts``.

    The prediction is a median, which minimises the absolute error. The shop median is shrunk
    towards the team median, which in turn is shrunk towards the global median.
    """
    log_days = log1p(greatest(days_on_hold(), lit(0)))
    binned = settled_facts.select(
        expr(
            "stack(3, 'all', 0L, 'team', team_id, 'shop', shop_id) AS (level, key_id)"
        ),
        F.round(log_days * BINS_PER_LOG_DAY).alias("bin"),
    )
    medians, metrics = materialize_with_metrics(
        _compute_medians(binned.dropna(), ["level", "key_id"], "bin"),
        median=expr("max(IF(level = 'all', median, 0))"),
        size=total_bytes("key_id", "size", "median"),
    )
    scored = orders
    estimate = lit(metrics["median"] or 0.0)
    for level, prior_weight in (
        ("team", TEAM_DURATION_PRIOR),
        ("shop", SHOP_DURATION_PRIOR),
    ):
        level_stats = medians.filter(col("level") == level).selectExpr(
            f"key_id AS {level}_id",
            f"size AS {level}_size",
            f"size * median AS {level}_sum",
        )
        scored = _join_estimates(scored, level_stats, f"{level}_id", metrics["size"])
        estimate = _smoothed_mean(
            f"{level}_sum", f"{level}_size", estimate, prior_weight
        )
    predicted_days = expm1(estimate / BINS_PER_LOG_DAY)
    return scored.select(*orders.columns, predicted_days.alias("predicted_days"))


def predict_loss_risk(
    training_orders: DataFrame, orders: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Add ``risk``, the probability of a cancellation or return, to ``orders``.

    The model is fitted on ``training_orders``. An order's baseline is the loss rate of its revenue
    band. Its odds are then scaled by the odds ratio between its shop's observed loss rate and the
    rate expected from the revenue bands of that shop's orders.
    """
    band = floor(log2(greatest("revenue_amount", lit(1)))).alias("band")
    terminal_orders = training_orders.withColumn("lost", is_lost(rules)).filter(
        "lost IS NOT NULL"
    )
    counts, metrics = materialize_with_metrics(
        terminal_orders.groupBy("shop_id", band).agg(
            count("*").alias("ended"), count_if("lost").alias("losses")
        ),
        ended=F.sum("ended"),
        losses=F.sum("losses"),
        size=total_bytes("shop_id", "ended"),
    )
    # Laplace smoothing (one lost and one paid order) keeps every rate strictly between 0 and 1.
    base_rate = lit(((metrics["losses"] or 0) + 1) / ((metrics["ended"] or 0) + 2))
    band_rate = _smoothed_mean(F.sum("losses"), F.sum("ended"), base_rate, LOSS_PRIOR)
    band_rates = counts.groupBy("band").agg(
        band_rate.cast("decimal(18,17)").alias("band_rate")
    )
    # Safe to broadcast: an amount has at most 16 integer digits, so there are at most 54 bands.
    band_lookup = broadcast(materialize(band_rates))
    expected_rate = F.sum(col("ended") * col("band_rate")).cast("double") / F.sum(
        "ended"
    )
    observed_rate = _smoothed_mean(
        F.sum("losses"), F.sum("ended"), expected_rate, LOSS_PRIOR
    )
    shop_effect = _log_odds(observed_rate) - _log_odds(expected_rate)
    shop_effects = (
        counts.join(band_lookup, "band")
        .groupBy("shop_id")
        .agg(shop_effect.alias("shop_effect"))
    )

    banded_orders = orders.select("*", band).join(band_lookup, "band", "left")
    scored = _join_estimates(banded_orders, shop_effects, "shop_id", metrics["size"])
    log_odds = _log_odds(coalesce("band_rate", base_rate)) + coalesce(
        "shop_effect", lit(0)
    )
    return scored.select(*orders.columns, (1 / (1 + exp(-log_odds))).alias("risk"))


def _join_estimates(
    orders: DataFrame, estimates: DataFrame, key: str, size_bytes: int
) -> DataFrame:
    return join_lookup(
        orders, estimates, [key], spread="order_id", how="left", lookup_bytes=size_bytes
    )


def _compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``size`` and the exact ``median`` of a low-cardinality column."""
    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    cumulative_counts = histogram.withColumns(
        {
            "upto": F.sum("count").over(group_window.orderBy(value_col)),
            "size": F.sum("count").over(group_window),
        }
    )
    median_bins = cumulative_counts.filter(
        "2 * upto >= size AND 2 * (upto - count) <= size"
    )
    return median_bins.groupBy(*keys, "size").agg(avg(value_col).alias("median"))


def _smoothed_mean(
    group_sum: Column | str,
    group_size: Column | str,
    prior_mean: Column,
    prior_weight: int,
) -> Column:
    """Return a group's mean after adding ``prior_weight`` pseudo-observations of ``prior_mean``."""
    return (zeroifnull(group_sum) + prior_weight * prior_mean) / (
        zeroifnull(group_size) + prior_weight
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
