"""Analysis of held orders: discrepancies between the two hold views, aging and settlement times."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
)

from tallybook.functions.days import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    date_range,
    to_local_date,
    micros_between,
    month_start,
)
from tallybook.functions.money import coalesce_zero, total
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.orders.holds import is_open
from tallybook.rules import ORDER_RULES, OrderRules

# The rank error of an approximate percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2_000


def find_hold_error_orders(
    facts: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Return orders that are held but not open, or vice versa, with their error contributions."""
    is_held = col("settled_at").isNull()
    status = col("status")
    reason = (
        when(~is_held, "reopened")
        .when(status.isNull(), "no_status")
        .when(status == rules.problem_status, "problem")
        .otherwise("no_terminal_event")
    )
    sign = when(is_held, 1).otherwise(-1)
    return facts.filter(is_held != is_open(rules)).select(
        "order_id",
        "team_id",
        "shop_id",
        "status",
        reason.alias("reason"),
        sign.alias("count_err"),
        coalesce_zero(sign * col("revenue_amount")).alias("amount_err"),
    )


def filter_held_as_of(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return orders that were created, but not settled, before ``as_of``."""
    is_settled = coalesce(col("settled_at") < as_of, lit(False))
    return facts.filter((col("created_at") < as_of) & ~is_settled)


def aggregate_holds(held_orders: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and total revenue of held orders, grouped by ``keys``."""
    return held_orders.groupBy(*keys).agg(
        count("*").alias("hold_count"), total("revenue_amount").alias("hold_amount")
    )


def held_order_aging(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the orders on hold at ``as_of`` by team, shop and age in whole weeks."""
    age_weeks = floor(
        micros_between("created_at", lit(as_of)) / (7 * MICROS_PER_DAY)
    ).cast("int")
    return (
        filter_held_as_of(facts, as_of)
        .groupBy("team_id", "shop_id", age_weeks.alias("age_weeks"))
        .agg(
            count("*").alias("hold_count"),
            total("revenue_amount").alias("hold_amount"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def largest_shop_holds(
    facts: DataFrame,
    first_month: date,
    last_month: date,
    top_n: int = 10,
    rules: OrderRules = ORDER_RULES,
) -> DataFrame:
    """Return the ``top_n`` shops by hold amount at each month end, breaking ties by lowest id."""
    created_month, settled_month = (
        month_start(to_local_date(name, rules.zone))
        for name in ("created_at", "settled_at")
    )
    held_months = date_range(
        greatest(created_month, month_start(lit(first_month))),
        least(add_months(settled_month, -1), lit(last_month)),
        step="month",
    )
    held_orders = facts.filter("shop_id IS NOT NULL").withColumn(
        "month", explode(held_months)
    )
    # Spark applies the top-N limit within each task before shuffling by month.
    rank_window = Window.partitionBy("month").orderBy(desc("hold_amount"), "shop_id")
    ranked = aggregate_holds(held_orders, "month", "shop_id").withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        "month", "place", "shop_id", "hold_count", "hold_amount"
    )


def status_transitions(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Compute the count and duration of tracked orders' status transitions, per team."""
    valid_log = status_log.dropna(subset=["order_id", "order_status", "timestamp"])
    lagged_log = SlicedWindow.measure(
        valid_log, ["order_id"], ["timestamp", "id"]
    ).running(valid_log, previous={"from_status": "order_status", "since": "timestamp"})
    duration_micros = micros_between("since", "timestamp")
    per_order = (
        lagged_log.filter("from_status IS NOT NULL")
        .groupBy("order_id", "from_status", col("order_status").alias("to_status"))
        .agg(
            count("*").alias("transitions"),
            F.sum(duration_micros).alias("waited"),
            F.max(duration_micros).alias("longest"),
        )
    )
    total_micros = F.sum(col("waited").cast("decimal(20,0)")).cast("double")
    return (
        per_order.join(orders.select("order_id", "team_id"), "order_id")
        .groupBy("team_id", "from_status", "to_status")
        .agg(
            F.sum("transitions").alias("transition_count"),
            count("*").alias("order_count"),
            (total_micros / F.sum("transitions") / MICROS_PER_HOUR).alias("mean_hours"),
            (F.max("longest") / MICROS_PER_HOUR).alias("max_hours"),
        )
    )


def settlement_time_quantiles(facts: DataFrame) -> DataFrame:
    """Compute settlement time percentiles in whole seconds, overall and per team and shop.

    Percentiles are approximated with mergeable sketches, so no group is ever sorted or collected
    in a single task.
    """
    seconds = floor(micros_between("created_at", "settled_at") / MICROS_PER_SECOND)
    durations = facts.filter("settled_at IS NOT NULL").select(
        expr(
            "stack(3, 'all', NULL, 'team', team_id, 'shop', shop_id) AS (level, key_id)"
        ),
        seconds.alias("seconds"),
    )
    percentiles = percentile_approx("seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        durations.filter("level = 'all' OR key_id IS NOT NULL")
        .groupBy("level", "key_id")
        .agg(count("*").alias("settled_count"), percentiles.alias("p"))
        .selectExpr(
            "* EXCEPT (p)",
            "p[0] AS p50_seconds",
            "p[1] AS p90_seconds",
            "p[2] AS p99_seconds",
        )
    )
