"""Orders on hold: created, but not yet settled by a terminal status.

Holds can be derived in two ways. The status *history* shows which orders have settled and gives a
daily running total. Each order's *current* status shows whether it is open now. Comparing the two
views exposes gaps in the status log.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, stack, when

from tallybook.functions.days import to_local_date
from tallybook.functions.money import TOTAL_TYPE, net, coalesce_zero, sum_or_null
from tallybook.operators.keyed import latest_per_key
from tallybook.rules import ORDER_RULES, OrderRules

OWNER_COLUMNS = ("team_id", "shop_id", "user_id")
LEVELS = ("team", "shop")
LEVEL_KEYS = ("level", "key_id")
DAILY_COUNTS = ("created_count", "completed_count")
DAILY_AMOUNTS = ("created_revenue_amount", "completed_revenue_amount")


def filter_tracked_orders(
    orders: DataFrame, rules: OrderRules = ORDER_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return orders after the cutoff known to be neither partial nor fake, with renamed columns.

    Args:
        keep: additional columns of ``orders`` to pass through.
    """
    valid_orders = orders.filter("NOT is_partial AND NOT is_order_fake")
    return valid_orders.filter(col("created_at") > rules.cutoff).selectExpr(
        "id AS order_id",
        "team_id",
        "order_mp_id AS shop_id",
        "created_by_id AS user_id",
        "created_at",
        "order_mp_total AS revenue_amount",
        "status",
        *keep,
    )


def filter_terminal_events(
    status_log: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Return the status events that settle an order."""
    return status_log.filter(col("order_status").isin(*rules.terminal_statuses))


def aggregate_settlements(
    status_log: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Compute the earliest timestamp and the count of terminal events per order that has any."""
    return (
        filter_terminal_events(status_log, rules)
        .groupBy("order_id")
        .agg(F.min("timestamp").alias("settled_at"), count("*").alias("change_count"))
    )


def build_order_facts(
    orders: DataFrame, status_log: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Return tracked orders with ``settled_at`` and ``change_count``, both null if unsettled.

    The log is aggregated before the join, so both sides are unique by order and can't be skewed.
    """
    return filter_tracked_orders(orders, rules).join(
        aggregate_settlements(status_log, rules), "order_id", "left"
    )


def order_created_log(orders: DataFrame) -> DataFrame:
    """Return one creation fact per tracked order."""
    return orders.selectExpr(
        "order_id", *OWNER_COLUMNS, "created_at AS at", "revenue_amount"
    )


def order_completed_log(facts: DataFrame) -> DataFrame:
    """Return one settlement fact per order with a terminal event, even if its timestamp is null."""
    return facts.filter("change_count IS NOT NULL").selectExpr(
        "order_id", *OWNER_COLUMNS, "settled_at AS at", "change_count", "revenue_amount"
    )


def explode_levels(df: DataFrame) -> DataFrame:
    """Emit each row once for its team and once for its shop, so one pass covers both levels."""
    return df.selectExpr(
        "*", "stack(2, 'team', team_id, 'shop', shop_id) AS (level, key_id)"
    )


def at_level(df: DataFrame, level: str) -> DataFrame:
    """Filter rows keyed by `LEVEL_KEYS` to one level, rekeyed by ``team_id`` or ``shop_id``."""
    level_df = df.filter(col("level") == level).drop("level")
    return level_df.withColumnRenamed("key_id", f"{level}_id")


def roll_up(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``tx_count`` and ``revenue_amount`` by ``keys``. The amount is null if all inputs are."""
    return df.groupBy(*keys).agg(
        F.sum("tx_count").alias("tx_count"),
        sum_or_null("revenue_amount").alias("revenue_amount"),
    )


def aggregate_per_day(
    order_log: DataFrame, keys: Sequence[str], rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Compute count and revenue per key and day of `order_created_log` or `order_completed_log`."""
    dated_log = order_log.withColumns(
        {"day": to_local_date("at", rules.zone), "tx_count": lit(1)}
    )
    return roll_up(dated_log, *keys, "day")


def build_hold_events(facts: DataFrame, rules: OrderRules = ORDER_RULES) -> DataFrame:
    """Emit a ``created`` event for each order and a settlement event if it settled, by ``day``."""
    created_day = to_local_date("created_at", rules.zone)
    settled_day = to_local_date("settled_at", rules.zone)
    event_cols = stack(lit(2), lit(True), created_day, lit(False), settled_day).alias(
        "created", "day"
    )
    events = facts.select("*", event_cols, lit(1).alias("tx_count"))
    return events.filter("created OR change_count IS NOT NULL")


def aggregate_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counts and revenue of creations and completions. An amount with no inputs is null."""
    is_created = col("created")
    amount = col("revenue_amount")
    return events.groupBy(*keys).agg(
        expr("sum(IF(created, tx_count, 0)) AS created_count"),
        sum_or_null(when(is_created, amount)).alias("created_revenue_amount"),
        expr("sum(IF(created, 0, tx_count)) AS completed_count"),
        sum_or_null(when(~is_created, amount)).alias("completed_revenue_amount"),
    )


def aggregate_daily_activity(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `aggregate_events` per key and day, with creations and settlements in the same row.

    Orders with a null key may be unrelated, so their creations and settlements stay in separate
    rows.
    """
    is_null_key_creation = expr(f"created AND {keys[-1]} IS NULL AS _unaligned")
    return aggregate_events(events, *keys, "day", is_null_key_creation).drop(
        "_unaligned"
    )


def select_activity_side(
    activity: DataFrame, keys: Sequence[str], side: Literal["created", "completed"]
) -> DataFrame:
    """Select one side's totals from `aggregate_daily_activity`, for days with such events."""
    return activity.filter(f"{side}_count > 0").selectExpr(
        *keys,
        "day",
        f"{side}_count AS tx_count",
        f"{side}_revenue_amount AS revenue_amount",
    )


def fill_missing_amounts(activity: DataFrame) -> DataFrame:
    """Replace null amounts in the output of `aggregate_daily_activity` with 0."""
    return activity.withColumns(
        {name: coalesce_zero(name, TOTAL_TYPE) for name in DAILY_AMOUNTS}
    )


def with_running_holds(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the running hold count and amount at the end of each day. Null days sort last.

    The input has one row per key and day, so window partitions stay small even for hot keys.
    """
    running_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("day"))
    net_amount = net(
        "zeroifnull(created_revenue_amount)", "zeroifnull(completed_revenue_amount)"
    )
    return activity.withColumns(
        {
            "hold_count": expr("sum(created_count - completed_count)").over(
                running_window
            ),
            "hold_amount": F.sum(net_amount).over(running_window).cast(TOTAL_TYPE),
        }
    )


def compute_daily_holds(
    facts: DataFrame, keys: Sequence[str], rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Compute created, settled and held counts and amounts per key and day with any activity."""
    return fill_missing_amounts(
        with_running_holds(
            aggregate_daily_activity(build_hold_events(facts, rules), keys), keys
        )
    )


def get_latest_daily_holds(daily_holds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ignoring rows with a null key or day."""
    return latest_per_key(daily_holds.dropna(subset=[*keys, "day"]), keys, "day")


def is_open(rules: OrderRules = ORDER_RULES) -> Column:
    """Return whether an order's current status is non-null and neither terminal nor a problem."""
    status = col("status")
    return status.isNotNull() & ~status.isin(
        *rules.terminal_statuses, rules.problem_status
    )


def open_orders(orders: DataFrame, rules: OrderRules = ORDER_RULES) -> DataFrame:
    """Return currently open tracked orders, with creation ``day`` and ``tx_count`` for rollups."""
    rollup_cols = {"day": to_local_date("created_at", rules.zone), "tx_count": lit(1)}
    return orders.filter(is_open(rules)).withColumns(rollup_cols)


def compute_hold_errors(
    latest_holds: DataFrame, open_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract each key's open-order totals from its running hold; null if it has no open order."""
    return latest_holds.join(open_totals, list(keys), "left").select(
        *keys,
        expr("hold_count - tx_count AS hold_count_err"),
        net("hold_amount", "revenue_amount").alias("hold_amount_err"),
    )


def with_sync_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp as ``sync_at``. It is the same for every table that a run writes."""
    return df.withColumn("sync_at", lit(run_time))
