"""Holds computed from raw status events instead of from orders.

This view does not deduplicate the log or exclude partial and fake orders, so it shows the activity
that the order-based holds filter out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, expr, lit

from tallybook.functions.days import to_local_date
from tallybook.functions.money import TOTAL_TYPE, net
from tallybook.operators.joins import join_lookup
from tallybook.operators.orders.holds import aggregate_events
from tallybook.rules import ORDER_RULES, OrderRules


def events_with_orders(
    orders: DataFrame, status_log: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Join creation and completion events to the owners and revenue of orders after the cutoff."""
    status = col("order_status")
    events = status_log.filter(
        status.isin(rules.created_status, *rules.completion_statuses)
    ).select(
        "id",
        "order_id",
        to_local_date("timestamp", rules.zone).alias("day"),
        (status == rules.created_status).alias("created"),
    )
    recent_orders = orders.filter(col("created_at") > rules.cutoff).selectExpr(
        "id AS order_id",
        "team_id",
        "order_mp_id AS shop_id",
        "created_by_id",
        "order_mp_total AS revenue_amount",
    )
    return join_lookup(events, recent_orders, ["order_id"], spread="id").withColumn(
        "tx_count", lit(1)
    )


def compute_reverse_running_holds(events: DataFrame, key: str) -> DataFrame:
    """Compute daily event totals and a running sum of created minus completed, newest day first.

    Events with a null day sort as the newest. A day on which either amount is null does not
    contribute to the running amount.
    """
    reverse_window = Window.partitionBy(key).orderBy(desc_nulls_first("day"))
    net_amount = F.sum(net("created_revenue_amount", "completed_revenue_amount"))
    return aggregate_events(events, key, "day").withColumns(
        {
            "hold_count": expr("sum(created_count - completed_count)").over(
                reverse_window
            ),
            "hold_amount": net_amount.over(reverse_window).cast(TOTAL_TYPE),
        }
    )
