"""Streaming jobs that maintain order metrics from orders, status rows and change events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.money import coalesce_zero
from tallybook.jobs.incremental_holds import IncrementalHolds
from tallybook.jobs.merging import compute_total_upserts, compute_merged_revisions
from tallybook.operators.changes.replica import ORDERS
from tallybook.operators.keyed import as_upserts, as_weighted
from tallybook.operators.orders.holds import open_orders, filter_tracked_orders
from tallybook.rules import ORDER_RULES, OrderRules
from tallybook.session import materialize
from tallybook.sinks.partitions import partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import FolderSource
from tallybook.streaming.runner import EVERY_MINUTE, start

_ORDERS = ORDERS.without("note")
_ORDER_STATES = KeyedTable(
    "open_order_states",
    ("id",),
    _ORDERS.state_schema(),
    partition_by_id_range("id"),
    internal=True,
)
# ``priced_count`` counts orders with a non-null total, to distinguish a null sum from zero.
OPEN_TOTALS = KeyedTable(
    "open_order_totals",
    ("team_id", "shop_id"),
    "team_id BIGINT, shop_id BIGINT, tx_count BIGINT, priced_count BIGINT, revenue DECIMAL(28,2)",
    partition_by_id_range("team_id"),
)


def stream_daily_holds(
    source: FolderSource, holds: IncrementalHolds, every: str = EVERY_MINUTE
) -> StreamingQuery:
    """Update daily holds incrementally as orders and status rows arrive, in either order."""
    input_df = holds.arrivals(
        source.stream("shop_orders"), source.stream("order_timestamps")
    )
    return start(holds.daily.name, input_df, holds.merge, holds.target.folder, every)


def stream_open_order_totals(
    source: FolderSource,
    target: TableSet,
    rules: OrderRules = ORDER_RULES,
    every: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain open-order totals from the orders snapshot and change feed.

    When an order changes, its previous contribution is retracted and its new one is added. This
    handles orders that close, reopen, move to another shop or are deleted.
    """

    def commit_updates(states: DataFrame, weighted_states: DataFrame) -> None:
        totals = compute_total_upserts(
            target,
            OPEN_TOTALS,
            _compute_contributions(weighted_states, rules),
            "tx_count",
        )
        target.commit(upsert={_ORDER_STATES: states, OPEN_TOTALS: totals})

    def merge_batch(batch_df: DataFrame) -> None:
        revisions = materialize(
            compute_merged_revisions(target, _ORDER_STATES, batch_df, _ORDERS.merged())
        )
        commit_updates(as_upserts(revisions), as_weighted(revisions))

    if _ORDER_STATES.name not in target.names():
        snapshot = _ORDERS.snapshot_states(source.table("shop_orders"))
        commit_updates(snapshot, snapshot.withColumn("weight", lit(1)))
    changes = _ORDERS.event_states(source.stream("change_events"))
    return start(OPEN_TOTALS.name, changes, merge_batch, target.folder, every)


def open_order_totals(target: TableSet) -> DataFrame:
    """Read the totals from `stream_open_order_totals`; the amount is null if no order has one."""
    return target.read(OPEN_TOTALS).selectExpr(
        "team_id",
        "shop_id",
        "tx_count",
        "IF(priced_count > 0, revenue, NULL) AS revenue_amount",
    )


def _compute_contributions(weighted_states: DataFrame, rules: OrderRules) -> DataFrame:
    orders = filter_tracked_orders(
        _ORDERS.rows(weighted_states, "weight"), rules, keep=["weight"]
    )
    return open_orders(orders, rules).withColumns(
        {
            "priced_count": expr("int(revenue_amount IS NOT NULL)"),
            "revenue": coalesce_zero("revenue_amount"),
        }
    )
