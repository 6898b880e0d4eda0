"""Queries on orders and their held revenue."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs.derived_tables import TableDefinition, publish_definitions
from tallybook.jobs.hold_refresh import refresh_order_holds, refresh_team_holds
from tallybook.jobs.incremental_holds import SOURCES, IncrementalHolds
from tallybook.operators.orders import analysis, event_holds, holds
from tallybook.operators.paging import compute_load_bounds
from tallybook.plans.inputs import (
    LAST_MONTH,
    NUM_LOADS,
    PERIOD_END,
    REPORT_TEAM,
    create_target,
    read_order_facts,
    read_table,
    read_tracked_orders,
)
from tallybook.rules import ORDER_RULES
from tallybook.session import new_work_dir
from tallybook.sinks.catalog_names import CatalogPublisher
from tallybook.sinks.reports import build_team_report, write_report
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import FolderSource
from tallybook.streaming.orders import stream_daily_holds
from tallybook.streaming.runner import CATCH_UP

# (cutoff, run time) per refresh: the current year first, then all tracked orders a day later.
REFRESHES = (
    (datetime(2026, 1, 1, tzinfo=UTC), PERIOD_END),
    (ORDER_RULES.cutoff, datetime(2026, 5, 2, tzinfo=UTC)),
)
_HOLDS_BY_NAME = """
    SELECT '{level}' AS level, {level}_id AS key_id, count(*) AS day_count,
           max(hold_amount) AS peak_hold_amount, max_by(hold_amount, day) AS last_hold_amount,
           max(sync_at) AS sync_at
    FROM {schema}.daily_{level}_holds
    WHERE {level}_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

USER_HOLD_DEFINITIONS = (
    TableDefinition(
        "user_holds",
        """SELECT team_id, created_by_id AS user_id, count(*) AS order_count,
                  count_if(held) AS hold_count,
                  coalesce(sum(order_mp_total) FILTER (WHERE held), 0) AS hold_amount
           FROM {order_states} GROUP BY ALL""",
    ),
    TableDefinition(
        "order_states",
        """SELECT orders.*, settled.order_id IS NULL AS held
           FROM {real_orders} orders
           LEFT JOIN (SELECT DISTINCT order_id FROM {order_timestamps}
                      WHERE timestamp IS NOT NULL AND array_contains(:terminal, order_status)
                     ) settled ON settled.order_id = orders.id""",
    ),
    TableDefinition(
        "real_orders",
        """SELECT * FROM {shop_orders}
           WHERE NOT is_partial AND NOT is_order_fake AND created_at > :cutoff""",
        temporary=True,
    ),
)


def order_created_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one creation fact per tracked order."""
    return holds.order_created_log(read_tracked_orders(spark, data_dir))


def order_completed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one settlement fact per settled order, dated by its first terminal status."""
    return holds.order_completed_log(read_order_facts(spark, data_dir))


def created_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and revenue of created orders, per team and per shop."""
    creations = holds.explode_levels(order_created_log(spark, data_dir))
    return holds.aggregate_per_day(creations, holds.LEVEL_KEYS)


def completed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and revenue of settled orders, per team and per shop."""
    settlements = holds.explode_levels(order_completed_log(spark, data_dir))
    return holds.aggregate_per_day(settlements, holds.LEVEL_KEYS)


def order_holds_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily creation and settlement totals, per team and per shop."""
    events = holds.build_hold_events(
        holds.explode_levels(read_order_facts(spark, data_dir))
    )
    return holds.fill_missing_amounts(
        holds.aggregate_daily_activity(events, holds.LEVEL_KEYS)
    )


def daily_team_holds(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END
) -> DataFrame:
    """Return the daily running hold count and amount for each team."""
    daily_holds = holds.compute_daily_holds(
        read_order_facts(spark, data_dir), ["team_id"]
    )
    return holds.with_sync_at(daily_holds, run_time)


def daily_shop_holds(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END
) -> DataFrame:
    """Return the daily running hold count and amount for each shop."""
    daily_holds = holds.compute_daily_holds(
        read_order_facts(spark, data_dir), ["shop_id"]
    )
    return holds.with_sync_at(daily_holds, run_time)


def last_daily_holds(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END
) -> DataFrame:
    """Return the latest daily hold row for each team and each shop."""
    daily_holds = holds.compute_daily_holds(
        holds.explode_levels(read_order_facts(spark, data_dir)), holds.LEVEL_KEYS
    )
    return holds.with_sync_at(
        holds.get_latest_daily_holds(daily_holds, holds.LEVEL_KEYS), run_time
    )


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate currently open orders by creation day, team, shop and user."""
    orders = holds.open_orders(read_tracked_orders(spark, data_dir))
    return holds.roll_up(orders, "day", *holds.OWNER_COLUMNS)


def open_team_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate currently open orders by team and creation day."""
    return holds.roll_up(
        holds.open_orders(read_tracked_orders(spark, data_dir)), "team_id", "day"
    )


def open_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate currently open orders per team and per shop."""
    orders = holds.open_orders(read_tracked_orders(spark, data_dir))
    return holds.roll_up(holds.explode_levels(orders), *holds.LEVEL_KEYS)


def prepared_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw creation and completion events by event day, team, shop and user."""
    events = _load_status_events(spark, data_dir)
    return holds.aggregate_events(events, "day", "team_id", "shop_id", "created_by_id")


def prepared_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw creation and completion events by event day, per team and per shop."""
    events = holds.explode_levels(_load_status_events(spark, data_dir))
    return holds.aggregate_events(events, *holds.LEVEL_KEYS, "day")


def reverse_team_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's running net of creation and completion events, latest day first."""
    return event_holds.compute_reverse_running_holds(
        _load_status_events(spark, data_dir), "team_id"
    )


def reverse_shop_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's running total of created minus completed revenue, latest day first."""
    return event_holds.compute_reverse_running_holds(
        _load_status_events(spark, data_dir), "shop_id"
    ).drop("hold_count")


def hold_error_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status history and current status are inconsistent, with the reason."""
    return analysis.find_hold_error_orders(read_order_facts(spark, data_dir))


def held_order_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Bucket held orders by age in weeks, per team and shop."""
    return analysis.held_order_aging(read_order_facts(spark, data_dir), as_of)


def largest_shop_holds_by_month(
    spark: SparkSession, data_dir: str, last_month: date = LAST_MONTH, top_n: int = 10
) -> DataFrame:
    """Return the top `top_n` shops by hold amount at each month end since the cutoff."""
    facts = read_order_facts(spark, data_dir)
    return analysis.largest_shop_holds(
        facts, ORDER_RULES.cutoff.date(), last_month, top_n
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of order status transitions for each team."""
    status_log = read_table(spark, data_dir, "order_timestamps")
    return analysis.status_transitions(read_tracked_orders(spark, data_dir), status_log)


def settlement_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the time to settlement, overall and per team and shop."""
    return analysis.settlement_time_quantiles(read_order_facts(spark, data_dir))


def team_hold_report(
    spark: SparkSession, data_dir: str, team_id: int = REPORT_TEAM
) -> DataFrame:
    """Write a report of one team's hold history, formatted as rupiah, and return its lines."""
    daily_holds = holds.compute_daily_holds(
        read_order_facts(spark, data_dir), ["team_id"]
    )
    return write_report(
        build_team_report(daily_holds, team_id), new_work_dir(spark, "team-hold-report")
    )


def team_open_orders_report(
    spark: SparkSession, data_dir: str, team_id: int = REPORT_TEAM
) -> DataFrame:
    """Write a report of one team's open orders by creation day and return its lines."""
    report_lines = build_team_report(open_team_daily(spark, data_dir), team_id)
    return write_report(report_lines, new_work_dir(spark, "team-open-orders-report"))


def order_holds_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = PERIOD_END
) -> DataFrame:
    """Publish all hold tables and return discrepancies between running holds and open orders."""
    target = create_target(spark, "order-holds")
    refresh_order_holds(FolderSource(spark, data_dir), target, run_time)
    team_errors, shop_errors = (
        target.read(f"{level}_hold_err").selectExpr(
            f"'{level}' AS level", f"{level}_id AS key_id", f"* EXCEPT ({level}_id)"
        )
        for level in ("team", "shop")
    )
    return team_errors.unionByName(shop_errors)


def stats_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    refreshes: Sequence[tuple[datetime, datetime]] = REFRESHES,
    schema: str = "stats",
) -> DataFrame:
    """Publish the hold tables to the catalog.

    Returns a summary of the tables as queried from a separate session after each refresh.
    """
    warehouse = new_work_dir(spark, "named-holds")
    reader_session = spark.newSession()
    target = TableSet(spark, warehouse, schema, after_commit=[CatalogPublisher()])
    level_queries = (
        _HOLDS_BY_NAME.format(level=level, schema=schema) for level in holds.LEVELS
    )
    summary_sql = " UNION ALL ".join(level_queries)
    results_dir = new_work_dir(spark, "sightings")
    for refresh_no, (cutoff, run_time) in enumerate(refreshes, start=1):
        rules = replace(ORDER_RULES, cutoff=cutoff)
        refresh_order_holds(FolderSource(spark, data_dir), target, run_time, rules)
        summary = reader_session.sql(summary_sql).selectExpr(
            f"{refresh_no} AS refresh_no", "*"
        )
        summary.write.parquet(results_dir, mode="append")
    return spark.read.parquet(results_dir)


def team_holds_refresh(
    spark: SparkSession, data_dir: str, team_id: int = REPORT_TEAM
) -> DataFrame:
    """Publish the team-only hold tables and return daily open orders joined to the latest holds."""
    target = create_target(spark, "team-holds")
    refresh_team_holds(FolderSource(spark, data_dir), target, team_id)
    latest_holds = target.read("last_daily_team_holds").select(
        "team_id", "hold_count", "hold_amount"
    )
    return target.read("daily_team_order_holds").join(latest_holds, "team_id", "left")


def derived_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `USER_HOLD_DEFINITIONS` and return the order and hold totals for each user."""
    target = create_target(spark, "derived-tables")
    parameters = {
        "cutoff": ORDER_RULES.cutoff,
        "terminal": list(ORDER_RULES.terminal_statuses),
    }
    publish_definitions(
        FolderSource(spark, data_dir), target, USER_HOLD_DEFINITIONS, parameters
    )
    return target.read("user_holds")


def shop_holds_incremental(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS
) -> DataFrame:
    """Build the daily shop holds by merging orders and status rows in incremental loads."""
    source = FolderSource(spark, data_dir)
    shop_holds = IncrementalHolds(create_target(spark, "shop-holds"), "shop")
    bounds_per_source = [
        compute_load_bounds(source.table(name), loads) for name in SOURCES
    ]
    for upper_bounds in zip(*bounds_per_source, strict=True):
        shop_holds.load(source, dict(zip(SOURCES, upper_bounds, strict=True)))
    return shop_holds.target.read(shop_holds.daily)


def stream_team_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily team holds from streams of orders and status rows."""
    team_holds = IncrementalHolds(create_target(spark, "team-holds-stream"), "team")
    stream_daily_holds(
        FolderSource(spark, data_dir), team_holds, CATCH_UP
    ).awaitTermination()
    return team_holds.target.read(team_holds.daily)


def _load_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    source = FolderSource(spark, data_dir)
    return event_holds.events_with_orders(
        *source.snapshot("shop_orders", "order_timestamps")
    )
