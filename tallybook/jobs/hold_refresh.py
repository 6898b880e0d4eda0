"""Full rebuilds of the order-hold tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallybook.operators.orders import holds
from tallybook.rules import ORDER_RULES, OrderRules
from tallybook.session import materialize
from tallybook.sinks.reports import build_team_report, write_report
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import Source


def refresh_order_holds(
    source: Source,
    target: TableSet,
    run_time: datetime,
    rules: OrderRules = ORDER_RULES,
) -> dict[str, int]:
    """Rebuild all 17 hold tables, publish them in one commit, and return their row counts.

    One aggregation and one window compute the daily history for both teams and shops. All daily
    tables are derived from that result without another shuffle.
    """
    facts = _snapshot_facts(source, rules)
    keys = holds.LEVEL_KEYS
    events = holds.build_hold_events(holds.explode_levels(facts), rules)
    history = materialize(
        holds.with_running_holds(holds.aggregate_daily_activity(events, keys), keys)
    )
    daily = holds.fill_missing_amounts(history)
    latest = holds.get_latest_daily_holds(daily, keys)
    open_daily = _aggregate_daily_open_orders(facts, rules)
    open_totals = holds.roll_up(holds.explode_levels(open_daily), *keys)

    level_tables = {
        "{}_created_log": holds.select_activity_side(history, keys, "created"),
        "{}_completed_log": holds.select_activity_side(history, keys, "completed"),
        "{}_order_holds_log": daily.drop("hold_count", "hold_amount"),
        "daily_{}_holds": holds.with_sync_at(daily, run_time),
        "last_daily_{}_holds": holds.with_sync_at(latest, run_time),
        "created_{}_order_holds": open_totals,
        "{}_hold_err": holds.with_sync_at(
            holds.compute_hold_errors(latest, open_totals, keys), run_time
        ),
    }
    tables = {
        "order_created_log": holds.order_created_log(facts),
        "order_completed_log": holds.order_completed_log(facts),
        "created_daily_order_holds": open_daily,
    }
    for template, df in level_tables.items():
        tables |= {
            template.format(level): holds.at_level(df, level) for level in holds.LEVELS
        }
    return target.commit(replace=tables)


def refresh_team_holds(
    source: Source, target: TableSet, report_team: int, rules: OrderRules = ORDER_RULES
) -> dict[str, DataFrame]:
    """Rebuild and publish the five team-only hold tables, then write reports for one team.

    Returns the team's ``hold_history`` and ``open_orders`` by day. Both are also written as CSV
    under the target's ``_reports`` folder.
    """
    facts = _snapshot_facts(source, rules)
    open_daily = _aggregate_daily_open_orders(facts, rules)
    history = materialize(holds.compute_daily_holds(facts, ["team_id"], rules))
    latest = holds.get_latest_daily_holds(history, ["team_id"])
    open_totals = holds.roll_up(open_daily, "team_id")
    target.commit(
        replace={
            "created_daily_order_holds": open_daily,
            "daily_team_order_holds": holds.roll_up(open_daily, "team_id", "day"),
            "created_team_order_holds": open_totals,
            "last_daily_team_holds": latest,
            "team_hold_err": holds.compute_hold_errors(
                latest, open_totals, ["team_id"]
            ),
        }
    )
    revision = target.revision("daily_team_order_holds")
    report_dir = target.folder / f"_reports/run_{revision}_team_{report_team}"
    report_inputs = {
        "hold_history": history,
        "open_orders": target.read("daily_team_order_holds"),
    }
    return {
        name: write_report(
            build_team_report(daily, report_team), f"{report_dir}/{name}"
        )
        for name, daily in report_inputs.items()
    }


def _snapshot_facts(source: Source, rules: OrderRules) -> DataFrame:
    """Materialize order facts from one snapshot of both sources, so all outputs are consistent."""
    orders, status_log = source.snapshot("shop_orders", "order_timestamps")
    return materialize(holds.build_order_facts(orders, status_log, rules))


def _aggregate_daily_open_orders(facts: DataFrame, rules: OrderRules) -> DataFrame:
    return materialize(
        holds.roll_up(holds.open_orders(facts, rules), "day", *holds.OWNER_COLUMNS)
    )
