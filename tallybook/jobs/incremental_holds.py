"""Update daily holds incrementally from new orders and status rows, without a full rebuild.

A state table tracks each order. When a load changes an order's state, its old creation and
settlement are retracted from the daily table and the new ones are added. A status row may therefore
arrive before its order, and a late-arriving row with an earlier timestamp moves the settlement to
another day.

A second table stores the current hold per team or shop. Each day's hold is the current hold minus
all later net changes, so days before the earliest one affected by a load are never read.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, zeroifnull

from tallybook.jobs.merging import compute_merged_revisions
from tallybook.operators.joins import KeyProbe
from tallybook.operators.keyed import DELETED_COLUMN, as_upserts, as_weighted
from tallybook.operators.orders import holds
from tallybook.operators.stacking import union_by_name
from tallybook.rules import ORDER_RULES, OrderRules
from tallybook.session import materialize, materialize_with_metrics
from tallybook.sinks.partitions import partition_by_days, partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import Source

SOURCES = ("shop_orders", "order_timestamps")

_DAILY_MEASURES = (*holds.DAILY_COUNTS, *holds.DAILY_AMOUNTS)
# Daily net change in the count and amount of orders on hold.
_NET_EXPRESSIONS = {
    "count": "created_count - completed_count",
    "amount": "created_revenue_amount - completed_revenue_amount",
}


@dataclass(frozen=True)
class IncrementalHolds:
    """Maintains daily holds per team or shop, set by ``level``. Orders without one are excluded."""

    target: TableSet
    level: Literal["team", "shop"]
    rules: OrderRules = ORDER_RULES

    @property
    def key(self) -> str:
        """The name of the team or shop id column."""
        return f"{self.level}_id"

    @property
    def daily(self) -> KeyedTable:
        """The published daily holds table."""
        return KeyedTable(
            f"live_{self.level}_holds",
            (self.key, "day"),
            f"""{self.key} BIGINT, day DATE,
                created_count BIGINT, created_revenue_amount DECIMAL(28,2),
                completed_count BIGINT, completed_revenue_amount DECIMAL(28,2),
                hold_count BIGINT, hold_amount DECIMAL(28,2)""",
            partition_by_days(),
        )

    @property
    def present(self) -> KeyedTable:
        """The table of current holds per team or shop, as of the end of its latest day."""
        return KeyedTable(
            f"live_{self.level}_present_holds",
            (self.key,),
            f"{self.key} BIGINT, held_count BIGINT, held_amount DECIMAL(28,2)",
            partition_by_id_range(self.key),
        )

    @property
    def orders(self) -> KeyedTable:
        """The internal state table, with one row per order."""
        return KeyedTable(
            f"live_{self.level}_orders",
            ("order_id",),
            f"""order_id BIGINT, {self.key} BIGINT, created_at TIMESTAMP,
                revenue_amount DECIMAL(18,2), settled_at TIMESTAMP""",
            partition_by_id_range("order_id"),
            internal=True,
        )

    def load(
        self, source: Source, through: Mapping[str, int | None] | None = None
    ) -> None:
        """Merge each source's new rows since its cursor, up to its optional id in ``through``."""
        new_rows, cursors = [], {}
        for name in SOURCES:
            cursor_name = f"{self.daily.name}/{name}"
            after_id = self.target.cursors.get(cursor_name)
            through_id = (through or {}).get(name)
            new_rows.append(source.load(name, after_id, through_id))
            if (max_id := new_rows[-1].agg(F.max("id")).first()[0]) is not None:
                cursors[cursor_name] = max_id
        if cursors:
            self.merge(self.arrivals(*new_rows), cursors)

    def arrivals(self, orders: DataFrame, status_log: DataFrame) -> DataFrame:
        """Build order state updates from new orders and status rows, batch or streaming."""
        tracked = holds.filter_tracked_orders(orders, self.rules).dropna(
            subset=[self.key]
        )
        settled = holds.filter_terminal_events(status_log, self.rules).selectExpr(
            "order_id", "timestamp AS settled_at"
        )
        created = tracked.select("order_id", self.key, "created_at", "revenue_amount")
        return created.unionByName(settled.dropna(), allowMissingColumns=True)

    def merge(
        self, updates: DataFrame, cursors: Mapping[str, int | None] | None = None
    ) -> None:
        """Merge order ``updates`` and upsert the affected days. Replayed updates have no effect."""
        # Each order arrives only once, so min() returns its single non-null value.
        min_aggs = {name: F.min(name) for name in self.orders.value_columns()}
        revisions = materialize(
            compute_merged_revisions(self.target, self.orders, updates, min_aggs)
        )
        weighted = as_weighted(revisions).filter("created_at IS NOT NULL")
        adjustments, metrics = materialize_with_metrics(
            self._adjustments(weighted), first=F.min("day")
        )
        current_holds = self.present.probe(self._present_holds(adjustments))
        days = self._restated_days(
            adjustments, current_holds, metrics["first"] or date.max
        )
        upserts = {
            self.orders: as_upserts(revisions),
            self.present: current_holds.rows,
            self.daily: days,
        }
        self.target.commit(upsert=upserts, cursors=cursors)

    def _present_holds(self, adjustments: DataFrame) -> DataFrame:
        """Compute the updated `present` rows for the teams or shops in ``adjustments``."""
        deltas = adjustments.selectExpr(
            self.key, *(f"{v} AS held_{k}" for k, v in _NET_EXPRESSIONS.items())
        )
        existing = self.target.matching(self.present, adjustments.select(self.key))
        sums = (F.sum(name).alias(name) for name in self.present.value_columns())
        return union_by_name(existing, deltas).groupBy(self.key).agg(*sums)

    def _restated_days(
        self, adjustments: DataFrame, current_holds: KeyProbe, since: date
    ) -> DataFrame:
        """Compute upserts for the adjusted days and for later days whose running hold changes."""
        adjustments = adjustments.withColumn("adjusted", lit(True))
        existing = current_holds.matches(self.target.read_since(self.daily, since))
        # Both inputs have at most one row per key and day, so a single shuffle by key serves both
        # the aggregation and the window.
        days = (
            union_by_name(adjustments, existing)
            .repartition(self.key)
            .groupBy(self.key, "day")
            .agg(
                *(F.sum(name).alias(name) for name in _DAILY_MEASURES),
                F.max("adjusted").alias("adjusted"),
                F.max("hold_count").alias("old_count"),
                F.max("hold_amount").alias("old_amount"),
            )
        )
        desc_window = Window.partitionBy(self.key).orderBy(desc("day"))
        later_days = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        running_holds = {
            f"hold_{name}": col(f"held_{name}")
            - zeroifnull(F.sum(expr(net)).over(later_days))
            for name, net in _NET_EXPRESSIONS.items()
        }
        return (
            days.join(current_holds.rows, self.key)
            .withColumns(running_holds)
            .filter("adjusted OR hold_count != old_count OR hold_amount != old_amount")
            .withColumn(DELETED_COLUMN, expr("created_count + completed_count = 0"))
        )

    def _adjustments(self, weighted_orders: DataFrame) -> DataFrame:
        """Compute the non-zero daily deltas from retracting old order states and adding new ones."""
        facts = weighted_orders.withColumns(
            {
                "change_count": when(col("settled_at").isNotNull(), 1),
                "revenue_amount": expr(
                    "IF(weight > 0, revenue_amount, -revenue_amount)"
                ),
            }
        )
        events = holds.build_hold_events(facts, self.rules).withColumn(
            "tx_count", col("weight")
        )
        daily_deltas = holds.fill_missing_amounts(
            holds.aggregate_events(events, self.key, "day")
        )
        return daily_deltas.filter(
            " OR ".join(f"{name} != 0" for name in _DAILY_MEASURES)
        )
