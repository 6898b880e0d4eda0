"""Rebuild a source table from a snapshot and its change events.

Sequential replay would require each row's events to be sorted within one partition. Instead, a
row's *state* stores each column's value with the LSN of the event that set it, and a delete sets
all columns to null. Merging states is then a per-column maximum by LSN. The merge is idempotent
and order-independent, and it supports partial aggregation before the shuffle, even for hot keys.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, map_contains_key, struct, when

from tallybook.functions.source_text import parse_text
from tallybook.operators.changes.events import changes_for
from tallybook.operators.id_sets import semi_join_ids
from tallybook.operators.keyed import aggregate_by_key, latest_value_aggs
from tallybook.operators.ordered import SlicedWindow
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize
from tallybook.sources.schemas import SOURCE_SCHEMA

# Sentinel LSN that sorts snapshot rows before every event.
SNAPSHOT_LSN = -(2**63)
_LSN_OR_NULL = f"nullif(last_lsn, {SNAPSHOT_LSN}L)"
_IS_NOT_DELETED = "last_mod_type != 'delete'"


@dataclass(frozen=True)
class Replica:
    """A source table with an integer primary key ``id``, and the types of its non-key columns."""

    table: str
    columns: Mapping[str, str]
    schema: str = SOURCE_SCHEMA

    def only(self, *names: str) -> Self:
        """Return a replica with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def without(self, *names: str) -> Self:
        """Return a replica without the given columns."""
        return self.only(*(name for name in self.columns if name not in names))

    def state_schema(self) -> str:
        """Return the state schema as a DDL string."""
        fields = (
            f"{name} {dtype}, {name}_lsn BIGINT" for name, dtype in self.columns.items()
        )
        return f"id BIGINT, last_lsn BIGINT, last_mod_type STRING, {', '.join(fields)}"

    def snapshot_states(self, snapshot: DataFrame) -> DataFrame:
        """Convert snapshot rows to 'backfill' states, filling missing columns with null."""
        exprs = []
        for name, dtype in self.columns.items():
            value = name if name in snapshot.columns else "NULL"
            exprs += [
                f"CAST({value} AS {dtype}) AS {name}",
                f"{SNAPSHOT_LSN}L AS {name}_lsn",
            ]
        return snapshot.selectExpr(
            "id", f"{SNAPSHOT_LSN}L AS last_lsn", "'backfill' AS last_mod_type", *exprs
        )

    def event_states(self, events: DataFrame) -> DataFrame:
        """Convert this table's events to states. Values that fail to parse become null."""
        return self._all_event_states(events).filter("id IS NOT NULL")

    def merged(self) -> dict[str, Column]:
        """Return the aggregate expressions that merge a row's states."""
        aggregates = latest_value_aggs(["last_lsn", "last_mod_type"], "last_lsn")
        for name in self.columns:
            aggregates |= latest_value_aggs([name, f"{name}_lsn"], f"{name}_lsn")
        return aggregates

    def rows(self, states: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the non-deleted rows of merged states, with last event and ``extra_cols``."""
        return states.filter(_IS_NOT_DELETED).selectExpr(
            "id",
            *self.columns,
            f"{_LSN_OR_NULL} AS last_lsn",
            "last_mod_type",
            *extra_cols,
        )

    def apply(self, snapshot: DataFrame, events: DataFrame) -> DataFrame:
        """Apply all ``events`` to ``snapshot`` and return the resulting table.

        Events are merged first, so the much larger snapshot is joined only once and the join key
        is unique on both sides.
        """
        changes = aggregate_by_key(
            self.event_states(events), ["id"], self.merged()
        ).alias("new")
        joined = self.snapshot_states(snapshot).alias("old").join(changes, "id", "full")
        states = joined.selectExpr(
            "id",
            "coalesce(new.last_lsn, old.last_lsn) AS last_lsn",
            "coalesce(new.last_mod_type, old.last_mod_type) AS last_mod_type",
            *(
                f"nvl2(new.{name}_lsn, new.{name}, old.{name}) AS {name}"
                for name in self.columns
            ),
        )
        return self.rows(states)

    def history(self, snapshot: DataFrame, events: DataFrame) -> DataFrame:
        """Return every version of every row with its LSN validity range (SCD Type 2).

        A new version starts when a row is created or any column value changes.
        """
        changes = materialize(self.event_states(events).distinct())
        window = SlicedWindow.measure(changes, ["id"], ["last_lsn"])
        states = self.snapshot_states(snapshot).unionByName(changes)
        versions = window.running(
            self._turning_points(states, window),
            sums={"version_no": "int(starts)"},
            following={"valid_to_lsn": "last_lsn"},
        )
        return versions.filter("starts").selectExpr(
            "id",
            "int(version_no) AS version_no",
            *self.columns,
            f"{_LSN_OR_NULL} AS valid_from_lsn",
            "valid_to_lsn",
        )

    def problems(self, snapshot: DataFrame, events: DataFrame) -> DataFrame:
        """Return the events that are inconsistent with the snapshot and preceding events.

        ``problem`` is 'no_id', 'double_insert', 'missing_row' for an update or delete, or
        'old_mismatch' for an update whose old values differ from the row in ``mismatch_count``
        columns. Every event with an id is applied, even if it is inconsistent.
        """
        column_types = {"id": "bigint", **self.columns}
        old_values = [
            when(
                map_contains_key("old_data", name),
                struct(parse_text(col("old_data")[name], dtype).alias("value")),
            ).alias(f"old_{name}")
            for name, dtype in column_types.items()
        ]
        changes = materialize(self._all_event_states(events, *old_values).distinct())
        applied = changes.filter("id IS NOT NULL")
        changed_rows = semi_join_ids(
            self.snapshot_states(snapshot), applied.select("id"), spread="id"
        )
        window = SlicedWindow.measure(applied, ["id"], ["last_lsn"])
        lagged = self._with_earlier_values(union_by_name(applied, changed_rows), window)

        actual_values = {name: f"_{name}.value" for name in column_types} | {"id": "id"}
        mismatches = " + ".join(
            f"int(old_{name} IS NOT NULL AND NOT old_{name}.value <=> {value})"
            for name, value in actual_values.items()
        )
        compared = (
            union_by_name(
                lagged.filter(f"{_LSN_OR_NULL} IS NOT NULL"),
                changes.filter("id IS NULL"),
            )
            .fillna({"_was_live": False})
            .withColumnsRenamed({"last_lsn": "lsn", "last_mod_type": "mod_type"})
            .selectExpr(
                "*",
                f"IF(mod_type = 'update' AND _was_live, {mismatches}, 0) AS differing",
            )
        )
        problem = """CASE WHEN id IS NULL THEN 'no_id'
                          WHEN mod_type = 'insert' AND _was_live THEN 'double_insert'
                          WHEN mod_type IN ('update', 'delete') AND NOT _was_live THEN 'missing_row'
                          WHEN differing > 0 THEN 'old_mismatch' END"""
        classified = compared.selectExpr(
            "lsn",
            "id",
            "mod_type",
            f"{problem} AS problem",
            "differing AS mismatch_count",
        )
        return classified.filter("problem IS NOT NULL")

    def _all_event_states(self, events: DataFrame, *extra_cols: Column) -> DataFrame:
        exprs = []
        for name, dtype in self.columns.items():
            text = expr(f"IF(mod_type = 'delete', NULL, data['{name}'])")
            is_set = f"mod_type = 'delete' OR map_contains_key(data, '{name}')"
            exprs.append(parse_text(text, dtype).alias(name))
            exprs.append(expr(f"IF({is_set}, lsn, NULL) AS {name}_lsn"))
        return changes_for(events, self.table, self.schema).select(
            parse_text(expr("data['id']"), "bigint").alias("id"),
            expr("lsn AS last_lsn"),
            expr("mod_type AS last_mod_type"),
            *exprs,
            *extra_cols,
        )

    def _with_earlier_values(
        self, states: DataFrame, window: SlicedWindow
    ) -> DataFrame:
        """Add ``_was_live`` and each column's value before the event as ``_<name>.value``."""
        # Wrap each value in a struct to distinguish an explicit null from an unset column.
        lag_exprs = {
            f"_{name}": f"IF({name}_lsn IS NULL, NULL, struct({name} AS value))"
            for name in self.columns
        }
        return window.running(
            states, previous={**lag_exprs, "_was_live": _IS_NOT_DELETED}
        )

    def _turning_points(self, states: DataFrame, window: SlicedWindow) -> DataFrame:
        """Drop no-op events and return the resulting row values. Deletes have ``starts`` false."""
        lagged = self._with_earlier_values(states, window)
        value_changed = " OR ".join(
            f"({name}_lsn IS NOT NULL AND NOT {name} <=> _{name}.value)"
            for name in self.columns
        )
        created_or_deleted = f"({_IS_NOT_DELETED}) != coalesce(_was_live, false)"
        return lagged.filter(f"{created_or_deleted} OR {value_changed}").selectExpr(
            "id",
            "last_lsn",
            f"{_IS_NOT_DELETED} AS starts",
            *(
                f"IF({name}_lsn IS NULL, _{name}.value, {name}) AS {name}"
                for name in self.columns
            ),
        )


ORDERS = Replica(
    "orders",
    {
        "team_id": "bigint",
        "order_mp_id": "bigint",
        "created_by_id": "bigint",
        "created_at": "timestamp",
        "order_mp_total": "decimal(18,2)",
        "status": "string",
        "is_partial": "boolean",
        "is_order_fake": "boolean",
        "note": "string",
    },
)
STATUS_LOG = Replica(
    "order_timestamps",
    {"order_id": "bigint", "order_status": "string", "timestamp": "timestamp"},
)
