"""Decode PostgreSQL's logical replication log (protocol version 2) in parallel.

The log is designed to be read sequentially: a message's layout depends on whether an earlier one
opened a streamed segment, and its column names come from an earlier relation definition. This
module range-partitions the log into slices instead. The few *control* messages that others depend
on are extracted first, and each slice gets a copy of those in effect at its start. One shuffle by
slice then deduplicates the row messages and adds the context needed to decode each independently.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lag, last, lit

from tallybook.functions.wal_fields import (
    skip_cstring,
    read_char,
    column_offsets,
    read_text,
    read_timestamp,
    read_uint,
)
from tallybook.functions.wal_tuples import split_tuples
from tallybook.operators.joins import join_lookup
from tallybook.operators.sizes import can_broadcast
from tallybook.operators.slices import SLICE, Slices, get_slice_count
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize, materialize_with_metrics

ROW_TAGS = {"I": "insert", "U": "update", "D": "delete"}
# Relation definition, segment start, segment end, stream commit and abort.
CONTROL_TAGS = ("R", "S", "E", "c", "A")
# Begin, commit, truncate, type, origin and logical message. These do not affect row changes.
METADATA_TAGS = ("B", "C", "T", "Y", "O", "M")

RELATION_TYPE = """STRUCT<
    schema_name: STRING, table_name: STRING,
    column_names: ARRAY<STRING>, type_ids: ARRAY<BIGINT>, is_key: ARRAY<BOOLEAN>
>"""

# Match fixed-size messages by tag and length. Shorter messages are malformed and ignored.
_IS_BEGIN = "(tag = 'B' AND octet_length(payload) >= 21)"
_IS_SEGMENT_START = "(tag = 'S' AND octet_length(payload) >= 6)"
_IS_STREAM_COMMIT = "(tag = 'c' AND octet_length(payload) >= 30)"
_IS_ABORT = "(tag = 'A' AND octet_length(payload) >= 9)"

_NO_SEGMENT = -1
# The xid of the open segment after a segment start or end message; null for other messages.
_SEGMENT_XID = f"""CASE WHEN {_IS_SEGMENT_START} THEN {read_uint(2, 4)}
                    WHEN tag = 'E' THEN {_NO_SEGMENT} END"""
_BYTES_PER_OUTCOME = 32


class ReplicationLog:
    """An LSN range of the log. The constructor scans it to slice it and extract control messages.

    Args:
        messages: ``lsn`` and ``payload`` rows, in any order and possibly with duplicates.
        open_segment: the xid of the segment open at the start of the range, if any.
        known_definitions: the `definitions` in effect at the start of the range, if any.

    Attributes:
        slices: the range partitioning on ``lsn``.
        open_segment: the xid of the segment open at the end of the range, if any.
    """

    def __init__(
        self,
        messages: DataFrame,
        open_segment: int | None = None,
        known_definitions: DataFrame | None = None,
    ):
        self.slices = Slices.measure(messages, ["lsn"], get_slice_count(messages))
        self._messages = self.slices.assign(
            messages.selectExpr("*", f"{read_char(1)} AS tag")
        )
        self._known_definitions = known_definitions
        self._first_segment = _NO_SEGMENT if open_segment is None else open_segment
        # Messages of unknown type are extracted in the same pass as the control messages.
        self._control, metrics = materialize_with_metrics(
            self._distinct(~col("tag").isin(*ROW_TAGS, *METADATA_TAGS)),
            segment=F.expr(
                f"max_by({_SEGMENT_XID}, IF({_SEGMENT_XID} IS NULL, NULL, lsn))"
            ),
            endings=F.expr(f"count_if({_IS_STREAM_COMMIT} OR {_IS_ABORT})"),
        )
        self._ending_count = metrics["endings"]
        last_segment = (
            self._first_segment if metrics["segment"] is None else metrics["segment"]
        )
        self.open_segment = None if last_segment == _NO_SEGMENT else last_segment

    def begins(self) -> DataFrame:
        """Return ``lsn``, ``xid`` and ``commit_time`` of begin messages, including duplicates."""
        return self._messages.filter(_IS_BEGIN).selectExpr(
            "lsn", f"{read_uint(18, 4)} AS xid", f"{read_timestamp(10)} AS commit_time"
        )

    def segment_starts(self) -> DataFrame:
        """Return the ``lsn`` and ``segment_xid`` of each segment of a streamed transaction."""
        starts = self._control.filter(_IS_SEGMENT_START)
        return starts.selectExpr("lsn", f"{read_uint(2, 4)} AS segment_xid")

    def stream_commits(self) -> DataFrame:
        """Return the ``lsn``, ``segment_xid`` and ``commit_time`` of each stream commit."""
        return self._control.filter(_IS_STREAM_COMMIT).selectExpr(
            "lsn",
            f"{read_uint(2, 4)} AS segment_xid",
            f"{read_timestamp(23)} AS commit_time",
        )

    def aborts(self) -> DataFrame:
        """Return each aborted ``xid``: either its ``segment_xid`` or one of its subtransactions."""
        return self._control.filter(_IS_ABORT).selectExpr(
            f"{read_uint(2, 4)} AS segment_xid", f"{read_uint(6, 4)} AS xid"
        )

    def definitions(self) -> DataFrame:
        """Return well-formed relation definitions: ``relation_id``, ``lsn`` and ``definition``."""
        return self._definitions.drop(SLICE)

    def changes(self) -> DataFrame:
        """Deduplicate and decode all inserts, updates and deletes, including uncommitted ones.

        Columns:
            lsn, deliveries: the message's log position and delivery count.
            segment_xid, xid: the streamed transaction's xid and its own; null outside segments.
            relation: the relation definition in effect for the message.
            mod_type: 'insert', 'update' or 'delete'.
            cells: the new row, or the old row for a delete. Unchanged columns have no cell.
            old_cells: the before image of an update, if present.
            problem, payload: the decoding error and raw message; both null on success.
        """
        definitions = self._definitions
        if self._known_definitions is not None:
            definitions = union_by_name(
                definitions, self._known_definitions.withColumn(SLICE, lit(0))
            )
        active_definitions = self.slices.carry_forward(
            definitions, "lsn", "relation_id"
        )
        with_relation = (
            self._row_messages_with(active_definitions)
            .withColumn(
                "relation_id", F.expr(f"coalesce(relation_id, {read_uint('body', 4)})")
            )
            .withColumn("relation", _forward_fill("definition", "relation_id"))
        )
        return _decode_row_messages(with_relation.filter("tag IS NOT NULL"))

    def committed_changes(self) -> DataFrame:
        """Return the successfully decoded `changes` of committed transactions."""
        valid_changes = self.changes().filter("problem IS NULL")
        return self.with_outcome(valid_changes).filter("outcome = 'committed'")

    def change_owners(self) -> DataFrame:
        """Return ``segment_xid``, ``xid`` and latest ``begin_lsn`` per well-formed row message."""
        begins = self._messages.filter(_IS_BEGIN).select(SLICE, "lsn").distinct()
        markers = self.slices.carry_forward(begins, "lsn").withColumn(
            "begin_lsn", col("lsn")
        )
        combined = self._row_messages_with(markers)
        rows = combined.withColumn("begin_lsn", _forward_fill("begin_lsn")).filter(
            "tag IS NOT NULL"
        )
        well_formed = _with_tuples(rows).filter("tuples IS NOT NULL")
        return well_formed.select("segment_xid", "xid", "begin_lsn")

    def rejected(self, changes: DataFrame) -> DataFrame:
        """Return messages of unknown type and undecodable `changes`, each with a ``reason``."""
        columns = ("payload", "deliveries")
        unknown = self._control.filter(~col("tag").isin(*CONTROL_TAGS))
        return unknown.selectExpr(
            "lsn", "'unknown_type' AS reason", *columns
        ).unionByName(
            changes.filter("problem IS NOT NULL").selectExpr(
                "lsn", "problem AS reason", *columns
            )
        )

    def with_outcome(
        self, changes: DataFrame, previous_aborts: DataFrame | None = None
    ) -> DataFrame:
        """Add each change's current transaction ``outcome``: 'committed', 'aborted' or 'open'."""
        aborts = self.aborts()
        outcome_count = self._ending_count
        if previous_aborts is not None:
            aborts = aborts.union(previous_aborts)
            outcome_count += previous_aborts.count()
        outcomes = (
            self.stream_commits()
            .selectExpr("segment_xid AS xid", "lsn AS commit_lsn", "false AS aborted")
            .union(aborts.selectExpr("xid", "NULL", "true"))
            .groupBy("xid")
            .agg(
                F.expr("struct(max(commit_lsn) AS commit_lsn, max(aborted) AS aborted)")
            )
        )
        size_bytes = _BYTES_PER_OUTCOME * outcome_count
        if can_broadcast(changes.sparkSession, size_bytes):
            return _join_transaction_outcomes(changes, outcomes, size_bytes)
        # Without a broadcast the joins shuffle, so non-streamed changes bypass them.
        changes = materialize(changes)
        non_streamed = changes.filter("segment_xid IS NULL").withColumn(
            "outcome", lit("committed")
        )
        return non_streamed.union(
            _join_transaction_outcomes(
                changes.filter("segment_xid IS NOT NULL"), outcomes, size_bytes
            )
        )

    @cached_property
    def _segment_bounds(self) -> DataFrame:
        """Segment starts and ends, carried forward into each slice where they still apply."""
        bounds = self._control.selectExpr(
            SLICE, "lsn", f"{_SEGMENT_XID} AS segment"
        ).dropna()
        return materialize(self.slices.carry_forward(bounds, "lsn"))

    @cached_property
    def _definitions(self) -> DataFrame:
        return materialize(
            _parse_relations(self._in_segments(self._control.filter("tag = 'R'")))
        )

    def _distinct(self, condition: Column) -> DataFrame:
        """Deduplicate the messages matching ``condition`` and count their ``deliveries``."""
        grouped = self._messages.filter(condition).groupBy(
            SLICE, "lsn", "tag", "payload"
        )
        return grouped.agg(count("*").alias("deliveries"))

    def _row_messages_with(self, markers: DataFrame) -> DataFrame:
        """Union row messages with ``markers``, whose ``tag`` is null, and add segment context.

        Messages are deduplicated and their ``deliveries`` counted. Only messages with enough
        duplicates to skew a task are pre-aggregated before the shuffle.
        """
        is_row = col("tag").isin(*ROW_TAGS)
        rows = self._messages.filter(is_row).withColumn(
            "deliveries", lit(1).cast("bigint")
        )
        if is_hot_key := self.slices.crowded():
            rows = union_by_name(
                rows.filter(f"NOT {is_hot_key}"),
                self._distinct(is_row & F.expr(is_hot_key)),
            )
        window = Window.partitionBy(SLICE).orderBy("lsn")
        counted = self._in_segments(union_by_name(rows, markers)).withColumns(
            {
                "deliveries": F.sum("deliveries").over(window.rangeBetween(0, 0)),
                "is_repeat": lag("lsn").over(window).eqNullSafe(col("lsn")),
            }
        )
        return counted.filter("NOT is_repeat").drop("is_repeat")

    def _in_segments(self, messages: DataFrame) -> DataFrame:
        """Add ``segment_xid``, ``xid`` and ``body``, the offset of the fields after tag and xid."""
        combined = union_by_name(messages, self._segment_bounds)
        segment = coalesce(_forward_fill("segment"), lit(self._first_segment))
        with_segment = combined.withColumn("current", segment).filter("segment IS NULL")
        in_segment = f"current != {_NO_SEGMENT}"
        return with_segment.selectExpr(
            "* EXCEPT (segment, current)",
            f"IF({in_segment}, current, NULL) AS segment_xid",
            f"IF({in_segment}, {read_uint(2, 4)}, NULL) AS xid",
            f"IF({in_segment}, 6, 2) AS body",
        )


def _forward_fill(column: str, *keys: str) -> Column:
    """Forward-fill ``column`` in LSN order, partitioned by slice and ``keys``."""
    window = Window.partitionBy(SLICE, *keys).orderBy("lsn")
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown cannot duplicate its expression."""
    return explode(array(value))


def _parse_relations(relations: DataFrame) -> DataFrame:
    def map_columns(expr: str) -> str:
        return f"transform(slice(bounds, 1, size(bounds) - 1), (start, i) -> {expr})"

    with_offsets = (
        relations.selectExpr("*", f"{skip_cstring('body + 4')} AS table_at")
        .selectExpr("*", f"{skip_cstring('table_at')} AS identity_at")
        .withColumn("bounds", _evaluate_once(F.expr(column_offsets("identity_at + 1"))))
    )
    return with_offsets.filter(
        "element_at(bounds, -1) <= octet_length(payload) + 1"
    ).selectExpr(
        f"{read_uint('body', 4)} AS relation_id",
        SLICE,
        "lsn",
        f"""named_struct(
            'schema_name', {read_text("body + 4", "table_at - 1")},
            'table_name', {read_text("table_at", "identity_at - 1")},
            'column_names', {map_columns(read_text("start + 1", "bounds[i + 1] - 9"))},
            'type_ids', {map_columns(read_uint("bounds[i + 1] - 8", 4))},
            'is_key', {map_columns(read_uint("start", 1) + " = 1")}
        ) AS definition""",
    )


def _with_tuples(row_messages: DataFrame) -> DataFrame:
    return row_messages.withColumn(
        "tuples", _evaluate_once(split_tuples(col("payload"), col("body")))
    )


def _decode_row_messages(row_messages: DataFrame) -> DataFrame:
    mod_type_cases = " ".join(
        f"WHEN '{tag}' THEN '{name}'" for tag, name in ROW_TAGS.items()
    )
    problem = """CASE WHEN tuples IS NULL THEN 'malformed'
                      WHEN relation IS NULL THEN 'unknown_relation'
                      WHEN tuples.width != size(relation.type_ids) THEN 'column_count' END"""
    # A key-only old tuple pads non-key columns with nulls, which are not their actual old values.
    old_cells = """CASE WHEN tuples.old_width = size(relation.type_ids) THEN filter(
        tuples.old_cells, cell -> NOT tuples.key_only OR relation.is_key[cell.column_no - 1]
    ) END"""
    return _with_tuples(row_messages).selectExpr(
        "lsn",
        "deliveries",
        "segment_xid",
        "xid",
        "relation",
        f"CASE tag {mod_type_cases} END AS mod_type",
        # Spark may evaluate the cells before a downstream filter on `problem` drops the row.
        "IF(tuples.width = size(relation.type_ids), tuples.cells, NULL) AS cells",
        f"{old_cells} AS old_cells",
        f"{problem} AS problem",
        f"nvl2({problem}, payload, NULL) AS payload",
    )


def _join_transaction_outcomes(
    changes: DataFrame, outcomes: DataFrame, size_bytes: int
) -> DataFrame:
    """Derive each change's ``outcome`` from its top-level transaction and its subtransaction."""
    joined = changes
    for join_key, alias in (("segment_xid", "whole"), ("xid", "own")):
        lookup = outcomes.toDF(join_key, alias)
        joined = join_lookup(
            joined,
            lookup,
            [join_key],
            spread="lsn",
            how="left",
            lookup_bytes=size_bytes,
            measure_on=changes,
        )
    # Non-streamed changes are only sent after their transaction commits.
    outcome = """CASE WHEN own.aborted THEN 'aborted'
                      WHEN segment_xid IS NULL OR whole.commit_lsn > lsn THEN 'committed'
                      WHEN whole.aborted THEN 'aborted' ELSE 'open' END"""
    return joined.selectExpr(*changes.columns, f"{outcome} AS outcome")
