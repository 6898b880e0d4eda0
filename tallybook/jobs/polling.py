"""Poll an append-only table by id without missing late-committing rows.

A database assigns ids on insert, but rows only become visible when their transactions commit.
A poll can therefore see id 3 before id 2. The *gaps* below the cursor are stored alongside it and
retried on every poll. A gap that is still open after the *horizon* most likely belongs to a
rolled-back transaction, so it is expired and reported.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from tallybook.operators.intervals import (
    MIN_ID,
    count_per_interval,
    find_id_runs,
    subtract,
    filter_in_intervals,
)
from tallybook.operators.keyed import as_upserts, diff_snapshots
from tallybook.operators.paging import find_covering_ranges, in_ranges
from tallybook.operators.stacking import union_by_name
from tallybook.session import materialize_with_metrics
from tallybook.sinks.partitions import partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import Source

logger = logging.getLogger(__name__)

HORIZON = timedelta(hours=1)
# Maximum number of range predicates per source query. More gaps are merged into this many ranges.
ASKED_RANGES = 256

_GAP = "first_id BIGINT, last_id BIGINT, noticed_at TIMESTAMP"
# There are far fewer gaps than ids, so gap partitions span wider id ranges.
_BY_GAP = partition_by_id_range("last_id", width=1_000_000_000)


@dataclass(frozen=True)
class PollResult:
    """The polled ``rows`` and the state updates to commit with them or after they are stored."""

    rows: DataFrame
    row_count: int
    find_gaps: Callable[[], dict[KeyedTable, DataFrame]]
    cursors: dict[str, int | None]

    @cached_property
    def upserts(self) -> dict[KeyedTable, DataFrame]:
        """Upserts for the gap tables, computed lazily so they don't block row processing."""
        return self.find_gaps()


@dataclass(frozen=True)
class IdCursor:
    """Tracks which ids of the source ``table`` have been seen, persisted in ``state``."""

    state: TableSet
    table: str
    horizon: timedelta = HORIZON

    @property
    def position(self) -> int | None:
        """The highest id seen, or None if no rows have been seen yet."""
        return self.state.cursors.get(self.table)

    @property
    def open_gaps(self) -> KeyedTable:
        """The table of gaps still being retried. All ids below the lowest seen form one gap."""
        return KeyedTable(
            f"{self.table}_open_gaps", ("last_id",), _GAP, _BY_GAP, internal=True
        )

    @property
    def expired_gaps(self) -> KeyedTable:
        """The table of gaps that are no longer retried."""
        schema = f"{_GAP}, expired_at TIMESTAMP"
        return KeyedTable(f"{self.table}_expired_gaps", ("last_id",), schema, _BY_GAP)

    def poll(self, source: Source, through: int | None = None) -> PollResult:
        """Fetch the rows above the cursor and those in the open gaps.

        A gap is always retried one last time before it expires, however long the job was down.

        Args:
            through: the last id of one backfill batch. When set, gaps are left for a later poll.
        """
        now, position = datetime.now(UTC), self.position
        rows = source.load(self.table, position, through)
        max_id, count = rows.agg(F.max("id"), F.count("*")).first()
        open_gaps_df = requested_df = self.state.read(self.open_gaps).filter(
            lit(through is None)
        )
        is_expired = lit(through is None) & (col("noticed_at") <= now - self.horizon)
        if through is None and self.state.has_rows(self.open_gaps):
            late_df, stats = materialize_with_metrics(
                self._in_gaps(source, open_gaps_df), count=F.count("*")
            )
            rows = rows.union(late_df)
            count = count + stats["count"]
        if max_id is not None:
            new_range_df = self._interval(
                MIN_ID if position is None else position + 1, max_id
            )
            requested_df = open_gaps_df.union(
                new_range_df.withColumn("noticed_at", lit(now))
            )
        cursors = {self.table: position if max_id is None else max_id}
        if not count and open_gaps_df.filter(is_expired).isEmpty():
            return PollResult(rows, 0, dict, cursors)
        find_gaps = partial(
            self._changed_gaps, open_gaps_df, requested_df, rows, is_expired, now
        )
        return PollResult(rows, count, find_gaps, cursors)

    def _changed_gaps(
        self,
        before: DataFrame,
        requested_df: DataFrame,
        rows: DataFrame,
        is_expired: Column,
        now: datetime,
    ) -> dict[KeyedTable, DataFrame]:
        expired_count = count_if(is_expired & (col("first_id") > MIN_ID))
        gaps_df, stats = materialize_with_metrics(
            subtract(requested_df, find_id_runs(rows)), given_up=expired_count
        )
        if stats["given_up"]:
            report_path = self.state.folder / self.expired_gaps.name
            logger.warning(
                "gave up %d gaps, listed in %s", stats["given_up"], report_path
            )
        return {
            self.open_gaps: as_upserts(
                diff_snapshots(before, gaps_df.filter(~is_expired), ["last_id"])
            ),
            self.expired_gaps: gaps_df.filter(is_expired).withColumn(
                "expired_at", lit(now)
            ),
        }

    def advance(self, poll_result: PollResult) -> None:
        """Commit a poll after its rows are stored. Until it is committed, they are polled again."""
        self.state.commit(upsert=poll_result.upserts, cursors=poll_result.cursors)

    def gaps(self) -> DataFrame:
        """Return the gaps between the ids seen. ``expired_at`` is null for open gaps."""
        return self._unseen().filter(col("first_id") > MIN_ID)

    def coverage(self, archived_df: DataFrame) -> DataFrame:
        """Split the ids from the lowest seen to the highest into maximal ranges of one ``state``.

        The state is 'seen' or 'gap'; ``archived_count`` counts the range's rows in ``archived_df``.
        """
        seen_df = subtract(self._interval(MIN_ID, self.position), self._unseen())
        gaps_df = self.gaps().selectExpr("first_id", "last_id", "'gap' AS state")
        ranges_df = gaps_df.union(seen_df.withColumn("state", lit("seen")))
        counts_df = count_per_interval(archived_df, seen_df)
        return ranges_df.join(counts_df, "first_id", "left").select(
            *ranges_df.columns, zeroifnull("count").alias("archived_count")
        )

    def _unseen(self) -> DataFrame:
        return union_by_name(
            self.state.read(self.open_gaps), self.state.read(self.expired_gaps)
        )

    def _in_gaps(self, source: Source, gaps_df: DataFrame) -> DataFrame:
        id_ranges = gaps_df.select("first_id", "last_id").take(ASKED_RANGES + 1)
        if len(id_ranges) > ASKED_RANGES:
            id_ranges = find_covering_ranges(
                gaps_df, "last_id", since="first_id", count=ASKED_RANGES
            )
        candidates_df = source.table(self.table).filter(in_ranges("id", id_ranges))
        return filter_in_intervals(candidates_df, gaps_df)

    def _interval(self, first: int, last: int | None) -> DataFrame:
        bounds = (lit(bound).cast("bigint") for bound in (first, last))
        return (
            self.state.spark.range(1)
            .select(*bounds)
            .toDF("first_id", "last_id")
            .dropna()
        )
