"""Skew-resistant running sums and lag/lead values over ordered groups of any size.

A window sends each group to one task, which fails once a group (a busy account, a hot stock lot,
a whole log) holds a large share of the rows. This module range-partitions such groups into slices.
Each slice is aggregated, the few summaries are accumulated per group, and the result is added to
each slice as boundary rows. A regular window over each slice then gives the exact result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from tallybook.operators.hot_keys import HotKeys, get_split_count
from tallybook.operators.slices import SLICE, Slices, slice_summary_window
from tallybook.operators.stacking import union_by_name

# Sorts a slice's boundary rows before (-1) and after (1) its data rows (0).
_BOUNDARY_COLUMN = "_edge"


class _RunningAggregate(NamedTuple):
    """The three steps that compute one type of running value from an input column.

    Attributes:
        summarise: aggregates one slice, given the rows' sort key.
        carry: computes a slice's boundary value, given a window over the slice summaries.
        finish: computes a row's result, given a window over its slice.
    """

    summarise: Callable[[str, Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _previous_value(name: str, window: WindowSpec) -> Column:
    return last(name, ignorenulls=True).over(_preceding_frame(window))


def _next_value(name: str, window: WindowSpec) -> Column:
    # The last argument ignores nulls and is only available in the SQL form of lead.
    return expr(f"lead({name}, 1, NULL, true)").over(window)


_RUNNING_SUM = _RunningAggregate(
    summarise=lambda name, _: F.sum(name),
    carry=lambda name, window: F.sum(name).over(_preceding_frame(window)),
    finish=lambda name, window: F.sum(name).over(_cumulative_frame(window)),
)
_PREVIOUS_VALUE = _RunningAggregate(
    summarise=lambda name, sort_key: max_by(name, when(isnotnull(name), sort_key)),
    carry=_previous_value,
    finish=_previous_value,
)
_NEXT_VALUE = _RunningAggregate(
    summarise=lambda name, sort_key: min_by(name, when(isnotnull(name), sort_key)),
    carry=_next_value,
    finish=_next_value,
)


@dataclass(frozen=True)
class SlicedWindow:
    """A window's partition keys and sort order, plus range slices for any skewed groups.

    The slices only affect load balancing, never the result. They can therefore be computed once,
    on a cheaper table with a similar distribution, and reused for several passes.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: Slices | None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Detect skewed groups and compute range boundaries that split their rows evenly.

        Args:
            keys: the partition columns; if empty, all rows form one group.
            order_by: numeric or timestamp columns to sort each group by, ascending with nulls last.
                The last column must be non-null and break all ties.
        """
        skew_condition = "true"
        num_slices = get_split_count(df.sparkSession)
        if keys:
            hot_keys = HotKeys.measure(df, keys)
            skew_condition = hot_keys.condition()
            num_slices = sum(hot_keys.pieces.values())
        slices = (
            Slices.measure(df, order_by, num_slices, skew_condition)
            if num_slices
            else None
        )
        return cls(tuple(keys), tuple(order_by), slices)

    def running(
        self,
        df: DataFrame,
        *,
        sums: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running values to ``df``. Each keyword argument maps new columns to SQL expressions.

        Args:
            sums: the sum up to and including the row.
            previous: the last non-null value before the row.
            following: the first non-null value after the row.
        """
        exprs_by_agg = {
            _RUNNING_SUM: sums,
            _PREVIOUS_VALUE: previous,
            _NEXT_VALUE: following,
        }
        aggregates = {
            name: agg for agg, columns in exprs_by_agg.items() for name in columns or {}
        }
        input_df = df.withColumns(
            {name: expr(exprs_by_agg[agg][name]) for name, agg in aggregates.items()}
        )
        sort_cols = [asc_nulls_last(name) for name in self.order]
        if self.slices is None:
            return _finalize_running_values(
                input_df, aggregates, Window.partitionBy(*self.keys).orderBy(*sort_cols)
            )

        sliced_df = self.slices.assign(input_df)
        boundary_rows = self._edge_rows(
            sliced_df.filter(self.slices.applies), aggregates
        )
        with_boundaries = union_by_name(
            sliced_df.withColumn(_BOUNDARY_COLUMN, lit(0)), boundary_rows
        )
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            _BOUNDARY_COLUMN, *sort_cols
        )
        return (
            _finalize_running_values(with_boundaries, aggregates, slice_window)
            .filter(f"{_BOUNDARY_COLUMN} = 0")
            .drop(SLICE, _BOUNDARY_COLUMN)
        )

    def _edge_rows(
        self, sliced_df: DataFrame, aggregates: Mapping[str, _RunningAggregate]
    ) -> DataFrame:
        """Build each slice's leading and trailing boundary rows, which summarize its group's other slices."""
        *leading_cols, tiebreaker = self.order
        nulls_last_sql = "".join(f"{name} IS NULL, {name}, " for name in leading_cols)
        sort_key = expr(
            f"struct({nulls_last_sql}{tiebreaker})" if leading_cols else tiebreaker
        )
        summaries = sliced_df.groupBy(*self.keys, SLICE).agg(
            *(
                agg.summarise(name, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        summary_window = slice_summary_window(self.keys)
        boundary_values = {
            name: agg.carry(name, summary_window) for name, agg in aggregates.items()
        }
        return summaries.withColumns(boundary_values).selectExpr(
            "*", f"explode(array(-1, 1)) AS {_BOUNDARY_COLUMN}"
        )


def _finalize_running_values(
    df: DataFrame, aggregates: Mapping[str, _RunningAggregate], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: agg.finish(name, window) for name, agg in aggregates.items()}
    )
