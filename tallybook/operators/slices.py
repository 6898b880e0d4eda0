"""Range partitioning of ordered rows into contiguous slices that can be processed in parallel."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lead

from tallybook.operators.hot_keys import get_split_count
from tallybook.operators.keyed import latest_per_key
from tallybook.operators.sizes import estimated_bytes, is_small

# The column that holds a row's slice id. Slices are numbered from 0 in sort order.
SLICE = "_slice"

# Approximate maximum sample size for choosing split points. A single task merges the quantile
# sketches, so this keeps its input from growing with the table. Every row is still given a slice.
MAX_POSITIONS = 2_000_000
# Target file bytes per slice when slicing a whole table, for tables of up to 200 TB.
SLICE_BYTES = 1024**3
MAX_SLICES = 200_000

# Sentinel for null, so that nulls sort after every non-null value.
_LAST = 1e300


class _SliceAxis(NamedTuple):
    """The bucket boundaries of one sort column.

    Attributes:
        point: a SQL expression that casts the column to a number.
        splits: the bucket boundaries, from minus to plus infinity.
        crowded: the hot values, which have more rows than fit in a slice. Each has its own bucket.
    """

    point: str
    splits: list[float]
    crowded: list[float]

    @classmethod
    def at_quantiles(cls, value_expr: str, quantiles: list[float]) -> Self:
        hot_values = sorted(
            value for value, count in Counter(quantiles).items() if count > 1
        )
        boundaries = {
            *quantiles,
            *(math.nextafter(value, math.inf) for value in hot_values),
        }
        return cls(
            value_expr, [-math.inf, *sorted(boundaries or {0.0}), math.inf], hot_values
        )

    def is_crowded(self) -> str:
        values = ", ".join(f"{value!r}D" for value in self.crowded)
        return f"{self.point} IN ({values})" if values else "false"


@dataclass(frozen=True)
class Slices:
    """Contiguous ranges of a sort order with approximately equal row counts.

    The boundaries are fixed values, so a row is assigned to the same slice in every pass and on
    task retry. The partitions of ``repartitionByRange`` give no such guarantee.

    Attributes:
        applies: a SQL predicate that selects the rows to slice. All other rows are in slice 0.
    """

    applies: str
    axes: tuple[_SliceAxis, ...]

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        order_cols: Sequence[str],
        count: int,
        predicate: str = "true",
    ) -> Self:
        """Compute boundaries for about ``count`` slices over numeric or timestamp sort columns."""
        value_exprs = [f"coalesce(double({name}), {_LAST}D)" for name in order_cols]
        sort_keys = rows.filter(predicate).selectExpr(*value_exprs).toDF(*order_cols)
        if not is_small(sort_keys) and (row_count := sort_keys.count()) > MAX_POSITIONS:
            sort_keys = sort_keys.sample(fraction=MAX_POSITIONS / row_count, seed=0)
        probabilities = [i / count for i in range(count + 1)]
        quantiles = sort_keys.approxQuantile(
            list(order_cols), probabilities, relativeError=0.25 / count
        )
        return cls(
            predicate, tuple(map(_SliceAxis.at_quantiles, value_exprs, quantiles))
        )

    def crowded(self) -> str | None:
        """Return a SQL predicate for the first sort column's hot values, or None if it has none."""
        return self.axes[0].is_crowded() if self.axes[0].crowded else None

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column. Later sort columns only split the hot values of earlier ones."""
        columns = rows.columns
        slice_expr = "0L"
        split_predicate = self.applies
        for i, axis in enumerate(self.axes):
            value_col = f"_point_{i}"
            bucket_col = f"_stretch_{i}"
            bucketizer = Bucketizer(
                splits=axis.splits, inputCol=value_col, outputCol=bucket_col
            )
            rows = bucketizer.transform(
                rows.selectExpr("*", f"{axis.point} AS {value_col}")
            )
            slice_expr = f"({slice_expr}) * {len(axis.splits)} + IF({split_predicate}, bigint({bucket_col}), 0)"
            split_predicate = f"{split_predicate} AND {axis.is_crowded()}"
        return rows.selectExpr(
            *(f"`{name}`" for name in columns), f"{slice_expr} AS {SLICE}"
        )

    def carry_forward(
        self, versions: DataFrame, position: str, *keys: str
    ) -> DataFrame:
        """Return sliced ``versions``, plus a copy in each later slice that starts while valid.

        A version is valid until the next one with the same ``keys``. Unioned with other rows, the
        result turns an as-of join into a window within each slice. The slices must be ordered by
        the single column ``position``.
        """
        (axis,) = self.axes
        last_slice = len(axis.splits) - 2
        copies = (
            latest_per_key(versions, [*keys, SLICE], position)
            .withColumn(
                "_until",
                lead(SLICE, default=last_slice).over(slice_summary_window(keys)),
            )
            .filter(f"{SLICE} < _until")
            .withColumn(SLICE, expr(f"explode(sequence({SLICE} + 1, _until))"))
        )
        return versions.union(copies.drop("_until"))


def get_slice_count(rows: DataFrame) -> int:
    """Return the number of slices for a whole table, based on parallelism and table size."""
    size_bytes = estimated_bytes(rows)
    # Spark reports Long.MaxValue as the size when it has no statistics.
    count_by_size = (
        min(size_bytes // SLICE_BYTES, MAX_SLICES) if size_bytes < 2**60 else 0
    )
    return max(get_split_count(rows.sparkSession), count_by_size)


def slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over one summary row per group and slice, so its partitions stay small."""
    # Without keys there is a single group, so partition by an expression that is always false.
    return Window.partitionBy(*keys or [col(SLICE) < 0]).orderBy(SLICE)
