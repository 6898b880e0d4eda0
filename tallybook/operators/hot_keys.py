"""Skew detection: find the keys that have too many rows for a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallybook.operators.sizes import get_shuffle_partitions

# Use several splits per task for hot keys, so that hash partitioning balances the load.
SPLITS_PER_TASK = 8
# Cap on the total number of splits, except that a very wide shuffle still gets two per task.
SUFFICIENT_SPLITS = 8_192
BUCKETS_PER_SPLIT = 16


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed to distribute a table evenly across shuffle tasks."""
    num_partitions = get_shuffle_partitions(spark)
    return max(
        min(SPLITS_PER_TASK * num_partitions, SUFFICIENT_SPLITS), 2 * num_partitions
    )


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that contain a hot key, and the number of splits each needs.

    Attributes:
        bucket: a SQL expression for a row's bucket.
        pieces: the split count by bucket, for the buckets that need more than two splits.
    """

    bucket: str
    pieces: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys by counting rows per hash bucket.

        The number of buckets is independent of key cardinality, so this costs one scan of the key
        columns and collects a result of bounded size to the driver.
        """
        total_splits = get_split_count(df.sparkSession)
        bucket_expr = (
            f"pmod(xxhash64({', '.join(keys)}), {BUCKETS_PER_SPLIT * total_splits})"
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        bucket_sizes = dict(
            df.groupBy(expr(bucket_expr)).count().coalesce(parallelism).collect()
        )
        split_size = max(sum(bucket_sizes.values()) / total_splits, 1)
        splits = {
            bucket: math.ceil(size / split_size)
            for bucket, size in bucket_sizes.items()
        }
        return cls(
            bucket_expr,
            {bucket: count for bucket, count in splits.items() if count > 2},
        )

    def condition(self) -> str:
        """Return a SQL predicate that matches the rows in hot buckets."""
        return (
            f"{self.bucket} IN ({', '.join(map(str, self.pieces))})"
            if self.pieces
            else "false"
        )

    def pieces_of_row(self) -> Column:
        """Return the split count of each row's bucket, or 1 if the bucket is not hot."""
        if not self.pieces:
            return lit(1)
        map_entries = ", ".join(
            f"{bucket}L, {count}" for bucket, count in self.pieces.items()
        )
        return expr(f"IF({self.condition()}, map({map_entries})[{self.bucket}], 1)")
