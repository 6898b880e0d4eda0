"""Divide a table's partitions into splits of bounded size.

Every row has a *position*. Its integer part is the partition number, and its fractional part orders
rows by day or id within the partition and then by a hash of their keys. A split extends from its
start position to the next split or the end of the partition. This co-locates adjacent days and ids
while still allowing a single day or team to be spread across any number of splits.

A split is labelled by its start: ``12`` for the first in partition 12, ``12_<slot>`` for the rest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from tallybook.sinks.partitions import Partitioning

TARGET_SPLIT_BYTES = 256 * 1024 * 1024
# The column that holds each row's split label.
PART_COLUMN = "part_no"

# Fractional parts are multiples of one slot, so every position is exact as a double.
_SLOTS_PER_PARTITION = 2**32


@dataclass(frozen=True)
class PartitionSplits:
    """The start positions of a table's splits. Every partition boundary also starts a split.

    Attributes:
        keys: SQL expressions for the table's keys.
    """

    partitioning: Partitioning
    keys: Sequence[str]
    starts: frozenset[float]

    @property
    def cuts(self) -> list[float]:
        """The split points that fall strictly inside a partition, in ascending order."""
        return sorted(start for start in self.starts if not start.is_integer())

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add each row's split label as `PART_COLUMN`."""
        partition_number = expr(self.partitioning.number)
        split_points = self.cuts
        if not split_points:
            return df.withColumn(PART_COLUMN, partition_number.cast("string"))
        bucketizer = Bucketizer(
            splits=[-math.inf, *split_points, math.inf],
            inputCol="_at",
            outputCol="_cuts",
        )
        bucketed_df = bucketizer.transform(df.withColumn("_at", self._position()))
        lower_bound = expr(
            f"get(array({', '.join(f'{point!r}D' for point in split_points)}), int(_cuts) - 1)"
        )
        slot = when(
            lower_bound > partition_number,
            ((lower_bound - partition_number) * _SLOTS_PER_PARTITION).cast("bigint"),
        )
        return bucketed_df.withColumn(
            PART_COLUMN, concat_ws("_", partition_number, slot)
        ).drop("_at", "_cuts")

    def labels_of(self, df: DataFrame) -> set[str]:
        """Return the labels of the splits that the rows of ``df`` fall into."""
        return {
            label
            for (label,) in self.labelled(df).select(PART_COLUMN).distinct().collect()
        }

    def split(self, df: DataFrame, num_splits: int) -> Self:
        """Return a copy with extra starts that divide ``df`` into ``num_splits`` similar sizes."""
        probabilities = [i / num_splits for i in range(1, num_splits)]
        positions_df = df.select(self._position().alias("at"))
        quantiles = positions_df.approxQuantile(
            "at", probabilities, relativeError=0.1 / num_splits
        )
        return replace(self, starts=self.starts.union(quantiles))

    def _position(self) -> Column:
        _, partition_sql, offset_sql, width = self.partitioning
        hash_sql = f"pmod(xxhash64({', '.join(self.keys)}), {_SLOTS_PER_PARTITION})"
        return expr(
            f"{partition_sql} + (({offset_sql} * {_SLOTS_PER_PARTITION} + {hash_sql}) DIV {width}) / {_SLOTS_PER_PARTITION}D"
        )


def get_split_partition(label: str) -> int:
    """Return the number of the partition that a split belongs to."""
    return int(label.partition("_")[0])


def start_of(label: str) -> float:
    """Return the start position of a split."""
    return (
        get_split_partition(label)
        + int(label.partition("_")[2] or 0) / _SLOTS_PER_PARTITION
    )
