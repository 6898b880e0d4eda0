"""Join helpers that salt skewed keys and broadcast small tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import LongType

from tallybook.operators.hot_keys import HotKeys
from tallybook.operators.sizes import (
    can_broadcast,
    can_hash_join,
    estimated_bytes,
    total_bytes,
)
from tallybook.session import materialize_with_metrics


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread: str,
    how: str = "inner",
    lookup_bytes: int | None = None,
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a lookup table with one row per key.

    The lookup is broadcast if it is small enough. Otherwise the facts of each hot key are salted
    across several tasks, and only the lookup rows for those keys are replicated.

    Args:
        keys: the join keys, which must have the same names and types on both sides.
        spread: a column of ``facts`` that varies within a key, such as the row id. The salt is
            hashed from it, so it is deterministic across task retries.
        how: ``inner``, ``left`` or ``left_semi``.
        lookup_bytes: the lookup's measured size. Defaults to Spark's estimate from its files.
        measure_on: a table with the same hot keys as ``facts`` that is cheaper to scan.
    """
    spark, keys = facts.sparkSession, list(keys)
    size_bytes = estimated_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if can_broadcast(spark, size_bytes):
        return facts.join(broadcast(lookup), keys, how)
    if can_hash_join(spark, size_bytes):
        lookup = lookup.hint("shuffle_hash")
    if facts.isStreaming:
        return facts.join(lookup, keys, how)
    hot_keys = HotKeys.measure(facts if measure_on is None else measure_on, keys)
    if not hot_keys.pieces:
        return facts.join(lookup, keys, how)
    num_salts = hot_keys.pieces_of_row()
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, probe: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` join on ``keys``."""
    probe_keys = probe.selectExpr(*(f"`{key}` AS `_probe_{key}`" for key in keys))
    join_condition = " AND ".join(f"`{key}` <=> `_probe_{key}`" for key in keys)
    return df.join(probe_keys, expr(join_condition), how)


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``updates``, plus the ``existing`` rows whose key is not in ``updates``."""
    return filter_by_keys(existing, updates, keys, "left_anti").unionByName(updates)


@dataclass(frozen=True)
class KeyProbe:
    """A batch of rows with key statistics, for efficient key lookups in a much larger table.

    Attributes:
        rows: the materialized batch.
        in_range: a predicate for whether the first key is within the batch's min/max range. It is
            pushed down to the scan, which skips most of a table that is sorted by that key.
        is_small: whether the keys can be broadcast, which avoids shuffling the table.
        partitions: the table partitions that the keys map to, if the keys determine the partition.
        is_by_id: whether the key is a single bigint column with no nulls in the batch.
    """

    rows: DataFrame
    keys: Sequence[str]
    in_range: Column
    is_small: bool
    row_count: int
    partitions: frozenset[int] | None
    is_by_id: bool

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        partition: str | None = None,
        staged: bool = False,
    ) -> Self:
        """Materialize ``df``, which must have unique keys, and collect key statistics in one pass.

        Args:
            partition: a SQL expression for a row's partition number.
            staged: whether ``df`` is read directly from files, and so needs no materialization.
        """
        first_key = col(keys[0])
        key_type = df.schema[keys[0]].dataType
        aggs = {
            "low": F.min(first_key).cast("string"),
            "high": F.max(first_key).cast("string"),
            "size": total_bytes(*keys),
            "count": count("*"),
            "nulls": count_if(first_key.isNull()),
            "partitions": collect_set(expr(partition or "0")),
        }
        if staged:
            materialized = df
            metrics = dict(zip(aggs, df.agg(*aggs.values()).first()))
        else:
            materialized, metrics = materialize_with_metrics(df, **aggs)
        low = lit(metrics["low"]).cast(key_type)
        high = lit(metrics["high"]).cast(key_type)
        in_range = first_key.between(low, high) | first_key.isNull()
        is_small = can_broadcast(df.sparkSession, metrics["size"])
        partitions = frozenset(metrics["partitions"]) if partition else None
        is_by_id = len(keys) == 1 and key_type == LongType() and not metrics["nulls"]
        return cls(
            materialized,
            keys,
            in_range,
            is_small,
            metrics["count"],
            partitions,
            is_by_id,
        )

    def matches(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the batch."""
        return filter_by_keys(
            table.filter(self.in_range), self._wanted(), self.keys, "left_semi"
        )

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the batch."""
        return filter_by_keys(table, self._wanted(), self.keys, "left_anti")

    def candidates(self, table: DataFrame) -> DataFrame:
        """Return a superset of `matches`, applying only the filters that need no shuffle."""
        return self.matches(table) if self.is_small else table.filter(self.in_range)

    def _wanted(self) -> DataFrame:
        # Choose the join hint by measured size, since Spark underestimates highly compressed files.
        return self.rows.select(*self.keys).hint(
            "broadcast" if self.is_small else "merge"
        )
