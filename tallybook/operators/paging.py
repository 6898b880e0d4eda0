"""Incremental reads and keyset pagination of append-only tables with an increasing id."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallybook.operators.id_sets import pack_ids, unpack_ids
from tallybook.operators.ordered import SlicedWindow
from tallybook.session import materialize

# Approximate upper limit on the number of ranges used to cover a batch's ids.
MAX_COVERING_RANGES = 32
# Fan-out of the nested range predicate: the ranges, or groups of ranges, tested at each level.
RANGES_PER_LEVEL = 8


def filter_id_range(
    df: DataFrame,
    after_id: int | None,
    through_id: int | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Return rows with ``after_id < id_col <= through_id``. None leaves that end unbounded."""
    if after_id is not None:
        df = df.filter(col(id_col) > after_id)
    if through_id is not None:
        df = df.filter(col(id_col) <= through_id)
    return df


def get_next_load(
    df: DataFrame,
    after_id: int | None,
    through_id: int | None = None,
    id_col: str = "id",
) -> tuple[DataFrame, int | None]:
    """Return the current rows of `filter_id_range` and the cursor to store after processing them.

    The load is bounded by that cursor, so rows appended to a live source in the meantime are left
    for the next load.
    """
    max_id = (
        filter_id_range(df, after_id, through_id, id_col).agg(F.max(id_col)).first()[0]
    )
    if max_id is None:
        return df.limit(0), after_id
    return filter_id_range(df, after_id, max_id, id_col), max_id


def compute_load_bounds(
    df: DataFrame, num_loads: int, id_col: str = "id"
) -> list[int | None]:
    """Return the upper bounds of ``num_loads`` equal-width ranges. The last is None (unbounded)."""
    if num_loads < 1:
        raise ValueError("there must be at least one load")
    low, high = (bound or 0 for bound in df.agg(F.min(id_col), F.max(id_col)).first())
    return [*(low + (high - low) * i // num_loads for i in range(1, num_loads)), None]


def find_covering_ranges(
    df: DataFrame,
    column: str,
    since: str | None = None,
    count: int = MAX_COVERING_RANGES,
) -> list[tuple[int, int]]:
    """Return a few tight ranges that together cover every value of an integer column.

    Unlike a single min-max range, they stay narrow when there are outliers.

    Args:
        since: an optional lower-bound column. Each row then represents all values from ``since``
            through ``column``.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    bucket_width = (high - low) // count + 1
    buckets = df.dropna(subset=[column]).groupBy(expr(f"{column} DIV {bucket_width}"))
    bucket_bounds = buckets.agg(F.min(since or column), F.max(column))
    return sorted((low, high) for _, low, high in bucket_bounds.collect())


def in_ranges(column: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return whether a column is in any of ``ranges``. Pushed down to Parquet and JDBC scans."""
    return expr(_build_range_predicate(column, sorted(ranges)) if ranges else "false")


def _build_range_predicate(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a nested predicate from sorted ranges. Each group's bounds short-circuit its checks."""
    group_size = math.ceil(len(ranges) / RANGES_PER_LEVEL)
    predicates = []
    for group in batched(ranges, group_size):
        bounds = f"{column} >= {group[0][0]}L AND {column} <= {max(high for _, high in group)}L"
        predicates.append(
            f"{bounds} AND ({_build_range_predicate(column, group)})"
            if group[1:]
            else bounds
        )
    return " OR ".join(f"({predicate})" for predicate in predicates)


def with_cursor(df: DataFrame, cursor: int | None) -> DataFrame:
    """Add a job's cursor as the ``cursor_id`` column."""
    return df.withColumn("cursor_id", lit(cursor).cast("bigint"))


def with_page_numbers(df: DataFrame, page_size: int) -> DataFrame:
    """Add a 1-based ``page_no`` for pages of ``page_size`` rows, ordered by ascending id."""
    numbered = SlicedWindow.measure(df, [], ["id"]).running(df, sums={"page_no": "1"})
    return numbered.withColumn("page_no", expr(f"(page_no - 1) DIV {page_size} + 1"))


def get_keyset_page(df: DataFrame, after_id: int | None, page_size: int) -> DataFrame:
    """Return the next ``page_size`` rows after ``after_id``, ordered by id."""
    return filter_id_range(df, after_id).orderBy("id").limit(page_size)


def compute_page_bounds(df: DataFrame, page_size: int) -> DataFrame:
    """Compute the id range and row count of each page, so that pages can be read in parallel.

    The input rows are never sorted. Their ids are packed into bitmap words and counted per word,
    and only the words that span a page boundary are unpacked.
    """
    id_bounds = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    words = materialize(pack_ids(df, "id", *id_bounds, F.count("*").alias("row_count")))
    cumulative_counts = (
        SlicedWindow.measure(words, [], ["word"])
        .running(words, sums={"rows_through": "row_count"})
        .withColumn("rows_before", expr("rows_through - row_count"))
    )
    is_single_page = expr(
        f"rows_before DIV {page_size} = (rows_through - 1) DIV {page_size}"
    )
    single_page_words = cumulative_counts.filter(is_single_page).select(
        "rows_before", "first_id", "last_id", "row_count"
    )
    unpacked_ids = unpack_ids(cumulative_counts.filter(~is_single_page)).selectExpr(
        "rows_before + place AS rows_before",
        "id AS first_id",
        "id AS last_id",
        "1 AS row_count",
    )
    return _aggregate_pages(single_page_words.unionByName(unpacked_ids), page_size)


def _aggregate_pages(id_ranges: DataFrame, page_size: int) -> DataFrame:
    """Aggregate id ranges into pages. A full page's last id is the next page's ``after_id``."""
    ends_page = f"(rows_before + row_count) % {page_size} = 0"
    exploded = id_ranges.selectExpr(
        "*", f"explode(IF({ends_page}, array(0, 1), array(0))) AS ahead"
    )
    pages = exploded.groupBy(
        expr(f"rows_before DIV {page_size} + 1 + ahead AS page_no")
    ).agg(
        expr("max(last_id) FILTER (WHERE ahead = 1) AS after_id"),
        expr("min(first_id) FILTER (WHERE ahead = 0) AS first_id"),
        expr("max(last_id) FILTER (WHERE ahead = 0) AS last_id"),
        expr("sum(row_count) FILTER (WHERE ahead = 0) AS row_count"),
    )
    return pages.filter("row_count > 0")
