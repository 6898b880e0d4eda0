"""DataFrame utilities shared by the corpus operators: scratch tables, ids and prefix sums."""

import sys
from collections.abc import Sequence
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from tallybook.files import Folder
from tallybook.operators.joins import join_lookup
from tallybook.session import new_work_dir, session_settings, get_shared_dir

# Shuffle files are no longer needed once the table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet and return the table at ``path``."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, mode=mode, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory so that it survives executor loss."""
    return write_table(df, new_work_dir(df.sparkSession, label))


def one_file_per_core(df: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame to one partition per core to avoid writing many small files."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


class ScratchDir:
    """Context manager for a temporary directory under the shared directory, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._shared = Folder(spark, get_shared_dir(spark))
        self._name = self._shared.draft_name(label)
        self._paths = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._shared.discard(self._name)

    def path(self) -> str:
        """Return a new unique path inside the directory."""
        self._paths += 1
        return self._shared / f"{self._name}/{self._paths}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains readable until the context exits."""
        return write_table(df, self.path())

    def slim_table(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow DataFrame, coalescing it first with `one_file_per_core`."""
        return self.table(one_file_per_core(df))

    def gathered_table(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow DataFrame that is expensive to compute.

        Unlike `slim_table`, this keeps upstream parallelism. Only the result is shuffled, to
        rebalance it into reasonably sized files.
        """
        return self.table(df.hint("rebalance"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators whose results are looked up by that key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_by``
    value is kept, with ties broken by the other columns. If the keys are already unique, this
    costs one scan of the key column and the full rows are not shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("times")).filter("times > 1").isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(order_by, to_json(row_struct)))
    return df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the corpus, regardless of file size.

    Positions and ids compress so well that Spark would greatly underestimate their size.
    """
    return df.hint("merge")


def salted_lookup_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Apply `join_lookup` to a lookup table that grows with the corpus. Reads ``facts`` twice."""
    hinted_lookup = hint_merge_join(lookup)
    return join_lookup(
        facts, hinted_lookup, keys, spread=spread, how=how, lookup_bytes=sys.maxsize
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_into_id_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches by ascending ``doc_id``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = sorted(
        set(df.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )
    batches = []
    for upper_bound in upper_bounds[:-1]:
        batches.append(df.filter(col("doc_id") <= upper_bound))
        df = df.filter(col("doc_id") > upper_bound)
    return [*batches, df]


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col``. ``order_by`` must have no ties.

    Rows are range-partitioned, each partition is summed independently, and only the partition
    totals are collected. Range partitioning reads ``df`` twice, so it should be cheap to compute.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = checkpoint_to_storage(partitioned, "ranges")
    totals = dict(partitioned.groupBy("range").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{total}L' for total in offsets)})[range]")
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = offset + zeroifnull(F.sum(value_col).over(window))
    return partitioned.withColumn("before", prefix_sum).drop("range")
