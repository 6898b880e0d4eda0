"""Table size estimates and size checks for choosing a join strategy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length, zeroifnull

# A hash join can't spill, so it is chosen only if the build side is at most this size per task.
# The limit leaves headroom for rows that are ten times larger in memory than on disk.
HASH_TABLE_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses to plan joins on ``df``, based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def total_bytes(*columns: str) -> Column:
    """Return an aggregate expression for the approximate in-memory bytes of ``columns``."""
    return zeroifnull(
        F.sum(octet_length(concat_ws("", *columns)) + 8 * (len(columns) + 1))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def can_hash_join(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether each partition fits in memory when ``size_bytes`` is shuffled evenly."""
    return size_bytes <= HASH_TABLE_BYTES * get_shuffle_partitions(spark)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast, based only on its estimated size."""
    return can_broadcast(df.sparkSession, estimated_bytes(df))
