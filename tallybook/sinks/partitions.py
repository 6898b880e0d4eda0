"""Partitioning schemes for published tables, so a small batch rewrites only a few partitions."""

from datetime import date
from typing import NamedTuple

DAYS_PER_PARTITION = 7
IDS_PER_PARTITION = 1_000_000
# Id ranges wrap around at this limit, so sparse ids can't create one partition each.
MAX_ID_PARTITIONS = 16_384
HASH_PARTITIONS = 8


class Partitioning(NamedTuple):
    """A partition key column and the SQL expression that computes the partition number.

    Attributes:
        place: a SQL expression for a row's sort offset within its partition, in ``[0, width)``.
    """

    column: str
    number: str
    place: str = "0"
    width: int = 1


def partition_by_days(column: str = "day") -> Partitioning:
    """Partition into ranges of `DAYS_PER_PARTITION` days, numbered as in `get_day_partition`.

    Null dates go to partition -1, which sorts first.
    """
    return _partition_by_range(
        column, _day_number_sql(column), DAYS_PER_PARTITION, otherwise="-1"
    )


def partition_by_embedded_date(column: str) -> Partitioning:
    """Partition by the date embedded in a string key. Keys without one are hash partitioned."""
    date_sql = f"try_cast(regexp_extract({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', 0) AS DATE)"
    return _partition_by_range(
        column,
        _day_number_sql(date_sql),
        DAYS_PER_PARTITION,
        otherwise=_fallback_partition_sql(column),
    )


def get_day_partition(day: date) -> int:
    """Return the partition number of ``day`` in a table that uses `partition_by_days`."""
    return (day - date.min).days // DAYS_PER_PARTITION


def partition_by_id_range(column: str, width: int = IDS_PER_PARTITION) -> Partitioning:
    """Partition by ranges of an increasing id, which co-locates new and recently changed rows.

    The column may be a string. Non-integer values are hash partitioned.
    """
    id_sql = f"try_cast({column} AS BIGINT)"
    partition_sql = f"coalesce(pmod({id_sql} DIV {width}, {MAX_ID_PARTITIONS}), {_fallback_partition_sql(column)})"
    return Partitioning(
        column, partition_sql, f"zeroifnull(pmod({id_sql}, {width}))", width
    )


def partition_by_hash(column: str, partitions: int = HASH_PARTITIONS) -> Partitioning:
    """Hash partition into a few initial buckets, for keys with no useful ordering."""
    return Partitioning(column, f"pmod(xxhash64(string({column})), {partitions})")


def _day_number_sql(date_sql: str) -> str:
    return f"datediff({date_sql}, DATE '0001-01-01')"


def _partition_by_range(
    column: str, value_sql: str, width: int, otherwise: str
) -> Partitioning:
    partition_sql = f"coalesce({value_sql} DIV {width}, {otherwise})"
    return Partitioning(
        column, partition_sql, f"zeroifnull(pmod({value_sql}, {width}))", width
    )


def _fallback_partition_sql(column: str) -> str:
    return f"-1 - {partition_by_hash(column).number}"
