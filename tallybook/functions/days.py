"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    sequence,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the date of ``timestamp`` in the time zone ``zone``."""
    local_ts = timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(
        floor(unix_seconds(local_ts) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def date_range(start: Column, end: Column, step: str = "day") -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, stepping by day or month.

    The array is empty if ``start`` is after ``end`` or either is null.
    """
    dates = sequence(start, end, expr(f"INTERVAL 1 {step}"))
    return when(start <= end, dates).otherwise(array())
