"""Exact money arithmetic. Amounts are decimals, so sums never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, format_number, lit, translate

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def coalesce_zero(amount: Column | str, money_type: str = AMOUNT_TYPE) -> Column:
    """Replace a null ``amount`` with 0 and cast it to ``money_type``."""
    return coalesce(amount, lit(0)).cast(money_type)


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount), TOTAL_TYPE)


def sum_or_null(amount: Column | str) -> Column:
    """Sum ``amount``, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def net(left_col: str, right_col: str) -> Column:
    """Subtract the money column ``right_col`` from ``left_col``; null if either is null."""
    return expr(f"CAST({left_col} - {right_col} AS {TOTAL_TYPE})")


def format_rupiah(amount: Column) -> Column:
    """Format ``amount`` with '.' as thousands separator and ',' before two decimals: -1.234,50."""
    return translate(format_number(amount.cast("decimal(38,2)"), 2), ",.", ".,")
