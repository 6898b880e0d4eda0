"""Balance readings from bank and wallet accounts, ordered by time with ties broken by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_millis

from tallybook.functions.days import to_local_date
from tallybook.functions.money import total
from tallybook.operators.keyed import latest_per_key

READING_ORDER = "struct(`at`, reading_id)"


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    return readings.dropna(subset=["account_id", "at", "amount"]).selectExpr(
        "account_id", "id AS reading_id", "team_id", "amount", "`at`"
    )


def daily_balances(readings: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return the latest reading per account and day. Days without a reading are omitted."""
    with_day = _filter_complete_readings(readings).select(
        "account_id",
        to_local_date("at", timezone).alias("day"),
        "reading_id",
        "team_id",
        "amount",
        "at",
    )
    return latest_per_key(with_day, ["account_id", "day"], READING_ORDER)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each account, regardless of its age."""
    return latest_per_key(
        _filter_complete_readings(readings), ["account_id"], READING_ORDER
    )


def team_last_balance(readings: DataFrame) -> DataFrame:
    """Sum each account's latest reading, grouped by the team on that reading."""
    return team_totals(latest_readings(readings))


def team_totals(latest_df: DataFrame) -> DataFrame:
    """Sum the `latest_readings` per team, with the most recent timestamp in epoch milliseconds."""
    return latest_df.groupBy("team_id").agg(
        unix_millis(F.max("at")).alias("ts"),
        total("amount").alias("balance"),
        count("*").alias("account_count"),
    )
