"""Debit, credit and balance aggregates of postings at each reporting grain.

Every measure is a fixed-size, mergeable aggregate. Partial aggregation therefore reduces a hot team
or account to one row per task before the shuffle, and the same functions work on a stream in
update mode.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallybook.functions.money import TOTAL_TYPE
from tallybook.operators.ledger.journal import is_shop_selling, has_normal_side
from tallybook.rules import LEDGER_RULES, LedgerRules

_NET_BALANCE = f"CAST(sum(debit) - sum(credit) AS {TOTAL_TYPE})"
# Accounts that share a key can have different normal sides; use the latest non-null side by id.
_SIGNED_BALANCE = f"CAST(coalesce(max_by(side, IF(side IS NULL, NULL, id)) * {_NET_BALANCE}, 0) AS {TOTAL_TYPE})"
_LAST_ENTRY = (
    "max(id) AS last_entry_id",
    "unix_millis(max_by(entry_time, id)) AS last_updated",
)

_DIMENSIONS = {
    "day": "DATE",
    "team_id": "BIGINT",
    "to_team_id": "BIGINT",
    "shop_id": "BIGINT",
}

# Grain definitions for `explode_grains`: (dimensions, `account` expression, filter condition).
_GRAINS = {
    "team_account": (["team_id"], "account", "true"),
    "team_coa": (["team_id"], "string(coa)", "true"),
    "day_team_account": (["day", "team_id"], "account", "true"),
    "day_team_account_toteam": (["day", "team_id", "to_team_id"], "account", "true"),
    "day_team_group": (
        ["day", "team_id"],
        "account_group",
        "account_group IS NOT NULL",
    ),
    "day_shop_account": (["day", "shop_id"], "account", "counts_for_shop"),
    "shop_account": (["shop_id"], "account", "counts_for_shop"),
    "day_team_shop_account": (["day", "team_id", "shop_id"], "account", "true"),
}
_GRAIN_COLUMNS = (*_DIMENSIONS, "account", "coa", "account_group", "counts_for_shop")
SHOP_GRAINS = tuple(
    metric for metric, (dimensions, _, _) in _GRAINS.items() if "shop_id" in dimensions
)
# These grains mix debit- and credit-normal accounts, so their balance is always debit minus credit.
UNSIGNED_GRAINS = ("team_coa", "day_team_group")


def _aggregate_movement(
    postings: DataFrame, keys: list[str], balance_sql: str, *extra_measures: str
) -> DataFrame:
    measures = [
        "sum(debit) AS debit",
        "sum(credit) AS credit",
        f"{balance_sql} AS balance",
        *extra_measures,
    ]
    return postings.groupBy(*keys).agg(*map(expr, measures))


def account_group(rules: LedgerRules = LEDGER_RULES) -> Column:
    """Return 'all_cash_account' for cash accounts, 'all_stock' for stock accounts, else null."""
    account = col("account")
    cash_group = when(account.isin(*rules.cash_accounts), "all_cash_account")
    return cash_group.when(account.isin(*rules.stock_accounts), "all_stock")


def daily_team_account(postings: DataFrame) -> DataFrame:
    """Aggregate movement per day, team and account, with the id of the last entry included."""
    return _aggregate_movement(
        postings, ["day", "team_id", "account"], _SIGNED_BALANCE, _LAST_ENTRY[0]
    )


def daily_team_to_team_account(postings: DataFrame) -> DataFrame:
    """Aggregate movement per day, team and account, split by the team that owns the account."""
    return _aggregate_movement(
        postings, ["day", "team_id", "account", "to_team_id"], _SIGNED_BALANCE
    )


def team_account_totals(postings: DataFrame) -> DataFrame:
    """Aggregate each team's totals per account key (kind 'key') and chart-of-accounts code ('coa').

    A code can mix debit- and credit-normal accounts, so its balance is always debit minus credit.
    """
    stacked = postings.selectExpr(
        "* EXCEPT (account)",
        "stack(2, 'key', account, 'coa', string(coa)) AS (kind, account)",
    )
    return _aggregate_movement(
        stacked,
        ["team_id", "kind", "account"],
        f"IF(kind = 'coa', {_NET_BALANCE}, {_SIGNED_BALANCE})",
    )


def daily_cash_flow(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Aggregate movement per day, team and cash account."""
    cash_postings = postings.filter(col("account").isin(*rules.cash_accounts))
    return _aggregate_movement(
        cash_postings, ["day", "team_id", "account"], _SIGNED_BALANCE
    )


def daily_cash_and_stock(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Aggregate debit minus credit per day, team and account group (cash or stock)."""
    asset_postings = postings.filter(
        col("account").isin(*rules.cash_accounts, *rules.stock_accounts)
    )
    with_group = asset_postings.withColumn("account_group", account_group(rules))
    return _aggregate_movement(
        with_group, ["day", "team_id", "account_group"], _NET_BALANCE
    )


def daily_shop_account(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Aggregate movement per day, shop and selling account, skipping postings with no normal side."""
    selling_postings = postings.filter(is_shop_selling(rules) & has_normal_side())
    return _aggregate_movement(
        selling_postings, ["day", "shop_id", "account"], _SIGNED_BALANCE
    )


def daily_shop_totals_with_skipped(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Compute the `daily_shop_account` rows plus one row per skipped posting, in a single pass.

    ``unsided_id`` is the skipped posting's id, and null in the daily rows.
    """
    selling_postings = postings.filter(is_shop_selling(rules))
    flagged = selling_postings.withColumn(
        "unsided_id", when(~has_normal_side(), col("id"))
    )
    return _aggregate_movement(
        flagged, ["unsided_id", "day", "shop_id", "account"], _SIGNED_BALANCE
    )


def shop_last_updated(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return the highest posting id per shop and selling account, with its time in epoch millis."""
    selling_postings = postings.filter(is_shop_selling(rules) & has_normal_side())
    return selling_postings.groupBy("shop_id", "account").agg(*map(expr, _LAST_ENTRY))


def with_grain_columns(
    postings: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Add the derived `grain_columns` that postings don't already have."""
    return postings.withColumns(
        {
            "account_group": account_group(rules),
            "counts_for_shop": is_shop_selling(rules) & has_normal_side(),
        }
    )


def grain_columns(grains: Iterable[str]) -> list[str]:
    """Return the columns needed to group and filter postings at the given grains."""
    referenced = set()
    for dimensions, account_sql, filter_sql in (_GRAINS[metric] for metric in grains):
        referenced.update(dimensions, re.findall(r"\w+", f"{account_sql} {filter_sql}"))
    return [name for name in _GRAIN_COLUMNS if name in referenced]


def explode_grains(
    df: DataFrame, grains: Iterable[str], *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one row per given grain that applies to it, labeled by ``metric``.

    ``df`` must contain the `grain_columns`. Dimensions that a grain doesn't use are null.
    """
    grain_structs = ", ".join(
        _grain_struct_sql(metric, *_GRAINS[metric]) for metric in grains
    )
    return df.selectExpr(*passthrough_cols, f"inline(array({grain_structs}))").filter(
        "counts"
    )


def _grain_struct_sql(
    metric: str, dimensions: list[str], account_sql: str, filter_sql: str
) -> str:
    dimensions_sql = ", ".join(
        name if name in dimensions else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _DIMENSIONS.items()
    )
    return f"struct('{metric}' AS metric, {dimensions_sql}, {account_sql} AS account, {filter_sql} AS counts)"
