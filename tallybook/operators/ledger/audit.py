"""Data quality checks on the journal: invalid entries and unbalanced transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from tallybook.functions.money import net, total
from tallybook.operators.id_sets import semi_join_ids
from tallybook.operators.joins import join_lookup
from tallybook.operators.ledger.journal import (
    filter_booked_transactions,
    has_normal_side,
    with_account,
)
from tallybook.operators.stacking import union_by_name
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import materialize

# Maps each problem name to the SQL predicate that detects it.
PROBLEM_CONDITIONS = {
    "no_transaction": "has_transaction IS NULL",
    "undated_transaction": "has_transaction AND created IS NULL",
    "no_account": "NOT has_account",
    "unknown_balance_type": "has_account AND NOT sided",
    "no_team": "team_id IS NULL",
    "no_entry_time": "entry_time IS NULL",
    "no_amount": "debit IS NULL AND credit IS NULL",
    "no_shop": "selling AND last_shop IS NULL",
    "several_shops": "selling AND first_shop < last_shop",
}


def find_journal_problems(
    entries: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    transaction_shops: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Return one row per entry and detected ``problem``, regardless of the cutoff."""
    known_transactions = transactions.selectExpr(
        "id AS transaction_id", "true AS has_transaction", "created"
    )
    transaction_lookup = (
        union_by_name(known_transactions, transaction_shops)
        .groupBy("transaction_id")
        .agg(
            F.max("has_transaction").alias("has_transaction"),
            F.max("created").alias("created"),
            F.min("shop_id").alias("first_shop"),
            F.max("shop_id").alias("last_shop"),
        )
    )
    entries_with_account = with_account(entries, accounts).withColumns(
        {
            "sided": has_normal_side(),
            "selling": col("account_key").isin(*rules.selling_accounts),
        }
    )
    enriched = join_lookup(
        entries_with_account,
        transaction_lookup,
        ["transaction_id"],
        spread="id",
        how="left",
        measure_on=entries,
    )
    problems = array(
        *(
            expr(f"IF({condition}, '{name}', NULL)")
            for name, condition in PROBLEM_CONDITIONS.items()
        )
    )
    invalid_entries = enriched.filter(" OR ".join(PROBLEM_CONDITIONS.values()))
    exploded = invalid_entries.select(
        *entries.columns, explode(problems).alias("problem")
    )
    return exploded.filter("problem IS NOT NULL")


def find_unbalanced_transactions(
    entries: DataFrame, transactions: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return transactions whose debits and credits differ, with a count of their duplicate lines.

    The journal is aggregated per transaction first, so only the lines of the few unbalanced
    transactions have to be deduplicated.
    """
    sums = (total(side).alias(side) for side in ("debit", "credit"))
    totals = entries.groupBy("transaction_id").agg(
        count("*").alias("entry_count"), *sums
    )
    booked = filter_booked_transactions(transactions, rules)
    unbalanced = materialize(
        totals.filter("debit != credit").join(booked, "transaction_id")
    )
    lines = semi_join_ids(entries, unbalanced.select("transaction_id"), spread="id")
    distinct_line_counts = lines.drop("id").distinct().groupBy("transaction_id").count()
    return unbalanced.join(distinct_line_counts, "transaction_id").select(
        "transaction_id",
        col("transaction_created").alias("created"),
        "entry_count",
        expr("entry_count - count AS repeated_entries"),
        "debit",
        "credit",
        net("debit", "credit").alias("difference"),
    )
