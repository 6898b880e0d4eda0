"""Enrichment of journal entries with their transaction, account and shop.

An *enriched entry* is the raw entry plus those lookups. The archive stores it as *records*: each
``revision`` is written with ``weight`` 1, then retracted with ``weight`` -1 when it is superseded.
A *posting* is an enriched entry that has an account, normalized for metric aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from tallybook.functions.days import to_local_date
from tallybook.functions.money import AMOUNT_TYPE, coalesce_zero
from tallybook.operators.id_sets import IdSet, anti_join_ids, semi_join_ids
from tallybook.operators.joins import join_lookup
from tallybook.operators.keyed import as_weighted
from tallybook.operators.sizes import is_small, total_bytes
from tallybook.operators.stacking import union_by_name
from tallybook.rules import LEDGER_RULES, LedgerRules

ENRICHED_SCHEMA = """
    id BIGINT, transaction_id BIGINT, team_id BIGINT, account_id BIGINT, entry_time TIMESTAMP,
    debit DECIMAL(18,2), credit DECIMAL(18,2), transaction_created TIMESTAMP, account_key STRING,
    coa INT, balance_type STRING, account_team_id BIGINT, shop_id BIGINT, has_account BOOLEAN
"""
RECORD_SCHEMA = f"{ENRICHED_SCHEMA}, revision INT, weight INT"

_ACCOUNT_COLUMNS = (
    "account_key",
    "coa",
    "balance_type",
    "account_team_id",
    "has_account",
)


def filter_booked_transactions(
    transactions: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return the transactions booked after the cutoff. Their entries may take effect earlier."""
    booked = transactions.filter(col("created") > rules.cutoff)
    return booked.selectExpr("id AS transaction_id", "created AS transaction_created")


def filter_booked_entries(
    entries: DataFrame, transactions: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return the entries of transactions booked after the cutoff, without enriching them."""
    booked_ids = filter_booked_transactions(transactions, rules).select(
        "transaction_id"
    )
    return semi_join_ids(entries, booked_ids, spread="id")


def find_entries_without_transaction(
    entries: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the entries whose transaction is missing from ``transactions`` or has yet to arrive."""
    return find_orphan_entries(entries, transactions.selectExpr("id AS transaction_id"))


def find_orphan_entries(entries: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the entries whose non-null foreign key is not in the single-column ``known_ids``."""
    return anti_join_ids(
        entries.dropna(subset=known_ids.columns), known_ids, spread="id"
    )


def with_account(
    entries: DataFrame, accounts: DataFrame, measure_on: DataFrame | None = None
) -> DataFrame:
    """Left join each entry to its account.

    ``has_account`` distinguishes a missing account from one whose attributes are all null.
    See `join_lookup` for ``measure_on``.
    """
    lookup = accounts.selectExpr(
        "id AS account_id",
        "account_key",
        "coa",
        "balance_type",
        "team_id AS account_team_id",
        "id AS has_account",
    )
    # Accounts don't grow with the journal, so compute their size when Spark can't estimate it.
    lookup_bytes = (
        None
        if is_small(accounts)
        else lookup.agg(total_bytes(*lookup.columns)).first()[0]
    )
    joined = join_lookup(
        entries,
        lookup,
        ["account_id"],
        spread="id",
        how="left",
        lookup_bytes=lookup_bytes,
        measure_on=measure_on,
    )
    return joined.withColumn("has_account", col("has_account").isNotNull())


def enrich_entries(
    entries: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    transaction_shops: DataFrame | None = None,
    rules: LedgerRules = LEDGER_RULES,
    accounts_first: bool = True,
) -> DataFrame:
    """Join the entries of transactions booked after the cutoff to their lookup tables.

    If ``transaction_shops`` is given, each entry also gets its transaction's maximum ``shop_id``.
    Transactions and shops are combined first, so the journal is shuffled only once.

    Args:
        accounts_first: join the accounts before that shuffle, so account filters can be pushed
            below it. Callers that keep all accounts can pass False to shuffle narrower rows.
    """
    lookup = filter_booked_transactions(transactions, rules)
    if transaction_shops is not None:
        lookup = (
            union_by_name(lookup, transaction_shops)
            .groupBy("transaction_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("transaction_created", "shop_id")
                )
            )
            .filter("transaction_created IS NOT NULL")
        )
    if not accounts_first:
        booked_entries = join_lookup(entries, lookup, ["transaction_id"], spread="id")
        return with_account(booked_entries, accounts, measure_on=entries)
    entries_with_account = with_account(entries, accounts)
    return join_lookup(
        entries_with_account,
        lookup,
        ["transaction_id"],
        spread="id",
        measure_on=entries,
    )


def to_initial_records(enriched: DataFrame) -> DataFrame:
    """Convert enriched entries to archive records with revision 0 and weight 1."""
    return enriched.withColumns({"revision": lit(0), "weight": lit(1)})


def standing(records: DataFrame) -> DataFrame:
    """Return the records that have not been retracted. Each retracted id takes about one bit."""
    retracted_ids = IdSet.of(records.filter("weight < 0"), "id", per=["revision"])
    return retracted_ids.others(records, spread="id")


def build_correction_records(
    records: DataFrame, accounts: DataFrame, transaction_shops: DataFrame
) -> DataFrame:
    """Build a retraction and a new revision for each outdated `standing` record.

    A record is outdated if its missing account has since arrived or it now has a greater shop id.
    """
    latest_shops = transaction_shops.groupBy("transaction_id").agg(
        F.max("shop_id").alias("latest_shop")
    )
    entry_struct = struct(*records.drop("weight").columns)
    # Join the shops first, so that the shuffle happens before the ``old`` struct widens each row.
    with_shop = join_lookup(
        records, latest_shops, ["transaction_id"], spread="id", how="left"
    )
    without_account = with_shop.withColumn("old", entry_struct).drop(*_ACCOUNT_COLUMNS)
    backfilled = with_account(
        without_account, accounts, measure_on=records
    ).withColumns(
        {
            name: expr(f"IF(old.has_account, old.{name}, {name})")
            for name in _ACCOUNT_COLUMNS
        }
    )
    revised = backfilled.withColumns(
        {"shop_id": greatest("shop_id", "latest_shop"), "revision": col("revision") + 1}
    )
    changed = revised.filter(
        "has_account != old.has_account OR NOT shop_id <=> old.shop_id"
    )
    return as_weighted(changed.select("old", entry_struct.alias("new")))


def weighted_postings(
    records: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Convert records to `postings`, negating the amounts of retractions."""
    signed_amounts = {
        name: (col("weight") * col(name)).cast(AMOUNT_TYPE)
        for name in ("debit", "credit")
    }
    return postings(records, rules).withColumns(signed_amounts)


def postings(enriched: DataFrame, rules: LedgerRules = LEDGER_RULES) -> DataFrame:
    """Return the enriched entries that have an account, with null amounts replaced by 0.

    Adds ``day``, ``account`` (the key), ``to_team_id`` (the account's owner) and ``side``: 1 for
    a debit-normal account, -1 for a credit-normal one, and null if its balance type is unknown.
    """
    return enriched.filter("has_account").withColumns(
        {
            "day": to_local_date("entry_time", rules.zone),
            "account": col("account_key"),
            "to_team_id": col("account_team_id"),
            "side": expr(
                "CASE balance_type WHEN 'debit' THEN 1 WHEN 'credit' THEN -1 END"
            ),
            "debit": coalesce_zero("debit"),
            "credit": coalesce_zero("credit"),
        }
    )


def booked_postings(
    entries: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Build `postings` without the shop and booking time, which the team metrics don't need.

    Transactions are then only needed for a semi join. That takes about one bit per transaction,
    so much larger ledgers can be processed without shuffling the journal.
    """
    booked_ids = filter_booked_transactions(transactions, rules).select(
        "transaction_id"
    )
    entries_with_account = with_account(entries, accounts)
    return postings(
        semi_join_ids(
            entries_with_account, booked_ids, spread="id", measure_on=entries
        ),
        rules,
    )


def has_normal_side() -> Column:
    """Return whether an enriched entry's account has a known normal side (debit or credit)."""
    return expr("coalesce(balance_type IN ('debit', 'credit'), false)")


def is_shop_selling(rules: LedgerRules = LEDGER_RULES) -> Column:
    """Return whether an enriched entry belongs to a shop and is on a selling account."""
    return col("shop_id").isNotNull() & col("account_key").isin(*rules.selling_accounts)


def find_unusable_entries(
    enriched: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return the enriched entries excluded from at least one metric, each with its ``problem``."""
    problem = when(~col("has_account"), "no_account").otherwise("unsided_shop_entry")
    is_unusable = ~col("has_account") | (is_shop_selling(rules) & ~has_normal_side())
    return enriched.filter(is_unusable).withColumn("problem", problem)
