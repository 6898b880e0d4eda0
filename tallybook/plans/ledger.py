"""Queries on team and shop ledgers."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybook.jobs import ledger_tables, stat_tables
from tallybook.jobs.backlog import (
    INVENTORY_PAGING,
    JOURNAL_PAGING,
    inventory_loads,
    journal_loads,
)
from tallybook.jobs.journal_archive import JournalArchive
from tallybook.jobs.live_export import LedgerCheckpoint, export_live_metrics
from tallybook.jobs.quarantine import validate_daily_shop_movements, validate_journal
from tallybook.operators import paging
from tallybook.operators.id_sets import anti_join_ids, semi_join_ids
from tallybook.operators.keyed import KeyedMetric, compute_keyed_metric
from tallybook.operators.ledger import (
    activity,
    audit,
    closing,
    journal,
    metrics,
    readings,
    statements,
)
from tallybook.operators.stacking import union_by_name
from tallybook.operators.steps import Chain, Check, Step
from tallybook.plans.inputs import (
    LAST_DAY,
    LAST_MONTH,
    NUM_LOADS,
    create_target,
    read_postings,
    read_postings_with_shop,
    read_postings_with_transaction,
    read_table,
)
from tallybook.rules import LEDGER_RULES, PAYABLE, RECEIVABLE
from tallybook.session import new_work_dir
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import FolderSource
from tallybook.streaming import ledger as streams
from tallybook.streaming.inventory import inventory_archive
from tallybook.streaming.matching import read_entry_states, stream_entry_matching
from tallybook.streaming.runner import CATCH_UP

LAST_EXPORT = datetime(2026, 4, 24, 6, tzinfo=UTC)
TEAM_SHOP_CODE_TOTALS = KeyedMetric(
    index=("team_id", "shop_id", "coa"),
    accumulated={"debit": "debit", "credit": "credit", "entry_count": "1"},
    overwritten={
        "last_entry_time": "entry_time",
        "last_transaction_id": "transaction_id",
    },
)


def _rewrite_account_key_step(name: str, key: str) -> Step:
    return Step(name, lambda entries: entries.withColumn("account_key", expr(key)))


TIDY_ACCOUNTS = (
    _rewrite_account_key_step(
        "lower_case",
        f"translate(account_key, '{ascii_uppercase}', '{ascii_lowercase}')",
    ),
    _rewrite_account_key_step(
        "wallet_is_cash", "IF(account_key = 'shopeepay', 'cash', account_key)"
    ),
    Step(
        "complete",
        lambda df: df.dropna(subset=["team_id", "entry_time", "account_key"]),
    ),
    Check("is_dated", "entry_time IS NOT NULL"),
)


def daily_team_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's daily debit, credit and net movement per account."""
    return metrics.daily_team_account(read_postings(spark, data_dir)).drop(
        "last_entry_id"
    )


def daily_team_to_team_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's daily movement per account, grouped by the team that owns the account."""
    return metrics.daily_team_to_team_account(read_postings(spark, data_dir))


def team_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's totals per account key and per chart-of-accounts code."""
    return metrics.team_account_totals(read_postings(spark, data_dir))


def daily_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's daily inflow and outflow per cash account."""
    return metrics.daily_cash_flow(read_postings(spark, data_dir))


def daily_cash_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's daily movement, rolled up into a cash total and a stock total."""
    return metrics.daily_cash_and_stock(read_postings(spark, data_dir))


def daily_shop_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's daily movement per selling account.

    Entries without a debit or credit balance type are quarantined.
    """
    return validate_daily_shop_movements(
        FolderSource(spark, data_dir), create_target(spark, "shop-accounts")
    )


def shop_closing_balance(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Return each shop's daily closing balance per selling account, including inactive days."""
    return closing.closing_balances(daily_shop_account(spark, data_dir), as_of)


def shop_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the last entry to arrive for each shop and selling account."""
    return metrics.shop_last_updated(read_postings_with_shop(spark, data_dir))


def custom_keyed_metric(
    spark: SparkSession, data_dir: str, metric: KeyedMetric = TEAM_SHOP_CODE_TOTALS
) -> DataFrame:
    """Compute a user-defined metric over postings, by default per team, shop and account code."""
    return compute_keyed_metric(read_postings_with_shop(spark, data_dir), metric)


def monthly_trial_balance(
    spark: SparkSession, data_dir: str, last_month: date = LAST_MONTH
) -> DataFrame:
    """Return each team's opening balance, movement and closing balance per account and month."""
    return statements.monthly_trial_balance(read_postings(spark, data_dir), last_month)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry with the running balance for its team and account."""
    return statements.account_statement(read_postings(spark, data_dir))


def backdated_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days restated by backdated entries, with the adjustment amounts."""
    return statements.backdated_restatements(
        read_postings_with_transaction(spark, data_dir)
    )


def approx_ledger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of transactions and shops by team and month."""
    return activity.estimate_activity(read_postings_with_shop(spark, data_dir))


def journal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine entries the metrics would drop or misclassify and return their failed checks."""
    invalid_entries = validate_journal(
        FolderSource(spark, data_dir), create_target(spark, "journal-check")
    )
    return invalid_entries.selectExpr(
        "id AS entry_id", "problem", "team_id", "transaction_id"
    )


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose debits and credits differ."""
    source = FolderSource(spark, data_dir)
    return audit.find_unbalanced_transactions(
        *source.snapshot("journal_entries", "ledger_transactions")
    )


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded balance per day for each bank or wallet account."""
    return readings.daily_balances(
        read_table(spark, data_dir, "balance_account_histories")
    )


def team_last_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest recorded balances of each team's bank and wallet accounts."""
    return readings.team_last_balance(
        read_table(spark, data_dir, "balance_account_histories")
    )


def keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges that split the journal and the inventory log into fixed-size pages."""
    entries, transactions, inventory_log = FolderSource(spark, data_dir).snapshot(
        "journal_entries", "ledger_transactions", "inventory_log"
    )
    booked_entries = journal.filter_booked_entries(entries, transactions)
    journal_pages = paging.compute_page_bounds(booked_entries, JOURNAL_PAGING.page_size)
    inventory_pages = paging.compute_page_bounds(
        inventory_log, INVENTORY_PAGING.page_size
    )
    return journal_pages.selectExpr("'journal' AS source", "*").unionByName(
        inventory_pages.selectExpr("'inventory' AS source", "*")
    )


def backlog_catch_up(
    spark: SparkSession, data_dir: str, pages_before_stop: int = 2
) -> DataFrame:
    """Archive the journal and inventory log page by page, restarting after the first load."""
    source = FolderSource(spark, data_dir)
    journal_archive = _create_journal_archive(spark)
    audit_log_archive = inventory_archive(
        spark, new_work_dir(spark, "inventory-archive")
    )
    archived_dfs = []
    for iter_loads, archive, paging_config in (
        (
            partial(journal_loads, source, journal_archive),
            journal_archive.entries,
            JOURNAL_PAGING,
        ),
        (
            partial(inventory_loads, source, audit_log_archive),
            audit_log_archive,
            INVENTORY_PAGING,
        ),
    ):
        next(iter_loads(replace(paging_config, pages_per_load=pages_before_stop)))
        sum(iter_loads(paging_config))
        df = archive.read_with_batch_end("load_cursor")
        archived_dfs.append(paging.with_page_numbers(df, paging_config.page_size))
    entries, changes = archived_dfs
    return union_by_name(
        entries.selectExpr("*", "'journal' AS source", "entry_time AS event_time"),
        changes.selectExpr("*", "'inventory' AS source", "change_at AS event_time"),
    ).select(
        "source",
        "id",
        "page_no",
        "event_time",
        "account_key",
        "shop_id",
        "action",
        "load_cursor",
    )


def stat_tables_publish(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS
) -> DataFrame:
    """Publish the five statistics tables incrementally and return the union of the team tables."""
    source = FolderSource(spark, data_dir)
    target = create_target(spark, "stat-tables")
    table_names = (stat_tables.JOURNAL, stat_tables.READINGS)
    for upper_bounds in zip(
        *(paging.compute_load_bounds(source.table(n), loads) for n in table_names),
        strict=True,
    ):
        stat_tables.refresh_stat_tables(
            source, target, through=dict(zip(table_names, upper_bounds, strict=True))
        )
    accounts = target.read(ledger_tables.TEAM_ACCOUNT.name)
    balances = target.read(stat_tables.TEAM_LAST_BALANCE.name)
    return union_by_name(
        accounts.selectExpr(
            "*", "IF(kind = 'coa', 'team_coa', 'team_account') AS metric"
        ),
        balances.selectExpr("*", "'team_last_balance' AS metric"),
    ).select("metric", "team_id", "account", "id", "debit", "credit", "balance", "ts")


def journal_incremental_ingest(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS
) -> DataFrame:
    """Archive and return the enriched journal, resuming each load from the last cursor."""
    return _ingest_journal(spark, data_dir, loads).current().drop("has_account")


def ledger_archive_replay(
    spark: SparkSession, data_dir: str, loads: int = NUM_LOADS, as_of: date = LAST_DAY
) -> DataFrame:
    """Rebuild the ledger tables from the archive alone and return team totals with the cursor."""
    target = create_target(spark, "ledger-replay")
    ledger_tables.replay_archive(_ingest_journal(spark, data_dir, loads), target, as_of)
    totals = target.read(ledger_tables.TEAM_ACCOUNT).filter("kind = 'key'").drop("kind")
    return paging.with_cursor(totals, target.cursors[ledger_tables.LAST_ENTRY_CURSOR])


def ledger_metrics_stream(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Stream the journal into all ledger tables and return the union of the account tables."""
    target = _run_stream_to_completion(
        spark, data_dir, partial(streams.follow_metrics, as_of=as_of)
    )
    daily_shop_accounts = target.read(ledger_tables.DAILY_SHOP_ACCOUNT)
    shop_metrics = daily_shop_accounts.withColumn("metric", lit("day_shop_account"))
    return union_by_name(_stack_team_metrics(target), shop_metrics).select(
        "metric",
        "day",
        "team_id",
        "to_team_id",
        "shop_id",
        "account",
        "debit",
        "credit",
        "balance",
    )


def live_metric_export(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_EXPORT,
    later_batches: int = 2,
) -> DataFrame:
    """Export from streaming state the team metrics changed by bookings at or after ``since``."""
    source = FolderSource(spark, data_dir)
    archive = _create_journal_archive(spark)
    stream_target = create_target(spark, "ledger-stream")
    export_target = create_target(spark, "live-export")
    checkpoint = LedgerCheckpoint(spark, streams.metrics_state(stream_target).path)

    def run_batch(new_entries: DataFrame) -> int:
        archive.store(new_entries, source)
        streams.follow_metrics(
            archive, stream_target, LAST_DAY, CATCH_UP
        ).awaitTermination()
        return checkpoint.batches()[-1]

    entries, transactions = source.snapshot("journal_entries", "ledger_transactions")
    earlier_ids = transactions.filter(col("created") < since).selectExpr(
        "id AS transaction_id"
    )
    baseline_batch_id = run_batch(semi_join_ids(entries, earlier_ids, spread="id"))
    lower_bound = None
    remaining_entries = anti_join_ids(entries, earlier_ids, spread="id")
    for upper_bound in paging.compute_load_bounds(remaining_entries, later_batches):
        run_batch(paging.filter_id_range(remaining_entries, lower_bound, upper_bound))
        lower_bound = upper_bound
    export_live_metrics(checkpoint, export_target, since=baseline_batch_id)
    return _stack_team_metrics(export_target)


def stream_daily_team_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily team accounts by streaming the journal."""
    target = _run_stream_to_completion(
        spark, data_dir, streams.follow_daily_team_account
    )
    return target.read(ledger_tables.DAILY_TEAM_ACCOUNT)


def stream_user_steps(
    spark: SparkSession, data_dir: str, steps: Chain = TIDY_ACCOUNTS
) -> DataFrame:
    """Build the daily team accounts by streaming the journal through user-defined ``steps``."""
    target = _run_stream_to_completion(
        spark, data_dir, partial(streams.follow_daily_team_account, steps=steps)
    )
    return target.read(ledger_tables.DAILY_TEAM_ACCOUNT).drop("last_entry_id")


def stream_journal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the entry, transaction and shop streams and return each entry's state."""
    source = FolderSource(spark, data_dir)
    target = create_target(spark, "matching")
    stream_entry_matching(
        source, source, source, target, every=CATCH_UP
    ).awaitTermination()
    return read_entry_states(target)


def stream_shop_closing_balance(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Build the shop closing balances by streaming the journal."""
    start_stream = partial(streams.follow_closing_balances, as_of=as_of)
    target = _run_stream_to_completion(
        spark, data_dir, start_stream, LEDGER_RULES.selling_accounts
    )
    return target.read(ledger_tables.SHOP_CLOSING_BALANCE)


def stream_interteam_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the journal to find the days on which two teams' ledgers do not reconcile."""
    target = _run_stream_to_completion(
        spark, data_dir, streams.follow_mismatches, (PAYABLE, RECEIVABLE)
    )
    return target.read(ledger_tables.MISMATCHES)


def _stack_team_metrics(target: TableSet) -> DataFrame:
    metric_exprs = {
        ledger_tables.TEAM_ACCOUNT: "IF(kind = 'coa', 'team_coa', 'team_account')",
        ledger_tables.DAILY_TEAM_ACCOUNT: "'day_team_account'",
        ledger_tables.DAILY_TEAM_TO_TEAM: "'day_team_account_toteam'",
    }
    metric_dfs = (
        target.read(table).withColumn("metric", expr(metric_exprs[table]))
        for table in metric_exprs
    )
    return union_by_name(*metric_dfs).select(
        "metric",
        "day",
        "team_id",
        "to_team_id",
        "account",
        "debit",
        "credit",
        "balance",
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_stream: streams.Follower,
    account_keys: Sequence[str] | None = None,
) -> TableSet:
    archive = _create_journal_archive(spark, account_keys)
    target = create_target(spark, "ledger-stream")
    streams.run_ledger(
        FolderSource(spark, data_dir), archive, target, start_stream, CATCH_UP
    )
    return target


def _ingest_journal(spark: SparkSession, data_dir: str, loads: int) -> JournalArchive:
    source = FolderSource(spark, data_dir)
    archive = _create_journal_archive(spark)
    for upper_bound in paging.compute_load_bounds(
        source.table("journal_entries"), loads
    ):
        archive.ingest(source, upper_bound)
    return archive


def _create_journal_archive(
    spark: SparkSession, account_keys: Sequence[str] | None = None
) -> JournalArchive:
    path = new_work_dir(spark, "journal-archive")
    return JournalArchive(spark, path, account_keys=account_keys)
