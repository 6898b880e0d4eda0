"""Incremental batch refresh of the five statistics tables from journal entries and balance readings.

Internal state tables store each metric's totals, each account's latest reading, and the shop each
selling entry is attributed to. Each batch is merged into that state, and only the changed rows are
committed, together with the cursors. An entry whose shop arrives late is reprocessed as a
correction, which retracts it from one shop's totals and adds it to another's.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallybook.functions import metric_keys
from tallybook.jobs import ledger_tables
from tallybook.jobs.backlog import RECHECKED_IDS
from tallybook.jobs.journal_archive import PENDING_ENTRIES, read_lookups
from tallybook.jobs.merging import compute_latest_revisions
from tallybook.jobs.polling import HORIZON, IdCursor, PollResult
from tallybook.operators.id_sets import IdSet
from tallybook.operators.intervals import MIN_ID
from tallybook.operators.joins import upsert_rows
from tallybook.operators.keyed import (
    DELETED_COLUMN,
    as_upserts,
    aggregate_by_key,
    diff_snapshots,
)
from tallybook.operators.ledger import journal, readings, totals
from tallybook.operators.paging import in_ranges
from tallybook.operators.stacking import union_by_name
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import (
    Stage,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    staging,
)
from tallybook.sinks.partitions import partition_by_days, partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import Source

JOURNAL = "journal_entries"
READINGS = "balance_account_histories"

TEAM_LAST_BALANCE = KeyedTable(
    "team_last_balance",
    ("team_id",),
    "team_id BIGINT, ts BIGINT, balance DECIMAL(28,2)",
    partition_by_id_range("team_id"),
    row_id=metric_keys.TEAM_BALANCE.row_id(),
)
_SHOP_GRAIN = "day_shop_account"
_METRIC_SUMS = KeyedTable(
    "metric_sums",
    ("day", "metric", "team_id", "to_team_id", "shop_id", "account"),
    totals.SCHEMA,
    partition_by_days(),
    internal=True,
)
# `counted_at` is the journal position at which the entry was aggregated. It equals the entry's id
# unless the entry arrived late or was pending.
_SELLING_ENTRIES = KeyedTable(
    "selling_entries",
    ("id",),
    f"{journal.RECORD_SCHEMA}, counted_at BIGINT",
    partition_by_id_range("id"),
    internal=True,
)
_LATEST_READINGS = KeyedTable(
    "latest_readings",
    ("account_id",),
    "account_id BIGINT, reading_id BIGINT, team_id BIGINT, amount DECIMAL(18,2), at TIMESTAMP",
    partition_by_id_range("account_id"),
    internal=True,
)
_STAGED_TABLES = (
    _METRIC_SUMS,
    _SELLING_ENTRIES,
    ledger_tables.TEAM_ACCOUNT,
    ledger_tables.DAILY_TEAM_ACCOUNT,
    ledger_tables.DAILY_TEAM_TO_TEAM,
    ledger_tables.DAILY_SHOP_ACCOUNT,
)

_Upserts = dict[KeyedTable, DataFrame]


def refresh_stat_tables(
    source: Source,
    target: TableSet,
    rules: LedgerRules = LEDGER_RULES,
    through: Mapping[str, int | None] | None = None,
    horizon: timedelta = HORIZON,
    rechecked_ids: int | None = RECHECKED_IDS,
) -> dict[str, int]:
    """Apply new rows from both sources, from their cursors up to the optional ids in ``through``.

    Creates missing tables and returns the number of changed rows per table. An entry that arrives
    before its transaction or account is stored in a pending table and retried with every later
    batch. Gaps in the id sequence are polled again until ``horizon`` has elapsed.

    Args:
        rechecked_ids: lookback window, in journal ids. Shop rows have no id to poll by, so an
            entry's shop is looked up again until the journal has advanced by this many ids. None
            rechecks every entry.
    """
    cursors = {}

    def poll_table(name: str) -> PollResult:
        poll = IdCursor(target, name, horizon).poll(source, (through or {}).get(name))
        if poll.row_count or name not in target.cursors:
            cursors.update(poll.cursors)
        return poll

    def gather_upserts(*steps: Callable[[], _Upserts]) -> _Upserts:
        return reduce(or_, run_concurrently(target.spark, *steps))

    def process_readings() -> _Upserts:
        poll = poll_table(READINGS)
        if READINGS not in cursors:
            return poll.upserts
        return gather_upserts(
            poll.find_gaps, partial(_compute_balance_upserts, target, poll.rows)
        )

    def process_journal(stage: Stage) -> _Upserts:
        find_reassigned = partial(
            _find_reassigned_entries, source, target, rechecked_ids, stage
        )
        poll, moved = run_concurrently(
            target.spark, partial(poll_table, JOURNAL), find_reassigned
        )
        if (
            JOURNAL not in cursors
            and not target.has_rows(PENDING_ENTRIES)
            and moved is None
        ):
            return poll.upserts
        compute_upserts = partial(
            _compute_entry_upserts, source, target, poll.rows, moved, rules, stage
        )
        return gather_upserts(poll.find_gaps, compute_upserts)

    with staging(target.spark) as stage:
        upserts = gather_upserts(process_readings, partial(process_journal, stage))
        return target.commit(upsert=upserts, cursors=cursors, staged=_STAGED_TABLES)


def _find_reassigned_entries(
    source: Source, target: TableSet, ids: int | None, stage: Stage
) -> DataFrame | None:
    """Return corrections for selling entries that now map to a higher shop id, if there are any."""
    if not target.has_rows(_SELLING_ENTRIES):
        return None
    records = target.read(_SELLING_ENTRIES)
    if ids is not None and (cutoff_id := target.cursors[JOURNAL] - ids) >= MIN_ID:
        records = records.filter(col("counted_at") > cutoff_id)
    _, accounts, shops = read_lookups(source, records)
    corrections = journal.build_correction_records(records, accounts, shops)
    corrections, metrics = materialize_with_metrics(
        corrections, stage, count=count("*")
    )
    return corrections if metrics["count"] else None


def _compute_entry_upserts(
    source: Source,
    target: TableSet,
    new_entries: DataFrame,
    moved: DataFrame | None,
    rules: LedgerRules,
    stage: Stage,
) -> _Upserts:
    """Compute the upserts for new, pending and reassigned (``moved``) entries.

    Only selling entries are joined to shops.
    """
    pending = target.read(PENDING_ENTRIES)
    entries = new_entries.union(pending)
    lookup_filter = entries if target.has_rows(_METRIC_SUMS) else None
    transactions, accounts, shops = read_lookups(source, lookup_filter)
    missing_account = journal.find_orphan_entries(
        entries, accounts.selectExpr("id AS account_id")
    )
    missing_transaction = journal.find_entries_without_transaction(
        entries, transactions
    )
    unmatched = stage(missing_transaction.unionByName(missing_account).distinct())
    unmatched_ids = IdSet.of(unmatched, "id")
    matched = unmatched_ids.others(entries, spread="id")

    is_selling = (
        col("account_key").isin(*rules.selling_accounts) & journal.has_normal_side()
    )
    enriched = journal.enrich_entries(
        matched, transactions, accounts, shops, rules
    ).filter(is_selling)
    counted_at = greatest("id", lit(target.cursors.get(JOURNAL)))
    selling_records = stage(
        journal.to_initial_records(enriched).withColumn("counted_at", counted_at)
    )
    if moved is not None:
        selling_records = selling_records.unionByName(moved)
    postings = journal.booked_postings(matched, transactions, accounts, rules)
    return _compute_metric_upserts(target, postings, selling_records, rules, stage) | {
        _SELLING_ENTRIES: selling_records.filter("weight > 0"),
        PENDING_ENTRIES: _compute_pending_upserts(target, unmatched, unmatched_ids),
    }


def _compute_pending_upserts(
    target: TableSet, unmatched: DataFrame, unmatched_ids: IdSet
) -> DataFrame:
    """Compute the inserts and deletes that leave only ``unmatched`` in the pending table.

    Entries are immutable, so comparing ids is enough.
    """
    if not target.has_rows(PENDING_ENTRIES):
        return unmatched
    pending = target.read(PENDING_ENTRIES)
    inserts = (
        IdSet.of(pending, "id")
        .others(unmatched, spread="id")
        .withColumn(DELETED_COLUMN, lit(False))
    )
    return inserts.unionByName(
        unmatched_ids.others(pending, spread="id").withColumn(DELETED_COLUMN, lit(True))
    )


def _compute_metric_upserts(
    target: TableSet,
    postings: DataFrame,
    selling_records: DataFrame,
    rules: LedgerRules,
    stage: Stage,
) -> _Upserts:
    """Aggregate ``postings`` into team totals and weighted ``selling_records`` into shop totals."""

    def compute_shop_totals(records: DataFrame) -> DataFrame:
        weighted = journal.weighted_postings(records, rules)
        return totals.of_single_postings(weighted, [_SHOP_GRAIN], rules)

    def rescan_ranges(
        ranges: Sequence[tuple[int, int]], _grains: Sequence[str]
    ) -> DataFrame:
        return compute_shop_totals(
            target.read(_SELLING_ENTRIES)
            .unionByName(selling_records)
            .filter(in_ranges("id", ranges))
        )

    team_postings = postings.selectExpr("*", "bigint(NULL) AS shop_id", "1 AS weight")
    team_totals = totals.of_postings(team_postings, ledger_tables.TEAM_GRAINS, rules)
    changed_totals = totals.merged(
        team_totals.union(compute_shop_totals(selling_records))
    )
    if target.has_rows(_METRIC_SUMS):
        changed_totals = _merge_stored_totals(target, stage(changed_totals))
    rows = ledger_tables.finalize_changes(changed_totals, rescan_ranges, stage).rows
    return ledger_tables.build_team_tables(rows) | {
        ledger_tables.DAILY_SHOP_ACCOUNT: rows.filter(col("metric") == _SHOP_GRAIN),
        # Retractions are already resolved, so later batches needn't recheck each total's last entry.
        _METRIC_SUMS: rows.withColumn("retracted_id", lit(None)),
    }


def _merge_stored_totals(target: TableSet, batch_totals: DataFrame) -> DataFrame:
    """Merge a batch's staged totals with the stored totals of the same groups."""
    probe = _METRIC_SUMS.probe(batch_totals, staged=True)
    stored = probe.candidates(target.read_around(_METRIC_SUMS, probe))
    combined = union_by_name(batch_totals.withColumn("arrived", lit(True)), stored)
    merged = aggregate_by_key(
        combined, totals.GROUP, totals.aggregates() | {"arrived": F.max("arrived")}
    )
    return merged.filter("arrived").drop("arrived")


def _compute_balance_upserts(target: TableSet, new_readings: DataFrame) -> _Upserts:
    """Recompute team balances from each account's latest reading, as accounts can change teams."""
    batch_latest = readings.latest_readings(new_readings)
    revisions = compute_latest_revisions(
        target, _LATEST_READINGS, batch_latest, readings.READING_ORDER
    )
    changed_readings = materialize(revisions.select("new.*"))
    all_latest = upsert_rows(
        target.read(_LATEST_READINGS), changed_readings, _LATEST_READINGS.keys
    )
    team_changes = diff_snapshots(
        target.read(TEAM_LAST_BALANCE), readings.team_totals(all_latest), ["team_id"]
    )
    return {
        _LATEST_READINGS: changed_readings,
        TEAM_LAST_BALANCE: as_upserts(team_changes),
    }
