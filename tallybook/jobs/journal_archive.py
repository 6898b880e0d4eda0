"""Durable journal archive from which all ledger metrics can be rebuilt.

The archive is append-only. When an entry's account or shop arrives after the entry was archived, a
*correction* is appended: a retraction of the old record with ``weight`` -1, and the entry's next
``revision`` with weight 1. Summing weighted records gives correct totals in both streams and replays.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallybook.jobs.merging import filter_new_or_changed
from tallybook.jobs.polling import HORIZON, IdCursor
from tallybook.operators.id_sets import IdSet, semi_join_ids
from tallybook.operators.keyed import DELETED_COLUMN
from tallybook.operators.ledger import journal
from tallybook.operators.ledger.journal import ENRICHED_SCHEMA, RECORD_SCHEMA
from tallybook.operators.paging import find_covering_ranges, in_ranges
from tallybook.operators.sizes import is_small
from tallybook.operators.stacking import union_by_name
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import materialize, materialize_with_metrics
from tallybook.sinks.archive import Archive
from tallybook.sinks.partitions import partition_by_id_range
from tallybook.sinks.retention import open_working_state
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import Source
from tallybook.sources.schemas import SCHEMAS

LOOKUP_TABLES = ("ledger_transactions", "accounts", "transaction_shops")
QUARANTINE_SCHEMA = f"{ENRICHED_SCHEMA}, problem STRING"

# State tables for entries with a missing transaction and a missing account, respectively.
PENDING_ENTRIES = KeyedTable(
    "waiting_entries", ("id",), SCHEMAS["journal_entries"], partition_by_id_range("id")
)
UNARCHIVED_ENTRIES = KeyedTable(
    "unfiled_entries", ("id",), SCHEMAS["journal_entries"], partition_by_id_range("id")
)

logger = logging.getLogger(__name__)


class JournalArchive:
    """Archive of enriched entries, with a quarantine for those excluded from at least one metric.

    An entry that arrives before its transaction or account stays pending and is retried with every
    later batch. An entry with a missing account is still archived, and is counted once corrected.

    Args:
        account_keys: restricts the archive to entries on these accounts, for an archive that feeds
            a single metric. By default all entries are kept.
        horizon: how long polls keep retrying a skipped id.

    Attributes:
        entries: the records of every entry booked after the cutoff, including corrections.
        quarantine: copies of the invalid entries, each with its first ``problem``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: LedgerRules = LEDGER_RULES,
        account_keys: Sequence[str] | None = None,
        horizon: timedelta = HORIZON,
    ):
        self.rules = rules
        self._path = path
        self._account_keys = account_keys
        self._horizon = horizon
        self.entries = Archive(
            spark, f"{path}/entries", RECORD_SCHEMA, key="transaction_id"
        )
        self.quarantine = Archive(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def current(self) -> DataFrame:
        """Return the latest revision of each archived entry."""
        return journal.standing(self.entries.read()).drop("revision", "weight")

    def waiting(self) -> DataFrame:
        """Return the pending entries whose transaction or account hasn't arrived yet."""
        state = self._state("main")
        return (
            state.read(PENDING_ENTRIES).union(state.read(UNARCHIVED_ENTRIES)).distinct()
        )

    def polled(self) -> IdCursor:
        """Return the cursor tracking the ids `ingest` has seen, archived or not, and their gaps."""
        return IdCursor(self._state("polls"), "journal_entries", self._horizon)

    def ingest(self, source: Source, through: int | None = None) -> int:
        """Archive the entries found by `IdCursor.poll` and return the number archived."""
        cursor = self.polled()
        poll_result = cursor.poll(source, through)
        count = self.store(poll_result.rows, source)
        cursor.advance(poll_result)
        return count

    def store(self, entries: DataFrame, source: Source) -> int:
        """Enrich ``entries`` from the current lookup tables and archive the new ones.

        An entry is recorded as pending before the cursor can advance past it, and is removed only
        after it is archived or corrected, so an interruption between steps loses no data.
        """
        state, entries = self._state("main"), self._unarchived(entries)
        candidates_df = union_by_name(
            entries, state.read(PENDING_ENTRIES), state.read(UNARCHIVED_ENTRIES)
        )
        lookups = read_lookups(
            source, None if self.entries.cursor() is None else candidates_df
        )
        if self.entries.cursor() is not None:
            lookups = _prune_lookups(lookups, candidates_df)
        available_ids = {
            PENDING_ENTRIES: lookups[0].selectExpr("id AS transaction_id"),
            UNARCHIVED_ENTRIES: lookups[1].selectExpr("id AS account_id"),
        }
        resolved = _find_resolved_entries(state, available_ids)
        orphans = {
            table: filter_new_or_changed(
                state, table, journal.find_orphan_entries(entries, ids)
            )
            for table, ids in available_ids.items()
        }
        new_pending_count = sum(state.commit(upsert=orphans).values())

        if UNARCHIVED_ENTRIES in resolved:
            self.correct(source, resolved[UNARCHIVED_ENTRIES].select("transaction_id"))
        for resolved_df in resolved.values():
            resolved_df = self.entries.unseen(resolved_df)
            entries = (
                IdSet.of(resolved_df, "id")
                .others(entries, spread="id")
                .unionByName(resolved_df)
            )
        has_account_filter = self._account_keys is not None
        enriched_df = journal.enrich_entries(
            entries, *lookups, self.rules, accounts_first=has_account_filter
        )
        if has_account_filter:
            enriched_df = enriched_df.filter(
                col("account_key").isin(*self._account_keys)
            )
        count = self.entries.extend(
            journal.to_initial_records(enriched_df), self._quarantine
        )

        if resolved:
            state.commit(
                upsert={
                    table: df.withColumn(DELETED_COLUMN, lit(True))
                    for table, df in resolved.items()
                }
            )
        if resolved or new_pending_count:
            pending_counts = (state.read(table).count() for table in available_ids)
            logger.warning(
                "%d entries wait for a transaction and %d for an account",
                *pending_counts,
            )
        return count

    def correct(self, source: Source, transactions: DataFrame | None = None) -> int:
        """Correct entries that now have an account or a higher shop id, and return the count.

        Entries are compared with the current lookup tables, so this is idempotent.

        Args:
            transactions: the ``transaction_id`` values to check; by default all. Only segments
                that may contain one of them are read.
        """
        if self.entries.cursor() is None:
            return 0
        if transactions is None:
            return self._correct(self.entries.read(), source)
        candidates_df = self.entries.around_keys(
            find_covering_ranges(transactions, "transaction_id")
        )
        if not candidates_df.inputFiles():
            return 0
        return self._correct(
            materialize(semi_join_ids(candidates_df, transactions, spread="id")), source
        )

    def correct_latest(self, source: Source, lookback_ids: int) -> int:
        """Correct the entries within the last ``lookback_ids`` ids, as a polled source requires."""
        if (last_id := self.entries.cursor()) is None or not lookback_ids:
            return 0
        return self._correct(
            self.entries.between([(last_id - lookback_ids + 1, last_id)]), source
        )

    def _unarchived(self, entries: DataFrame) -> DataFrame:
        """Return the ``entries`` that aren't archived yet, materialized for reuse across passes.

        The initial batch covers the full history and needs few passes, so it isn't materialized.
        """
        batch_df = entries if self.entries.cursor() is None else materialize(entries)
        new_df = self.entries.unseen(batch_df)
        return batch_df if new_df is batch_df else materialize(new_df)

    def _correct(self, records: DataFrame, source: Source) -> int:
        _, accounts, shops = read_lookups(source, records)
        corrections = journal.build_correction_records(
            journal.standing(records), accounts, shops
        )
        if count := self.entries.extend(corrections, self._quarantine) // 2:
            logger.info("corrected %d entries in %s", count, self.entries.folder.path)
        return count

    def _state(self, job: str) -> TableSet:
        return open_working_state(self.entries.spark, self._path, "state", job)

    def _quarantine(self, records: DataFrame) -> None:
        invalid_df = journal.find_unusable_entries(
            records.filter("weight > 0"), self.rules
        )
        if count := self.quarantine.append(invalid_df.drop("revision", "weight")):
            logger.warning(
                "quarantined %d entries in %s", count, self.quarantine.folder.path
            )


def read_lookups(source: Source, entries: DataFrame | None) -> list[DataFrame]:
    """Read the `LOOKUP_TABLES`, in full for the initial backfill.

    The transaction and shop tables grow with the journal. Given the ``entries`` of an incremental
    batch, only the id ranges that those entries reference are read.
    """
    transactions, accounts, shops = map(source.table, LOOKUP_TABLES)
    if entries is not None and not is_small(transactions):
        id_ranges = find_covering_ranges(entries, "transaction_id")
        transactions = transactions.filter(in_ranges("id", id_ranges))
        shops = shops.filter(in_ranges("transaction_id", id_ranges))
    return [transactions, accounts, shops]


def _prune_lookups(lookups: list[DataFrame], entries: DataFrame) -> list[DataFrame]:
    """Filter ``lookups`` to the transactions that ``entries`` reference, materialized for reuse.

    Pending entries are scattered across the journal, so their id ranges span most of its history.
    Pruning is skipped if there are too many ids to broadcast, as it would cost more than it saves.
    """
    transactions, accounts, shops = lookups
    if is_small(transactions):
        return lookups
    transaction_ids = IdSet.of(entries, "transaction_id")
    if not transaction_ids.is_small():
        return lookups
    transactions = materialize(transaction_ids.pick(transactions, "id"))
    return [transactions, accounts, transaction_ids.pick(shops, "transaction_id")]


def _find_resolved_entries(
    state: TableSet, available_ids: dict[KeyedTable, DataFrame]
) -> dict[KeyedTable, DataFrame]:
    """Return the pending entries that match ``available_ids``, by table, omitting empty results."""
    resolved = {}
    for table in filter(state.has_rows, available_ids):
        resolved_df = semi_join_ids(
            state.read(table), available_ids[table], spread="id"
        )
        resolved_df, stats = materialize_with_metrics(resolved_df, count=F.count("*"))
        if stats["count"]:
            resolved[table] = resolved_df
    return resolved
