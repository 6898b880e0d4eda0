"""Match journal entries to transactions and shops that arrive separately, in any order.

State never expires, so it is stored in partitioned tables rather than in a stream-stream join.
These are range-partitioned by transaction id, and each batch reads only the affected partitions.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallybook.jobs.merging import compute_merged_revisions
from tallybook.operators.joins import join_lookup, upsert_rows
from tallybook.operators.keyed import DELETED_COLUMN
from tallybook.operators.stacking import union_by_name
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import materialize
from tallybook.sinks.partitions import partition_by_id_range
from tallybook.sinks.tables import KeyedTable, TableSet
from tallybook.sources.folder import FolderSource
from tallybook.sources.schemas import SCHEMAS
from tallybook.streaming.runner import EVERY_MINUTE, start

logger = logging.getLogger(__name__)

_ENTRY = SCHEMAS["journal_entries"]
_KEYS = ("transaction_id", "id")
_TRANSACTION_PARTITIONING = partition_by_id_range("transaction_id")

MATCHED_ENTRIES = KeyedTable(
    "matched_entries",
    _KEYS,
    f"{_ENTRY}, state STRING, transaction_created TIMESTAMP, shop_id BIGINT",
    _TRANSACTION_PARTITIONING,
)
PENDING_ENTRIES = KeyedTable(
    "pending_entries", _KEYS, _ENTRY, _TRANSACTION_PARTITIONING
)
REJECTED_ENTRIES = KeyedTable(
    "rejected_entries", ("id",), _ENTRY, partition_by_id_range("id")
)
# ``landed`` is null when a transaction's shop rows have arrived but the transaction has not.
_TRANSACTIONS = KeyedTable(
    "matched_transactions",
    ("transaction_id",),
    "transaction_id BIGINT, landed BOOLEAN, transaction_created TIMESTAMP, shop_id BIGINT",
    _TRANSACTION_PARTITIONING,
    internal=True,
)


def stream_entry_matching(
    entries: FolderSource,
    transactions: FolderSource,
    shops: FolderSource,
    target: TableSet,
    rules: LedgerRules = LEDGER_RULES,
    every: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Route each entry to exactly one of `MATCHED_ENTRIES`, `PENDING_ENTRIES`, `REJECTED_ENTRIES`.

    An entry with a null transaction id is rejected, and one whose transaction hasn't arrived is
    pending. A matched entry is 'booked' if its transaction was created after the cutoff, and gets
    the highest shop id seen so far for that transaction. Otherwise it is 'skipped'.
    """
    input_df = union_by_name(
        entries.stream("journal_entries"),
        transactions.stream("ledger_transactions").selectExpr(
            "id AS transaction_id", "true AS landed", "created AS transaction_created"
        ),
        shops.stream("transaction_shops"),
    )
    return start(
        "matching", input_df, partial(_merge_batch, target, rules), target.folder, every
    )


def read_entry_states(target: TableSet) -> DataFrame:
    """Return every entry processed by `stream_entry_matching`, with its ``state``."""
    return union_by_name(
        target.read(MATCHED_ENTRIES),
        target.read(PENDING_ENTRIES).withColumn("state", lit("pending")),
        target.read(REJECTED_ENTRIES).withColumn("state", lit("rejected")),
    )


def _merge_batch(target: TableSet, rules: LedgerRules, batch_df: DataFrame) -> None:
    entry_columns = target.read(PENDING_ENTRIES).columns
    new_entries = batch_df.filter("id IS NOT NULL").select(*entry_columns)
    txn_updates = batch_df.filter("id IS NULL AND transaction_id IS NOT NULL")
    max_aggs = {name: F.max(name) for name in _TRANSACTIONS.value_columns()}
    changed_txns = materialize(
        compute_merged_revisions(target, _TRANSACTIONS, txn_updates, max_aggs).select(
            "new.*"
        )
    )

    # Reclassify stored entries when their transaction arrives or gets a higher shop id.
    affected_ids = changed_txns.filter("landed").select("transaction_id")
    stored_entries = union_by_name(
        target.matching(PENDING_ENTRIES, affected_ids).withColumn("waited", lit(True)),
        target.matching(MATCHED_ENTRIES, affected_ids).select(*entry_columns),
    )
    valid_entries = new_entries.filter("transaction_id IS NOT NULL").withColumn(
        "waited", lit(False)
    )
    entries = upsert_rows(valid_entries, stored_entries, ["id"])
    stored_txns = target.matching(_TRANSACTIONS, valid_entries.select("transaction_id"))
    current_txns = upsert_rows(stored_txns, changed_txns, _TRANSACTIONS.keys)
    classified = materialize(_classify_entries(entries, current_txns, rules))

    is_pending = col("state") == "pending"
    write_counts = target.commit(
        upsert={
            _TRANSACTIONS: changed_txns,
            MATCHED_ENTRIES: classified.filter(~is_pending),
            PENDING_ENTRIES: classified.filter(is_pending | col("waited")).withColumn(
                DELETED_COLUMN, ~is_pending
            ),
            REJECTED_ENTRIES: new_entries.filter("transaction_id IS NULL"),
        }
    )
    if rejected_count := write_counts[REJECTED_ENTRIES.name]:
        logger.warning(
            "quarantined %d entries in %s",
            rejected_count,
            target.folder / REJECTED_ENTRIES.name,
        )
    if write_counts[PENDING_ENTRIES.name]:
        logger.warning(
            "%d entries wait for their transaction",
            target.read(PENDING_ENTRIES).count(),
        )


def _classify_entries(
    entries: DataFrame, transactions: DataFrame, rules: LedgerRules
) -> DataFrame:
    joined = join_lookup(
        entries, transactions, ["transaction_id"], spread="id", how="left"
    )
    is_booked = col("transaction_created") > rules.cutoff
    state = (
        when(isnull("landed"), "pending").when(is_booked, "booked").otherwise("skipped")
    )
    return joined.withColumns(
        {"state": state, "shop_id": when(is_booked, col("shop_id"))}
    )
