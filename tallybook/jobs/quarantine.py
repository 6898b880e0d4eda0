"""Batch validation jobs that write invalid rows to quarantine tables for review."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.jobs.journal_archive import LOOKUP_TABLES
from tallybook.operators.changes.events import (
    RecordField,
    changes_for,
    to_typed_records,
)
from tallybook.operators.changes.wal import ReplicationLog
from tallybook.operators.ledger.audit import find_journal_problems
from tallybook.operators.ledger.journal import enrich_entries, postings
from tallybook.operators.ledger.metrics import daily_shop_totals_with_skipped
from tallybook.rules import LEDGER_RULES, LedgerRules
from tallybook.session import materialize
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import Source

logger = logging.getLogger(__name__)


def quarantine(target: TableSet, table_name: str, invalid_df: DataFrame) -> DataFrame:
    """Overwrite ``table_name`` with ``invalid_df``, warn if it has rows, and return the table."""
    if count := target.commit(replace={table_name: invalid_df})[table_name]:
        logger.warning(
            "quarantined %d rows in table %s of %s",
            count,
            table_name,
            target.folder.path,
        )
    return target.read(table_name)


def validate_journal(
    source: Source, target: TableSet, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Quarantine and return the entries that the metrics would drop or misclassify, by problem."""
    problems_df = find_journal_problems(
        *source.snapshot("journal_entries", *LOOKUP_TABLES), rules=rules
    )
    return quarantine(target, "journal_quarantine", problems_df)


def validate_replication_log(source: Source, target: TableSet) -> DataFrame:
    """Quarantine and return the WAL messages that can't be decoded, committed or not."""
    replication_log = ReplicationLog(source.table("wal_messages"))
    return quarantine(
        target, "wal_quarantine", replication_log.rejected(replication_log.changes())
    )


def validate_daily_shop_movements(
    source: Source, target: TableSet, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return daily shop movements, quarantining selling entries with no normal balance side."""
    enriched_df = enrich_entries(
        *source.snapshot("journal_entries", *LOOKUP_TABLES), rules=rules
    )
    totals_df = materialize(
        daily_shop_totals_with_skipped(postings(enriched_df, rules), rules)
    )
    invalid_df = totals_df.filter("unsided_id IS NOT NULL").withColumnRenamed(
        "unsided_id", "id"
    )
    quarantine(target, "unsided_shop_entries", invalid_df.drop("balance"))
    return totals_df.filter("unsided_id IS NULL").drop("unsided_id")


def validate_change_records(
    source: Source, target: TableSet, table: str, fields: Sequence[RecordField]
) -> DataFrame:
    """Return a table's change events as typed records, quarantining those that fail to convert."""
    records = materialize(
        to_typed_records(changes_for(source.table("change_events"), table), fields)
    )
    quarantine(
        target, "unconverted_changes", records.selectExpr("lsn", "inline(misfits)")
    )
    return records.filter("size(misfits) = 0").drop("misfits")
