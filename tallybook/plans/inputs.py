"""Input readers and default parameters shared by the built-in queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.ledger import journal
from tallybook.operators.orders import holds
from tallybook.session import new_work_dir
from tallybook.sinks.tables import TableSet
from tallybook.sources.folder import FolderSource

# By default, the reporting period runs through April 2026.
PERIOD_END = datetime(2026, 5, 1, tzinfo=UTC)
LAST_DAY = date(2026, 4, 30)
LAST_MONTH = date(2026, 4, 1)
REPORT_TEAM = 31
# Number of loads that an incremental job splits the backlog into.
NUM_LOADS = 3

_LEDGER_TABLES = ("journal_entries", "ledger_transactions", "accounts")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw source table by name."""
    return FolderSource(spark, data_dir).table(name)


def read_tracked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders created after the cutoff, excluding fake and partial orders."""
    return holds.filter_tracked_orders(read_table(spark, data_dir, "shop_orders"))


def read_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tracked orders joined with their settlements."""
    source = FolderSource(spark, data_dir)
    return holds.build_order_facts(*source.snapshot("shop_orders", "order_timestamps"))


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read journal entries that were booked after the cutoff and have a matching account."""
    return journal.booked_postings(
        *FolderSource(spark, data_dir).snapshot(*_LEDGER_TABLES)
    )


def read_postings_with_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read postings enriched with their booking time."""
    return journal.postings(
        journal.enrich_entries(*FolderSource(spark, data_dir).snapshot(*_LEDGER_TABLES))
    )


def read_postings_with_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read postings enriched with their booking time and shop, if any."""
    tables = FolderSource(spark, data_dir).snapshot(
        *_LEDGER_TABLES, "transaction_shops"
    )
    return journal.postings(journal.enrich_entries(*tables))


def create_target(spark: SparkSession, label: str) -> TableSet:
    """Create an empty target schema in a new working directory for a single job run."""
    return TableSet(spark, new_work_dir(spark, label), "stats")
