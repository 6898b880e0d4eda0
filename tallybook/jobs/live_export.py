"""Export team metrics directly from the state store of the streaming ledger job.

Spark's state reader is read-only, so exports can run alongside the job. An incremental export reads
only the state's change feed, so its cost scales with the number of changes rather than with the
size of the state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.files import Folder
from tallybook.jobs.ledger_tables import TEAM_GRAINS, build_team_tables
from tallybook.jobs.merging import filter_new_or_changed
from tallybook.operators.keyed import latest_per_key
from tallybook.operators.ledger import totals
from tallybook.session import materialize
from tallybook.sinks.tables import TableSet

# Cursor holding the last exported batch id; pass it as ``since`` to the next export.
EXPORTED_THROUGH_CURSOR = "exported_through_batch"


@dataclass(frozen=True)
class LedgerCheckpoint:
    """The checkpoint of a stream of ledger totals; see `streaming.ledger.metrics_state`."""

    spark: SparkSession
    path: str

    def batches(self) -> range:
        """Return the committed batch ids still retained. Spark retains the last 100 by default."""
        file_names = Folder(self.spark, self.path).child("commits").names()
        if not (batch_ids := sorted(map(int, filter(str.isdigit, file_names)))):
            raise LookupError(f"no stream has finished a batch in {self.path}")
        return range(batch_ids[0], batch_ids[-1] + 1)

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return all totals as of the given batch, by default the latest."""
        batch_id = self.batches()[-1] if batch_id is None else batch_id
        return totals.from_state(
            self.spark.read.load(self.path, "statestore", batchId=batch_id)
        )

    def changed(self, since: int, through: int) -> DataFrame:
        """Return the totals updated after batch ``since``, as of batch ``through``.

        Raises:
            LookupError: if either batch isn't retained.
        """
        retained = self.batches()
        for batch_id in (since, through):
            if batch_id not in retained:
                raise LookupError(
                    f"batch {batch_id} isn't kept, only {retained[0]} to {retained[-1]} are; "
                    "export without a batch to get every row"
                )
        if since >= through:
            return self.spark.createDataFrame([], totals.SCHEMA)
        range_options = {"changeStartBatchId": since + 1, "changeEndBatchId": through}
        change_feed_df = self.spark.read.load(
            self.path, "statestore", readChangeFeed=True, **range_options
        )
        versions_df = totals.from_state(change_feed_df, "batch_id")
        return latest_per_key(versions_df, totals.GROUP, "batch_id").drop("batch_id")


def export_live_metrics(
    checkpoint: LedgerCheckpoint, target: TableSet, since: int | None = None
) -> dict[str, int]:
    """Upsert team metrics updated after batch ``since`` (default: all); return changed row counts.

    The three team tables are created if missing, and their other rows are left unchanged.
    """
    last_batch_id = checkpoint.batches()[-1]
    totals_df = (
        checkpoint.totals(last_batch_id)
        if since is None
        else checkpoint.changed(since, last_batch_id)
    )
    team_totals_df = totals_df.filter(col("metric").isin(*TEAM_GRAINS))
    tables = build_team_tables(
        materialize(team_totals_df.withColumn("balance", totals.balance()))
    )
    upserts = {
        table: filter_new_or_changed(target, table, df) for table, df in tables.items()
    }
    return target.commit(
        upsert=upserts, cursors={EXPORTED_THROUGH_CURSOR: last_batch_id}
    )
