"""Helpers for starting and managing streaming queries.

Spark replays an interrupted micro-batch, so every sink here is idempotent. Combined with
checkpointing, this gives exactly-once results across restarts.
"""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.files import Folder
from tallybook.session import new_work_dir, session_settings

logger = logging.getLogger(__name__)

# ``every`` is a trigger interval, or `CATCH_UP` to process the available data and then stop.
CATCH_UP = "catch up"
EVERY_MINUTE = "1 minute"

# Days are never finalized, so state is unbounded. RocksDB keeps it on disk and uploads only deltas.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, availableNow on a Python source would stop after replaying an unfinished batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}
# Starting a query temporarily overrides the session config, so starts must not run concurrently.
_START_LOCK = Lock()


def start(
    name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame], object],
    base_dir: Folder,
    every: str,
) -> StreamingQuery:
    """Start a query that calls ``sink`` with each micro-batch of new or updated rows.

    The checkpoint is stored under ``base_dir``, the sink's output directory, so the checkpoint and
    the output are retained, moved and deleted together.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the sink's joins need it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            sink(batch_df)

    spark = stream_df.sparkSession
    trigger = {"availableNow": True} if every == CATCH_UP else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STREAM_SETTINGS.items()
    }
    with _START_LOCK, session_settings(spark, settings):
        return writer.start(checkpointLocation=get_checkpoint_dir(name, base_dir).path)


@contextmanager
def started(
    query_factories: Iterable[Callable[..., StreamingQuery]], every: str
) -> Iterator[list[StreamingQuery]]:
    """Run several streaming queries concurrently and stop them when the ``with`` block exits."""
    queries = []
    try:
        for start_query in query_factories:
            queries.append(start_query(every=every))
        yield queries
    finally:
        for query in queries:
            query.stop()


def get_checkpoint_dir(name: str, base_dir: Folder) -> Folder:
    """Return the directory where `start` checkpoints the named query's offsets and state."""
    return base_dir.child(f"_checkpoints/{name}")


def repeat_while_active(
    query: StreamingQuery, action: Callable[[], object], interval_seconds: float
) -> None:
    """Run ``action`` periodically, even if ``query`` is idle. Failures are logged and retried."""

    def run_periodically() -> None:
        time.sleep(interval_seconds)
        while query.isActive:
            try:
                action()
            except Exception:
                logger.exception("a timed step of stream %s failed", query.id)
            time.sleep(interval_seconds)

    Thread(target=run_periodically, daemon=True).start()


def poll(
    name: str, spark: SparkSession, action: Callable[[], object], every: str
) -> StreamingQuery:
    """Run ``action`` on every trigger. The action must track its own cursor.

    Spark has no JDBC streaming source. Driving the polling from a rate source lets it be started,
    monitored and stopped like any other streaming query.
    """
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    work_dir = Folder(spark, new_work_dir(spark, name))
    return start(name, rate_df, lambda _: action(), work_dir, every)
