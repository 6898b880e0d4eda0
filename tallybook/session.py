"""Spark session configuration and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallybook.files import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 12

# A function that materializes a DataFrame: `materialize`, or the one yielded by `staging`.
Stage = Callable[[DataFrame], DataFrame]

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint intermediate data in every micro-batch; clean it up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans. These two settings let it reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless the cluster or the caller overrides them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Parquet's default buffer sizes in bytes per open file: one row group, plus pages per column.
_PARQUET_BUFFERS = {
    "parquet.block.size": 128 * 1024 * 1024,
    "parquet.page.size": 1024 * 1024,
    "parquet.dictionary.page.size": 1024 * 1024,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Their results don't depend on this tuning."""
    builder = SparkSession.builder.appName("tallybook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for name, value in DEFAULT_SETTINGS.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, then restore the previous values."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory. On a cluster it must be configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallybook-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so they can be reused without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, stage: Stage = materialize, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = stage(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def staging(
    spark: SparkSession, by: str | None = None, parts: int = 1
) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as Parquet, readable until the block exits.

    Useful for wide DataFrames with many consumers, since each benefits from column pruning.

    Args:
        by: a low-cardinality string column to partition by, so that filters on it get partition
            pruning. It becomes the last column.
        parts: the number of distinct values that column can have.
    """
    shared_dir = Folder(spark, get_shared_dir(spark))
    staging_name = shared_dir.draft_name("staging")

    def stage(rows: DataFrame) -> DataFrame:
        path = shared_dir / f"{staging_name}/{uuid.uuid4().hex}"
        if by is None:
            rows.write.parquet(path)
        else:
            _write_partitioned(rows, path, by, parts)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    try:
        yield stage
    finally:
        shared_dir.discard(staging_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Waits for all, even on error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _write_partitioned(rows: DataFrame, path: str, by: str, parts: int) -> None:
    """Write partitioned Parquet with one concurrent writer per partition to avoid a sort.

    The default buffer sizes for a single file are divided among each task's writers.
    """
    buffer_sizes = {name: size // parts for name, size in _PARQUET_BUFFERS.items()}
    # Spark falls back to sorting as soon as this many files are open.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(parts + 1)}
    with session_settings(rows.sparkSession, writer_conf):
        rows.write.options(**buffer_sizes).parquet(path, partitionBy=by)
