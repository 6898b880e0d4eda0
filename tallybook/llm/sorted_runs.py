"""LSM-style sorted runs, appended one batch at a time and merged by tiered compaction.

Each run is a regular bucketed, sorted Spark table. All runs share the same bucketing, so Spark can
join or union them bucket by bucket without a shuffle.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from tallybook.files import Folder
from tallybook.llm.frames import SHUFFLE_CLEANUP_CONF
from tallybook.operators.sizes import get_shuffle_partitions
from tallybook.operators.stacking import union_by_name
from tallybook.session import session_settings

# Force Spark to always use bucketed scans and to rely on the sort order of a run's files.
_SORTED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
_MANIFEST_PREFIX = "manifest-"


@dataclass(frozen=True)
class RunLayout:
    """Schema, bucketing keys and compaction settings for the runs of one index.

    Attributes:
        keys: the bucketing and sort columns. They must not be null.
        compact: the transformation applied to the union of runs when they are merged.
        fan_in: the number of runs on one level that merge into a single run on the next.
    """

    schema: str
    keys: Sequence[str]
    compact: Callable[[DataFrame], DataFrame]
    fan_in: int = 2


class SortedRuns:
    """Context manager for the sorted runs in a directory. Supports one writer at a time.

    Runs added in a ``with`` block are committed by a single manifest on exit, or rolled back if the
    block fails. A compacted run is deleted only if this instance wrote it; see `superseded` for
    the others.

    Args:
        buckets: the bucket count for a new directory. Defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: RunLayout,
        buckets: int | None = None,
    ):
        self._spark, self._layout = spark, layout
        self._folder = Folder(spark, path)
        self._written: set[str] = set()
        self._state = {
            "batches": 0,
            "buckets": buckets or get_shuffle_partitions(spark),
            "last_id": None,
            "levels": {},
        }
        if manifests := [
            name for name in self._folder.names() if name.startswith(_MANIFEST_PREFIX)
        ]:
            self._state = json.loads(self._folder.read_text(max(manifests)))
        self._published = self._state

    def __enter__(self) -> Self:
        with ExitStack() as self._cleanup:
            settings = _SORTED_SCAN_CONF | SHUFFLE_CLEANUP_CONF
            self._cleanup.enter_context(session_settings(self._spark, settings))
            for name in self.levels:
                self._declare(name)
            self._cleanup = self._cleanup.pop_all()
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._cleanup.close()
        state, self._state = self._state, self._published
        if exc_type is None and state != self._published:
            self._folder.create_text(
                f"{_MANIFEST_PREFIX}{state['batches']:010d}.json", json.dumps(state)
            )
            self._state = self._published = state
        self._remove_unused()

    @property
    def levels(self) -> dict[str, int]:
        """The level of each run, oldest first. A run at level n holds ``fan_in ** n`` batches."""
        return dict(self._state["levels"])

    @property
    def last_id(self) -> int | None:
        """The highest ``doc_id`` indexed so far, if any."""
        return self._state["last_id"]

    def superseded(self) -> list[str]:
        """Return the paths of runs that the index no longer references and that can be expired."""
        runs = {name for name in self._folder.names() if name.startswith("run-")}
        return sorted(self._folder / name for name in runs - set(self.levels))

    def read(self, name: str) -> DataFrame:
        """Read one run as a DataFrame."""
        return self._spark.table(_run_table_name(name))

    def read_all(self) -> list[DataFrame]:
        """Return one DataFrame per run."""
        return [self.read(name) for name in self.levels]

    def stacked(self, names: Iterable[str] | None = None) -> DataFrame:
        """Union one or more runs (all by default), preserving their bucketing."""
        first, *others = map(self.read, names or self.levels)
        # Spark 4.1 assumes that a union of bare columnar scans preserves bucketing, but only a
        # row-based union does. This no-op filter forces a row-based union.
        return union_by_name(
            first, *(run.filter(isnotnull(self._layout.keys[0])) for run in others)
        )

    def last_id_with(self, batch: DataFrame) -> int | None:
        """Return the highest ``doc_id`` after adding ``batch``, whose ids must exceed `last_id`."""
        min_id, max_id = batch.agg(F.min("doc_id"), F.max("doc_id")).first()
        if min_id is not None and self.last_id is not None and min_id <= self.last_id:
            raise ValueError(
                f"the index holds ids up to {self.last_id}, so it can't take {min_id}"
            )
        return self.last_id if max_id is None else max_id

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a sorted run without adding it to the index, and return the run name."""
        name = self._folder.draft_name("run")
        self._written.add(name)
        self._declare(name)
        bucketed = df.repartition(self._state["buckets"], *self._layout.keys)
        bucketed.write.insertInto(_run_table_name(name))
        return name

    def add(self, name: str, last_id: int | None) -> None:
        """Add a written run at level 0 and compact every level that becomes full."""
        levels, runs_to_merge, level = self.levels, [name], 0
        while (
            len(level_runs := [r for r in levels if levels[r] == level]) + 1
            >= self._layout.fan_in
        ):
            runs_to_merge += level_runs
            level += 1
        if level:
            name = self.write(self._layout.compact(self.stacked(runs_to_merge)))
        levels = {
            run: run_level
            for run, run_level in levels.items()
            if run not in runs_to_merge
        } | {name: level}
        num_batches = self._state["batches"] + 1
        self._state = self._state | {
            "batches": num_batches,
            "last_id": last_id,
            "levels": levels,
        }
        self._remove_unused()

    def _remove_unused(self) -> None:
        for name in self._written - {*self.levels, *self._published["levels"]}:
            self._folder.discard(name)
            self._written.remove(name)

    def _declare(self, name: str) -> None:
        table = _run_table_name(name)
        keys = ", ".join(self._layout.keys)
        location = (self._folder / name).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self._layout.schema}) USING parquet "
            f"OPTIONS (compression 'zstd') CLUSTERED BY ({keys}) SORTED BY ({keys}) "
            f"INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
        )
        # The table is external, so dropping it does not delete its files.
        self._cleanup.callback(self._spark.sql, f"DROP TABLE IF EXISTS {table}")


def _run_table_name(run_name: str) -> str:
    return run_name.replace("-", "_")
