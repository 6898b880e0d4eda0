"""Raw tables stored as Parquet under one folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallybook.files import Folder
from tallybook.operators.paging import filter_id_range
from tallybook.sinks.archive import ALL_SEGMENTS
from tallybook.sources.schemas import SCHEMAS

_PARTITION_GLOB = "*=*"


class Source(Protocol):
    """An interface for reading the raw tables by name, with their declared schemas."""

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents."""

    def snapshot(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, isolated from later writes."""

    def above(self, name: str, after: int | None) -> DataFrame:
        """Read the rows of an append-only table with ids above ``after``, or all if it is None."""
        return filter_id_range(self.table(name), after)

    def load(
        self, name: str, after: int | None, through: int | None = None
    ) -> DataFrame:
        """Read the current rows with ids in ``(after, through]``. The result is cheap to reread."""
        return filter_id_range(self.table(name), after, through)


@dataclass(frozen=True)
class FolderSource(Source):
    """Tables stored as ``<path>/<name>.parquet``: a file, a folder of files or an `Archive`.

    Attributes:
        files_per_batch: the maximum number of new files per micro-batch; unlimited by default.
        elsewhere: per-table overrides of ``path``.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents. Files that arrive later are not included."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._pattern(name))

    def files(self, name: str) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modified`` time without opening it."""
        files_df = self.spark.read.load(self._pattern(name), "binaryFile")
        return files_df.selectExpr("path", "length", "modificationTime AS modified")

    def part(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the table's `files`."""
        reader = self.spark.read.schema(SCHEMAS[name])
        table_folder = self._home(name)
        if table_folder.has_any(_PARTITION_GLOB):
            reader = reader.option("basePath", table_folder.path)
        return reader.parquet(*paths)

    def snapshot(self, *names: str) -> list[DataFrame]:
        """Pin the tables' current files. Parquet files are immutable, so no copy is needed."""
        return [self.table(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing files, followed by new files as they arrive."""
        table_folder = self._home(name)
        root_path = self.elsewhere.get(name, self.path)
        if not table_folder.exists("."):
            raise FileNotFoundError(f"no table {name} in {root_path}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if table_folder.has_any(_PARTITION_GLOB):
            return reader.parquet(table_folder.path)
        # One glob covers the other layouts, even before the first file has arrived.
        return reader.parquet(
            f"{root_path}/{{{name}.parquet,{name}.parquet/{ALL_SEGMENTS}}}"
        )

    def _pattern(self, name: str) -> str:
        table_folder = self._home(name)
        return (
            table_folder / ALL_SEGMENTS
            if table_folder.has_any(ALL_SEGMENTS)
            else table_folder.path
        )

    def _home(self, name: str) -> Folder:
        return Folder(
            self.spark, f"{self.elsewhere.get(name, self.path)}/{name}.parquet"
        )
