"""A streaming source over the segments of an archive.

Spark's file source lists every file on every trigger and tracks each by name, which doesn't scale
to a log that gains a folder per minute. An archive numbers its segments in arrival order, so two
numbers are enough for an offset. A trigger lists only the latest volume, and a stream can start
at any offset in the archive.

Tasks read the files with PyArrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

import math
import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A micro-batch is distributed across all cores, within these per-task size bounds.
LEAST_TASK_BYTES = 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
ROWS_AT_ONCE = 16_384


class Offset(NamedTuple):
    """An archive position: after all earlier volumes and the first ``segments`` of ``volume``."""

    volume: int = 0
    segments: int = 0


def format_volume_name(volume: int) -> str:
    """Return a volume's folder name. Volumes are numbered consecutively from 0."""
    return f"volume_{volume:06d}"


def read_segment_stream(
    spark: SparkSession, uri: str, schema: str, start: Offset
) -> DataFrame:
    """Read the Parquet archive at ``uri`` as a stream, beginning at offset ``start``."""
    spark.dataSource.register(SegmentSource)
    reader = spark.readStream.format(SegmentSource.name()).schema(schema)
    return reader.load(
        uri=uri, cores=spark.sparkContext.defaultParallelism, **start._asdict()
    )


class SegmentSource(DataSource):
    """A data source for archive segments.

    Its options are ``uri``, ``cores``, and the starting offset as ``volume`` and ``segments``.
    """

    @classmethod
    def name(cls) -> str:
        return "archive_segments"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        start = Offset(*(int(self.options[field]) for field in Offset._fields))
        cores = int(self.options["cores"])
        return SegmentReader(self.options["uri"], to_arrow_schema(schema), start, cores)


@dataclass
class _FileSplit(InputPartition):
    """One of a file's equal row ranges: ``number`` is its index and ``of`` is the range count."""

    path: str
    number: int
    of: int


class SegmentReader(DataSourceStreamReader):
    """A replayable reader: segments are immutable, so an offset range always has the same rows."""

    def __init__(self, uri: str, schema: pa.Schema, start: Offset, cores: int = 1):
        self._uri = re.sub("^s3[an]:", "s3:", uri)
        self._cores = cores
        self._schema = schema
        self._start = start
        self._newest = start.volume

    def initialOffset(self) -> dict:
        return self._start._asdict()

    def latestOffset(self) -> dict:
        step = 1
        while step:
            if self._has_volume(self._newest + step):
                self._newest, step = self._newest + step, 2 * step
            else:
                step //= 2
        return Offset(self._newest, len(self._segments(self._newest)))._asdict()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        start_offset, end_offset, files = Offset(**start), Offset(**end), []
        for volume in range(start_offset.volume, end_offset.volume + 1):
            start_index = start_offset.segments if volume == start_offset.volume else 0
            end_index = end_offset.segments if volume == end_offset.volume else None
            for segment in self._segments(volume)[start_index:end_index]:
                files += self._children(segment, "part-")
        bytes_per_core = sum(file.size for file in files) / self._cores
        bytes_per_task = min(max(bytes_per_core, LEAST_TASK_BYTES), TASK_BYTES)
        split_counts = {
            file.path: math.ceil(file.size / bytes_per_task) for file in files
        }
        return [
            _FileSplit(path, index, num_splits)
            for path, num_splits in split_counts.items()
            for index in range(num_splits)
        ]

    def read(self, partition: _FileSplit | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        fs, _ = FileSystem.from_uri(self._uri)
        with fs.open_input_file(partition.path) as input_file:
            parquet_file = pq.ParquetFile(input_file, coerce_int96_timestamp_unit="us")
            bounds = (partition.number, partition.number + 1)
            start, end = (
                parquet_file.metadata.num_rows * bound // partition.of
                for bound in bounds
            )
            yield from self._rows_between(parquet_file, start, end)

    def _rows_between(
        self, parquet_file: pq.ParquetFile, start: int, end: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rows in ``[start, end)``, skipping row groups outside that range."""
        group_sizes = (
            parquet_file.metadata.row_group(group).num_rows
            for group in range(parquet_file.num_row_groups)
        )
        group_offsets = list(accumulate(group_sizes, initial=0))
        for group in range(
            bisect_right(group_offsets, start) - 1, bisect_left(group_offsets, end)
        ):
            row_offset = group_offsets[group]
            for batch in parquet_file.iter_batches(
                ROWS_AT_ONCE, [group], self._schema.names, False
            ):
                if len(
                    batch_slice := batch[max(start - row_offset, 0) : end - row_offset]
                ):
                    yield batch_slice.cast(self._schema)
                if (row_offset := row_offset + len(batch)) >= end:
                    return

    def _has_volume(self, volume: int) -> bool:
        fs, root = FileSystem.from_uri(self._uri)
        return (
            fs.get_file_info(f"{root}/{format_volume_name(volume)}").type
            != FileType.NotFound
        )

    def _segments(self, volume: int) -> list[str]:
        """Return the paths of a volume's segments, sorted by their numeric suffix."""
        _, root = FileSystem.from_uri(self._uri)
        segment_infos = self._children(
            f"{root}/{format_volume_name(volume)}", "segment_"
        )
        return sorted(
            (info.path for info in segment_infos),
            key=lambda path: int(path.split("_")[-1]),
        )

    def _children(self, path: str, prefix: str) -> list[FileInfo]:
        fs, _ = FileSystem.from_uri(self._uri)
        file_infos = fs.get_file_info(FileSelector(path, allow_not_found=True))
        return [info for info in file_infos if info.base_name.startswith(prefix)]
