"""An append-only log of rows whose cursor is derived from its directory names."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from tallybook.files import Folder
from tallybook.operators.id_sets import anti_join_ids
from tallybook.operators.paging import find_covering_ranges, in_ranges
from tallybook.sources.segments import Offset, read_segment_stream, format_volume_name

logger = logging.getLogger(__name__)

SEGMENTS_PER_VOLUME = 500
ALL_SEGMENTS = "volume_*/segment_*"

# Matches the min and max position, optionally followed by the min and max key.
_SPANS = r"(-?\d+)_(-?\d+)(?:_keys_(-?\d+)_(-?\d+))?"
_SEGMENT = re.compile(rf"(segment_{_SPANS}_\w+)")
_FULL_VOLUME = re.compile(rf"_(volume_\d+)_spans_{_SPANS}")

Ranges = Sequence[tuple[int, int]]


class Extent(NamedTuple):
    """An archive directory with its min/max position and, optionally, its min/max key."""

    name: str
    first: int
    last: int
    keys: tuple[int, int] | None = None

    def overlaps(self, ranges: Ranges) -> bool:
        """Return whether the position range overlaps any of ``ranges``."""
        return any(self.first <= high and low <= self.last for low, high in ranges)

    def keys_overlap(self, ranges: Ranges) -> bool:
        """Return whether the key range overlaps any of ``ranges``."""
        return self.keys is not None and Extent(self.name, *self.keys).overlaps(ranges)

    def spans(self) -> str:
        """Format the position and key ranges for use in a file or directory name."""
        return f"{self.first}_{self.last}" + (
            "_keys_{}_{}".format(*self.keys) if self.keys else ""
        )


class Archive:
    """Append-only storage for rows identified by an increasing position, such as an id or LSN.

    Each batch, or *segment*, is written to a hidden temporary directory and then renamed after its
    position range. That rename atomically publishes the rows and advances the cursor, so the two
    stay consistent after a crash. The files are plain Parquet or JSON Lines that any tool can
    read. An archive supports only one writer at a time.

    Segments are grouped into *volumes*, which fill sequentially. A marker file records the range
    of each full volume, so appending, streaming and reading the cursor only need to list the
    newest volume, plus any volume whose range covers a late-arriving row.

    Args:
        key: an integer column that roughly increases with the position. Its min and max values
            are also recorded, for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        position: str = "id",
        file_format: str = "parquet",
        key: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = schema
        self._position = position
        self._format = file_format
        self._key = key

    def segments(self) -> list[Extent]:
        """List all segments, using only their directory names."""
        full_volumes, active_volume = self._volumes()
        return [
            segment
            for name in (*(v.name for v in full_volumes), active_volume)
            for segment in self._listed(name)
        ]

    def cursor(self) -> int | None:
        """Return the maximum stored position, or None if the archive is empty."""
        full_volumes, active_volume = self._volumes()
        return max(
            (extent.last for extent in (*full_volumes, *self._listed(active_volume))),
            default=None,
        )

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._read([] if self.cursor() is None else [ALL_SEGMENTS])

    def read_with_batch_end(self, column: str) -> DataFrame:
        """Read all rows, adding the maximum position of each row's segment as ``column``."""
        batch_end = regexp_extract(
            "_metadata.file_path", f"/{_SEGMENT.pattern}/[^/]+$", 3
        )
        return self.read().withColumn(column, batch_end.cast("bigint"))

    def snapshot(self) -> tuple[DataFrame, Offset]:
        """Return all stored rows and the offset where `stream` resumes with no gap or overlap."""
        full_volumes, active_volume = self._volumes()
        active_segments = [segment.name for segment in self._listed(active_volume)]
        snapshot_df = self._read(
            [*(f"{volume.name}/segment_*" for volume in full_volumes), *active_segments]
        )
        return snapshot_df, Offset(len(full_volumes), len(active_segments))

    def between(self, ranges: Ranges) -> DataFrame:
        """Read rows whose position is in any of ``ranges``, skipping non-overlapping segments."""
        segment_names = self._select(lambda extent: extent.overlaps(ranges))
        return self._read(segment_names).filter(in_ranges(self._position, ranges))

    def around_keys(self, ranges: Ranges) -> DataFrame:
        """Read rows whose key is in any of ``ranges``, skipping non-overlapping segments."""
        segment_names = self._select(lambda extent: extent.keys_overlap(ranges))
        return self._read(segment_names).filter(in_ranges(self._key, ranges))

    def stream(self, start: Offset = Offset()) -> DataFrame:
        """Read a Parquet archive as a stream from offset ``start``, including future appends."""
        return read_segment_stream(self.spark, self.folder.uri(), self._schema, start)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose position isn't stored, reading only overlapping segments."""
        if (cursor := self.cursor()) is None:
            return rows
        position = self._position
        if not (
            ranges := find_covering_ranges(
                rows.filter(col(position) <= cursor), position
            )
        ):
            return rows
        existing_df = self.between(ranges).select(position)
        return anti_join_ids(rows, existing_df, spread=position).select(*rows.columns)

    def append(self, rows: DataFrame) -> int:
        """Append the rows whose position isn't already stored, and return their count.

        ``rows`` must be unique by position and are computed only once. A batch that doesn't
        overlap existing data needs a single write and no lookup.
        """
        temp_segment, row_count = self._write_draft(rows)
        if row_count and self._select(
            lambda extent: extent.overlaps([(temp_segment.first, temp_segment.last)])
        ):
            row_count = self.extend(self.unseen(self._read([temp_segment.name])))
            self.folder.discard(temp_segment.name)
            return row_count
        return self._publish(temp_segment, row_count)

    def extend(
        self,
        rows: DataFrame,
        before_publishing: Callable[[DataFrame], object] | None = None,
    ) -> int:
        """Append all ``rows`` without deduplicating against stored data, and return their count.

        Args:
            before_publishing: called with the written rows. If it raises, nothing is published.
        """
        temp_segment, row_count = self._write_draft(rows)
        if row_count and before_publishing:
            before_publishing(self._read([temp_segment.name]))
        return self._publish(temp_segment, row_count)

    def _publish(self, temp_segment: Extent, row_count: int) -> int:
        if not row_count:
            self.folder.discard(temp_segment.name)
            return 0
        volume, segment_index = self._next_place()
        name = f"{volume}/segment_{temp_segment.spans()}_{row_count}_{segment_index}"
        self.folder.rename(temp_segment.name, name)
        logger.info("archived %d rows as %s", row_count, self.folder / name)
        return row_count

    def _volumes(self) -> tuple[list[Extent], str]:
        """Return the full volumes and the name of the active volume."""
        full_volumes = _parse_extents(_FULL_VOLUME, self.folder.names())
        return full_volumes, format_volume_name(len(full_volumes))

    def _listed(self, volume: str) -> list[Extent]:
        segments = _parse_extents(_SEGMENT, self.folder.child(volume).names())
        return [
            segment._replace(name=f"{volume}/{segment.name}") for segment in segments
        ]

    def _select(self, predicate: Callable[[Extent], bool]) -> list[str]:
        full_volumes, active_volume = self._volumes()
        volumes = [
            *(volume.name for volume in filter(predicate, full_volumes)),
            active_volume,
        ]
        return [
            segment.name
            for volume in volumes
            for segment in filter(predicate, self._listed(volume))
        ]

    def _next_place(self) -> tuple[str, int]:
        """Return the next segment's volume and index, rolling over to a new volume when full."""
        _, active_volume = self._volumes()
        if len(segments := self._listed(active_volume)) >= SEGMENTS_PER_VOLUME:
            first = min(s.first for s in segments)
            last = max(s.last for s in segments)
            keys = [key for segment in segments for key in segment.keys or ()]
            volume_extent = Extent(
                active_volume, first, last, (min(keys), max(keys)) if keys else None
            )
            self.folder.create_text(
                f"_{active_volume}_spans_{volume_extent.spans()}", ""
            )
            return self._next_place()
        self.folder.create_folder(active_volume)
        return active_volume, len(segments)

    def _read(self, names: list[str]) -> DataFrame:
        reader = self.spark.read.format(self._format).schema(self._schema)
        return reader.load([self.folder / name for name in names])

    def _write_draft(self, rows: DataFrame) -> tuple[Extent, int]:
        temp_name = self.folder.draft_name()
        observation = Observation()
        key = col(self._key) if self._key else lit(None).cast("bigint")
        observed_df = rows.observe(
            observation,
            F.min(self._position).alias("first"),
            F.max(self._position).alias("last"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            count("*").alias("rows"),
        )
        observed_df.write.format(self._format).option("ignoreNullFields", False).save(
            self.folder / temp_name
        )
        metrics = observation.get
        key_range = (
            None
            if metrics["first_key"] is None
            else (metrics["first_key"], metrics["last_key"])
        )
        return (
            Extent(temp_name, metrics["first"], metrics["last"], key_range),
            metrics["rows"],
        )


def open_seen_positions_archive(spark: SparkSession, path: str) -> Archive:
    """Open an archive of seen LSNs, used to distinguish late messages from duplicates."""
    return Archive(spark, path, "lsn BIGINT", position="lsn")


def _parse_extents(pattern: re.Pattern, names: Iterable[str]) -> list[Extent]:
    return sorted(
        Extent(
            match[1],
            int(match[2]),
            int(match[3]),
            match[4] and (int(match[4]), int(match[5])),
        )
        for match in filter(None, map(pattern.fullmatch, names))
    )
