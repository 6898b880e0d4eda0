"""Tests that archives deduplicate by position and never advance the cursor past stored rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybook.files import Folder
from tallybook.sinks import archive as archives
from tallybook.sinks.archive import SEGMENTS_PER_VOLUME, Archive
from tallybook.sources import segments
from tallybook.sources.segments import Offset, SegmentReader
from tallybook.streaming.runner import CATCH_UP, start
from tests.support import assert_same_rows


@pytest.fixture(params=["parquet", "json"])
def archive(spark, tmp_path, request):
    return Archive(spark, str(tmp_path / "log"), "id BIGINT", file_format=request.param)


def test_empty_append_leaves_archive_empty(spark, archive):
    assert archive.append(spark.range(0)) == 0
    assert (archive.cursor(), archive.read().count(), archive.folder.names()) == (
        None,
        0,
        [],
    )


def test_append_deduplicates_replayed_overlapping_and_late_batches(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(archives, "SEGMENTS_PER_VOLUME", 1)
    batches = [(10, 20, 2), (10, 20, 2), (15, 25, 1), (-3, 0, 1), (-1, 12, 11)]
    assert [archive.append(spark.range(*batch)) for batch in batches] == [5, 0, 8, 3, 0]
    assert archive.cursor() == 24
    assert_same_rows(archive.read(), {(i,) for batch in batches for i in range(*batch)})


def test_failure_before_publish_leaves_archive_unchanged(spark, archive):
    def fail_before_publish(_df):
        raise InterruptedError

    archive.append(spark.range(3))
    with pytest.raises(InterruptedError):
        archive.extend(spark.range(3, 9), before_publishing=fail_before_publish)
    assert (archive.cursor(), archive.read().count()) == (2, 3)
    assert archive.append(spark.range(3, 9)) == 6


def test_only_drafts_can_be_discarded(spark, archive):
    archive.append(spark.range(3))
    (segment,) = archive.segments()
    for name in (segment.name, ".", ".."):
        with pytest.raises(ValueError, match="not a draft"):
            archive.folder.discard(name)
    assert archive.cursor() == 2


def test_cursor_and_append_do_not_list_sealed_volumes(spark, tmp_path, monkeypatch):
    for position in range(10 * SEGMENTS_PER_VOLUME):
        volume, segment_index = divmod(position, SEGMENTS_PER_VOLUME)
        (tmp_path / f"volume_{volume:06d}/segment_{position}_{position}_1_a").mkdir(
            parents=True
        )
        if volume and not segment_index:
            position_range = f"{position - SEGMENTS_PER_VOLUME}_{position - 1}"
            (tmp_path / f"_volume_{volume - 1:06d}_spans_{position_range}").touch()
    listed, list_names = set(), Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed.update(list_names(self)) or list_names(self),
    )

    archive = Archive(spark, str(tmp_path), "id BIGINT")
    assert archive.cursor() == position
    assert archive.append(spark.range(position + 1, position + 3)) == 2
    assert archive.cursor() == position + 2
    assert sum(name.startswith("segment") for name in listed) == SEGMENTS_PER_VOLUME + 1


def test_latest_offset_lists_only_the_last_volume(tmp_path, monkeypatch):
    for position in range(10 * SEGMENTS_PER_VOLUME + 3):
        volume, segment_index = divmod(position, SEGMENTS_PER_VOLUME)
        (tmp_path / f"volume_{volume:06d}/segment_0_0_1_{segment_index}").mkdir(
            parents=True
        )
    listed_paths = []
    original_selector = segments.FileSelector

    def spy_selector(path, **options):
        listed_paths.append(path)
        return original_selector(path, **options)

    monkeypatch.setattr(segments, "FileSelector", spy_selector)
    reader = SegmentReader(tmp_path.as_uri(), pa.schema([]), Offset())
    assert reader.latestOffset() == {"volume": 10, "segments": 3}
    assert listed_paths == [str(tmp_path / "volume_000010")]


@pytest.mark.parametrize("rows, group_rows", [(1000, 1000), (1000, 37), (3, 1), (0, 1)])
def test_single_file_is_partitioned_evenly_across_cores(
    tmp_path, monkeypatch, rows, group_rows
):
    monkeypatch.setattr(segments, "LEAST_TASK_BYTES", 1)
    monkeypatch.setattr(segments, "ROWS_AT_ONCE", 20)
    table = pa.table({"id": pa.arange(0, rows)})
    segment_dir = tmp_path / "volume_000000/segment_0"
    segment_dir.mkdir(parents=True)
    pq.write_table(table, segment_dir / "part-0", row_group_size=group_rows)

    reader = SegmentReader(tmp_path.as_uri(), table.schema, Offset(), cores=8)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    chunks = [
        pa.Table.from_batches(reader.read(partition), table.schema)
        for partition in partitions
    ]
    assert pa.concat_tables(chunks) == table and len(chunks) == 8
    assert max(map(len, chunks)) - min(map(len, chunks)) <= 1


def test_stream_processes_rows_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    def run_stream(sink):
        start(
            "copy", archive.stream(offset), sink, archive.folder, CATCH_UP
        ).awaitTermination()

    def failing_sink(_batch_df):
        raise InterruptedError("simulated crash")

    monkeypatch.setattr(archives, "SEGMENTS_PER_VOLUME", 2)
    archive = Archive(spark, str(tmp_path / "an archive"), "id BIGINT")
    batches = []
    archive.append(spark.range(10, 12))
    snapshot_df, offset = archive.snapshot()
    archive.append(spark.range(20, 22))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_stream(failing_sink)
    for position in (5, 30, 0):
        archive.append(spark.range(position, position + 1))
    for _ in range(2):
        run_stream(
            lambda batch_df: batches.append(
                sorted(row.id for row in batch_df.collect())
            )
        )
    assert (batches, snapshot_df.count()) == ([[20, 21], [0, 5, 30]], 2)


def test_key_lookup_prunes_segments_by_key_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SEGMENTS_PER_VOLUME", 2)
    archive = Archive(spark, str(tmp_path), "id BIGINT, parent BIGINT", key="parent")
    for position, parent in enumerate(["-7L", "bigint(NULL)", "3L", "9L", "4L"]):
        archive.append(spark.sql(f"SELECT {position}L AS id, {parent} AS parent"))
    result_df = archive.around_keys([(-7, -7), (4, 8)])
    assert_same_rows(result_df, [(0, -7), (4, 4)])
    assert len(result_df.inputFiles()) == 2
