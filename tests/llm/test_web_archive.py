"""Exact round-trip tests for WARC files and the content-addressed archive. All pages are synthetic."""

import base64
import gzip
import hashlib
import os
import tracemalloc
import zlib
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook.llm import queries, warc
from tallybook.llm.content_archive import ContentArchive
from tallybook.llm.warc import describe_captures, read_warc, write_warc
from tests.llm.corpus import make_shuffled_df, with_edge_case_rows
from tests.support import assert_same_rows, sample, tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def expected_captures(pages, min_bytes: int = 0) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    latest_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    rows = []
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = len(payload) >= min_bytes and latest_page_ids[payload] != page_id
        type_and_ref = (
            ("revisit", latest_page_ids[payload]) if is_revisit else ("response", None)
        )
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip_through_warc_files(spark, tmp_path, min_bytes):
    bodies = [
        None,
        "",
        "é",
        "é",
        "<p>same",
        "\r\n\r\nWARC/1.1\r\n",
        "<p>same",
        "x" * 5_000_000,
    ]
    urls = [None, "", "http://a.example/\r\nWARC-Type: forged", "http://a.example/é b"]
    pages = [(i - 2, urls[i % 4], html) for i, html in enumerate(bodies)]
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    pages_df = with_edge_case_rows(
        make_shuffled_df(spark, PAGES_SCHEMA, pages), "page_id"
    )
    archive.add_pages(pages_df, queries.CAPTURED_AT, min_bytes)
    write_warc(archive.records(), str(tmp_path / "files"))
    captures_df = describe_captures(read_warc(spark, str(tmp_path / "files")))
    assert_same_rows(captures_df.drop("url"), expected_captures(pages, min_bytes))
    assert archive.table("payloads").count() == 4


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    http_header = b"Content-Type: application/http\r\n"
    body = bytes(range(256))
    records = [
        make_warc_record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n"),
        make_warc_record(
            http_header + b"X-Odd:\t\xff \r\n", b"HTTP/1.0 200 OK\nA: b\n\n" + body
        ),
        make_warc_record(http_header, b"HTTP/1.1 404 Gone\r\n\r\n" + body),
        make_warc_record(b"WARC-Type: metadata\r\n", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    for name in ("a.warc", "b.warc.gz"):
        archive.add_records(read_warc(spark, str(tmp_path / name)))
    write_warc(archive.records(), str(tmp_path / "out"), file_bytes=1)
    written = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").rglob("*.warc.gz")
    ]
    assert sorted(written) == sorted(records)
    assert archive.table("payloads").count() == 2


def test_files_are_split_by_size_with_one_gzip_member_per_record(spark, tmp_path):
    records = [make_warc_record(b"", os.urandom(1000 * i)) for i in range(30)]
    (tmp_path / "in put.warc").write_bytes(b"".join(records))
    output_dir = tmp_path / "out put"
    assert (
        write_warc(read_warc(spark, str(tmp_path)), str(output_dir), file_bytes=50_000)
        == 30
    )
    members = []
    for file in sorted(output_dir.rglob("*.warc.gz")):
        assert len(remaining := file.read_bytes()) < 50_000 + 30_000
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert members == records
    with pytest.raises(FileExistsError):
        write_warc(read_warc(spark, str(output_dir)), str(output_dir))


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    blocks = pa.record_batch({"block": [make_warc_record(b"", b"payload")[:-4]] * 3})
    for file_bytes in (1, 1000):
        list(warc._write_files(tmp_path.as_uri(), file_bytes, iter([blocks])))
    assert (
        read_warc(spark, str(tmp_path)).count() == 3
        and len(list(tmp_path.iterdir())) == 1
    )


def test_reading_large_file_uses_bounded_memory(tmp_path):
    (tmp_path / "large.warc").write_bytes(make_warc_record(b"", bytes(100_000)) * 1000)
    paths = pa.record_batch({"path": [(tmp_path / "large.warc").as_uri()]})
    tracemalloc.start()
    record_count = sum(map(len, warc._parse_files(iter([paths]))))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 1000 and peak_bytes < 20_000_000


def test_corrupt_payload_and_truncated_file_raise_errors(spark, tmp_path):
    # The payload and the file are corrupted on purpose.
    digest = [hashlib.sha256(b"original").digest()]
    for name, column in [("headers", "header"), ("payloads", "payload")]:
        (tmp_path / name).mkdir()
        pq.write_table(
            pa.table({"digest": digest, column: [b"altered"]}), tmp_path / name / "part"
        )
    with pytest.raises(Exception, match="missing or damaged payload"):
        ContentArchive(spark, str(tmp_path)).records().collect()
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"", b"payload")[:-6])
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_archived_pages_handles_empty_input(spark, tmp_path):
    make_shuffled_df(spark, PAGES_SCHEMA, []).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_archived_pages_matches_reference_on_sample_data(spark, data_root):
    expected = expected_captures(tuples(sample(data_root / "sf0.01", "pages")))
    assert_same_rows(
        queries.archived_pages(spark, str(data_root / "sf0.01")).drop("url"), expected
    )
