"""Read and write WARC files, and build WARC records for captured pages.

A record consists of two binary columns. ``header`` holds the exact bytes before the payload: the
WARC fields and, for an HTTP message, the HTTP headers. ``payload`` holds the rest of the block.

Tasks stream the files directly, a few records at a time, so file size is not limited. I/O goes
through PyArrow, which supports local and mounted disks, HDFS and the common object stores.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from tallybook.files import Folder
from tallybook.llm.arrays import CHUNK_BYTES
from tallybook.llm.frames import SHUFFLE_CLEANUP_CONF, checkpoint_to_storage
from tallybook.operators.joins import join_lookup
from tallybook.session import session_settings

FILE_BYTES = 256 * 1024 * 1024
PAGE_ID_FIELD = "WARC-Page-ID"

_END_OF_LINE, _END_OF_BLOCK = "\r\n", "\r\n\r\n"
# The standard WARC profile for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BUFFER_BYTES, _GZIP_LEVEL = 1 << 18, 6
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r$")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, the format used for WARC digests."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _CONV_DIGITS, _BASE32_DIGITS)


def get_warc_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null. HTTP headers are not searched."""
    fields = substring_index(header.cast("string"), _END_OF_BLOCK, 1)
    value = regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_capture_header(
    capture: Column, original: Column, captured_at: datetime
) -> Column:
    """Build a response header, or a revisit header referring to ``original`` if it is not null.

    ``capture`` and ``original`` are structs of ``page_id``, ``url``, and the ``size`` and ``sha1``
    of the full payload.
    """
    is_revisit = original.isNotNull()
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": capture["size"],
        },
    )
    stored_bytes = when(is_revisit, 0).otherwise(capture["size"])
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), capture["sha1"]),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(original)),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + stored_bytes,
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header).cast("binary")


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Write ``records`` to a new directory as ``.warc.gz`` files and return the record count.

    Each record is a separate gzip member, so other tools can seek to it. Files roll over once they
    reach ``file_bytes``. Each task writes to a hidden staging directory and then renames it after
    its partition, so a task that runs twice does not produce duplicate records.
    """
    spark = records.sparkSession
    if (folder := Folder(spark, path)).names():
        raise FileExistsError(path)
    blocks = records.select(concat("header", "payload").alias("block"))
    counts = blocks.mapInArrow(
        partial(_write_files, folder.uri(), file_bytes), "records BIGINT"
    )
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        record_count = counts.agg(zeroifnull(F.sum("records"))).first()[0]
    folder.create_text("_SUCCESS", "")
    return record_count


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path``, failing on malformed records.

    Task memory usage depends on the largest record, not on file size.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options).select("_metadata.file_path")
    return files.mapInArrow(_parse_files, "header BINARY, payload BINARY")


def describe_captures(records: DataFrame) -> DataFrame:
    """Return each capture's ``page_id`` and ``url``, resolving revisits to their original response.

    ``payload_bytes`` and ``payload_digest`` are computed from the response's payload.
    ``record_type`` is 'response' or 'revisit', and ``refers_to`` is the page id of a revisit's
    original response. The size and digest are null if that response is not in ``records``.
    """
    header = col("header")
    metadata = records.select(
        get_warc_field(header, "WARC-Record-ID").alias("record_id"),
        get_warc_field(header, "WARC-Refers-To").alias("original_id"),
        get_warc_field(header, "WARC-Type").alias("record_type"),
        get_warc_field(header, "WARC-Target-URI").alias("url"),
        get_warc_field(header, PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("size"),
        sha1_base32(col("payload")).alias("sha1"),
    )
    metadata = checkpoint_to_storage(metadata, "captures")
    responses = metadata.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "size", "sha1"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop("size", "sha1")
    return (
        join_lookup(
            revisits, originals, ["original_id"], spread="record_id", how="left"
        )
        .unionByName(responses, allowMissingColumns=True)
        .withColumnsRenamed({"size": "payload_bytes", "sha1": "payload_digest"})
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format the start line, one line per non-null field, and the terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(_END_OF_LINE, lit(start_line), *lines), lit(_END_OF_BLOCK))


def _record_id(capture: Column, date: Column) -> Column:
    """Build a name-based UUID, so that record ids are deterministic across task retries."""
    digest = md5(concat_ws("/", capture["page_id"], capture["sha1"], date))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(capture: Column) -> Column:
    """Return the capture's URI, percent-encoding whitespace so it cannot corrupt the header."""
    url = nullif(capture["url"], lit(""))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(url, concat(lit("urn:page:"), capture["page_id"].cast("string")))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_files(
    uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, root), part = (
        _resolve_file_system(uri),
        f"part-{TaskContext.get().partitionId():06d}",
    )
    staging_dir = f"{root}/_draft-{uuid.uuid4().hex}"
    count = 0
    blocks = (
        block.as_py() + _END_OF_BLOCK.encode()
        for batch in batches
        for block in batch[0]
    )
    members = (gzip.compress(block, _GZIP_LEVEL, mtime=0) for block in blocks)
    for file_index, first_member in enumerate(members):
        fs.create_dir(staging_dir)
        path = f"{staging_dir}/{part}-{file_index:05d}.warc.gz"
        with fs.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                count += 1
                if file.tell() >= file_bytes:
                    break
    if count and fs.get_file_info(f"{root}/{part}").type == FileType.NotFound:
        fs.move(staging_dir, f"{root}/{part}")
    elif count:
        fs.delete_dir(staging_dir)
    yield pa.record_batch({"records": [count]})


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    uris = (uri for batch in batches for uri in batch[0].to_pylist())
    for header, payload in chain.from_iterable(map(_parse_file, uris)):
        records.append({"header": header, "payload": payload})
        buffered_bytes += len(header) + len(payload)
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _parse_file(uri: str) -> Iterator[tuple[bytes, bytes]]:
    fs, path = _resolve_file_system(uri)
    with fs.open_input_stream(path, compression=None) as file:
        stream = io.BufferedReader(file, _BUFFER_BYTES)
        if stream.peek().startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), _BUFFER_BYTES)
        yield from _parse_records(stream, uri)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError(f"{path} has something other than a WARC record")
        while (line := stream.readline()).strip():
            warc_header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(4) != _END_OF_BLOCK.encode():
            raise ValueError(
                f"{path} has a record that is cut off or of the wrong length"
            )
        offset = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header):
            offset = (
                sep.end()
                if (sep := _HTTP_HEADER_END_PATTERN.search(block))
                else len(block)
            )
        yield warc_header + line + block[:offset], block[offset:]
