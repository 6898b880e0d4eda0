"""A content-addressed web archive that stores each payload once, keyed by its SHA-256.

One table stores payloads by digest. Another stores each record's exact header with the digest
of its payload. Joining them reconstructs the original records byte for byte and verifies every
payload against its digest.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    octet_length,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from tallybook.files import Folder
from tallybook.llm.frames import ScratchDir, deduplicate_by_key, write_table
from tallybook.llm.warc import build_capture_header, sha1_base32
from tallybook.operators.joins import join_lookup

_SCHEMAS = {
    "payloads": "digest BINARY, payload BINARY",
    # Empty payloads, including those of all revisit records, are not stored and have a null digest.
    "headers": "digest BINARY, header BINARY",
}


class ContentArchive:
    """A content-addressed archive in a shared directory. Supports one writer at a time.

    Payloads are written before the headers that reference them, and existing rows are skipped.
    Loads are therefore idempotent and can be rerun after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def table(self, name: str) -> DataFrame:
        """Read the ``payloads`` or ``headers`` table."""
        if not self._folder.exists(name):
            return self._spark.createDataFrame([], _SCHEMAS[name])
        return self._spark.read.schema(_SCHEMAS[name]).parquet(self._folder / name)

    def add_records(self, records: DataFrame) -> None:
        """Store records returned by `read_warc`, dropping exact duplicates."""
        self._add_payloads(records)
        self._add_headers(records.select(_digest(col("payload")), "header").distinct())

    def add_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Store one record per ``page_id``, with its ``url`` and UTF-8 encoded ``html``.

        Within this batch, pages with identical payloads of at least ``min_revisit_bytes`` become
        revisit records referring to the page with the highest id. All others are response records.

        Null HTML is treated as empty, and pages are never truncated. A missing URL defaults to
        ``urn:page:<id>``. Rows with a null id are dropped, rows are deduplicated by id (see
        `deduplicate_by_key`), other columns are ignored, and empty input adds nothing.
        """
        pages = deduplicate_by_key(
            pages.select("page_id", "url", "html"), "page_id", "html"
        )
        pages = pages.withColumn("payload", coalesce("html", lit("")).cast("binary"))
        self._add_payloads(pages)
        payload = col("payload")
        size = octet_length(payload).alias("size")
        sha1 = sha1_base32(payload).alias("sha1")
        with ScratchDir(self._spark, "captures") as scratch:
            capture = struct("page_id", "url", size, sha1).alias("capture")
            captures = scratch.table(
                pages.select(struct(_digest(payload)).alias("key"), capture)
            )
            originals = scratch.table(
                captures.filter(col("capture.size") >= min_revisit_bytes)
                .groupBy("key")
                .agg(F.max("capture").alias("original"), count("*").alias("copies"))
                .filter("copies > 1")
            )
            original = expr("IF(original.page_id != capture.page_id, original, NULL)")
            joined = join_lookup(
                captures, originals, ["key"], spread="capture", how="left"
            )
            headers = joined.select(
                when(original.isNull(), col("key.digest")).alias("digest"),
                build_capture_header(col("capture"), original, captured_at).alias(
                    "header"
                ),
            )
            self._add_headers(headers)

    def records(self) -> DataFrame:
        """Return each record's ``header`` and ``payload``. Missing or corrupt payloads raise."""
        headers = self.table("headers")
        error_message = concat(
            lit("missing or damaged payload "), lower(F.hex("digest"))
        )
        digest_matches = _digest(col("payload")) == col("digest")
        verified = when(digest_matches, col("payload")).otherwise(
            raise_error(error_message)
        )
        non_empty = headers.filter("digest IS NOT NULL")
        empty = headers.filter("digest IS NULL")
        payloads = self.table("payloads")
        joined = join_lookup(
            non_empty, payloads, ["digest"], spread="header", how="left"
        )
        reconstructed = joined.select("header", verified.alias("payload"))
        return reconstructed.union(empty.select("header", lit(b"")))

    def _add_payloads(self, df: DataFrame) -> None:
        distinct = df.select("payload").filter("octet_length(payload) > 0").distinct()
        payloads = distinct.select(_digest(col("payload")), "payload")
        if self._folder.exists("payloads"):
            payloads = payloads.join(self.table("payloads"), "digest", "left_anti")
        write_table(payloads, self._folder / "payloads", "append")

    def _add_headers(self, headers: DataFrame) -> None:
        if self._folder.exists("headers"):
            headers = headers.subtract(self.table("headers"))
        write_table(headers, self._folder / "headers", "append")


def _digest(payload: Column) -> Column:
    return when(octet_length(payload) > 0, unhex(sha2(payload, 256))).alias("digest")
