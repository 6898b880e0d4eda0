"""Boilerplate line removal, using an LSM-style index of levelled sorted runs of line hashes.

Each run stores line hashes with their document frequencies. A new batch is merge anti-joined
against the runs to exclude lines already known to be common, and the remainder is written as a new
run. Full levels are compacted by summing their counts, so a line can be identified as common even
if it never reaches the threshold within a single batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from tallybook.llm.arrays import (
    binary_array,
    factorize,
    ranges,
    duplicate_mask,
    iter_text_chunks,
)
from tallybook.llm.frames import (
    ScratchDir,
    unique_column_name,
    select_id_and_text,
    split_into_id_batches,
    hint_merge_join,
    deduplicate_by_key,
    checkpoint_to_storage,
)
from tallybook.llm.sorted_runs import RunLayout, SortedRuns
from tallybook.operators.joins import join_lookup

MIN_DOCS = 10

_LINE_HASH_SCHEMA = "doc_id BIGINT, line INT, hash BINARY, first_in_doc BOOLEAN"


def remove_common_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1, batches: int = 3
) -> DataFrame:
    """Drop, from every document, the lines whose key occurs in at least ``min_docs`` documents.

    See `compute_line_hashes` for the keys and `drop_lines` for the output. The result does not
    depend on the number of ``batches`` used to load the documents into a temporary index.

    Null or empty text counts as one empty line and is unchanged; other text is never truncated.
    Rows with a null id are dropped, rows are deduplicated by id (see `deduplicate_by_key`), other
    columns are passed through, and empty input gives an empty result.
    """
    docs = deduplicate_by_key(docs)
    with ScratchDir(docs.sparkSession, "line-index") as scratch:
        line_hashes = scratch.table(compute_line_hashes(docs, min_chars))
        index = LineIndex(docs.sparkSession, scratch.path(), min_docs)
        for batch in split_into_id_batches(line_hashes, batches):
            index.add(batch)
        return drop_lines(docs, index.common_among(line_hashes))


def compute_line_hashes(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``doc_id``, ``line`` number and a 128-bit ``hash`` for keys of at least ``min_chars``.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. ``first_in_doc`` flags the first occurrence of each key in a document.
    """
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _hash_lines(batches, min_chars), _LINE_HASH_SCHEMA
    )


class LineIndex:
    """An incremental index of each line's document frequency, counted until the line is common.

    Args:
        path: a shared directory. Each ``min_docs`` value gets its own subdirectory.
        fan_in: the number of runs a level holds before it is compacted.
        buckets: the number of buckets in a new index. Size it for the eventual corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = MIN_DOCS,
        fan_in: int = 2,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("compaction needs at least two runs")
        layout = RunLayout(
            "hash BINARY, n_docs BIGINT", ["hash"], _sum_doc_counts, fan_in
        )
        self.runs = SortedRuns(spark, f"{path}/{min_docs}-docs", layout, buckets)
        self._is_common = col("n_docs") >= min_docs

    def add(self, line_hashes: DataFrame) -> None:
        """Index a batch of `compute_line_hashes` output.

        Document ids must be unique and greater than all previously added ids.
        """
        with self.runs as runs:
            last_id = runs.last_id_with(line_hashes)
            counts = (
                line_hashes.filter("first_in_doc")
                .groupBy("hash")
                .agg(count("*").alias("n_docs"))
            )
            for run in runs.read_all():
                counts = counts.join(
                    run.filter(self._is_common).hint("merge"), "hash", "left_anti"
                )
            runs.add(runs.write(counts), last_id)

    def common_among(self, line_hashes: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``line`` for the `compute_line_hashes` rows that are now common."""
        if not self.runs.levels:
            return line_hashes.select("doc_id", "line").limit(0)
        with ScratchDir(
            line_hashes.sparkSession, "common-lines"
        ) as scratch, self.runs as runs:
            common_hashes = scratch.table(
                _sum_doc_counts(runs.stacked()).filter(self._is_common)
            )
            common_lines = join_lookup(
                line_hashes, common_hashes, ["hash"], spread="doc_id", how="left_semi"
            )
            return checkpoint_to_storage(
                common_lines.select("doc_id", "line"), "common-lines"
            )


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given ``line`` numbers from each ``doc_id`` in ``docs``.

    Rewrites ``text`` and adds ``n_lines`` (the original line count) and ``n_dropped``, replacing
    existing columns with those names. If all lines are dropped, the text becomes empty.
    """
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    dropped_by_doc = lines.groupBy("doc_id").agg(
        collect_list("line").alias(dropped_col)
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    filtered_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    return (
        docs.join(hint_merge_join(dropped_by_doc), "doc_id", "left")
        .withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
        .withColumns(
            {
                "text": when(col(dropped_col).isNull(), col("text")).otherwise(
                    filtered_text
                ),
                "n_lines": size(lines_col).cast("bigint"),
                "n_dropped": zeroifnull(array_size(dropped_col)).cast("bigint"),
            }
        )
        .drop(dropped_col, lines_col)
    )


def _sum_doc_counts(runs: DataFrame) -> DataFrame:
    return runs.groupBy("hash").agg(F.sum("n_docs").alias("n_docs"))


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"].fill_null("")), "\n")
        line_counts = lines.value_lengths().to_numpy()
        keys = pc.ascii_trim_whitespace(lines.flatten())
        length_mask = pc.utf8_length(keys).to_numpy() >= min_chars
        keys = keys.filter(length_mask).cast(pa.binary()).to_pylist()
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "V16")
        row_indices = np.repeat(np.arange(len(chunk)), line_counts)[length_mask]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "line": ranges(np.zeros_like(line_counts), line_counts)[
                    length_mask
                ].astype(np.int32),
                "hash": binary_array(hashes, np.arange(len(hashes) + 1)),
                "first_in_doc": ~duplicate_mask(row_indices << 32 | factorize(hashes)),
            }
        )
