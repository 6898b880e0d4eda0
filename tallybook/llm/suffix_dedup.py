"""Exact substring deduplication using an LSM-style index of suffix arrays.

Documents arrive in batches with increasing ids. Each batch gets a sparse suffix array: the suffixes
at its anchors (see `stretches`), bucketed and sorted by their leading bytes. The array is
merge-scanned against every existing level and then added as the lowest level. Two levels of equal
size are compacted into one, so n batches produce about log n arrays.

The scan groups suffixes by prefix. If two anchor spans have the same digest, the later one is a
full duplicate. The others are *ties*: candidates in which a match may start or end. Only the bytes
of ties are fetched from the corpus. Their suffixes are then sorted to full depth, and the longest
common prefixes of adjacent suffixes, extended to the left, give the matches (see `suffix_order`).

A passage shared by a third of all documents would skew one bucket. To avoid this, each task
deduplicates its own spans locally, then salts all but a few spans per prefix. Salted spans are
always treated as ties.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    last,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallybook.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    factorize,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
    duplicate_mask,
    iter_text_chunks,
)
from tallybook.llm.frames import (
    ScratchDir,
    select_id_and_text,
    split_into_id_batches,
    hint_merge_join,
    deduplicate_by_key,
    checkpoint_to_storage,
)
from tallybook.llm.sorted_runs import RunLayout, SortedRuns
from tallybook.llm.stretches import Spans, AnchorSpans, find_anchor_spans
from tallybook.llm.suffix_order import find_duplicate_windows
from tallybook.operators.id_sets import semi_join_ids
from tallybook.operators.stacking import union_by_name

MIN_REPEAT_BYTES = 100
# Number of anchor spans left unsalted per prefix and text chunk. Two would suffice to detect a tie.
UNSALTED_PER_CHUNK = 4
# Target number of ties per comparison group. A prefix with more is split across groups.
TIES_PER_GROUP = 20_000

# Rows with a null digest are not suffixes but duplicates that were detected before the sort.
_LEVELS = RunLayout(
    "prefix BINARY, salt BIGINT, digest BIGINT, doc_id BIGINT, start INT, length INT",
    keys=("prefix", "salt"),
    compact=lambda suffixes: suffixes.filter("digest IS NOT NULL"),
)
_SPANS = "doc_id BIGINT, start INT, length INT"
_KEPT = "doc_id BIGINT, n_bytes BIGINT, kept BINARY, removed ARRAY<STRUCT<start: INT, length: INT>>"
_WINDOW = np.dtype([("digest", "V16"), ("doc_id", "<i8"), ("start", "<i4")])


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same text.
    Substrings are matched against the original input, may overlap, and never cross documents. The
    output is that of `remove_spans` and does not depend on the number of ``batches`` used to build
    the temporary index.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are
    dropped, rows with the same id are deduplicated (see `deduplicate_by_key`), other columns are
    ignored, and an empty input gives an empty result.
    """
    docs = deduplicate_by_key(select_id_and_text(docs))
    with ScratchDir(docs.sparkSession, "suffix-index") as scratch:
        index = SuffixIndex(docs.sparkSession, scratch.path(), min_bytes)
        return remove_spans(
            docs, index.add(split_into_id_batches(docs, batches), corpus=docs)
        )


class SuffixIndex:
    """Incremental suffix array index over a corpus. It stores positions, not the texts.

    Args:
        path: a directory on shared storage. Each ``min_bytes`` value gets its own subdirectory.
        buckets: the bucket count for a new index. Size it for the corpus's expected final size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = MIN_REPEAT_BYTES,
        buckets: int | None = None,
    ):
        if not 8 <= min_bytes <= 1_000_000:
            raise ValueError("repeats must be from 8 to 1,000,000 bytes long")
        self.min_bytes = min_bytes
        self.runs = SortedRuns(spark, f"{path}/{min_bytes}-bytes", _LEVELS, buckets)

    def add(self, batches: Iterable[DataFrame], corpus: DataFrame) -> DataFrame:
        """Index one or more batches and return duplicate spans: ``doc_id``, ``start``, ``length``.

        The index is committed only after the spans are persisted, so a failed call can be retried.

        Args:
            batches: ``doc_id`` and ``text``, with unique ids greater than all earlier ones.
            corpus: the same columns for all documents so far, including those in ``batches``.
        """
        with ScratchDir(
            corpus.sparkSession, "suffix-scan"
        ) as scratch, self.runs as runs:
            prev_last_id, scan_results = runs.last_id, []
            for batch in batches:
                last_id = runs.last_id_with(batch)
                # Sort so that a retried task builds the same chunks and salts the same rows.
                sorted_docs = select_id_and_text(batch).sortWithinPartitions("doc_id")
                suffix_fn = partial(_generate_suffixes, window=self.min_bytes)
                run = runs.write(sorted_docs.mapInArrow(suffix_fn, _LEVELS.schema))
                scan_results.append(
                    scratch.table(_merge_scan(runs.read(run), runs.read_all()))
                )
                runs.add(run, last_id)
            matches = union_by_name(*scan_results)
            ties = matches.filter("NOT repeat").drop("repeat")
            if prev_last_id is not None:
                ties = ties.unionByName(
                    _find_matching_salted_suffixes(ties, runs.stacked(), prev_last_id)
                )
            ties, texts = scratch.table(ties.distinct()), select_id_and_text(corpus)
            if prev_last_id is not None:
                # An incremental batch ties with few earlier documents, so shuffle only those.
                texts = semi_join_ids(texts, ties.select("doc_id"), spread="doc_id")
            partial_duplicates = _compare(ties, texts, self.min_bytes, scratch)
            spans = (
                matches.filter("repeat")
                .select(*Spans._fields)
                .union(partial_duplicates)
            )
            if prev_last_id is not None:
                spans = spans.filter(col("doc_id") > prev_last_id)
            return checkpoint_to_storage(spans, "repeats")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``n_bytes``, ``kept`` bytes and merged, sorted ``removed`` spans.

    ``kept`` is binary because a duplicate span may start or end inside a multi-byte character.
    """
    span = struct("start", "length")
    spans_by_doc = spans.groupBy("doc_id").agg(collect_list(span).alias("spans"))
    docs_with_spans = select_id_and_text(docs).join(
        hint_merge_join(spans_by_doc), "doc_id", "left"
    )
    return docs_with_spans.mapInArrow(_remove_spans_from_batches, _KEPT)


def _merge_scan(batch: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return full duplicates (``repeat``) and ties among the batch and matching indexed rows."""
    keys = list(_LEVELS.keys)
    level_matches = [
        level.join(batch.hint("merge"), keys, "left_semi") for level in levels
    ]
    window_spec = Window.partitionBy(*keys).orderBy("digest", "doc_id", "start")
    unbounded_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_digest = lag("digest").over(window_spec)
    last_digest = last("digest").over(unbounded_spec)
    return (
        union_by_name(batch, *level_matches)
        .withColumns({"previous": prev_digest, "last": last_digest})
        .withColumn("repeat", expr("digest IS NULL OR digest <=> previous"))
        .filter("repeat OR previous IS NOT NULL OR digest != last OR salt != 0")
        .select(xxhash64("prefix").alias("prefix"), *Spans._fields, "repeat")
    )


def _find_matching_salted_suffixes(
    ties: DataFrame, suffixes: DataFrame, prev_last_id: int
) -> DataFrame:
    """Return salted suffixes of previously indexed documents that share a prefix with ``ties``."""
    salted = suffixes.filter(
        f"salt != 0 AND digest IS NOT NULL AND doc_id <= {prev_last_id}"
    )
    salted = salted.select(xxhash64("prefix").alias("prefix"), *Spans._fields)
    return salted.join(ties.select("prefix").distinct(), "prefix", "left_semi")


def _compare(
    ties: DataFrame, corpus: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return the spans of the windows in ``ties`` that duplicate an earlier window.

    Ties are grouped by prefix. Ties with a skewed prefix are spread over many groups, each of which
    forwards its first occurrence of every window to a second comparison stage.
    """
    num_groups = math.ceil(ties.count() / TIES_PER_GROUP) or 1
    skewed_counts = ties.groupBy("prefix").count().filter(col("count") > TIES_PER_GROUP)
    skewed_prefixes = scratch.table(
        skewed_counts.selectExpr("prefix", "true AS crowded")
    )
    group_key = expr("IF(crowded, xxhash64(doc_id, start), prefix)")
    is_skewed = col("crowded").isNotNull().alias("crowded")
    tie = struct(
        pmod(group_key, lit(num_groups)).alias("group"), is_skewed, "start", "length"
    )
    ties_by_doc = (
        ties.join(skewed_prefixes, "prefix", "left")
        .groupBy("doc_id")
        .agg(collect_list(tie).alias("ties"))
    )
    group_results = scratch.table(
        corpus.join(hint_merge_join(ties_by_doc), "doc_id")
        .mapInArrow(
            _fetch_tie_bytes, f"group BIGINT, crowded BOOLEAN, {_SPANS}, content BINARY"
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _compare_group(group, window, num_groups),
            f"{_SPANS}, shard BIGINT, windows BINARY",
        )
    )
    cross_group_duplicates = (
        group_results.filter("shard IS NOT NULL")
        .select("shard", "windows")
        .groupBy("shard")
        .applyInArrow(lambda shard: _compare_shard(shard, window), _SPANS)
    )
    return (
        group_results.filter("shard IS NULL")
        .select(*Spans._fields)
        .union(cross_group_duplicates)
    )


def _generate_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for anchor_spans in find_anchor_spans(*flatten_bytes(chunk["text"]), window):
            yield from _build_suffix_and_duplicate_batches(
                anchor_spans, chunk["doc_id"].to_numpy()
            )


def _build_suffix_and_duplicate_batches(
    anchor_spans: AnchorSpans, doc_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    spans = Spans(doc_ids[anchor_spans.row], anchor_spans.start, anchor_spans.length)
    is_duplicate = duplicate_mask(anchor_spans.digest)

    prefix = anchor_spans.prefix[~is_duplicate]
    digest = anchor_spans.digest[~is_duplicate]
    salt = np.where(
        _count_prior_occurrences(prefix) < UNSALTED_PER_CHUNK, 0, digest | 1
    )
    prefixes = binary_array(prefix, np.arange(len(prefix) + 1))
    yield _build_suffix_batch(
        prefixes, salt, pa.array(digest), spans.take(~is_duplicate)
    )

    duplicates = spans.take(is_duplicate).merged()
    position_hash = mix64(
        duplicates.doc_id.view(np.uint64) * GOLDEN_GAMMA
        + duplicates.start.astype(np.uint64)
    )
    empty_prefixes = pa.repeat(b"", len(position_hash))
    null_digests = pa.nulls(len(position_hash), pa.int64())
    yield _build_suffix_batch(
        empty_prefixes, position_hash.view(np.int64), null_digests, duplicates
    )


def _build_suffix_batch(
    prefix: pa.Array, salt: np.ndarray, digest: pa.Array, spans: Spans
) -> pa.RecordBatch:
    return pa.record_batch(
        {"prefix": prefix, "salt": salt, "digest": digest} | spans._asdict()
    )


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same value."""
    codes = factorize(values)
    counts = np.bincount(codes)
    prior_counts = np.empty(len(codes), np.int64)
    prior_counts[np.argsort(codes, kind="stable")] = ranges(
        np.zeros_like(counts), counts
    )
    return prior_counts


def _fetch_tie_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        row = np.repeat(np.arange(len(chunk)), chunk["ties"].value_lengths())
        group, is_skewed, start, length = chunk["ties"].flatten().flatten()
        positions, text = (offsets[row] + start.to_numpy()).tolist(), data.tobytes()
        content = [
            text[pos : pos + n]
            for pos, n in zip(positions, length.to_pylist(), strict=True)
        ]
        columns = [
            group,
            is_skewed,
            chunk["doc_id"].take(row),
            start,
            length,
            pa.array(content),
        ]
        yield pa.record_batch(
            columns, names=["group", "crowded", *Spans._fields, "content"]
        )


def _compare_group(ties: pa.Table, window: int, num_shards: int) -> pa.Table:
    ties = ties.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    tie_spans = Spans(*(ties[name].to_numpy() for name in Spans._fields))
    data, offsets = flatten_bytes(ties["content"].combine_chunks())
    counts = tie_spans.length - window + 1
    is_duplicate = find_duplicate_windows(data, offsets, window)
    starts = ranges(tie_spans.start, counts).astype(np.int32)
    windows = Spans(
        np.repeat(tie_spans.doc_id, counts), starts, np.full_like(starts, window)
    )

    is_unresolved = ~is_duplicate & np.repeat(ties["crowded"].to_numpy(), counts)
    content = data.tobytes()
    positions = ranges(offsets[:-1], counts)[is_unresolved].tolist()
    digest_bytes = b"".join(
        [xxhash.xxh3_128_digest(content[pos : pos + window]) for pos in positions]
    )
    digests, (doc_id, start, _) = np.frombuffer(digest_bytes, "V16"), windows.take(
        is_unresolved
    )
    unresolved = np.rec.fromarrays([digests, doc_id, start], _WINDOW)
    shard = digests.view(np.int64)[::2] % num_shards
    order = np.argsort(shard)
    shard = shard[order]
    unresolved = unresolved[order]
    shard_offsets = run_offsets(shard)
    packed_windows = {
        "shard": shard[shard_offsets[:-1]],
        "windows": binary_array(unresolved, shard_offsets),
    }
    duplicates = pa.table(windows.take(is_duplicate).merged()._asdict())
    return pa.concat_tables(
        [duplicates, pa.table(packed_windows)], promote_options="default"
    )


def _compare_shard(packed_windows: pa.Table, window: int) -> pa.Table:
    windows = np.frombuffer(b"".join(packed_windows["windows"].to_pylist()), _WINDOW)
    windows = windows[np.lexsort((windows["start"], windows["doc_id"]))]
    duplicates = windows[duplicate_mask(windows["digest"])]
    starts = duplicates["start"].copy()
    spans = Spans(duplicates["doc_id"].copy(), starts, np.full_like(starts, window))
    return pa.table(spans.merged()._asdict())


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        rows = np.repeat(
            np.arange(len(chunk)), chunk["spans"].value_lengths().fill_null(0)
        )
        span_columns = (
            column.to_numpy() for column in chunk["spans"].flatten().flatten()
        )
        row, start, length = Spans(rows, *span_columns).merged()

        coverage_deltas = np.zeros(len(data) + 1, np.int8)
        coverage_deltas[offsets[row] + start] += 1
        coverage_deltas[offsets[row] + start + length] -= 1
        kept_bytes = data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        removed_spans = pa.StructArray.from_arrays([start, length], ["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "kept": binary_array(
                    kept_bytes, offsets - lengths_to_offsets(length)[span_offsets]
                ),
                "removed": list_array(removed_spans, span_offsets),
            }
        )
