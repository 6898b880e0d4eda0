"""Build each document's set of word n-grams (shingles), sorted in a global rarest-first order.

N-grams are ordered by frequency class (a logarithm of their document frequency), then by a 57-bit
hash. The leading bits of this sort key partition the order into *fragments*.

Document frequencies are global. Documents are hash-partitioned into blocks; each block sends its
pre-aggregated n-gram counts to the shards that sum them, and receives the frequency classes back.
This avoids skew: an n-gram in a third of all documents costs only one count per block. Counts are
keyed by the shard id and 32 bits of the hash. A key collision inflates the frequency of both
n-grams, which affects their sort order but not the contents of any set.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallybook.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
)

# Target text size per block, and the approximate ratio of blocks to count-aggregation shards.
BLOCK_BYTES = 4 * 1024 * 1024
BLOCKS_PER_SHARD = 2

_HASH_BITS = np.uint64(57)
# Each fragment covers a quarter of one frequency class.
_FRAGMENT_SHIFT = 55
_HALF = np.uint64(32)
_ROW_BYTES = 32
_SIGNATURE_WORDS = 8

_SETS = """doc_id BIGINT, size BIGINT, digest BINARY, segments ARRAY<ARRAY<BIGINT>>,
    signature ARRAY<BIGINT>"""


def build_ordered_sets(
    docs: DataFrame, words: int, min_shared_percent: int
) -> DataFrame:
    """Return the ``size``, ``digest``, ``segments`` and ``signature`` of each document's set.

    Segments hold the sorted n-grams, one array per fragment, excluding n-grams unique to the
    document. A set with less than ``min_shared_percent`` of its n-grams remaining cannot reach that
    similarity with any other set, so it gets no digest or segments; neither does an empty set. The
    ``signature`` is a bitmap summary of the segments, used by `symmetric_difference_lower_bound`.
    """
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    num_shards = math.ceil(num_blocks / BLOCKS_PER_SHARD)
    blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    ).groupBy("block")
    freq_classes = (
        blocks.applyInArrow(
            lambda block: _count_in_block(block, words, num_shards),
            "shard BIGINT, sender BIGINT, cells BINARY, counts BINARY",
        )
        .groupBy("shard")
        .applyInArrow(
            _classify_frequencies, "sender BIGINT, shard BIGINT, classes BINARY"
        )
    )
    return blocks.cogroup(freq_classes.groupBy("sender")).applyInArrow(
        lambda block, shard_classes: _order_block(
            block, shard_classes, words, num_shards, min_shared_percent
        ),
        _SETS,
    )


def get_fragment_id(segment: Column) -> Column:
    """Return the id of the fragment that contains ``segment``."""
    return shiftright(segment[0], _FRAGMENT_SHIFT)


def symmetric_difference_lower_bound(signature: Column, other: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two sets' segments.

    Each n-gram flips one signature bit, so each differing bit implies an n-gram in only one set.
    """
    return sum(
        bit_count(signature[i].bitwiseXOR(other[i])) for i in range(_SIGNATURE_WORDS)
    )


def hash_shingle_sets(block: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(block["text"].combine_chunks().fill_null(""))
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so n-grams never cross texts and a short text still yields one n-gram.
    lengths = np.diff(word_offsets)
    starts = word_offsets[:-1] + words * np.arange(len(lengths))
    padded = np.zeros(word_offsets[-1] + words * (len(lengths) + 1), np.uint64)
    padded[ranges(starts, lengths)] = hashes[encoded.indices.to_numpy()[is_word]]
    grams = padded[:-words]
    for shift in range(1, words):
        grams = grams * GOLDEN_GAMMA + padded[shift : shift - words]
    counts = np.maximum(lengths - words + 1, lengths > 0)
    grams = mix64(grams[ranges(starts, counts)]) >> (np.uint64(64) - _HASH_BITS)

    offsets = lengths_to_offsets(counts)
    _sort_segments(grams, offsets)
    is_first = np.zeros(len(grams) + 1, bool)
    is_first[run_offsets(grams)] = is_first[offsets] = True
    return grams[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _assign_counter_cells(grams: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each n-gram's counter key: shard id in the high 32 bits, cell id in the low 32."""
    return (mix64(grams) % np.uint64(num_shards)) << _HALF | grams.astype(np.uint32)


def _count_in_block(block: pa.Table, words: int, num_shards: int) -> pa.Table:
    cells = np.sort(
        _assign_counter_cells(hash_shingle_sets(block, words)[0], num_shards)
    )
    cell_offsets = run_offsets(cells)
    cells = cells[cell_offsets[:-1]]
    counts = np.diff(cell_offsets).astype(np.uint32)
    shard_offsets = run_offsets(cells >> _HALF)
    return pa.table(
        {
            "shard": (cells[shard_offsets[:-1]] >> _HALF).astype(np.int64),
            "sender": pa.repeat(block["block"][0], len(shard_offsets) - 1),
            "cells": binary_array(cells.astype(np.uint32), shard_offsets),
            "counts": binary_array(counts, shard_offsets),
        }
    )


def _classify_frequencies(partial_counts: pa.Table) -> pa.Table:
    """Sum the partial counts and return each row's frequency classes. Class 0 is one document."""
    cells, offsets = flatten_bytes(partial_counts["cells"].combine_chunks())
    counts, _ = flatten_bytes(partial_counts["counts"].combine_chunks())
    codes = pa.array(cells.view(np.uint32)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts.view(np.uint32))
    freq_classes = (1.5 * np.log2(totals)).astype(np.uint8)[codes]
    packed_classes = binary_array(freq_classes, offsets // 4)
    return partial_counts.select(["sender", "shard"]).append_column(
        "classes", packed_classes
    )


def _order_block(
    block: pa.Table,
    shard_classes: pa.Table,
    words: int,
    num_shards: int,
    min_shared_percent: int,
) -> pa.Table:
    grams, offsets = hash_shingle_sets(block, words)
    cell_classes, _ = flatten_bytes(
        shard_classes.sort_by("shard")["classes"].combine_chunks()
    )
    freq_classes = cell_classes[
        np.unique(_assign_counter_cells(grams, num_shards), return_inverse=True)[1]
    ]

    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(freq_classes > 0)[offsets])
    is_candidate = (sizes > 0) & (100 * shared_counts >= min_shared_percent * sizes)
    digests = [
        xxhash.xxh3_128_digest(grams[start:end]) if needs_digest else None
        for needs_digest, (start, end) in zip(
            is_candidate, pairwise(offsets), strict=True
        )
    ]
    keep_mask = (freq_classes > 0) & np.repeat(is_candidate, sizes)
    sort_keys = (
        freq_classes[keep_mask].astype(np.uint64) << _HASH_BITS | grams[keep_mask]
    )
    sort_keys = sort_keys.view(np.int64)
    doc_offsets = lengths_to_offsets(shared_counts * is_candidate)
    _sort_segments(sort_keys, doc_offsets)
    segment_offsets = np.union1d(doc_offsets, run_offsets(sort_keys >> _FRAGMENT_SHIFT))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "segments": list_array(
                list_array(sort_keys, segment_offsets),
                np.searchsorted(segment_offsets, doc_offsets),
            ),
            "signature": _compute_bitmap_signatures(
                sort_keys, shared_counts * is_candidate
            ),
        }
    )


def _compute_bitmap_signatures(grams: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets((counts > 0) * _SIGNATURE_WORDS)
    bitmaps = np.zeros(offsets[-1], np.int64)
    word_indices = np.repeat(offsets[:-1], counts) + (grams >> 6) % _SIGNATURE_WORDS
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (grams & 63))
    return list_array(bitmaps, offsets)
