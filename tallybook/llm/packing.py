"""Sequence packing that keeps similar documents adjacent in the training data.

Each document's hashed token counts are reduced to a few dimensions by random projection, then
mapped to a Hilbert curve key. Documents are range-sorted by that key and concatenated, and the
token stream is split into fixed-length sequences. Only the last sequence needs padding.

A global sort would destroy the curriculum order and make copies of a repeated document adjacent.
A mix is therefore packed in *phases*, each sorted along the curve independently.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    input_file_block_start,
    input_file_name,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tallybook.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    mix64,
    iter_text_chunks,
)
from tallybook.llm.frames import (
    select_id_and_text,
    hint_merge_join,
    checkpoint_to_storage,
    with_prefix_sum,
)
from tallybook.llm.hilbert import hilbert_keys
from tallybook.llm.tokenizing import CorpusTokenizer
from tallybook.operators.ordered import SlicedWindow

SEQUENCE_LENGTH = 2048
NUM_PHASES = 32

_BUCKETS, _DIMENSIONS, _BITS = 512, 4, 15
# Projections of unit vectors are approximately normal, so nearly all fall within this bound.
_GRID_HALF_WIDTH = 4.0
# Each distinct word is tokenized once per batch of `_CHUNKS_AT_ONCE` text chunks.
_CHUNK_BYTES = 2 * 1024 * 1024
_CHUNKS_AT_ONCE = 24
_CURVE_SORT_COLUMNS = ["curve_key", "doc_id", "checksum", "row"]
_PIECES_SCHEMA = (
    "doc_id BIGINT, doc_tokens BIGINT, start BIGINT, length BIGINT,"
    " sequence_id BIGINT, offset BIGINT, curve_key BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and pack the token ids into sequences.

    Returns one row per *piece*, the part of a document that falls in one sequence: ``doc_id``, the
    document's token count ``doc_tokens``, the piece's ``start`` in the document and its ``length``,
    its ``sequence_id`` and ``offset`` in that sequence, the ``curve_key``, and the token ``ids`` as
    little-endian uint32 values.

    Every row is packed regardless of its id, including duplicates, as multi-epoch mixes require.
    A null or empty text yields only ``eos_id``. Ties on the curve key are broken by ``doc_id``.
    Other columns are ignored, and empty input gives an empty result.

    Args:
        tokenizer_path: path to a ``tokenizers`` file. Its contents are broadcast to the executors.
    """

    def compute_offsets(df: DataFrame) -> DataFrame:
        return with_prefix_sum(df, _CURVE_SORT_COLUMNS, "doc_tokens").select(
            "row", "before"
        )

    return _pack(
        select_id_and_text(docs), compute_offsets, tokenizer_path, eos_id, length
    )


def pack_in_phases(
    mix: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
    phases: int = NUM_PHASES,
) -> DataFrame:
    """Pack rows like `pack_documents`, preserving their training order across phases.

    Training order is the row order or, for a sorted table read from files, the order by file name
    and position within the file. The rows are split into ``phases`` with equal token counts. Within
    a phase, documents occurring for the first time in training come first, then second occurrences,
    and so on, with each group sorted along the curve. Pieces also get 0-based ``phase`` and
    ``copy`` columns.
    """
    if phases < 1:
        raise ValueError("there must be at least one phase")
    file_name = input_file_name()
    input_order = struct(
        F.length(file_name).alias("digits"),
        file_name.alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )

    def compute_offsets(df: DataFrame) -> DataFrame:
        tokens_per_phase = -(-(df.agg(F.sum("doc_tokens")).first()[0] or 1) // phases)
        ordered = with_prefix_sum(df, ["given"], "doc_tokens").drop("given")
        ordered = checkpoint_to_storage(
            ordered.withColumnRenamed("before", "moment"), "moments"
        )
        copy_window = SlicedWindow.measure(ordered, ["doc_id", "checksum"], ["moment"])
        labels = {
            "phase": expr(f"moment DIV {tokens_per_phase}"),
            "copy": col("copy") - 1,
        }
        labelled = copy_window.running(ordered, sums={"copy": "1"}).withColumns(labels)
        sort_cols = [*labels, *_CURVE_SORT_COLUMNS]
        return with_prefix_sum(labelled, sort_cols, "doc_tokens").select(
            "row", "before", *labels
        )

    texts = select_id_and_text(mix).withColumn("given", input_order)
    return _pack(texts, compute_offsets, tokenizer_path, eos_id, length)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack(
    texts: DataFrame,
    compute_offsets: Callable[[DataFrame], DataFrame],
    tokenizer_path: str,
    eos_id: int,
    length: int,
) -> DataFrame:
    """Tokenize ``texts``, lay them out with ``compute_offsets``, and split at sequence boundaries.

    ``compute_offsets`` receives the tokenized rows without their token ids. It returns each ``row``
    with its offset in the token stream as ``before``, plus any extra columns for its pieces.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    token_dtype = np.min_scalar_type(
        max(CorpusTokenizer(tokenizer_json).id_limit - 1, eos_id)
    )
    broadcast_json = texts.sparkSession.sparkContext.broadcast(tokenizer_json)
    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    tokenized = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        lambda batches: _tokenize(batches, broadcast_json.value, eos_id, token_dtype),
        f"{passthrough_ddl}, doc_tokens BIGINT, curve_key BIGINT, ids BINARY",
    )
    extra_cols = {"checksum": xxhash64("ids"), "row": monotonically_increasing_id()}
    tokenized = checkpoint_to_storage(tokenized.withColumns(extra_cols), "tokens")
    row_offsets = compute_offsets(tokenized.drop("ids"))
    label_cols = row_offsets.drop("row", "before").columns
    payload = tokenized.select("row", "doc_id", "doc_tokens", "curve_key", "ids")
    return payload.join(hint_merge_join(row_offsets), "row").mapInArrow(
        lambda batches: _split_into_pieces(batches, length, token_dtype, label_cols),
        ", ".join([_PIECES_SCHEMA, *(f"{name} BIGINT" for name in label_cols)]),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    eos_id: int,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for chunks in batched(iter_text_chunks(batches, _CHUNK_BYTES), _CHUNKS_AT_ONCE):
        tokenizer = tokenizer or CorpusTokenizer(tokenizer_json)
        encoded = tokenizer.encode([chunk["text"] for chunk in chunks])
        for chunk, (ids, offsets) in zip(chunks, encoded, strict=True):
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.schema.names if name != "text"}
                | {
                    "doc_tokens": np.diff(offsets),
                    "curve_key": _compute_curve_keys(ids, np.diff(offsets)),
                    "ids": binary_array(ids.astype(token_dtype), offsets),
                }
            )


def _compute_curve_keys(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * _BUCKETS, lengths) + ids % _BUCKETS
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * _BUCKETS).reshape(
        -1, _BUCKETS
    )
    # Round to integers so sums are exact and a key doesn't depend on the other rows in its chunk.
    vectors = np.rint(16 * np.sqrt(counts))
    random_bits = mix64(
        np.arange(1, _BUCKETS * _DIMENSIONS + 1, dtype=np.uint64)
    ) >> np.uint64(63)
    projection = (2.0 * random_bits - 1).reshape(_BUCKETS, _DIMENSIONS)
    points = vectors @ projection / np.linalg.norm(vectors, axis=1, keepdims=True)
    grid = np.clip((points / _GRID_HALF_WIDTH + 1) / 2, 0, 1) * (2**_BITS - 1)
    return hilbert_keys(grid.astype(np.int64), _BITS)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    length: int,
    token_dtype: np.dtype,
    label_cols: list[str],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, column="ids"):
        doc_starts = chunk["before"].to_numpy()
        doc_ends = doc_starts + chunk["doc_tokens"].to_numpy()
        num_pieces = (doc_ends - 1) // length - doc_starts // length + 1
        row_idx, sequence_ids = np.repeat(np.arange(len(chunk)), num_pieces), ranges(
            doc_starts // length, num_pieces
        )
        piece_starts = np.maximum(doc_starts[row_idx], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[row_idx], (sequence_ids + 1) * length) - piece_starts
        )
        ids = flatten_bytes(chunk["ids"])[0].view(token_dtype).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "doc_tokens": chunk["doc_tokens"].take(row_idx),
                "start": piece_starts - doc_starts[row_idx],
                "length": piece_lengths,
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": chunk["curve_key"].take(row_idx),
                "ids": binary_array(ids, lengths_to_offsets(piece_lengths)),
            }
            | {name: chunk[name].take(row_idx) for name in label_cols}
        )
