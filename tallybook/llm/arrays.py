"""NumPy and Arrow helpers for the work that the corpus operators do inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, or on one document if that is longer.
CHUNK_BYTES = 4 * 1024 * 1024

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches``, in chunks that each hold about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for first, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(first, end - first)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and their offsets. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``values`` as one binary value between each two neighbouring ``offsets``."""
    bounds = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    wide = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, bounds, content]
    )
    return wide.cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``values`` as one list between each two neighbouring ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal ``values``."""
    starts_run = np.ones(len(values) + 1, bool)
    starts_run[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts_run)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(values: np.ndarray) -> np.ndarray:
    """Numbers for the distinct fixed-width ``values``, given in order of first appearance."""
    return (
        binary_array(values, np.arange(len(values) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Which of the fixed-width ``values`` equal an earlier one."""
    return np.diff(np.maximum.accumulate(factorize(values)), prepend=-1) == 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit ``values``, mapped one to one so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))
