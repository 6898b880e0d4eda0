"""Sample suffixes for a sparse suffix array using minimizers, so that no long repeat is missed.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the position in
the window whose next few bytes, the *prefix*, have the smallest hash. The anchor depends only on
the window's content, so equal windows have the same anchor offset and their suffixes sort together.
Consecutive windows usually share an anchor; the byte range they cover is its *anchor span*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from tallybook.llm.arrays import GOLDEN_GAMMA, run_offsets, mix64

# Bound memory by span count, not bytes: in a run of one repeated byte, each window is its own span.
STRETCHES_AT_ONCE = 1 << 18

# Number of windows per tile when computing anchors, sized to fit in the CPU cache.
_TILE = 1 << 15
_PLACE_BITS = np.uint64(24)


class AnchorSpans(NamedTuple):
    """The anchor spans of concatenated texts, ordered by position."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    prefix: np.ndarray
    digest: np.ndarray


class Spans(NamedTuple):
    """Byte ranges within documents."""

    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, indexer: np.ndarray) -> "Spans":
        """Select spans by boolean mask or index array."""
        return Spans(*(column[indexer] for column in self))

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, and return them sorted by document and position."""
        if not len(self.doc_id):
            return self
        doc_id, start, length = self.take(np.lexsort((self.start, self.doc_id)))
        doc_offsets = run_offsets(doc_id)
        base = np.repeat(np.arange(len(doc_offsets) - 1) << 32, np.diff(doc_offsets))
        max_end = np.maximum.accumulate(base + start + length)
        is_new_span = np.concatenate([[True], (base + start)[1:] > max_end[:-1]])
        merged_length = max_end[np.roll(is_new_span, -1)] - (base + start)[is_new_span]
        return Spans(
            doc_id[is_new_span], start[is_new_span], merged_length.astype(length.dtype)
        )


def get_prefix_length(window: int) -> int:
    """Return the sort prefix length in bytes. Longer prefixes tie less often but cost more."""
    return 8 * min(max(window // 32, 1), 4)


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[AnchorSpans]:
    """Yield the anchor spans of the texts in batches. Each window belongs to exactly one span."""
    depth = get_prefix_length(window)
    hash_fn = xxhash.xxh3_64_intdigest
    boundaries = np.concatenate([offsets, offsets - window + 1])
    content = data.tobytes()
    for changes, anchors, batch_end in _iter_anchor_changes(data, window, depth):
        inner_boundaries = boundaries[
            (changes[0] < boundaries) & (boundaries < batch_end)
        ]
        split_points = np.sort(np.concatenate([changes, inner_boundaries, [batch_end]]))
        split_points = split_points[run_offsets(split_points)[:-1]]
        start, end = split_points[:-1], split_points[1:] + window - 1
        row = np.searchsorted(offsets, start, "right") - 1
        in_bounds = end <= offsets[row + 1]
        start, end, row = start[in_bounds], end[in_bounds], row[in_bounds]
        anchor = anchors[np.searchsorted(changes, start, "right") - 1]
        digests = [
            hash_fn(content[a:b])
            for a, b in zip(start.tolist(), end.tolist(), strict=True)
        ]
        yield AnchorSpans(
            row,
            (start - offsets[row]).astype(np.int32),
            (end - start).astype(np.int32),
            _sliding_view(data, np.dtype(f"V{depth}"))[anchor],
            np.array(digests, np.uint64).view(np.int64),
        )


def get_window_anchors(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the anchors of the windows of ``data`` at ``starts``, which must be ascending."""
    results = [np.empty(0, np.int64)]
    for changes, anchors, batch_end in _iter_anchor_changes(
        data, window, get_prefix_length(window)
    ):
        batch_starts = starts[slice(*np.searchsorted(starts, [changes[0], batch_end]))]
        results.append(anchors[np.searchsorted(changes, batch_starts, "right") - 1])
    return np.concatenate(results)


def _iter_anchor_changes(
    data: np.ndarray, window: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield batches of (window starts where the anchor changes, new anchors, batch end)."""
    num_windows = len(data) - window + 1
    changes = []
    anchors = []
    for tile_start in range(0, num_windows, _TILE):
        tile_anchors = _compute_anchors(
            data[tile_start : tile_start + _TILE + window - 1], window, depth
        )
        change_indices = run_offsets(tile_anchors)[:-1]
        tile_end = tile_start + len(tile_anchors)
        changes.append(change_indices + tile_start)
        anchors.append(tile_anchors[change_indices].astype(np.int64) + tile_start)
        if tile_end == num_windows or sum(map(len, changes)) >= STRETCHES_AT_ONCE:
            change_indices = run_offsets(np.concatenate(anchors))[:-1]
            yield np.concatenate(changes)[change_indices], np.concatenate(anchors)[
                change_indices
            ], tile_end
            changes, anchors = [], []


def _compute_anchors(data: np.ndarray, window: int, depth: int) -> np.ndarray:
    """Return the anchor of every window, breaking hash ties by the leftmost position."""
    word_hashes = mix64(_sliding_view(data, np.dtype("<u8")).copy())
    num_prefixes = len(data) - depth + 1
    hashes = word_hashes[:num_prefixes]
    for shift in range(8, depth, 8):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[shift : shift + num_prefixes]
    min_keys = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(
        num_prefixes, dtype=np.uint64
    )
    width, target_width = 1, window - depth + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return min_keys & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))


def _sliding_view(data: np.ndarray, kind: np.dtype) -> np.ndarray:
    """Return a strided view of overlapping values of dtype ``kind``, one per byte offset."""
    return np.ndarray(max(len(data) - kind.itemsize + 1, 0), kind, data, strides=(1,))
