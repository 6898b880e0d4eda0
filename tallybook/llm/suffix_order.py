"""Sort tied suffixes to full depth and find matches from their longest common prefixes (LCP).

A window splits at its anchor into a left and a right part. Two windows are equal if both parts
match. Suffixes that share a right part are adjacent in a suffix array, so the LCP array partitions
them into groups of equal right parts. A second suffix array, over the reversed bytes before each
anchor, extends the matches to the left in the same way. Bytes are compared directly, not by hash.
"""

from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm.arrays import lengths_to_offsets, duplicate_mask
from tallybook.llm.stretches import get_window_anchors


class SuffixArray(NamedTuple):
    """A sparse suffix array (``order``) and its LCP array (``common``)."""

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, depth: int) -> Self:
        """Sort the suffixes at ``starts`` by their first ``depth`` bytes, zero-padding ``data``."""
        prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[starts]
        order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
        mismatches = np.ones((len(order), depth + 1), bool)
        np.not_equal(
            prefixes[order[1:]], prefixes[order[:-1]], out=mismatches[1:, :depth]
        )
        return cls(order, mismatches.argmax(axis=1))

    def groups(self, length: int) -> np.ndarray:
        """Return a group id per suffix, shared by suffixes whose first ``length`` bytes match."""
        group_ids = np.empty(len(self.order), np.int64)
        group_ids[self.order] = np.cumsum(self.common < length)
        return group_ids


def find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows in the anchor spans at ``offsets`` that equal an earlier one."""
    anchors = get_window_anchors(data, offsets[:-1], window)
    forward_array = SuffixArray.of(data, anchors, window)
    reverse_array = SuffixArray.of(data[::-1], len(data) - anchors, window)
    counts = np.diff(offsets) - window + 1
    anchor_offsets = anchors - offsets[:-1]
    window_offsets = lengths_to_offsets(counts)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    for left_length in range(anchor_offsets.max(initial=0) + 1):
        span_indices = np.flatnonzero(
            (left_length <= anchor_offsets) & (anchor_offsets - left_length < counts)
        )
        right_groups = forward_array.groups(window - left_length)
        left_groups = reverse_array.groups(left_length)
        already_seen = duplicate_mask(
            right_groups[span_indices] << 32 | left_groups[span_indices]
        )
        is_duplicate[
            window_offsets[span_indices] + anchor_offsets[span_indices] - left_length
        ] = already_seen
    return is_duplicate
