"""Hilbert curve indexing, a locality-preserving mapping from grid cells to integer keys."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords``.

    Each coordinate has ``bits`` bits, with at most 63 bits per row. This is a vectorized
    implementation of J. Skilling, "Programming the Hilbert curve" (2004).
    """
    if coords.shape[1] * bits > 63:
        raise ValueError("a key has room for 63 bits")
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
