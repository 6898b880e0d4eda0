"""Circulant MinHash signatures (C-MinHash, by Li and Li) and LSH banding.

Classic MinHash needs one permutation per signature coordinate; C-MinHash needs only two in total.
The first maps a set's elements to points in a circular hash space. The second assigns each point a
rank, and coordinate k is the minimum rank of the set's points after circularly shifting that
permutation by k. An element's ranks are therefore contiguous in memory, and are looked up rather
than computed.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftright

from tallybook.llm.arrays import GOLDEN_GAMMA, mix64

# Hash collisions only cause similarity to be overestimated.
HASH_SPACE_SIZE = 1 << 21
ROWS_PER_BAND = 5
# Probability that banding, or the sketch filter, misses a pair right at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-7

_POINTS_PER_BATCH = 1024
# A sketch keeps the two lowest bits of each coordinate.
_PER_WORD, _LOW_BITS = 32, 0x5555555555555555


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters that determine the signature length and how signatures are compared.

    Attributes:
        tolerance: maximum number of coordinates in which a candidate pair's sketches may differ.
    """

    bands: int
    rows: int
    tolerance: int
    seed: int = 0

    @classmethod
    def for_similarity(
        cls,
        percent: int,
        rows: int = ROWS_PER_BAND,
        miss_rate: float = FALSE_NEGATIVE_RATE,
    ) -> Self:
        """Choose the shortest signature that meets ``miss_rate`` at ``percent`` similarity."""
        if not (0 < percent <= 100 and rows > 0 and 0 < miss_rate < 1):
            raise ValueError(
                "banding needs 1 to 100 percent, a row, and a miss rate below 1"
            )
        if percent == 100:
            return cls(1, rows, 0)
        bands = math.ceil(math.log(miss_rate) / math.log1p(-((percent / 100) ** rows)))
        mismatch_prob = (1 - percent / 100) * 3 / 4
        return cls(
            bands, rows, _binomial_upper_bound(bands * rows, mismatch_prob, miss_rate)
        )

    @property
    def length(self) -> int:
        """The number of coordinates in a signature."""
        return self.bands * self.rows

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature and band, hashing the band's index and values."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_GAMMA + signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the signatures into 64-bit words, keeping two bits per coordinate."""
        bits = np.pad(signatures & 3, ((0, 0), (0, -self.length % _PER_WORD))).astype(
            np.int64
        )
        shifted = bits.reshape(len(bits), -1, _PER_WORD) << 2 * np.arange(_PER_WORD)
        return np.bitwise_or.reduce(shifted, axis=2)

    def look_alike(self, left: Column, right: Column) -> Column:
        """Check whether two `sketches` differ in at most ``tolerance`` coordinates."""
        xor_words = (
            left[i].bitwiseXOR(right[i])
            for i in range(math.ceil(self.length / _PER_WORD))
        )
        mismatch_bits = (
            word.bitwiseOR(shiftright(word, 1)).bitwiseAND(_LOW_BITS)
            for word in xor_words
        )
        return sum(map(bit_count, mismatch_bits)) <= self.tolerance


class CirculantMinHash:
    """A C-MinHash hasher. Tasks that use the same ``seed`` get the same two permutations."""

    def __init__(self, length: int, seed: int = 0, points: int = HASH_SPACE_SIZE):
        # Unlike NumPy's newer generators, RandomState is reproducible across versions.
        rng = np.random.RandomState(seed)
        self.scatter, self.ranks = (
            rng.permutation(points).astype(np.uint32) for _ in range(2)
        )
        self._turned = sliding_window_view(
            np.resize(self.ranks, points + length - 1), length
        )

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per set of hashed ``elements``, delimited by ``offsets``."""
        num_points, length = self._turned.shape
        points = self.scatter[elements % np.uint64(num_points)]
        signatures = np.full((len(offsets) - 1, length), num_points, np.uint32)
        for signature, (set_start, set_end) in zip(
            signatures, pairwise(offsets.tolist()), strict=True
        ):
            for start in range(set_start, set_end, _POINTS_PER_BATCH):
                ranks = self._turned[
                    points[start : min(start + _POINTS_PER_BATCH, set_end)]
                ]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return signatures


def _binomial_upper_bound(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the smallest success count that is exceeded with probability at most ``tail_prob``."""

    def pmf(k: int) -> float:
        log_comb = math.log(math.comb(trials, k))
        return math.exp(
            log_comb
            + k * math.log(success_prob)
            + (trials - k) * math.log1p(-success_prob)
        )

    upper_tails = accumulate(map(pmf, range(trials, 0, -1)))
    return sum(prob > tail_prob for prob in upper_tails)
