"""b-bit MinHash signatures (Li and Koenig, "b-Bit Minwise Hashing", 2010).

Each MinHash value is truncated to its low b bits, and 64 / b values are packed into a word. Each word is
also an LSH band: sets that match on a whole word are candidate pairs. Two sets with Jaccard similarity J
match on a truncated value with probability J + (1 - J) / 2^b. The second term comes from random
collisions, which the estimator corrects for.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from panelmart.llm.arrays import splitmix64


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures for finding pairs with Jaccard similarity of at least `threshold`.

    For a pair exactly at the threshold, `miss` bounds both the probability of sharing no band and the
    probability of an estimate below `least_estimate`. Both drop quickly as similarity increases.
    """

    threshold: float = 0.8
    bits: int = 8
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (4, 8, 16)
            or not 0 < self.threshold < 1
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                "bits must be 4, 8 or 16, and threshold and miss between 0 and 1"
            )

    @property
    def band_rows(self) -> int:
        """Number of MinHash values per band (one 64-bit word)."""
        return 64 // self.bits

    @property
    def n_bands(self) -> int:
        """Number of bands per signature."""
        return math.ceil(
            math.log(self.miss) / math.log1p(-(self.threshold**self.band_rows))
        )

    def least_estimate(self) -> float:
        """Return the minimum estimate for verifying a pair: the `miss` quantile for a pair at the threshold."""
        n = self.n_bands * self.band_rows
        collision_prob = 2.0**-self.bits
        match_prob = self.threshold + (1 - self.threshold) * collision_prob
        binomial_pmf = (
            math.exp(
                math.log(math.comb(n, k))
                + k * math.log(match_prob)
                + (n - k) * math.log1p(-match_prob)
            )
            for k in range(n + 1)
        )
        min_matches = next(
            k for k, cdf in enumerate(accumulate(binomial_pmf)) if cdf > self.miss
        )
        return ((min_matches - 0.5) / n - collision_prob) / (1 - collision_prob)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of packed words for each set in a ragged array of 64-bit hashes."""
        n_permutations = self.n_bands * self.band_rows
        salts = np.random.default_rng(self.seed).integers(
            1 << 64, size=n_permutations, dtype=np.uint64
        )
        values = (hashes >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((n_permutations, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, salts.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # A product's low bits do not depend on its factors' high bits, so rehash the values before truncating.
        fields = splitmix64(min_hashes.T ^ salts) & ((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            fields.reshape(-1, self.n_bands, self.band_rows) << shifts, axis=2
        )

    def estimate(self, signature_xor: np.ndarray) -> np.ndarray:
        """Return the unbiased Jaccard estimate for each row of `signature_xor`, the XOR of two signatures."""
        msb_mask = np.uint64(
            sum(1 << shift for shift in range(self.bits - 1, 64, self.bits))
        )
        # The addition carries into a field's top bit if and only if any of its lower bits is set.
        mismatches = (
            ((signature_xor & ~msb_mask) + ~msb_mask) | signature_xor
        ) & msb_mask
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / (
            self.n_bands * self.band_rows
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)
