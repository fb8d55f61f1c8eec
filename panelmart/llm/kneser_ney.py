"""Discounts for modified Kneser-Ney smoothing (Chen and Goodman, 1998), shared by word and character models."""

from collections.abc import Sequence

import numpy as np

_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams that occur exactly 1, 2, 3 and 4 times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(count_frequencies: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from `counts_of_counts`. Apply them with `lookup_discounts`.

    Falls back to the standard fixed discounts if the text is too small or too regular for a valid estimate.
    """
    n = np.array(count_frequencies, np.float64)
    if n.all():
        counts = np.arange(1, 4)
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.concatenate([[0], estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def lookup_discounts(counts: np.ndarray, discount_table: np.ndarray) -> np.ndarray:
    """Return the discount for each count."""
    return discount_table[np.minimum(counts, len(discount_table) - 1)]
