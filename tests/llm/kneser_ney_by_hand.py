"""Naive reference implementation of interpolated modified Kneser-Ney, used to validate the optimized versions."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable


def fit_kneser_ney(
    ngrams: Iterable[tuple], order: int, vocab_size: int
) -> Callable[[tuple], float]:
    """Fit the model and return a function giving the probability of an n-gram's last symbol given its context."""
    counts = {order: Counter(ngrams)}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    counts_by_context = defaultdict(dict)
    discounts_by_order = {}
    for length, ngram_counts in counts.items():
        discounts_by_order[length] = _compute_discounts(Counter(ngram_counts.values()))
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / vocab_size
        symbol_counts = counts_by_context.get(ngram[:-1])
        discounts = discounts_by_order[len(ngram)]
        if not symbol_counts:
            return probability(ngram[1:])
        ngram_count = symbol_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in symbol_counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(symbol_counts.values())

    return probability


def _compute_discounts(n: Counter) -> list[float]:
    if all(n[count] for count in (1, 2, 3, 4)):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, 0.5, 1, 1.5]
