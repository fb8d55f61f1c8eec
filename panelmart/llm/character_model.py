"""Interpolated Kneser-Ney models of character 4-grams, stored as sorted arrays of hashes.

An n-gram is packed into one integer at 16 bits per character, with the last character in the lowest bits. Texts
are lowercased and padded with separators, and each run of non-letter, non-mark characters becomes one separator.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from panelmart.llm.arrays import lengths_to_offsets, splitmix64, sum_by_key
from panelmart.llm.kneser_ney import (
    counts_of_counts,
    lookup_discounts,
    estimate_discounts,
)
from panelmart.llm.texts import code_points

ORDER, SYMBOL_BITS = 4, 16
_SURROGATES = range(0xD800, 0xE000)


def build_symbol_table() -> np.ndarray:
    """Map every code point to a symbol, with 0 for separators. Letters beyond 16 bits share unused surrogate codes."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    codepoints[_SURROGATES.start : _SURROGATES.stop] = 0
    remapped = np.where(
        codepoints >> SYMBOL_BITS,
        _SURROGATES.start + codepoints % len(_SURROGATES),
        codepoints,
    )
    symbol_table = np.zeros(len(codepoints), np.uint16)
    for match in regex.finditer(r"[\p{L}\p{M}]+", str(codepoints, "utf-32-le")):
        symbol_table[slice(*match.span())] = remapped[slice(*match.span())]
    return symbol_table


def extract_ngrams(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of the n-grams ending at each letter and at the separator after each word."""
    padded_texts = pc.binary_join_element_wise(
        texts.fill_null("").cast(pa.string()), "", " "
    )
    codepoints, offsets = code_points(pc.utf8_lower(padded_texts))
    symbols = symbol_table[codepoints]
    extra_separators = np.flatnonzero((symbols == 0) & (np.roll(symbols, 1) == 0))
    symbols = np.delete(symbols, extra_separators)
    offsets = offsets - np.searchsorted(extra_separators, offsets)

    ngrams = symbols.astype(np.uint64)
    for lag in range(1, ORDER):
        ngrams.view(np.uint16).reshape(-1, ORDER)[lag:, lag] = symbols[:-lag]
    # Pad the start of each text with separators so that context does not leak in from the previous text.
    for length in range(1, ORDER):
        positions = offsets[:-1] + length - 1
        ngrams[positions[positions < offsets[1:]]] &= _suffix_mask(length)
    return ngrams, offsets


class HashArray(NamedTuple):
    """Key-value lookup table stored as parallel arrays of sorted key hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table from keys and values. Requires at least one key."""
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hashed key by binary search, returning `default` for missing keys."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    orders: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a smoothed model to the counts of distinct n-grams. Lower orders use continuation counts."""
        orders = []
        for length in range(ORDER, 0, -1):
            discounts = lookup_discounts(
                counts, estimate_discounts(counts_of_counts(counts))
            )
            contexts, context_counts, discount_mass = sum_by_key(
                ngrams >> SYMBOL_BITS, counts, discounts
            )
            discounted_probs = (counts - discounts) / context_counts[
                np.searchsorted(contexts, ngrams >> SYMBOL_BITS)
            ]
            orders.append(
                (
                    HashArray.of(ngrams, discounted_probs),
                    HashArray.of(contexts, discount_mass / context_counts),
                )
            )
            ngrams, counts = np.unique(
                ngrams & _suffix_mask(length - 1), return_counts=True
            )
        return cls(tuple(reversed(orders)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for length, (discounted_probs, backoffs) in enumerate(self.orders, 1):
            suffixes = ngrams & _suffix_mask(length)
            probs = (
                discounted_probs.get(splitmix64(suffixes), 0)
                + backoffs.get(splitmix64(suffixes >> SYMBOL_BITS), 1) * probs
            )
        return probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (rows) and model (columns), and the scored length of each text."""
    ngrams, offsets = extract_ngrams(texts, symbol_table)
    inverse, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
    lengths = np.diff(offsets)
    total_bits = np.zeros((len(lengths), len(models)))
    for column, model in zip(total_bits.T, models):
        neg_log_probs = -np.log2(model.probabilities(unique_ngrams))
        column[lengths > 0] = np.add.reduceat(
            neg_log_probs[inverse], lengths_to_offsets(lengths[lengths > 0])[:-1]
        )
    return total_bits / np.maximum(lengths, 1)[:, None], lengths


def _suffix_mask(n_characters: int) -> np.uint64:
    return np.uint64((1 << SYMBOL_BITS * n_characters) - 1)
