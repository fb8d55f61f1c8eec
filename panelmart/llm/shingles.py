"""Convert texts to word shingle sets, stored as ragged arrays that are sorted and deduplicated per text.

Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width yields
a single shingle containing all its words, and a text without words yields none.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)
from panelmart.llm.texts import split_words


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. Hashes are stable across calls."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return _shingle_sets(
        hashes[words.indices],
        words.offsets,
        width,
        lambda prefix, word: splitmix64(prefix + word),
    )


def numbered_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-free, zero-based shingle IDs and per-text offsets. IDs are only comparable within a call."""
    words = split_words(pc.ascii_lower(texts))

    def combine_ids(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        return pd.factorize(prefix * (len(words.distinct) + 1) + word)[0]

    return _shingle_sets(
        words.indices.astype(np.int64) + 1, words.offsets, width, combine_ids
    )


def _shingle_sets(
    words: np.ndarray,
    word_offsets: np.ndarray,
    width: int,
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(len(words) + width * len(n_words), words.dtype)
    padded[np.arange(len(words)) + width * offsets_to_row_indices(word_offsets)] = words
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1] + width * np.arange(len(n_words)), counts)
    shingles = np.zeros(len(starts), words.dtype)
    for position in range(width):
        shingles = combine_fn(shingles, padded[position:][starts])

    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
