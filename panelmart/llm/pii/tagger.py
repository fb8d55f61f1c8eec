"""Train the network on labelled spans and use it to tag texts of any length.

The network runs on overlapping windows. Each character is scored by the window in which it has
context on both sides, and the CRF is decoded over these scores for the whole text at once. A span can
therefore cross any number of window boundaries without being split or duplicated.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from panelmart.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from panelmart.llm.pii.examples import Example
from panelmart.llm.pii.network import Network, fit, outside_margins, viterbi
from panelmart.llm.pii.patterns import KINDS
from panelmart.llm.texts import code_points

# Symbols are the ASCII codes with all digits mapped to "0", plus a non-ASCII symbol and a padding symbol.
_OTHER, _NO_TEXT = 128, 129
_SYMBOLS = np.array(
    [ord("0") if chr(code) in string.digits else code for code in range(_OTHER + 1)],
    np.uint8,
)
# The embedding is initialized with one dimension per character class.
_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.whitespace,
    string.punctuation,
    "@[]",
    ".:",
    "+-()",
)
_TRAINING_WINDOW, _TRAINING_BATCH = 80, 64
_WINDOWS_AT_ONCE = 512


def train_tagger(
    examples: Sequence[Example], n_hidden: int = 10, n_steps: int = 400, seed: int = 0
) -> Network:
    """Train a network on random windows of the examples. Inference time grows with `n_hidden`."""
    codes, offsets = code_points(
        pa.array([example.text + "  " for example in examples], pa.string())
    )
    symbols = _SYMBOLS.take(codes, mode="clip")
    tags = np.zeros(len(codes), np.uint8)
    symbols[offsets[1:] - 1] = symbols[offsets[1:] - 2] = _NO_TEXT
    for offset, example in zip(offsets, examples):
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = KINDS.index(kind) + 1

    rng = np.random.default_rng(seed)
    starts = np.flatnonzero(tags == 0)
    steps = np.arange(_TRAINING_WINDOW)[:, None]

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        positions = (rng.choice(starts, _TRAINING_BATCH) + steps) % len(symbols)
        # Mask all but one example in some windows to simulate the padding at document boundaries.
        example_ids = np.searchsorted(offsets, positions, "right")
        padding_mask = (example_ids != example_ids[_TRAINING_WINDOW // 2]) & (
            rng.random(_TRAINING_BATCH) < 0.25
        )
        return np.where(padding_mask, _NO_TEXT, symbols[positions]), np.where(
            padding_mask, 0, tags[positions]
        )

    embedding = np.array(
        [
            [2.0 * (chr(code) in chars) for code in range(_NO_TEXT + 1)]
            for chars in _CLASSES
        ]
    )
    embedding += rng.normal(0, 0.2, embedding.shape)
    return fit(
        Network.initial(embedding, n_hidden, len(KINDS) + 1, rng), sample_batch, n_steps
    )


def tag_texts(
    network: Network, texts: pa.Array, stride: int = 320, context: int = 24
) -> dict[int, np.ndarray]:
    """Map each row with a nonzero tag to its tags per code point: 0, or 1 + the kind's index in `KINDS`.

    Each window scores `stride` characters and reads `context` more on either side. Windowing restarts
    for every text, so its tags are independent of the other texts in the batch.
    """
    codes, offsets = code_points(texts)
    symbols = _SYMBOLS.take(codes, mode="clip")
    lengths = np.diff(offsets)
    n_windows = -(-lengths // stride)
    text_starts = lengths_to_offsets(n_windows * stride + context) + context
    padded_symbols = np.full(text_starts[-1] + stride + context, _NO_TEXT, np.uint8)
    for text_start, text_symbols in zip(text_starts, np.split(symbols, offsets[1:-1])):
        padded_symbols[text_start : text_start + len(text_symbols)] = text_symbols

    window_offsets = lengths_to_offsets(n_windows)
    rows = offsets_to_row_indices(window_offsets)
    window_starts = (
        text_starts[rows] + (np.arange(len(rows)) - window_offsets[rows]) * stride
    )
    positions, scores = _score_candidate_positions(
        network, padded_symbols, window_starts, stride, context
    )
    tags = viterbi(
        scores, run_offsets(positions - np.arange(len(positions))), network.transitions
    )

    padded_tags = np.zeros_like(padded_symbols)
    padded_tags[positions] = tags
    tagged_rows = np.unique(
        np.searchsorted(text_starts, positions[tags > 0], "right") - 1
    )
    return {
        row: padded_tags[text_starts[row] : text_starts[row] + lengths[row]]
        for row in tagged_rows.tolist()
    }


def _score_candidate_positions(
    network: Network,
    padded_symbols: np.ndarray,
    window_starts: np.ndarray,
    stride: int,
    context: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the best path may have a nonzero tag, in ascending order, and their scores.

    The best path has tag 0 everywhere else, so decoding only these segments is exact.
    """
    margins = outside_margins(network.transitions)[1:, None]
    windows = np.lib.stride_tricks.sliding_window_view(
        padded_symbols, stride + 2 * context
    )
    positions = [np.empty(0, np.int64)]
    scores = [np.empty((0, len(network.bias)), np.float32)]
    for batch_offset in range(0, len(window_starts), _WINDOWS_AT_ONCE):
        batch_starts = window_starts[batch_offset : batch_offset + _WINDOWS_AT_ONCE]
        symbols = np.ascontiguousarray(windows[batch_starts - context].T)
        emissions = network.emissions(symbols)[context:-context]
        mask = ((emissions[:, 1:] + margins).max(axis=1) > emissions[:, 0]) & (
            symbols[context:-context] != _NO_TEXT
        )
        window, step = np.nonzero(mask.T)
        positions.append(batch_starts[window] + step)
        scores.append(emissions[step, :, window])
    return np.concatenate(positions), np.concatenate(scores)
