"""Build a vocabulary and tokenize texts into trigrams.

Words are normalized by stripping trailing sentence punctuation and lowercasing title case. Words that occur at
least five times in the trusted corpus get their own token. Out-of-vocabulary words map to a word-shape token based
on case, presence of digits and trailing symbol, so the model learns where rare names occur and that all-caps text
and markup are unlikely. Consecutive repeats of a word map to run-length tokens, as trigrams cannot capture long runs.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from panelmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    slice_text_batches,
)
from panelmart.llm.texts import split_words, utf8_bytes
from panelmart.operators.joins import broadcast_limit, total_bytes
from panelmart.operators.ordering import with_row_index
from panelmart.scratch import save_step, save_step_with_metrics

SLICE_BYTES = 4 << 20
TOKEN_BITS = 31
MAX_TOKEN_ID = (1 << TOKEN_BITS) - 1

# Token ID layout: 0 is the text boundary, followed by run lengths, word shapes and words.
_MAX_RUN_LENGTH = 15
_PUNCTUATION_CODES = np.array(
    [string.punctuation.find(chr(code)) + 1 for code in range(256)]
)
_FIRST_SHAPE_ID = 1 + _MAX_RUN_LENGTH
FIRST_WORD_ID = _FIRST_SHAPE_ID + 8 * (len(string.punctuation) + 1)
_MIN_WORD_COUNT = 5


class Trigrams(NamedTuple):
    """Parallel arrays of each position's source `row`, two context tokens and current token."""

    row: np.ndarray
    first: np.ndarray
    second: np.ndarray
    third: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A `words` table mapping each `word` to its `token`, and the total number of distinct tokens.

    `n_seen` is the word count of the training corpus.
    """

    words: DataFrame
    n_tokens: int
    n_seen: int


@dataclass(frozen=True)
class Lexicon:
    """A task-local lookup table with at least the vocabulary rows needed for the task's texts."""

    words: pa.Table

    def trigrams(self, texts: pa.Array) -> Trigrams:
        """Extract trigrams, padding each text with two boundary tokens per side. Texts without words yield none."""
        words = split_words(texts)
        tokens = self._tokens(words.distinct)[words.indices]

        is_run_start = np.ones(len(tokens) + 1, bool)
        is_run_start[1:-1] = words.indices[1:] != words.indices[:-1]
        is_run_start[words.offsets] = True
        positions = np.arange(len(tokens))
        n_repeats = positions - np.maximum.accumulate(positions * is_run_start[:-1])
        tokens = np.where(n_repeats > 0, np.minimum(n_repeats, _MAX_RUN_LENGTH), tokens)

        n_words = np.diff(words.offsets)
        offsets = lengths_to_offsets(np.where(n_words > 0, n_words + 2, 0))
        padded = np.zeros(offsets[-1] + 2, np.int64)
        padded[
            positions + np.repeat(offsets[:-1] + 2 - words.offsets[:-1], n_words)
        ] = tokens
        return Trigrams(
            offsets_to_row_indices(offsets), padded[:-2], padded[1:-1], padded[2:]
        )

    def _tokens(self, raw_words: pa.Array) -> np.ndarray:
        words = _normalize_case(raw_words)
        token_ids = (
            self.words["token"]
            .take(pc.index_in(words, self.words["word"]))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(token_ids >= 0, token_ids, _word_shape_ids(words))


def learn_vocabulary(texts: DataFrame, steps_dir: str) -> Vocabulary:
    """Build a vocabulary and save it under `steps_dir`.

    Words seen fewer than five times are excluded, which gives the word-shape tokens training examples.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words = split_words(batch["text"])
            counts = np.bincount(words.indices, minlength=len(words.distinct))
            yield pa.record_batch(
                {"word": _normalize_case(words.distinct).cast(pa.string()), "n": counts}
            )

    counts = (
        texts.select("text")
        .mapInArrow(count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    is_frequent = col("n") >= _MIN_WORD_COUNT
    counts, metrics = save_step_with_metrics(
        counts, steps_dir, n=F.sum("n"), n_words=count_if(is_frequent)
    )
    n_tokens = FIRST_WORD_ID + metrics["n_words"]
    if n_tokens > MAX_TOKEN_ID:
        raise ValueError(
            f"{metrics['n_words']} different words are too many for tokens of {TOKEN_BITS} bits"
        )

    # Give the most frequent words the smallest IDs, which compress best.
    ranked = with_row_index(
        counts.where(is_frequent).selectExpr("word", "-n AS rarity"), ["rarity", "word"]
    )
    words = save_step(
        ranked.selectExpr("word", f"{FIRST_WORD_ID} + row_index AS token"), steps_dir
    )
    return Vocabulary(words, n_tokens, metrics["n"] or 0)


def map_with_lexicon(
    texts: DataFrame,
    words: DataFrame,
    map_fn: Callable[[Lexicon, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    steps_dir: str,
) -> DataFrame:
    """Apply `map_fn` to slices of `texts`, passing a lexicon with the rows of `words` that their `text` needs.

    If `words` fits within the broadcast limit, every task gets the full table. Otherwise each slice's distinct
    words are joined to it, so a task only holds the rows for one slice. Both paths produce the same tokens.
    """
    if words.select(total_bytes(words)).first()[0] <= broadcast_limit(
        texts.sparkSession
    ):
        full_lexicon = Lexicon(words.toArrow())
        return texts.mapInArrow(
            lambda batches: map_fn(
                full_lexicon, slice_text_batches(batches, SLICE_BYTES)
            ),
            schema,
        )

    def assign_slice_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, batch in enumerate(
            slice_text_batches(batches, SLICE_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield batch.append_column("slice", pa.array(np.full(len(batch), slice_id)))

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            offsets = run_offsets(slice_ids := batch["slice"].to_numpy())
            for start, stop in zip(offsets, offsets[1:]):
                slice_words = (
                    _normalize_case(split_words(batch["text"][start:stop]).distinct)
                    .unique()
                    .cast(pa.string())
                )
                yield pa.record_batch(
                    {
                        "slice": np.full(len(slice_words), slice_ids[start]),
                        "word": slice_words,
                    }
                )

    def map_slice(rows: pa.Table, vocab: pa.Table) -> pa.Table:
        # Deduplicate by token: a slice read back in several batches may look up the same word more than once.
        lexicon = Lexicon(
            vocab.take(np.unique(vocab["token"].to_numpy(), return_index=True)[1])
        )
        return pa.Table.from_batches(
            map_fn(lexicon, iter(rows.combine_chunks().to_batches()))
        )

    # Materialize the slices so that both sides of the cogroup see the same slice IDs.
    sliced = save_step(
        texts.mapInArrow(assign_slice_ids, f"{texts.schema.toDDL()}, slice long"),
        steps_dir,
    )
    vocab = (
        sliced.select("slice", "text")
        .mapInArrow(extract_words, "slice long, word string")
        .join(words.hint("merge"), "word")
    )
    return (
        sliced.groupBy("slice")
        .cogroup(vocab.groupBy("slice"))
        .applyInArrow(map_slice, schema)
    )


def _word_shape_ids(words: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    shapes = _PUNCTUATION_CODES[
        np.concatenate([np.zeros(1, np.uint8), data])[
            offsets[1:] * (np.diff(offsets) > 0)
        ]
    ]
    for feature in (
        pc.utf8_is_lower(words),
        pc.utf8_is_upper(words),
        pc.match_substring_regex(words, "[0-9]"),
    ):
        shapes = 2 * shapes + feature.to_numpy(zero_copy_only=False)
    return _FIRST_SHAPE_ID + shapes


def _normalize_case(words: pa.Array) -> pa.Array:
    words = pc.ascii_rtrim(words, ".,;:")
    return pc.if_else(pc.utf8_is_title(words), pc.utf8_lower(words), words)
