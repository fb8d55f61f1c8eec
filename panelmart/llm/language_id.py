"""Language identification by the character model with the lowest cross-entropy, in bits per character.

Held-out labelled documents calibrate both the confidence scores and the cross-entropy thresholds above
which a text is rejected as a poor match even for its best language. Prediction is a single pass with
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from panelmart.llm.arrays import to_matrix, matrix_to_list_array, slice_text_batches
from panelmart.llm.character_model import (
    CharacterModel,
    cross_entropies,
    extract_ngrams,
    build_symbol_table,
)
from panelmart.llm.documents import (
    document_key,
    filter_by_id,
    text_column,
    text_length,
    with_offsets,
)
from panelmart.scratch import save_step, workspace

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits_per_char double, rejected boolean"
_SLICE_BYTES = 4 << 20
_HAS_LETTER = r"\p{L}"
_MIN_SAMPLE_SIZE = 200
_CALIBRATION_DIVISOR = 5
_SHARPNESS_GRID = np.geomspace(0.01, 10, 61)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and rejection thresholds in bits. `sharpness` is the inverse softmax temperature."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    symbols: np.ndarray
    limits: np.ndarray
    sharpness: float = 1.0


def train_identifier(
    labelled_docs: DataFrame,
    sample_chars: int = 8_000_000,
    false_rejection_rate: float = 0.01,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model for each `lang`, using the rows whose text contains a letter.

    `sample_chars` is split evenly across languages. Whole documents are sampled in random order until a
    language's quota is reached, so the last one may exceed it. This caps the models, which are sent to every
    task, at about 100 bytes per sampled character. A fifth of the sample is held out for calibration, and
    the thresholds reject roughly a fraction `false_rejection_rate` of similar documents.
    """
    docs = labelled_docs.select(
        col("lang").cast("string"), text_column(), document_key().alias("key")
    )
    docs = docs.where(col("lang").isNotNull() & col("text").rlike(_HAS_LETTER))
    docs = docs.withColumn("draw", xxhash64("key", "lang", "text", lit(seed)))
    symbols = build_symbol_table()

    with workspace(labelled_docs.sparkSession, "languages") as scratch_dir:
        size = greatest(text_length(), lit(_MIN_SAMPLE_SIZE)).alias("size")
        sizes = save_step(docs.select("lang", "draw", size).distinct(), scratch_dir)
        languages = tuple(
            sorted(row.lang for row in sizes.select("lang").distinct().collect())
        )
        sample_ids = with_offsets(sizes, "lang").where(
            col("offset") * len(languages) < sample_chars
        )
        sample_ids = save_step(sample_ids, scratch_dir)
        sample = save_step(
            filter_by_id(docs, sample_ids.select("draw"), "semi").dropDuplicates(
                ["draw"]
            ),
            scratch_dir,
        )

        # Never hold out a language's first document, so that every language has training data.
        holdout_ids = sample_ids.where(
            f"offset > 0 AND pmod(draw, {_CALIBRATION_DIVISOR}) = 0"
        ).select("draw")
        models = _fit_models(
            filter_by_id(sample, holdout_ids, "anti"), languages, symbols
        )
        identifier = LanguageIdentifier(
            languages, models, symbols, np.full(len(languages), np.inf)
        )
        return _calibrate(
            identifier, filter_by_id(sample, holdout_ids, "semi"), false_rejection_rate
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a confidence `score`, `bits_per_char` and a `rejected` flag for each row.

    Predictions use the full text and nothing else. A rejected text still reports its closest language, and
    ties are broken by language name. Null texts and texts without letters are rejected as `und`, with score 0
    and null `bits_per_char`; so is every text if the identifier has no languages. Null and duplicate ids get
    no special handling. Other columns are ignored, and empty input returns no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*identifier.languages, UNDETERMINED])
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            best_lang = np.full(len(batch), len(identifier.languages))
            score = np.zeros(len(batch))
            min_bits = np.zeros(len(batch))
            rejected = np.ones(len(batch), bool)
            valid = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
                identifier.languages
            )
            if valid.any():
                bits, lengths = cross_entropies(
                    identifier.models, batch["text"].filter(valid), identifier.symbols
                )
                best_lang[valid], min_bits[valid] = bits.argmin(axis=1), bits.min(
                    axis=1
                )
                score[valid] = np.exp(
                    _log_confidences(bits, lengths, identifier.sharpness).max(axis=1)
                )
                rejected[valid] = min_bits[valid] > identifier.limits[best_lang[valid]]
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_lang),
                "score": score,
            }
            yield pa.record_batch(
                columns
                | {
                    "bits_per_char": pa.array(min_bits, mask=~valid),
                    "rejected": rejected,
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_column())
    texts = texts.withColumn(
        "has_letter", coalesce(col("text").rlike(_HAS_LETTER), lit(False))
    )
    return texts.mapInArrow(predict, _PREDICTION_SCHEMA)


def _log_confidences(
    bits: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return the log-softmax over languages. Logits scale with sqrt(length) because characters are correlated."""
    logits = -sharpness * np.sqrt(lengths)[:, None] * bits
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _fit_models(
    sample: DataFrame, languages: tuple[str, ...], symbols: np.ndarray
) -> tuple[CharacterModel, ...]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            for language in pc.unique(batch["lang"]).to_pylist():
                ngrams, _ = extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), symbols
                )
                ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
                lang_ids = np.full(len(ngrams), languages.index(language))
                yield pa.record_batch(
                    {"language": lang_ids, "ngram": ngrams, "n": counts}
                )

    ngram_counts = sample.select("lang", "text").mapInArrow(
        count_ngrams, "language long, ngram long, n long"
    )
    ngram_counts = (
        ngram_counts.groupBy("language", "ngram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("ngram")
    )
    lang_ids, ngrams, counts = (column.to_numpy() for column in ngram_counts.columns)
    return tuple(
        CharacterModel.from_counts(
            ngrams[lang_ids == lang_id].view(np.uint64), counts[lang_ids == lang_id]
        )
        for lang_id in range(len(languages))
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            bits, lengths = cross_entropies(
                identifier.models, batch["text"], identifier.symbols
            )
            labels = pc.index_in(batch["lang"], pa.array(identifier.languages))
            yield pa.record_batch(
                {"truth": labels, "length": lengths, "bits": matrix_to_list_array(bits)}
            )

    schema = "truth int, length long, bits array<double>"
    scored = holdout.select("lang", "text").mapInArrow(score_batches, schema).toArrow()
    if not len(scored):
        return identifier
    labels = scored["truth"].to_numpy()
    lengths = scored["length"].to_numpy()
    bits = to_matrix(scored["bits"], len(identifier.languages))
    row_indices = np.arange(len(scored))

    # Label smoothing with one pseudo-error keeps the fit finite when every prediction is correct.
    smoothing = 1 / (len(scored) + 1)
    targets = np.full(bits.shape, smoothing / bits.shape[1])
    targets[row_indices, labels] += 1 - smoothing
    sharpness = max(
        _SHARPNESS_GRID,
        key=lambda candidate: (
            targets * _log_confidences(bits, lengths, candidate)
        ).sum(),
    )

    # Rare languages have too few documents for a tail quantile, so add a pooled margin to each language's median.
    medians = identifier.limits.copy()
    true_lang_bits = bits[row_indices, labels]
    for lang_id in np.unique(labels):
        medians[lang_id] = np.median(true_lang_bits[labels == lang_id])
    margin = np.quantile(
        true_lang_bits - medians[labels], 1 - false_rejection_rate, method="higher"
    )
    return replace(identifier, limits=medians + margin, sharpness=float(sharpness))
