"""Detect and redact PII in documents. Tagging is a single pass with no shuffle; the network is a few kilobytes."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from panelmart.llm.arrays import bounded_slices
from panelmart.llm.documents import document_key, hash_sample, text_column
from panelmart.llm.pii.examples import generate_synthetic_examples
from panelmart.llm.pii.network import Network
from panelmart.llm.pii.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    is_plausible,
)
from panelmart.llm.pii.tagger import tag_texts, train_tagger

FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
        }
    )
)

_SLICE_BYTES, _ROW_BYTES = 4 << 20, 512
_PASSAGE_CHARS = 200
_WORD = re.compile(r"\S+")
_CORE = re.compile(r"(\+|\((?=[0-9]+\)[ -]?[0-9]))?\w(.*\w)?", re.DOTALL)


def fit_tagger(
    docs: DataFrame, sample_size: int = 2000, n_examples: int = 12_000, seed: int = 0
) -> Network:
    """Train a tagger on synthetic PII injected into one passage from each of up to `sample_size` unlabelled documents.

    To train on hand-labelled spans, call `train_tagger` instead.
    """
    texts = docs.select(document_key().alias("key"), text_column())
    start = (
        pmod(
            xxhash64("key", lit(seed)),
            greatest(length("text") - _PASSAGE_CHARS, lit(1)),
        )
        + 1
    )
    passages = texts.select(
        "key", substr("text", start, lit(_PASSAGE_CHARS)).alias("passage")
    )
    sample = hash_sample(passages, col("key"), texts.count(), sample_size).collect()
    examples = generate_synthetic_examples(
        sorted(row.passage for row in sample if row.passage), n_examples, seed
    )
    return train_tagger(examples, seed=seed)


def find_personal_data(docs: DataFrame, network: Network) -> DataFrame:
    """Return each row's `doc_id` and `findings`, an array of PII spans with `kind`, `start`, `end` and `is_base`.

    Base spans are validated pattern matches for standard formats. The tagger adds spans outside those,
    such as spelled-out email addresses, IPv6, national phone numbers, mistyped card numbers and access
    tokens. Offsets are in code points, with `end` exclusive. Findings are ordered by kind, then by start.

    Null and empty texts have no findings, and long texts are scanned in full. Null and duplicate ids get
    no special handling. Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        findings: list[list] = [[]] * len(texts)
        for row_index, _, pattern_spans, tagger_spans in scan_texts(network, texts):
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in tagger_spans
            ]
            findings[row_index] = sorted(
                spans, key=lambda span: (KINDS.index(span[0]), span[1])
            )
        return pa.array(findings, FINDINGS_TYPE)

    return docs.select("doc_id", detect_pii(text_column()).alias("findings"))


def redact_personal_data(docs: DataFrame, network: Network) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL], preserving all rows and columns.

    Overlapping spans share one placeholder. Texts without PII, including nulls, are unchanged.
    If an `n_chars` column exists, it is updated for the redacted rows.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts: list[str | None] = [None] * len(texts)
        for row_index, text, pattern_spans, tagger_spans in scan_texts(network, texts):
            redacted_texts[row_index] = mask_spans(text, pattern_spans + tagger_spans)
        return pa.array(redacted_texts, pa.string())

    redacted_docs = docs.select(
        struct("*").alias("row"), redact(text_column()).alias("changed")
    )
    row = col("row").withField("text", coalesce("changed", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = length("changed").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(n_chars, "row.n_chars"))
    return redacted_docs.select(row.alias("row")).select("row.*")


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def scan_texts(
    network: Network, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Yield (row index, text, pattern spans, tagger spans) for each text that contains PII."""
    for chunk in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, _SLICE_BYTES
    ):
        tags = tag_texts(network, texts[chunk])
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts[chunk], PREFILTER_PATTERN)
        ).to_pylist()
        for row_index in sorted({*candidate_rows, *tags}):
            text = texts[chunk.start + row_index].as_py()
            pattern_spans = base_spans(text)
            tagger_spans = (
                _extract_tagger_spans(text, tags[row_index], pattern_spans)
                if row_index in tags
                else []
            )
            if pattern_spans or tagger_spans:
                yield chunk.start + row_index, text, pattern_spans, tagger_spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span, or group of overlapping spans, with a placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_tagger_spans(
    text: str, tags: np.ndarray, pattern_spans: list[Span]
) -> list[Span]:
    """Return the runs of tagged characters outside `pattern_spans` that pass the plausibility check."""
    unmatched = np.ones(len(text), bool)
    for span in pattern_spans:
        unmatched[span.start : span.end] = False
    tags = tags * unmatched
    # Extend runs to word boundaries so that redaction does not leave part of a word or number readable.
    for start, end in _find_runs(tags > 0):
        while (
            start
            and unmatched[start - 1]
            and not tags[start - 1]
            and _is_inside_word(text, start)
        ):
            start -= 1
            tags[start] = tags[start + 1]
        while (
            end < len(text)
            and unmatched[end]
            and not tags[end]
            and _is_inside_word(text, end)
        ):
            tags[end] = tags[end - 1]
            end += 1

    def classify_span(start: int, end: int) -> list[Span]:
        core_match = _CORE.search(text, start, end)
        kind = KINDS[np.bincount(tags[start:end]).argmax() - 1]
        return (
            [Span(kind, *core_match.span())]
            if core_match and is_plausible(kind, core_match[0])
            else []
        )

    spans = []
    for start, end in _find_runs(tags > 0):
        if run_spans := classify_span(start, end):
            spans += run_spans
            continue
        # Adjacent values may have merged into one run, so split it at words that are plausible PII on their own.
        for word in _WORD.finditer(text, start, end):
            if word_spans := classify_span(*word.span()):
                spans += (
                    classify_span(start, word.start()) if start < word.start() else []
                ) + word_spans
                start = word.end()
        spans += classify_span(start, end) if start < end else []
    return spans


def _find_runs(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _is_inside_word(text: str, position: int) -> bool:
    adjacent_chars = text[position - 1 : position + 1]
    return adjacent_chars.isascii() and adjacent_chars.isalnum()
