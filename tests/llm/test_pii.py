"""Test the PII patterns, network and decoding against reference implementations. All PII values are synthetic."""

import re
import time
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmart.llm.arrays import lengths_to_offsets
from panelmart.llm.pii import tagger
from panelmart.llm.pii.detection import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
    scan_texts,
)
from panelmart.llm.pii.examples import generate_synthetic_examples
from panelmart.llm.pii.network import Network, viterbi
from panelmart.llm.pii.patterns import base_spans
from tests.llm.support import create_documents_df, generate_text
from tests.support import capture_explain_output, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- ()0\u00e9\u0663",
    "x@y.z",
    "1.2.3",
    "255",
    "256",
    "0007",
    "4111111111111111",
    "00000000",
    "+1",
]


@pytest.fixture(scope="module")
def network(spark) -> Network:
    rows = [
        (seed, generate_text(seed, 80, lang))
        for seed, lang in enumerate(["aa", "bb", "cc"] * 30)
    ]
    return fit_tagger(create_documents_df(spark, [*rows, (None, None), (1, "")]))


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_checksum = sum(
            2 * d - 9 * (d > 4) if position % 2 else d
            for position, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def detect_pii_spans(network: Network, texts: list[str]) -> set[tuple]:
    return {
        (row, *span)
        for row, _, pattern_spans, tagger_spans in scan_texts(network, pa.array(texts))
        for span in pattern_spans + tagger_spans
    }


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert base_spans(text) == find_reference_spans(text)


def test_base_spans_scans_repeated_characters_in_linear_time():
    start = time.process_time()
    assert (
        base_spans(
            " ".join(
                [
                    "a" * 300_000 + "@",
                    "1" * 300_000,
                    "9" * 5000 + ".1.1.1",
                    "+1" + "(" * 300_000,
                ]
            )
        )
        == []
    )
    assert time.process_time() - start < 5


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = Network.initial(np.zeros((3, 5)), 2, 3, rng)
    network = Network(
        *(rng.normal(0, 0.6, weights.shape) for weights in initial_network)
    )
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradients = network.gradient(symbols, tags)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            assert (network.gradient(symbols, tags)[0] - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(1, 6, 30))
    transitions = rng.normal(0, 1, (3, 3))
    scores = rng.normal(0, 1, (offsets[-1], 3))
    tags = viterbi(scores, offsets, transitions)
    for start, stop in pairwise(offsets):
        path_scores = {
            path: scores[range(start, stop), path].sum()
            + sum(transitions[tag_pair] for tag_pair in pairwise((0, *path, 0)))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(tags[start:stop]) == max(path_scores, key=path_scores.get)


def test_skipping_non_pii_text_does_not_change_decoded_tags(network, monkeypatch):
    texts = pa.array(
        [
            " ".join(
                example.text
                for example in generate_synthetic_examples([generate_text(0, 99)], 8, n)
            )
            for n in range(40)
        ]
    )
    tags_with_skipping = {
        row: tags.tolist() for row, tags in tagger.tag_texts(network, texts).items()
    }
    monkeypatch.setattr(
        tagger, "outside_margins", lambda transitions: np.full(len(transitions), np.inf)
    )
    assert {
        row: tags.tolist() for row, tags in tagger.tag_texts(network, texts).items()
    } == tags_with_skipping


def test_exact_span_precision_and_recall_on_held_out_examples(network):
    examples = generate_synthetic_examples(
        [generate_text(seed, 80) for seed in range(500, 520)], 800, seed=7
    )
    texts = [example.text for example in examples]
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    detected = detect_pii_spans(network, texts)
    baseline = {
        (row, *span) for row, text in enumerate(texts) for span in base_spans(text)
    }
    assert len(detected & expected) > 0.95 * len(detected) and len(
        detected & expected
    ) > 0.9 * len(expected) > 2 * len(baseline & expected)


def test_span_crossing_window_boundary_is_detected_once(network):
    filler = generate_text(0, 200)
    card_number = "4000 1234 5678 9011"
    texts = [
        f"{filler[:length]} {card_number} {filler[:50]}" for length in range(280, 360)
    ]
    assert not base_spans(texts[0])
    assert detect_pii_spans(network, texts) == {
        (row, "card", 281 + row, 281 + row + len(card_number)) for row in range(80)
    }


def test_adjacent_values_are_detected_as_separate_spans(network):
    text = "kalo +1 (555) 010-4477 9807915762804490 7536784127813050 mira"
    assert {span[2:] for span in detect_pii_spans(network, [text])} == {
        (5, 22),
        (23, 39),
        (40, 56),
    }


def test_span_offsets_are_code_point_indices_into_full_text(spark, network):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "\U0001f600 \u00e9 10.0.0.1 a.b@example.org"),
        (2, f"{long_text} a@example.com"),
        (3, None),
        (None, ""),
    ]
    findings_df = find_personal_data(
        create_documents_df(spark, [*rows, rows[0]]), network
    )
    expected_row = (1, [("email", 13, 28, True), ("ip", 4, 12, True)])
    assert collect_sorted_rows(findings_df) == [
        (None, []),
        expected_row,
        expected_row,
        (2, [("email", len(long_text) + 1, len(long_text) + 14, True)]),
        (3, []),
    ]


def test_redaction_changes_only_personal_data(spark, network):
    clean_text = (
        generate_text(2, 3000)
        + " In 2019, version 3.1 cost $12.50 (see Apache-2.0) on 2020-01-15."
    )
    pii_text = 'kalo ann@example.com mira (555) 010-4477 token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" +1.2.3.44444'
    docs_df = create_documents_df(
        spark,
        [
            (1, clean_text, "aa", "s", -1),
            (2, pii_text, "aa", "s", len(pii_text)),
            (3, None),
        ],
    )
    redacted_df = redact_personal_data(docs_df, network)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and capture_explain_output(redacted_df).count("ArrowEvalPython") == 1
    )
    redacted_text = 'kalo [EMAIL] mira [PHONE] token = "[SECRET]" [PHONE]'
    expected = [
        (1, clean_text, -1, "extra"),
        (2, redacted_text, len(redacted_text), "extra"),
        (3, None, None, "extra"),
    ]
    assert (
        collect_sorted_rows(redacted_df.select("doc_id", "text", "n_chars", "changed"))
        == expected
    )
    assert redact_personal_data(docs_df.limit(0), network).collect() == []
