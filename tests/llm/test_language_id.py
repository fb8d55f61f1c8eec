"""Test that character models match reference Kneser-Ney, classify held-out texts and reject unknown languages."""

import re

import numpy as np
import pyarrow as pa
import pytest

from panelmart.llm.character_model import (
    CharacterModel,
    cross_entropies,
    extract_ngrams,
    build_symbol_table,
)
from panelmart.llm.language_id import identify_languages, train_identifier
from tests.llm.kneser_ney_by_hand import fit_kneser_ney
from tests.llm.support import create_documents_df, generate_text


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 3 + seed % 90, lang), lang)
        for seed, lang in enumerate(["aa", "aa", "aa", "bb"] * 200)
    ]
    edge_cases = [
        (900, generate_text(0, 50, "cc"), None),
        (901, None, "dd"),
        (902, "123", "ee"),
        (None, generate_text(1, 9), "aa"),
        rows[0],
    ]
    return train_identifier(
        create_documents_df(spark, rows + edge_cases), sample_chars=150_000
    )


def predict_languages(spark, identifier, texts):
    docs_df = create_documents_df(
        spark, [(doc_id, text, "misleading") for doc_id, text in enumerate(texts)]
    )
    return sorted(identify_languages(docs_df, identifier).collect())


def test_cross_entropy_matches_reference():
    def extract_reference_ngrams(text):
        padded = "   " + "".join(
            word + " " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
        )
        return [tuple(padded[start : start + 4]) for start in range(len(padded) - 3)]

    symbols = build_symbol_table()
    training_texts = [
        generate_text(seed, 40, lang) for seed, lang in enumerate(["aa", "bb", "cc"])
    ]
    model = CharacterModel.from_counts(
        *np.unique(
            extract_ngrams(pa.array(training_texts), symbols)[0], return_counts=True
        )
    )
    probability = fit_kneser_ney(
        [ngram for text in training_texts for ngram in extract_reference_ngrams(text)],
        4,
        1 << 16,
    )
    texts = [
        generate_text(9, 30, "bb"),
        None,
        "a",
        "12",
        " Ka-LO,  \u00dcber 7 \u4e2d\U00020000!",
        "b",
    ]
    entropies, lengths = cross_entropies([model], pa.array(texts), symbols)
    assert lengths.tolist() == [len(extract_reference_ngrams(text)) for text in texts]
    expected_bits = [
        sum(-np.log2(probability(ngram)) for ngram in extract_reference_ngrams(text))
        for text in texts
    ]
    assert (entropies[:, 0] * lengths).tolist() == pytest.approx(
        expected_bits, rel=1e-5
    )


def test_classifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    expected_languages = ["aa", "bb"] * 100
    rows = predict_languages(
        spark,
        identifier,
        [
            generate_text(seed, 5 + seed % 60, lang)
            for seed, lang in enumerate(expected_languages, 5000)
        ],
    )
    assert identifier.languages == ("aa", "bb")
    assert [row.lang_pred for row in rows] == expected_languages
    assert (
        all(0.5 < row.score <= 1 for row in rows)
        and np.mean([row.rejected for row in rows]) < 0.1
    )


def test_unknown_languages_are_rejected_and_even_mixtures_have_low_confidence(
    spark, identifier
):
    unknown_texts = [generate_text(seed, 40, "cc") for seed in range(10)] + [
        "\u4e2d\u6587"
    ]
    mixed_texts = [
        generate_text(0, 30, "aa") + " " + generate_text(0, n_words, "bb")
        for n_words in range(10, 60)
    ]
    rows = predict_languages(spark, identifier, unknown_texts + mixed_texts)
    assert all(row.rejected and row.lang_pred in identifier.languages for row in rows)
    assert min(row.score for row in rows[len(unknown_texts) :]) < 0.7


def test_long_texts_are_not_truncated_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    long_text = generate_text(0, 20_000, "aa") + " " + generate_text(0, 80_000, "bb")
    long_text_row, *undetermined_rows = predict_languages(
        spark, identifier, [long_text, None, "", "12 + 3 ...", "\u0301"]
    )
    assert long_text_row.lang_pred == "bb"
    assert {tuple(row)[1:] for row in undetermined_rows} == {("und", 0.0, None, True)}


def test_ties_break_alphabetically_and_every_row_gets_a_prediction(spark):
    tied_identifier = train_identifier(
        create_documents_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    rows = identify_languages(
        create_documents_df(spark, [(None, "same"), (1, "same"), (1, "same")]),
        tied_identifier,
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("yy", pytest.approx(0.5))
    ] * 3


def test_handles_empty_input(spark, identifier):
    assert predict_languages(spark, identifier, []) == []
    assert (
        predict_languages(
            spark, train_identifier(create_documents_df(spark, [])), ["text"]
        )[0].lang_pred
        == "und"
    )
