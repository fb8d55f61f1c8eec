"""Tests that sharded perplexity matches the reference formula and separates junk text from prose."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmart.llm.quality.classifier import (
    classify_quality,
    drop_low_quality,
    select_trusted_documents,
)
from panelmart.llm.quality.parcels import (
    serialize_columns,
    aggregate_by_key,
    deserialize_columns,
)
from panelmart.llm.quality.perplexity import compute_perplexities
from panelmart.llm.quality.trigram_model import train_model
from panelmart.llm.quality.vocabulary import FIRST_WORD_ID, Lexicon, learn_vocabulary
from panelmart.operators.joins import BROADCAST_LIMIT_SETTING
from panelmart.session import settings
from tests.llm.kneser_ney_by_hand import fit_kneser_ney
from tests.llm.support import create_documents_df, generate_text, table
from tests.support import collect_sorted_rows


def trigrams(lexicon: Lexicon, *texts: str | None) -> list[tuple]:
    return list(
        zip(
            *(
                tokens.tolist()
                for tokens in lexicon.trigrams(pa.array(texts, pa.string()))[1:]
            )
        )
    )


def train_and_score_perplexity(
    spark, model_dir, training_texts: list[str], texts: list[str]
) -> list[float]:
    training_df = create_documents_df(spark, enumerate(training_texts))
    model = train_model(
        training_df,
        learn_vocabulary(training_df, str(model_dir)),
        str(model_dir),
        n_shards=3,
    )
    scored_df = compute_perplexities(
        table(spark, "key long, text string", enumerate(texts)), model
    )
    return [row.perplexity for row in sorted(scored_df.collect())]


@pytest.fixture(params=[{}, {BROADCAST_LIMIT_SETTING: 0}], ids=["broadcast", "joined"])
def either_lookup(spark, request):
    with settings(spark, request.param):
        yield


@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**63 - 1),
            st.integers(0, 9),
        ),
        min_size=1,
    )
)
def test_column_serialization_round_trip(rows):
    columns = np.array(rows, np.int64).T
    assert [
        column.tolist() for column in deserialize_columns(serialize_columns(*columns))
    ] == columns.tolist()


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.integers(-2, 2), st.sampled_from([0, 1, 255, 65_535, 2**32 - 1])
            ),
            min_size=1,
        )
    )
)
def test_aggregate_by_key_does_not_overflow_input_dtypes(batches):
    expected = Counter()
    for key, count in sum(batches, []):
        expected[key] += count
    keys, sums = aggregate_by_key(
        (deserialize_columns(serialize_columns(*np.array(rows).T)) for rows in batches),
        2,
    )
    assert list(zip(keys.tolist(), sums.tolist())) == sorted(expected.items())


def test_tokens_encode_words_shapes_and_run_lengths():
    the_id, cat_id = FIRST_WORD_ID, FIRST_WORD_ID + 1
    lexicon = Lexicon(pa.table({"word": ["the", "cat"], "token": [the_id, cat_id]}))
    assert trigrams(lexicon, None, "The cat.", " ") == [
        (0, 0, the_id),
        (0, the_id, cat_id),
        (the_id, cat_id, 0),
        (cat_id, 0, 0),
    ]
    assert [token for *_, token in trigrams(lexicon, "cat cat cat", "cat")] == [
        cat_id,
        1,
        2,
        0,
        0,
        cat_id,
        0,
        0,
    ]
    dog_id, fox_id, *other_ids = [
        token for *_, token in trigrams(lexicon, "dog Fox, CAT dog# dog! 12 ...")
    ][:-2]
    assert dog_id == fox_id and len({dog_id, cat_id, *other_ids}) == 7
    assert trigrams(lexicon, "dog# ...")[1][2] == other_ids[-1]


def test_sharded_perplexity_matches_reference(spark, tmp_path, either_lookup):
    training_texts = [generate_text(seed, 150) for seed in range(40)]
    texts = dict(enumerate([generate_text(seed, 30) for seed in range(30, 130)], -5))
    texts |= {
        200: "ka ka " * 4000,
        201: "ka",
        202: generate_text(0, 40, "bb").upper(),
        -(2**63): generate_text(1, 9),
    }
    training_df = create_documents_df(spark, enumerate(training_texts))
    vocabulary = learn_vocabulary(training_df, str(tmp_path))
    model = train_model(training_df, vocabulary, str(tmp_path), n_shards=5)
    input_df = table(
        spark, "key long, text string", [*texts.items(), (300, None), (301, " ")]
    )
    actual = {
        row.key: row[1:]
        for row in compute_perplexities(input_df, model, cell_trigrams=300).collect()
    }

    lexicon = Lexicon(vocabulary.words.toArrow())
    word_counts = Counter(" ".join(training_texts).split())
    probability = fit_kneser_ney(
        trigrams(lexicon, *training_texts), 3, vocabulary.n_tokens
    )
    assert sorted(lexicon.words["word"].to_pylist()) == sorted(
        word for word, count in word_counts.items() if count >= 5
    )
    assert sorted(lexicon.words["token"].to_pylist()) == list(
        range(FIRST_WORD_ID, vocabulary.n_tokens)
    )
    assert actual.keys() == texts.keys()
    assert sum(
        probability((0, 0, token)) for token in range(vocabulary.n_tokens)
    ) == pytest.approx(1)
    for key, text in texts.items():
        neg_log_probs = [
            -math.log(probability(trigram)) for trigram in trigrams(lexicon, text)
        ]
        assert actual[key] == (
            len(neg_log_probs),
            pytest.approx(math.exp(np.mean(neg_log_probs)), rel=2e-4),
        )


def test_large_vocabulary_preserves_per_word_counts(spark, tmp_path, either_lookup):
    # Synthetic vocabulary that is too large for 16-bit token IDs and includes one very long word.
    words = [f"w{i:05}" for i in range(69_999)] + ["z" * 100]
    lines = [words[start : start + 100] for start in range(0, len(words), 100)]
    texts = [lines[0], lines[-1], lines[-1][::-1], words[::700]]
    actual = train_and_score_perplexity(
        spark,
        tmp_path,
        [" ".join(line) for line in lines] * 5,
        list(map(" ".join, texts)),
    )

    def to_word_trigrams(line: list[str]) -> list[tuple]:
        padded = ["", "", *line, "", ""]
        return list(zip(padded, padded[1:], padded[2:]))

    probability = fit_kneser_ney(
        [trigram for line in lines for trigram in to_word_trigrams(line)] * 5,
        3,
        FIRST_WORD_ID + len(words),
    )
    expected = [
        math.exp(-np.log(list(map(probability, to_word_trigrams(text)))).mean())
        for text in texts
    ]
    assert actual == pytest.approx(expected, rel=2e-4)


def test_classifier_rejects_junk_and_keeps_prose_in_every_language(spark):
    clean_rows = [
        (seed, generate_text(seed, 100 + seed, lang), lang)
        for seed, lang in enumerate(["aa", "bb"] * 150)
    ]
    words = generate_text(999, 120).split()
    # Synthetic junk: all-caps text, markup, a navigation menu and a single repeated word.
    junk_texts = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        "kalo " * 200,
        None,
        "",
        " \n",
    ]
    edge_case_rows = [
        (None, generate_text(1000, 80), "aa"),
        (500, generate_text(1001, 80), None),
        (501, generate_text(1002, 50_000), "aa"),
        clean_rows[-1],
    ]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            *((doc_id, text, "aa") for doc_id, text in enumerate(junk_texts, 400)),
            *edge_case_rows,
        ],
    )
    result_pdf = classify_quality(docs_df, docs_df.where("doc_id < 200")).toPandas()

    assert len(result_pdf) == len(clean_rows) + len(junk_texts) + len(edge_case_rows)
    assert sorted(result_pdf.doc_id[~result_pdf.kept]) == list(
        range(400, 400 + len(junk_texts))
    )
    for _, lang_pdf in result_pdf.groupby("lang", dropna=False):
        assert lang_pdf.threshold.tolist() == pytest.approx(
            [8 * lang_pdf.perplexity.median()] * len(lang_pdf), rel=0.01
        )
    train_median, holdout_median = (
        result_pdf.perplexity[result_pdf.doc_id.between(*id_range)].median()
        for id_range in ((0, 199), (200, 299))
    )
    assert train_median == pytest.approx(holdout_median, rel=0.1)


def test_trusted_documents_require_positive_labels_without_conflicts(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
        (None, 1, 0),
    ]
    labels_df = table(spark, "doc_id long, quality int, toxic int", label_rows)
    docs_df = create_documents_df(spark, [(doc_id, "text") for doc_id in range(8)])
    assert collect_sorted_rows(
        select_trusted_documents(docs_df, labels_df).select("doc_id")
    ) == [(1,), (4,)]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "some words", "aa"), (2, "### ###", "aa"), (None, "more"), (3, None)]],
)
def test_empty_training_set_keeps_all_non_empty_documents(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert collect_sorted_rows(
        drop_low_quality(docs_df, docs_df.limit(0))
    ) == collect_sorted_rows(docs_df.where("text IS NOT NULL"))
