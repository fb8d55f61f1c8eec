"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from panelmart.llm import text_dedup
from panelmart.llm.minhash import MinHasher
from panelmart.llm.shingles import hashed_shingles, numbered_shingles
from panelmart.llm.text_dedup import (
    TextDedupConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from panelmart.operators.joins import BROADCAST_LIMIT_SETTING
from panelmart.session import settings
from tests.llm.support import (
    create_documents_df,
    find_connected_components,
    generate_text,
)
from tests.support import collect_sorted_rows


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def deduplicate_brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_sequential_text(start: int, n_words: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + n_words))


@hypothesis_settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb\u00c9\u00e9  \n\x0b\x1c\xa0", max_size=40), max_size=5
    )
)
@pytest.mark.parametrize("shingle", [hashed_shingles, numbered_shingles])
def test_shingle_overlap_matches_reference_sets(shingle, texts):
    values, offsets = shingle(pa.array(texts, pa.string()), 5)
    actual_sets = [set(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected_sets = list(map(shingle_set, texts))
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    assert [len(a & b) for a, b in combinations(actual_sets, 2)] == [
        len(a & b) for a, b in combinations(expected_sets, 2)
    ]


@pytest.mark.parametrize("bits", [4, 8, 16])
@pytest.mark.parametrize("n_common, n_own", [(0, 1), (20, 40), (170, 15)])
def test_minhash_is_unbiased_and_pairs_at_threshold_are_candidates(
    bits, n_common, n_own
):
    hasher = MinHasher(0.85, bits)
    set_size = n_common + n_own
    n_pairs = 400
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(n_pairs, set_size + n_own), dtype=np.uint64
    )
    offsets = np.arange(n_pairs + 1) * set_size
    left_sigs, right_sigs = (
        hasher.signatures(side.ravel(), offsets)
        for side in (hashes[:, :set_size], hashes[:, -set_size:])
    )
    estimates = hasher.estimate(left_sigs ^ right_sigs)
    jaccard = n_common / (set_size + n_own)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.006)
    is_candidate = (left_sigs == right_sigs).any(axis=1) & (
        estimates >= hasher.least_estimate()
    )
    assert is_candidate.tolist() == [jaccard >= 0.85] * n_pairs


@pytest.mark.parametrize(
    "broadcast_limit, chunk_rows, ward_shingles",
    [(1 << 24, 1024, 500_000), (0, 6, 2000)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, broadcast_limit, chunk_rows, ward_shingles
):
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 80)
    long_text = generate_text(3, 60_000)
    texts = [apply_random_edits(base_text, seed % 4, seed) for seed in range(90)]
    texts += [
        f"{shared_prefix} {generate_text(seed, seed % 12 + 3)}"
        for seed in range(100, 140)
    ]
    texts += [make_sequential_text(5 * step, 100, "chain") for step in range(12)]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        make_sequential_text(0, 21, "on"),
        make_sequential_text(0, 24, "on"),
        make_sequential_text(0, 20, "off"),
        make_sequential_text(0, 23, "off"),
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 50, 0),
        long_text[: len(long_text) // 2] + generate_text(4, 30_000),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "\u00c9",
        "\u00e9",
        "x " * 9,
        "x " * 90,
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))

    config = TextDedupConfig(MinHasher(0.85), 5, chunk_rows, ward_shingles)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit} | small_batch_conf):
        groups_df = near_duplicate_groups(create_documents_df(spark, rows), config)
    assert collect_sorted_rows(groups_df) == deduplicate_brute_force(rows, 85)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    base_text = generate_text(1, 400)
    original_confirm = text_dedup._confirm
    pair_counts = []

    def confirm_spy(candidates_df, *args):
        pair_counts.append(candidates_df.agg(F.sum(size("partners"))).first()[0] or 0)
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(text_dedup, "_confirm", confirm_spy)
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{apply_random_edits(base_text, 1, doc_id)} {doc_id}")
            for doc_id in range(1500)
        ],
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs_df).groupBy("component_id").count()
    ) == [(0, 1500)]
    assert sum(pair_counts) < 8 * 1500


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 2, 0)),
        (3, "a"),
        (3, "b"),
        (4, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert deduplicated_df.dtypes == create_documents_df(spark, rows).dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, text),
        (1, text),
        (3, "b"),
        (4, None),
    ]


def test_handles_invalid_utf8(spark):
    # Deliberately corrupted text.
    docs_df = spark.range(2).selectExpr("id AS doc_id", "string(X'61FF2062') AS text")
    assert collect_sorted_rows(near_duplicate_groups(docs_df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
