"""Test that pivot search matches brute force and prunes most candidates on clustered data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from panelmart.llm import pivot_search
from panelmart.llm.pivot_search import (
    PivotTable,
    choose_pivots,
    cast_to_exact_dtype,
    pivot_distances,
    quantize,
    search_table,
    top_inner_products,
)
from tests.llm.support import table
from tests.support import collect_sorted_rows


def create_quantized_embeddings_df(spark, rows):
    embeddings_df = table(spark, "vec_id long, embedding array<double>", rows)
    return embeddings_df.withColumn("vector", quantize(col("embedding")))


def test_blockwise_search_matches_brute_force_ranking(spark):
    rng = np.random.default_rng(0)
    # Use few distinct component values to produce many ties, and vary the norms by a factor of ten.
    valid_rows = list(
        enumerate(
            (rng.integers(-2, 3, (300, 4)) * rng.choice([0.1, 1], (300, 1))).tolist(),
            -20,
        )
    )
    valid_rows += [(400, [0.0] * 4), (410, [5.0]), (420, []), valid_rows[20]]
    invalid_rows = [
        (500, None),
        (510, [9, None]),
        (520, [math.nan]),
        (530, [math.inf]),
        (540, [1e30]),
        (None, [9.0] * 4),
    ]
    vectors_df = create_quantized_embeddings_df(spark, valid_rows + invalid_rows)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        5,
        6,
        query_block=16,
        candidate_block=100,
    )

    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query_vector in sorted(
        item for item in dict(quantized_rows).items() if item[0] % 10 == 0
    ):
        ranked = sorted(
            (-sum(map(math.prod, zip(query_vector, candidate))), vec_id)
            for vec_id, candidate in quantized_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, 100, (50, 32))[np.arange(5000) % 50]
        + rng.normal(0, 8, (5000, 32))
    ).astype(np.int64)
    distances = pivot_distances(vectors, choose_pivots(vectors[:500], 32))
    pivot_table = PivotTable(
        np.arange(5000), vectors, np.square(vectors).sum(axis=1), distances
    )
    scored_counts = []
    for query_id in range(50):
        ids, _, n_scored = search_table(
            pivot_table, query_id, vectors[query_id], distances[:, query_id], 5
        )
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert ids.tolist() == ranking[ranking != query_id][:5].tolist()
        scored_counts.append(n_scored)
    assert np.mean(scored_counts) < 1000


@pytest.mark.parametrize(
    "length, exact", [(2800, np.float32), (3000, np.float64), (10**9, np.int64)]
)
def test_rounding_does_not_reorder_near_ties(length, exact):
    # In two dimensions the bounds are nearly tight, and these vectors differ only in their least significant digits.
    rng = np.random.default_rng(0)
    vectors = length * rng.choice([-1, 1], (600, 2)) + rng.integers(-3, 4, (600, 2))
    distances = pivot_distances(vectors, choose_pivots(vectors, 16))
    [pivot_table] = cast_to_exact_dtype(
        PivotTable(np.arange(600), vectors, np.square(vectors).sum(axis=1), distances)
    )
    assert pivot_table.vectors.dtype == exact
    for query_id in range(100):
        ids, scores, _ = search_table(
            pivot_table,
            query_id,
            pivot_table.vectors[query_id],
            distances[:, query_id],
            5,
        )
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert ids.tolist() == ranking[ranking != query_id][:5].tolist()
        assert scores.tolist() == (vectors[ids] @ vectors[query_id]).tolist()


def test_duplicate_rows_do_not_create_oversized_blocks(spark, monkeypatch):
    def search_with_size_limit(block, *args):
        if len(block.ids) > 200:
            raise MemoryError(f"a block of {len(block.ids)} rows")
        return search_table(block, *args)

    monkeypatch.setattr(pivot_search, "search_table", search_with_size_limit)
    vectors_df = create_quantized_embeddings_df(
        spark, [(0, [1.0]), (1, [2.0])] + [(2, [1.0])] * 1000
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id = 0"), vectors_df, 3, candidate_block=100
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 131072),
        (0, 2, 2, 65536),
        (0, 3, 2, 65536),
    ]


def test_handles_few_candidates_and_empty_input(spark):
    vectors_df = create_quantized_embeddings_df(spark, [(0, [1.0]), (1, [-0.5])])
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df)) == [
        (0, 1, 1, -32768),
        (1, 1, 0, -32768),
    ]
    assert (
        collect_sorted_rows(top_inner_products(vectors_df, vectors_df.limit(0))) == []
    )
    assert (
        collect_sorted_rows(top_inner_products(vectors_df.limit(0), vectors_df)) == []
    )
