"""Test that binary codes give unbiased estimates and that embedding deduplication matches an all-pairs comparison."""

import math

import numpy as np
import pytest

from panelmart.llm.binary_codes import BinaryCoder, inner_product_std, l2_normalize
from panelmart.llm.embedding_dedup import (
    VectorDedupConfig,
    find_clique_centroids,
    group_duplicate_embeddings,
)
from panelmart.operators.joins import BROADCAST_LIMIT_SETTING
from panelmart.session import settings
from tests.llm.support import find_connected_components, table
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<double>, vector string", rows)


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that it has the given cosine similarity to the original."""
    directions = rng.standard_normal(unit_vectors.shape)
    directions = l2_normalize(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * directions


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_inner_product_estimates_are_unbiased_with_predicted_std(cosine):
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.standard_normal((2000, 48)))
    decoded_vectors, noise_levels = [], []
    for vectors in (unit_vectors, rotate_vectors(unit_vectors, cosine, rng)):
        coder = BinaryCoder.random(48, 128, rng)
        codes, factors = coder.encode(vectors)
        decoded_vectors.append(coder.decode(codes, factors))
        noise_levels.append(coder.noise(factors))
    z_scores = (np.einsum("ij,ij->i", *decoded_vectors) - cosine) / inner_product_std(
        *noise_levels, 48, cosine
    )
    assert (
        abs(z_scores.mean()) < 0.08
        and z_scores.std() == pytest.approx(1, abs=0.08)
        and np.abs(z_scores).max() < 5
    )


@pytest.mark.parametrize(
    "broadcast_limit, matching",
    [
        (1 << 24, VectorDedupConfig(miss=1e-7)),
        (0, VectorDedupConfig(miss=1e-7, bucket_rows=16, chunk_rows=12)),
    ],
)
def test_edge_counts_and_components_match_brute_force(spark, broadcast_limit, matching):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((150, 24)))
    chain = [base[:1]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    tight_cluster, loose_cluster = (
        rotate_vectors(base[[1] * n], cosine, rng)
        for n, cosine in ((150, 0.999), (60, 0.97))
    )
    above_threshold = rotate_vectors(base[2:30], 0.9501, rng)
    below_threshold = rotate_vectors(base[30:60], 0.9499, rng)
    vectors = np.vstack(
        [
            base,
            *chain,
            tight_cluster,
            loose_cluster,
            above_threshold,
            below_threshold,
            base[[2] * 40],
            base[60:62] * [[1e-200], [1e200]],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        groups_df = group_duplicate_embeddings(
            create_embeddings_df(spark, zip(ids, vectors.tolist())), matching
        )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (vec_id, n - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert collect_sorted_rows(groups_df) == sorted(expected)


def test_recall_at_threshold_with_many_small_buckets(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1000, 64)))
    rows = enumerate(np.vstack([base, rotate_vectors(base, 0.95001, rng)]).tolist())
    groups_df = group_duplicate_embeddings(
        create_embeddings_df(spark, rows), VectorDedupConfig(bucket_rows=8)
    )
    assert (
        groups_df.where("n_links = 1 AND component_id = vec_id % 1000").count()
        >= 0.99 * 2000
    )


def test_clique_centroid_covers_dense_cluster():
    rng = np.random.default_rng(0)
    background_vectors = l2_normalize(rng.standard_normal((200, 32)))
    dense_cluster = rotate_vectors(background_vectors[[0] * 100], 0.99, rng)
    [centroid] = find_clique_centroids(
        np.vstack([background_vectors, dense_cluster]), 0.95
    )
    assert (dense_cluster @ centroid).min() > math.cos(math.acos(0.95) / 2)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0]),
        (21, [2.0, 0.0]),
        (21, [2.0, 0.0]),
        (21, [-1.0]),
        (None, [1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert (
        collect_sorted_rows(
            group_duplicate_embeddings(create_embeddings_df(spark, rows))
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert group_duplicate_embeddings(create_embeddings_df(spark, [])).collect() == []
