"""Test the skew-handling helpers that distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from panelmart.llm.arrays import rebatch_by_group
from panelmart.llm.documents import rehash_duplicate_draws, with_offsets
from panelmart.llm.graph import find_component_roots, local_connected_components
from panelmart.llm.tiles import (
    iter_cross_group_pairs,
    assign_tiles,
    map_tiles,
    tile_sides,
)
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_does_not_split_groups(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = (
        rows[start : start + batch_size]
        for start in range(0, len(keys) + 1, batch_size)
    )
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_connected_components_match_reference(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots)) == find_connected_components(sum(edges, ()), edges)


def test_chain_across_partitions_forms_one_component(spark, tmp_path):
    nodes = random.Random(0).sample(range(100), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (200, 201)], "node long, root long"
    ).repartition(4)
    expected = {node: min(nodes) for node in nodes if node != min(nodes)} | {201: 200}
    assert (
        dict(find_component_roots(edges_df, str(tmp_path), task_links=10).collect())
        == expected
    )


def test_hot_key_gets_contiguous_offsets_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 10 div 9, 0) AS team", "id % 7 + 1 AS size", "xxhash64(id) AS draw"
    )
    offsets_pdf = (
        with_offsets(df, "team")
        .withColumn("task", spark_partition_id())
        .toPandas()
        .sort_values("draw")
    )
    assert (
        offsets_pdf.groupby("team", dropna=False)["size"].cumsum() - offsets_pdf["size"]
        == offsets_pdf["offset"]
    ).all()
    assert (
        offsets_pdf[offsets_pdf.team.isna()].task.value_counts(normalize=True).max()
        < 0.5
    )


def test_rehash_changes_only_duplicates_and_is_independent_of_partitioning(spark):
    df = spark.range(900).selectExpr(
        "if(id < 600, -1, id) AS key", "id % 2 AS size", "xxhash64(key) AS draw"
    )
    first, second = (
        collect_sorted_rows(
            rehash_duplicate_draws(df.repartition(n), ["size"]).select(df.columns)
        )
        for n in (1, 5)
    )
    assert first == second and len({hash_value for *_, hash_value in first}) == 900
    assert first[600:] == collect_sorted_rows(df)[600:]


def test_tiles_stay_small_and_emit_only_cross_group_pairs_exactly_once(spark):
    rows = [(0, row_id, row_id if row_id < 12 else -1) for row_id in range(400)]
    rows += [(1, row_id, row_id % 2) for row_id in range(4)] + [
        (2, row_id, 7) for row_id in range(50)
    ]

    def emit_sizes_and_pairs(tiles):
        tile_sizes = [
            max(left.stop, right.stop) - left.start for left, right in tile_sides(tiles)
        ]
        yield pa.record_batch({"a": [-1] * len(tile_sizes), "b": tile_sizes})
        for a, b in iter_cross_group_pairs(tiles, 64):
            yield pa.record_batch({"a": tiles["id"].take(a), "b": tiles["id"].take(b)})

    tiled_df = assign_tiles(
        spark.createDataFrame(rows, "bucket long, id long, clan long"), chunk_rows=8
    )
    result_df = map_tiles(tiled_df, emit_sizes_and_pairs, "a long, b long")
    pair_counts, tile_sizes = Counter(), []
    for a, b in result_df.collect():
        if a < 0:
            tile_sizes.append(b)
        else:
            pair_counts[min(a, b), max(a, b)] += 1
    assert pair_counts == Counter(
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    )
    assert max(tile_sizes) < 32 and len(tile_sizes) < 110
