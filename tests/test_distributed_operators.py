"""Test the skew-resistant distributed operators against simple reference implementations."""

import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from panelmart.operators.aliases import connected_components
from panelmart.operators.cells import to_series
from panelmart.operators.correlations import pairwise_correlations
from panelmart.operators.hierarchy import roll_up
from panelmart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    filter_by_allowlist,
)
from panelmart.operators.neighbours import nearest_neighbours
from panelmart.operators.ordering import (
    SLICE,
    RunningAggregate,
    Sliced,
    with_row_index,
    with_running,
    with_rank_counts,
)
from panelmart.operators.quantiles import describe_values
from panelmart.plans.comparisons import INDICATOR_CORRELATIONS_SQL
from panelmart.session import settings
from panelmart.sources.tables import read_panel
from tests.support import (
    assert_same_rows,
    frame,
    make_panel_row,
    capture_explain_output,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with most rows in one group and a third of all rows tied on one value."""
    group_expr = "if(id % 10 < 7, 0, id % 50) AS team"
    value_expr = "if(id % 3 = 0, 5D, double(hash(id) % 200) / 8) AS value"
    return spark.range(900, numPartitions=3).selectExpr("id", group_expr, value_expr)


def test_running_aggregates_match_window_functions(skewed):
    actual_df = with_running(
        skewed,
        ["team"],
        ["id"],
        sum_before=RunningAggregate("sum", "value"),
        max_before=RunningAggregate("max", "value"),
        min_after=RunningAggregate("min", "id", "after"),
        total=RunningAggregate("sum", "value", "all"),
    )
    preceding_window = "OVER (PARTITION BY team ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        f"coalesce(sum(value) {preceding_window}, 0) AS sum_before",
        f"max(value) {preceding_window} AS max_before",
        "lead(id) OVER (PARTITION BY team ORDER BY id) AS min_after",
        "sum(value) OVER (PARTITION BY team) AS total",
    )
    assert collect_sorted_rows(
        actual_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_row_index_has_no_gaps(skewed):
    indexed_df = with_row_index(skewed, ["id"])
    assert collect_sorted_rows(indexed_df.select("id", "row_index", "group_size")) == [
        (n, n, 900) for n in range(900)
    ]


def test_rank_counts_include_ties_across_slices(skewed):
    tied_df = skewed.withColumn("value", expr("if(id % 4 > 0, 5D, value)"))
    expected_df = tied_df.selectExpr(
        "*",
        "rank() OVER (PARTITION BY team ORDER BY value DESC) - 1",
        "count(*) OVER (PARTITION BY team, value)",
        "count(*) OVER (PARTITION BY team)",
    )
    assert collect_sorted_rows(
        with_rank_counts(tied_df, ["team"], "value", "id")
    ) == collect_sorted_rows(expected_df)


def test_slices_split_skewed_group_evenly(skewed):
    slice_sizes = Counter(
        row[SLICE]
        for row in Sliced.along(skewed, ["team", "value", "id"]).rows.collect()
    )
    assert len(slice_sizes) == 4
    assert max(slice_sizes.values()) < 0.35 * 900


def test_slices_of_skewed_group_use_separate_partitions(skewed):
    ranked_df = with_rank_counts(skewed, ["team"], "value", "id").withColumn(
        "task", spark_partition_id()
    )
    assert max(Counter(row.task for row in ranked_df.collect()).values()) < 0.35 * 900


def test_statistics_ignore_nan_and_include_infinity(spark):
    values_df = spark.createDataFrame(
        [(0, value) for value in (1.0, 2.0, np.inf, np.nan)], "key int, value double"
    )
    [stats] = describe_values(values_df, ["key"]).collect()
    assert (stats.n_values, stats.min_value, stats.p50, stats.max_value) == (
        3,
        1.0,
        2.0,
        np.inf,
    )


def test_statistics_match_in_memory_reference(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(0, 5, 2001) * rng.choice([-1, 1], 2001),
        "one bin": 1e9 + rng.random(1000),
        "ties": rng.integers(-1, 2, 502).astype(float),
        "constant": np.full(7, 0.1),
        "single": np.array([3.0]),
        "two": np.array([-1e-300, 1e100]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("empty", None)]
    values_df = spark.createDataFrame(rows, "name string, value double")
    stats_pdf = describe_values(values_df, ["name"]).toPandas().set_index("name")
    assert set(stats_pdf.index) == set(groups)
    for name, group_values in groups.items():
        expected_moments = [
            statistics.mean(group_values),
            statistics.stdev(group_values) if len(group_values) > 1 else np.nan,
        ]
        order_statistics = stats_pdf.loc[
            name, ["min_value", "p25", "p50", "p75", "max_value"]
        ]
        assert stats_pdf.loc[name, "n_values"] == len(group_values)
        np.testing.assert_allclose(
            stats_pdf.loc[name, ["mean", "std"]], expected_moments, rtol=1e-6
        )
        np.testing.assert_allclose(
            order_statistics,
            np.quantile(group_values, [0, 0.25, 0.5, 0.75, 1]),
            rtol=1e-15,
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    lookup_df = spark.range(3).selectExpr("id", "repeat('x', 500) AS text")
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = spark.range(10).join(broadcast_if_small(lookup_df), "id")
    assert joined_df.count() == 3
    assert join in capture_explain_output(joined_df)


def test_broadcast_raises_when_size_cannot_be_estimated(spark):
    with pytest.raises(TypeError, match="cannot measure"):
        broadcast_if_small(spark.range(1).selectExpr("array('text') AS texts"))


@pytest.mark.parametrize(("max_literals", "is_joined"), [(3, False), (2, True)])
def test_allowlist_filter_returns_same_rows_with_literals_or_join(
    spark, max_literals, is_joined
):
    filtered_df = filter_by_allowlist(
        spark.range(10), spark.range(0, 15, 5), max_literals
    )
    assert (
        "Join" in capture_explain_output(filtered_df),
        collect_sorted_rows(filtered_df),
    ) == (is_joined, [(0,), (5,)])


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(0).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:650]
    ring = nodes[650:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    ) == sorted(expected)


@pytest.mark.parametrize("cycle_length", [0, 1, 32, 37])
def test_roll_up_matches_brute_force_ancestor_traversal(spark, cycle_length):
    rng = random.Random(cycle_length)
    nodes = rng.sample(range(1000), 150)
    parents = {
        node: nodes[(i + 1) % cycle_length]
        for i, node in enumerate(nodes[:cycle_length])
    }
    for i in range(cycle_length, len(nodes)):
        parents[nodes[i]] = rng.choice([*nodes[max(i - 2, 0) : i] * 20, None, -1])
    values = {node: rng.choice([None, float(rng.randrange(100))]) for node in nodes}

    descendant_depths = {node: {} for node in nodes}
    for node in nodes:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            descendant_depths[parents[path[-1]]][node] = len(path)
            path.append(parents[path[-1]])
    expected = []
    for node, depths in sorted(descendant_depths.items()):
        non_null = [
            values[descendant]
            for descendant in depths
            if values[descendant] is not None
        ]
        stats = (
            (min(non_null), max(non_null), sum(non_null) / len(non_null))
            if non_null
            else (None, None, None)
        )
        expected.append(
            (node, len(depths), max(depths.values(), default=0), len(non_null), *stats)
        )

    rows = [(node, parents[node], values[node]) for node in nodes]
    areas_df = spark.createDataFrame(rows, "area int, parent int, value double")
    assert collect_sorted_rows(roll_up(areas_df)) == expected


def test_nearest_neighbours_are_exact_with_ties_duplicates_and_outliers(spark):
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 6, (500, 3))
    points = np.vstack(
        [
            lattice,
            rng.normal(3, 1, (900, 3)),
            np.full((600, 3), 2),
            [[1e3, 0, 0], [0, -1e3, 5]],
        ]
    )
    names = np.array([f"p{i:04}" for i in rng.permutation(len(points))])
    expected = []
    for name, point in zip(names, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((names, distances))[:4] if names[i] != name
        ][:3]
        expected += [
            (name, rank, names[i], distances[i])
            for rank, i in enumerate(nearest_indices, 1)
        ]
    points_df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("xyz")).assign(name=names)
    )
    assert collect_sorted_rows(
        nearest_neighbours(points_df, list("xyz"), 3, region_size=200)
    ) == sorted(expected)


@pytest.mark.parametrize(("names", "n_rows"), [("a", 0), ("ab", 2), ("abcd", 12)])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(
    spark, names, n_rows
):
    points_df = spark.createDataFrame(
        [(name, float(ord(name))) for name in names], "name string, x double"
    )
    assert nearest_neighbours(points_df, ["x"], 5).count() == n_rows


def test_correlations_match_sql_with_small_blocks_and_batches(spark, awkward_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = pairwise_correlations(
            to_series(read_panel(spark, awkward_dir)), block_size=2
        ).toArrow()
    assert_same_rows(actual, run_sql(INDICATOR_CORRELATIONS_SQL, awkward_dir))


def test_correlations_are_numerically_stable_with_large_offset(spark):
    x, noise = np.random.default_rng(0).integers(0, 50, (2, 2, 25)).astype(float)
    rows = [
        make_panel_row(f"c{country}", "x", 1e12 + x[country], 2000)
        for country in range(2)
    ]
    rows += [
        make_panel_row(f"c{country}", "y", x[country] + noise[country], 2000)
        for country in range(2)
    ]
    rows.append(make_panel_row("alone", "x", [0.0] * 25, 2000))
    actual = collect_sorted_rows(
        pairwise_correlations(to_series(frame(spark, "raw_panel", rows)))
    )
    assert actual == [
        (
            "x",
            "y",
            50,
            pytest.approx(np.corrcoef(x.ravel(), (x + noise).ravel())[0, 1], abs=1e-6),
        )
    ]
