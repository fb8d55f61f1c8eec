"""Tests that sketch estimates stay within their error bounds and sampling is uniform and deterministic."""

import numpy as np
import pytest

from panelmart.operators import sketches
from panelmart.plans import profiles
from panelmart.sources.tables import read_panel
from panelmart.study import DECADE, year_columns
from tests.support import read_pandas, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_values_by_indicator(data_dir: str) -> dict[str, np.ndarray]:
    groups = read_pandas(data_dir).groupby("indicator_name")
    return {
        indicator: group_pdf[year_columns()].stack().dropna().to_numpy()
        for indicator, group_pdf in groups
    }


def test_approx_quartiles_are_within_rank_error_bounds(spark, data_dir):
    values_by_indicator = {
        indicator: values
        for indicator, values in read_values_by_indicator(data_dir).items()
        if len(values)
    }
    actual = profiles.approx_indicator_quartiles(spark, data_dir).collect()
    assert sorted(row.indicator_name for row in actual) == sorted(values_by_indicator)
    for row in actual:
        values = values_by_indicator[row.indicator_name]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.p25 <= row.p50 <= row.p75 <= row.max_value
        for quantile, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    values_by_indicator = read_values_by_indicator(data_dir)
    groups = read_pandas(data_dir).groupby("indicator_name")["country_name"]
    actual = profiles.approx_distinct_values(spark, data_dir).collect()
    assert {row.indicator_name: row.n_rows for row in actual} == groups.size().to_dict()
    for row in actual:
        n_distinct = len(set(values_by_indicator[row.indicator_name]))
        assert row.approx_countries == pytest.approx(
            groups.get_group(row.indicator_name).nunique(), rel=0.04
        )
        assert row.approx_values == pytest.approx(n_distinct, rel=0.04)
        assert row.has_variation == (n_distinct > 1)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, medium_dir):
    panel_df = read_panel(spark, medium_dir)
    expected_df, actual_df = (
        sketches.estimate_distinct(df)
        for df in (panel_df, panel_df.union(panel_df).repartition(5))
    )
    assert collect_sorted_rows(expected_df.drop("n_rows")) == collect_sorted_rows(
        actual_df.drop("n_rows")
    )


def test_approx_most_revised_finds_all_heavy_hitters(spark, data_dir):
    revisions_pdf = read_pandas(data_dir, "cell_revisions")
    actual_pdf = profiles.approx_most_revised(spark, data_dir).toPandas()
    for dimension in ("country", "indicator"):
        counts = revisions_pdf[f"{dimension}_code"].value_counts()
        estimates = actual_pdf[actual_pdf["dimension"] == dimension].set_index("code")[
            "approx_count"
        ]
        shares = counts / counts.sum()
        assert (
            set(shares[shares >= 0.01].index)
            <= set(estimates.index)
            <= set(shares[shares >= 0.008].index)
        )
        assert (estimates - counts[estimates.index]).abs().max() <= 0.001 * counts.sum()


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 150 = 1 THEN 'rare' ELSE string(id) END AS code"
    codes_df = spark.range(300_000, numPartitions=5).selectExpr(code_expr)
    actual_df = sketches.frequent_codes(codes_df, {"any": "code"})
    assert collect_sorted_rows(actual_df) == [
        ("any", "frequent", pytest.approx(3000, abs=300))
    ]


def test_stratified_sample_returns_means_for_up_to_twenty_countries_per_indicator(
    spark, data_dir
):
    panel_pdf = read_pandas(data_dir)
    panel_pdf["mean"] = (
        (sum(panel_pdf[column] for column in year_columns(DECADE)) / 10)
        .astype("float32")
        .fillna(0)
    )
    means = panel_pdf.groupby(["indicator_name", "country_name"])["mean"].max()
    stratum_sizes = means.groupby(level=0).size()
    sample_pdf = (
        profiles.stratified_panel_sample(spark, data_dir)
        .toPandas()
        .set_index(["indicator_name", "country_name"])
    )
    assert sample_pdf.index.is_unique
    assert (
        sample_pdf.groupby(level=0).size().to_dict()
        == stratum_sizes.clip(upper=20).to_dict()
    )
    assert (
        sample_pdf["n_countries"].groupby(level=0).max().to_dict()
        == stratum_sizes.to_dict()
    )
    assert list(sample_pdf["avg_value"]) == list(means[sample_pdf.index])


def test_sample_is_uniform_independent_and_deterministic(spark, medium_dir):
    panel_df = read_panel(spark, medium_dir)
    sample_df = sketches.sample_countries(panel_df)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sketches.sample_countries(panel_df.union(panel_df).repartition(5))
    )

    pairs_pdf = (
        read_pandas(medium_dir)[["indicator_name", "country_name"]]
        .dropna()
        .drop_duplicates()
    )
    pairs_pdf["rank"] = (
        pairs_pdf.sort_values("country_name").groupby("indicator_name").cumcount() + 0.5
    )
    sample_pdf = sample_df.toPandas().query("n_countries > 100").merge(pairs_pdf)
    assert (sample_pdf["rank"] / sample_pdf["n_countries"]).mean() == pytest.approx(
        0.5, abs=0.06
    )
    assert sample_pdf["country_name"].nunique() > 0.6 * len(sample_pdf)
