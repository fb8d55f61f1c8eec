"""Test the models against brute-force NumPy implementations and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from panelmart.models import predictors, profiles
from panelmart.models.breaks import detect_level_breaks
from panelmart.models.effects import fit_adjusted_trends
from panelmart.models.forecasting import forecast
from panelmart.models.imputation import impute
from panelmart.operators.cells import filter_indicators, to_series
from panelmart.plans import learning
from panelmart.sources.tables import read_panel, read_table
from panelmart.study import (
    DECADE,
    LIFE_TOTAL,
    LIVING_CONDITIONS,
    RATES,
    STUDY_INDICATORS,
    year_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    make_panel_row,
    read_pandas,
    read_series,
    collect_sorted_rows,
)

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_standardised_profiles(data_dir: str) -> pd.DataFrame:
    panel_pdf = read_pandas(data_dir)
    panel_pdf["mean"] = (
        (sum(panel_pdf[column] for column in year_columns(DECADE)) / 10)
        .astype("float32")
        .astype(float)
    )
    means_pdf = panel_pdf.pivot_table("mean", "country_name", "indicator_name", "max")[
        list(RATES.values())
    ].dropna()
    return (means_pdf - means_pdf.mean()) / means_pdf.std(ddof=0)


def read_living_conditions_indicators(data_dir: str) -> list[str]:
    indicators_pdf = read_pandas(data_dir, "indicators")
    return sorted(
        indicators_pdf.loc[
            indicators_pdf["topic"] == LIVING_CONDITIONS, "indicator_name"
        ]
    )


def read_study_series(data_dir: str, country_col: str = "country_name") -> pd.DataFrame:
    series_pdf = read_series(data_dir, country_col)
    return series_pdf[series_pdf.index.isin(STUDY_INDICATORS, level="indicator_name")]


def median_relative_error(estimate: pd.Series, actual: pd.Series) -> float:
    return ((estimate - actual).abs() / actual)[actual > 0].median()


def test_similar_countries_match_brute_force_nearest_neighbours(spark, data_dir):
    profiles_pdf = compute_standardised_profiles(data_dir)
    result_pdf = (
        learning.similar_countries(spark, data_dir)
        .toPandas()
        .sort_values(["country_name", "place"])
    )
    expected = []
    for name, profile in profiles_pdf.iterrows():
        distances = (
            np.sqrt(((profiles_pdf - profile) ** 2).sum(axis=1))
            .drop(name)
            .sort_values(kind="stable")[:5]
        )
        expected += [
            (name, rank, neighbour, distance)
            for rank, (neighbour, distance) in enumerate(distances.items(), 1)
        ]
    assert len(expected) > 0
    assert [row[:3] for row in result_pdf.itertuples(index=False)] == [
        row[:3] for row in expected
    ]
    np.testing.assert_allclose(
        result_pdf["distance"], [row[3] for row in expected], atol=1e-9
    )


def test_health_index_is_first_principal_component(spark, data_dir):
    profiles_pdf = compute_standardised_profiles(data_dir)
    _, singular_values, components = np.linalg.svd(
        profiles_pdf.to_numpy(), full_matrices=False
    )
    result_pdf = (
        learning.health_index(spark, data_dir)
        .toPandas()
        .set_index("country_name")
        .sort_index()
    )
    assert list(result_pdf.index) == list(profiles_pdf.index)
    np.testing.assert_allclose(
        result_pdf["score"],
        profiles_pdf @ components[0] * np.sign(components[0][2]),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        result_pdf["explained_share"],
        singular_values[0] ** 2 / (singular_values**2).sum(),
    )


def test_clusters_fit_no_worse_than_quantile_bins_and_report_centroid_distances(
    spark, data_dir
):
    profiles_pdf = compute_standardised_profiles(data_dir)
    clusters_pdf = (
        learning.health_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("country_name")
        .sort_index()
    )

    def compute_squared_distances(labels: pd.Series) -> pd.Series:
        return (
            (profiles_pdf - profiles_pdf.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    quantile_bins = (
        5 * (profiles_pdf[LIFE_TOTAL].rank(method="first") - 1) // len(profiles_pdf)
    )
    assert set(clusters_pdf["cluster_id"]) <= set(range(5))
    np.testing.assert_allclose(
        clusters_pdf["distance"] ** 2,
        compute_squared_distances(clusters_pdf["cluster_id"]),
        atol=1e-9,
    )
    assert (clusters_pdf["distance"] ** 2).sum() <= compute_squared_distances(
        quantile_bins
    ).sum() + 1e-9


def test_clusters_do_not_depend_on_partitioning(spark, small_dir):
    panel_df = read_panel(spark, small_dir)
    baseline_df, repartitioned_df = (
        profiles.cluster_profiles(profiles.build_health_profiles(df))
        for df in (panel_df, panel_df.repartition(7))
    )
    assert_same_rows(baseline_df.toArrow(), repartitioned_df.toArrow())


def test_identical_profiles_score_zero_and_share_a_cluster(spark):
    rows = [
        make_panel_row(country, indicator, [0.1] * 10)
        for country in "abcdefg"
        for indicator in RATES.values()
    ]
    profiles_df = profiles.build_health_profiles(frame(spark, "raw_panel", rows))
    assert {
        row[1:]
        for row in collect_sorted_rows(profiles.first_principal_component(profiles_df))
    } == {(0.0, None)}
    assert {
        row[1:] for row in collect_sorted_rows(profiles.cluster_profiles(profiles_df))
    } == {(0, 0.0)}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_adjusted_means_match_dummy_variable_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trends_pdf = (
        learning.country_year_effects(spark, data_dir)
        .toPandas()
        .set_index(["indicator_name", "obs_year"])
    )
    for indicator in RATES.values():
        observations = read_series(data_dir).xs(indicator, level=1).stack().dropna()
        country_dummies, year_dummies = (
            pd.get_dummies(observations.index.get_level_values(level), dtype=float)
            for level in (0, 1)
        )
        effects = np.linalg.lstsq(
            np.hstack([country_dummies, year_dummies]), observations.to_numpy()
        )[0]
        result_pdf = trends_pdf.loc[indicator].sort_index()
        n_countries = country_dummies.shape[1]
        np.testing.assert_allclose(
            result_pdf["adjusted_mean"],
            effects[:n_countries].mean() + effects[n_countries:],
            1e-9,
        )
        np.testing.assert_allclose(
            result_pdf["raw_mean"], observations.groupby(level=1).mean()
        )
        assert list(result_pdf["n_countries"]) == list(
            observations.groupby(level=1).size()
        )


def test_adjusted_mean_is_null_when_no_country_links_years(spark):
    rows = [
        make_panel_row("a", "split", [1.0, 2.0], 2000),
        make_panel_row("b", "split", [5.0], 2010),
    ]
    rows.append(make_panel_row("a", "one", [3.0]))
    assert collect_sorted_rows(
        fit_adjusted_trends(to_series(frame(spark, "raw_panel", rows)))
    ) == [
        ("one", 2013, 1, 3.0, 3.0),
        ("split", 2000, 1, 1.0, None),
        ("split", 2001, 1, 2.0, None),
        ("split", 2010, 1, 5.0, None),
    ]


def test_regression_covers_every_country_year_with_complete_features(spark, data_dir):
    observations_pdf = (
        read_series(data_dir, "country_code").stack().unstack("indicator_name")
    )
    expected = observations_pdf.dropna(
        subset=read_living_conditions_indicators(data_dir)
    )[LIFE_TOTAL]
    result_pdf = (
        learning.life_expectancy_regression(spark, data_dir)
        .toPandas()
        .sort_values(["country_code", "obs_year"])
    )
    assert [
        (code, f"y{year}")
        for code, year in zip(result_pdf["country_code"], result_pdf["obs_year"])
    ] == list(expected.index)
    assert list(result_pdf["held_out"]) == [
        code[-1] in "01" for code in result_pdf["country_code"]
    ]
    np.testing.assert_array_equal(result_pdf["actual"], expected)
    assert np.isfinite(result_pdf["predicted"]).all()


def test_regression_beats_mean_baseline_on_held_out_countries(spark, medium_dir):
    result_pdf = (
        learning.life_expectancy_regression(spark, medium_dir).toPandas().dropna()
    )
    held_out_pdf = result_pdf[result_pdf["held_out"]]
    training_pdf = result_pdf[~result_pdf["held_out"]]
    baseline_mae = (held_out_pdf["actual"] - training_pdf["actual"].mean()).abs().mean()
    assert (
        held_out_pdf["actual"] - held_out_pdf["predicted"]
    ).abs().mean() < 0.6 * baseline_mae


def test_regression_does_not_leak_held_out_targets(spark, small_dir):
    panel_df = read_panel(spark, small_dir)
    is_held_out_target = predictors.is_held_out() & (
        col("indicator_name") == LIFE_TOTAL
    )
    perturbed_panel_df = panel_df.withColumn(
        "y2015", when(is_held_out_target, 1e6).otherwise(col("y2015"))
    )
    baseline_df, perturbed_df = (
        predictors.regress_indicator(df, read_living_conditions_indicators(small_dir))
        for df in (panel_df, perturbed_panel_df)
    )
    assert_same_rows(
        baseline_df.drop("actual").toArrow(), perturbed_df.drop("actual").toArrow()
    )


def test_classifier_covers_every_registered_country_with_features(spark, data_dir):
    series_pdf = (
        read_series(data_dir, "country_code")[year_columns(DECADE)]
        .dropna(how="all")
        .reset_index()
    )
    codes_with_features = series_pdf[
        series_pdf["indicator_name"].isin(read_living_conditions_indicators(data_dir))
    ]["country_code"]
    result_pdf = learning.income_group_classifier(spark, data_dir).toPandas()
    registered_codes = read_pandas(data_dir, "countries")["country_code"]
    assert sorted(result_pdf["country_code"]) == sorted(
        set(codes_with_features) & set(registered_codes)
    )
    assert set(result_pdf["predicted_group"]) <= set(
        result_pdf[~result_pdf["held_out"]]["income_group"].dropna()
    )


def test_classifier_beats_majority_class_baseline_without_label_leakage(
    spark, medium_dir
):
    countries_df = read_table(spark, medium_dir, "countries")
    masked_label = when(predictors.is_held_out(), "Secret").otherwise(
        col("income_group")
    )
    masked_df = countries_df.withColumn("income_group", masked_label)
    result_pdf = predictors.classify_income(
        read_panel(spark, medium_dir),
        masked_df,
        read_living_conditions_indicators(medium_dir),
    ).toPandas()
    true_labels = result_pdf["country_code"].map(
        read_pandas(medium_dir, "countries").set_index("country_code")["income_group"]
    )
    test_mask = result_pdf["held_out"] & true_labels.notna()
    majority_class = true_labels[~result_pdf["held_out"]].mode()[0]
    assert "Secret" not in set(result_pdf["predicted_group"])
    assert (result_pdf["predicted_group"] == true_labels)[test_mask].mean() > (
        true_labels[test_mask] == majority_class
    ).mean() + 0.25


def test_predictors_handle_single_training_row(spark):
    rows = [
        make_panel_row("A2", "water", [1.0]),
        make_panel_row("A2", LIFE_TOTAL, [60.0]),
        make_panel_row("B0", "water", [9.0]),
    ]
    panel_df = frame(spark, "raw_panel", rows)
    countries_df = frame(
        spark,
        "countries",
        [{"country_code": "A2", "income_group": "Low"}, {"country_code": "B0"}],
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            predictors.regress_indicator(panel_df, ["water"])
        )
    ] == [60.0, 60.0]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            predictors.classify_income(panel_df, countries_df, ["water"])
        )
    ] == ["Low", "Low"]


def test_forecast_covers_every_complete_series(spark, data_dir):
    series_pdf = read_study_series(data_dir).dropna(subset=year_columns(DECADE))
    result_pdf = (
        learning.forecast_last_year(spark, data_dir)
        .toPandas()
        .set_index(series_pdf.index.names)
        .sort_index()
    )
    assert list(result_pdf.index) == list(series_pdf.index)
    np.testing.assert_array_equal(result_pdf["actual"], series_pdf["y2023"])
    assert np.isfinite(result_pdf["forecast"]).all()


def test_forecast_beats_last_value_baseline_without_lookahead(spark, medium_dir):
    masked_df = filter_indicators(read_panel(spark, medium_dir)).withColumns(
        {"y2023": lit(1e9), "y2024": lit(-1e9)}
    )
    forecasts_df = forecast(to_series(masked_df)).drop("actual")
    assert_same_rows(
        forecasts_df.toArrow(),
        learning.forecast_last_year(spark, medium_dir).drop("actual").toArrow(),
    )
    result_pdf = forecasts_df.toPandas().join(
        read_series(medium_dir), on=["country_name", "indicator_name"]
    )
    baseline_error = median_relative_error(result_pdf["y2022"], result_pdf["y2023"])
    assert (
        median_relative_error(result_pdf["forecast"], result_pdf["y2023"])
        < 0.8 * baseline_error
    )


def test_forecast_ignores_outlier_in_last_year(spark):
    series_df = to_series(
        frame(spark, "raw_panel", [make_panel_row("a", "x", [70.0] * 9 + [700.0])])
    )
    assert collect_sorted_rows(forecast(series_df)) == [("a", "x", 70.0, None)]


def read_actual_and_masked_series(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the study series for the decade, and a copy with 2014 and 2021 masked for held-out countries."""
    actual_pdf = read_study_series(data_dir, "country_code")[year_columns(DECADE)]
    masked_pdf = actual_pdf.copy()
    masked_pdf.loc[
        [code[-1] in "01" for code, _ in masked_pdf.index], ["y2014", "y2021"]
    ] = np.nan
    return actual_pdf, masked_pdf.dropna(how="all")


def test_imputation_covers_every_missing_cell(spark, data_dir):
    actual_pdf, masked_pdf = read_actual_and_masked_series(data_dir)
    is_missing = masked_pdf.isna().stack()
    result_pdf = learning.impute_missing_cells(spark, data_dir).toPandas()
    result_pdf = (
        result_pdf.assign(obs_year="y" + result_pdf["obs_year"].astype(str))
        .set_index(list(result_pdf.columns[:3]))
        .sort_index()
    )
    assert list(result_pdf.index) == list(is_missing[is_missing].index)
    np.testing.assert_array_equal(
        result_pdf["actual"], actual_pdf.stack().reindex(result_pdf.index)
    )
    assert np.isfinite(result_pdf["imputed"]).all()


def test_imputation_beats_series_mean_baseline_without_leakage(spark, medium_dir):
    masked_columns = {
        column: when(~predictors.is_held_out(), col(column))
        for column in ("y2014", "y2021")
    }
    imputed_df = learning.impute_missing_cells(spark, medium_dir)
    imputed_from_masked_df = impute(
        read_panel(spark, medium_dir).withColumns(masked_columns)
    )
    assert_same_rows(
        imputed_df.drop("actual").toArrow(),
        imputed_from_masked_df.drop("actual").toArrow(),
    )
    series_means = (
        read_actual_and_masked_series(medium_dir)[1].mean(axis=1).rename("mean")
    )
    result_pdf = imputed_df.toPandas().join(
        series_means, on=["country_code", "indicator_name"]
    )
    baseline_error = median_relative_error(result_pdf["mean"], result_pdf["actual"])
    assert (
        median_relative_error(result_pdf["imputed"], result_pdf["actual"])
        < 0.6 * baseline_error
    )


def test_level_breaks_are_distinguished_from_outliers_shocks_and_trends(spark):
    rng = np.random.default_rng(1)
    years = np.arange(2000, 2025)
    # Synthetic perturbations, applied as multipliers to a noisy upward trend.
    factors = {
        "up in 2016": np.where(years >= 2016, 1.1, 1),
        "down in 2006": np.where(years >= 2006, 0.9, 1),
        "up after a gap": np.where(
            years >= 2016, 1.1, np.where(years == 2015, np.nan, 1)
        ),
        "slip": np.where(years == 2010, 10, 1),
        "shock": np.where((years == 2020) | (years == 2021), 0.9, 1),
        "fast growth": 1.08 ** (years - 2000),
        "calm": np.ones(25),
    }
    rows = [
        make_panel_row(
            f"c{country}",
            name,
            [None if np.isnan(value) else value for value in values],
            2000,
        )
        for country in range(20)
        for name, factor in factors.items()
        for values in [(60 + 0.2 * (years - 2000) + rng.normal(0, 0.15, 25)) * factor]
    ]
    rows += [
        make_panel_row("c0", "zeros", [0.0] * 25, 2000),
        make_panel_row("c0", "few", [1.0, 9.0]),
    ]
    rows.append(make_panel_row("c0", "none", []))
    breaks_df = detect_level_breaks(to_series(frame(spark, "raw_panel", rows)))
    assert collect_sorted_rows(
        breaks_df.groupBy("indicator_name", "break_year", "splits_mean").count()
    ) == [
        ("down in 2006", 2006, False, 20),
        ("up after a gap", 2016, True, 20),
        ("up in 2016", 2016, True, 20),
    ]


def test_large_breaks_are_detected_two_years_from_series_boundaries(spark):
    noise = np.tile([0.0, 0.2, -0.1, 0.1], 3)[:11]
    levels = {
        "late": [100] * 9 + [150] * 2,
        "early": [100] * 2 + [150] * 9,
        "last only": [100] * 10 + [150],
    }
    panel_df = frame(
        spark,
        "raw_panel",
        [make_panel_row(name, "x", level + noise) for name, level in levels.items()],
    )
    breaks_df = detect_level_breaks(to_series(panel_df)).select(
        "country_name", "break_year", "splits_mean"
    )
    assert collect_sorted_rows(breaks_df) == [
        ("early", 2015, True),
        ("late", 2022, True),
    ]


def test_every_profile_is_assigned_to_nearest_centroid(spark, medium_dir):
    profiles_pdf = compute_standardised_profiles(medium_dir)
    cluster_ids = (
        learning.health_profile_clusters(spark, medium_dir)
        .toPandas()
        .set_index("country_name")["cluster_id"]
    )
    centroids_pdf = profiles_pdf.groupby(cluster_ids).mean()
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert (
        centroids_pdf.index[distances.argmin(axis=1)] == cluster_ids[profiles_pdf.index]
    ).all()


def test_classifier_supports_more_than_100_classes(spark):
    codes = [f"{n}-9" for n in range(101)]
    panel_df = frame(
        spark,
        "raw_panel",
        [make_panel_row(code, "x", [float(i)]) for i, code in enumerate(codes)],
    )
    countries_df = frame(
        spark,
        "countries",
        [{"country_code": code, "income_group": code} for code in codes],
    )
    predicted = predictors.classify_income(panel_df, countries_df, ["x"]).toPandas()[
        "predicted_group"
    ]
    assert len(predicted) == 101 and predicted.isin(codes).all()


def test_regression_predicts_prior_without_training_rows(spark):
    panel_df = frame(spark, "raw_panel", [make_panel_row("a9", "x", [1.0])])
    assert collect_sorted_rows(predictors.regress_indicator(panel_df, ["x"])) == [
        ("a9", 2013, False, None, 70.0)
    ]
