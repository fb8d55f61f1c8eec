"""Impute the missing years of a series from other years, countries and indicators."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from panelmart.functions.columns import pushdown_barrier, string_array
from panelmart.functions.numbers import growth_rate
from panelmart.operators.cells import (
    value_for_year,
    filter_indicators,
    to_series_arrays,
    to_series,
    year_array,
)
from panelmart.scratch import materialize, materialize_with_metrics
from panelmart.study import (
    AREA_KEYS,
    DECADE,
    PANEL_YEARS,
    STUDY_INDICATORS,
    year_columns,
)

# Larger relative changes or residuals are treated as data errors or level breaks and excluded from fitting.
_OUTLIER_CHANGE_THRESHOLD = 0.3
_RIDGE_PENALTY = 0.1


def impute(
    panel: DataFrame,
    indicators: Sequence[str] = STUDY_INDICATORS,
    years: range = DECADE,
    held_out: Column | None = None,
    hidden_years: Sequence[int] = (),
) -> DataFrame:
    """Return an `imputed` value for each missing year of every series with at least one value in `years`.

    1. Compute each indicator's baseline trend across countries, including common shocks.
    2. Interpolate or extrapolate the series' nearest observations along that trend to the missing year.
    3. Correct the estimate with a regression on the residuals of the country's other indicators
       in the same year.

    For evaluation, the `hidden_years` of series matching the `held_out` condition are masked in
    every step, and their true values are returned as `actual`.
    """
    series = to_series(filter_indicators(panel, indicators), AREA_KEYS).select(
        "country_code",
        (
            array_position(string_array(indicators), col("indicator_name")).cast("int")
            - 1
        ).alias("place"),
        year_array(years).alias("actuals"),
        *year_columns(),
    )
    if held_out is not None:
        series = series.withColumns(
            {
                column: when(~held_out, col(column))
                for column in year_columns(hidden_years)
            }
        )
    series = materialize(series)

    estimates = _estimate_from_neighbours(
        series.repartition("country_code"),
        _compute_baseline_trends(series, len(indicators)),
        years,
    )
    country_years, weights = _fit_corrections(estimates, len(indicators))

    indicator_weights = get(lit(weights.tolist()), "place")
    correction = sum(
        get("misses", i) * get(indicator_weights, i) for i in range(len(indicators))
    )
    cells = country_years.select(
        "*", posexplode_outer("estimates").alias("place", "estimate")
    )
    return cells.where("estimate IS NOT NULL").select(
        "country_code",
        get(string_array(indicators), "place").alias("indicator_name"),
        "obs_year",
        (col("estimate") + F.abs("estimate") * correction).alias("imputed"),
        get("actuals", "place").alias("actual"),
    )


def _null_if_outlier(change: Column) -> Column:
    return when(F.abs(change) <= _OUTLIER_CHANGE_THRESHOLD, change)


def _compute_baseline_trends(series: DataFrame, n_indicators: int) -> np.ndarray:
    """Compute a trend index per indicator and year by compounding the mean annual growth across countries."""
    growth_rates = array(
        *(
            growth_rate(before, after)
            for before, after in pairwise(map(col, year_columns()))
        )
    )
    annual_growth = series.select(
        "place", posexplode(growth_rates).alias("step", "growth")
    )
    factors = np.ones((n_indicators, len(PANEL_YEARS)))
    for i, step, mean in (
        annual_growth.groupBy("place", "step")
        .agg(avg(_null_if_outlier(col("growth"))))
        .collect()
    ):
        factors[i, step + 1] += mean or 0.0
    return factors.cumprod(axis=1)


def _estimate_from_neighbours(
    series: DataFrame, trends: np.ndarray, years: range
) -> DataFrame:
    """Predict each year from its neighbours, giving an `estimate` if missing, else the relative residual `miss`."""
    reported = series.where(coalesce(*year_columns(years)).isNotNull()).withColumn(
        "cells", year_array()
    )
    year = col("obs_year")
    prev_year = col("nearest.before")
    next_year = col("nearest.after")
    nearest_years = struct(
        array_max(F.filter("years", lambda y: y < year)).alias("before"),
        array_min(F.filter("years", lambda y: y > year)).alias("after"),
    )
    trend = get(lit(trends.tolist()), "place")
    prev_ratio, next_ratio = (
        value_for_year("cells", y) / value_for_year(trend, y)
        for y in (prev_year, next_year)
    )
    interpolated = prev_ratio + (next_ratio - prev_ratio) * (year - prev_year) / (
        next_year - prev_year
    )
    observed = value_for_year("cells", year)
    estimate = col("carried")
    return (
        to_series_arrays(reported, ["country_code", "place", "actuals", "cells"])
        .withColumn("obs_year", explode(lit(list(years))))
        .withColumn("nearest", pushdown_barrier(nearest_years))
        .withColumn(
            "carried",
            coalesce(interpolated, prev_ratio, next_ratio)
            * value_for_year(trend, year),
        )
        .select(
            "country_code",
            "obs_year",
            "place",
            when(observed.isNull(), estimate).alias("estimate"),
            _null_if_outlier(growth_rate(estimate, observed)).alias("miss"),
            value_for_year("actuals", year, years).alias("actual"),
        )
    )


def _fit_corrections(
    estimates: DataFrame, n_indicators: int
) -> tuple[DataFrame, np.ndarray]:
    """Return one row per country and year with arrays indexed by indicator, and the correction weight matrix.

    Row i of the matrix holds the ridge regression coefficients of indicator i's residuals on those of the others.
    """
    indices = range(n_indicators)

    def pivot_by_indicator(column: str) -> list[Column]:
        return [F.max(when(col("place") == i, col(column))) for i in indices]

    country_years = estimates.groupBy("country_code", "obs_year").agg(
        array(*pivot_by_indicator("estimate")).alias("estimates"),
        array(
            *(coalesce(residual, lit(0.0)) for residual in pivot_by_indicator("miss"))
        ).alias("misses"),
        array(*pivot_by_indicator("actual")).alias("actuals"),
    )
    residuals = [get("misses", i) for i in indices]
    cross_products = array(
        *(coalesce(F.sum(x * y), lit(0.0)) for x in residuals for y in residuals)
    )
    country_years, metrics = materialize_with_metrics(
        country_years, products=cross_products
    )

    gram_matrix = np.reshape(metrics["products"], (n_indicators, n_indicators))
    regularized = gram_matrix + _RIDGE_PENALTY * np.diag(gram_matrix.diagonal())
    weights = np.zeros_like(gram_matrix)
    for i in indices:
        mask = np.arange(n_indicators) != i
        weights[i, mask] = np.linalg.lstsq(
            regularized[np.ix_(mask, mask)], gram_matrix[mask, i]
        )[0]
    return country_years, weights
