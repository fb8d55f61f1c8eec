"""Time series analysis of individual series.

`to_series` produces one row per series, so after that shuffle each calculation needs only a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    regr_r2,
    regr_slope,
    sequence,
    size,
    struct,
    transform,
    when,
)

from panelmart.functions.columns import pushdown_barrier
from panelmart.functions.numbers import array_median, growth_rate, has_multiple_values
from panelmart.operators.cells import (
    value_for_year,
    to_observations,
    to_series_arrays,
    filter_not_null,
    year_array,
)
from panelmart.operators.joins import broadcast_if_small
from panelmart.scratch import materialize
from panelmart.study import NAME_KEYS, PANEL_YEARS, year_column, year_columns


def latest_values(panel: DataFrame, years: range = PANEL_YEARS) -> DataFrame:
    """Return each series' latest non-null value and how far it lags behind its indicator's latest year.

    Each panel row is reduced to its latest value before the shuffle.
    """
    last_year = coalesce(
        *(when(isnotnull(year_column(year)), year) for year in reversed(years))
    )
    last_value = coalesce(*year_columns(reversed(years)))
    latest_per_row = filter_not_null(panel, NAME_KEYS).select(
        *NAME_KEYS,
        struct(last_year.alias("latest_year"), last_value.alias("latest_value")).alias(
            "latest"
        ),
    )
    series = (
        latest_per_row.groupBy(*NAME_KEYS)
        .agg(F.max("latest").alias("latest"))
        .select(*NAME_KEYS, "latest.*")
    )
    series = materialize(series.where("latest_year IS NOT NULL"))
    max_years = broadcast_if_small(
        series.groupBy("indicator_name").agg(F.max("latest_year").alias("front"))
    )
    return series.join(max_years, "indicator_name").selectExpr(
        *NAME_KEYS, "latest_year", "latest_value", "front - latest_year AS years_behind"
    )


def yearly_changes(series: DataFrame, years: range = PANEL_YEARS) -> DataFrame:
    """Compute absolute and relative year-over-year changes, skipping values whose previous year is missing."""
    observations = to_observations(
        series.withColumn("cells", year_array(years)), [*NAME_KEYS, "cells"], years
    )
    value = col("obs_value")
    prev_value = value_for_year("cells", col("obs_year") - 1, years)
    return observations.where(prev_value.isNotNull()).select(
        *NAME_KEYS,
        "obs_year",
        value,
        (value - prev_value).alias("abs_change"),
        growth_rate(prev_value, value).alias("rel_change"),
    )


def interpolate(series: DataFrame, years: range = PANEL_YEARS) -> DataFrame:
    """Return linearly interpolated values for the missing years between two observations."""
    observations = to_series_arrays(series, years=years).selectExpr(
        "*", "posexplode(years) AS (place, year_before)"
    )
    gaps = observations.where("get(years, place + 1) > year_before + 1").selectExpr(
        *NAME_KEYS,
        "year_before",
        "years[place + 1] AS year_after",
        "amounts[place] AS start",
        "amounts[place + 1] - amounts[place] AS rise",
        "explode(sequence(year_before + 1, years[place + 1] - 1)) AS obs_year",
    )
    return gaps.selectExpr(
        *NAME_KEYS,
        "obs_year",
        "year_before",
        "year_after",
        "start + rise * (obs_year - year_before) / (year_after - year_before) AS filled_value",
    )


def linear_trends(series: DataFrame, years: range = PANEL_YEARS) -> DataFrame:
    """Compute the least-squares slope and R-squared for each series with at least two values."""
    has_variation = has_multiple_values("obs_value")
    by_series = to_observations(series, years=years).groupBy(*NAME_KEYS)
    return by_series.agg(
        count("*").cast("int").alias("n_years"),
        has_variation.alias("has_variation"),
        when(has_variation, regr_slope("obs_value", "obs_year"))
        .otherwise(0.0)
        .alias("slope"),
        when(has_variation, regr_r2("obs_value", "obs_year")).alias("r_squared"),
    ).where("n_years >= 2")


def runs_below_threshold(
    series: DataFrame, threshold: float, years: range = PANEL_YEARS
) -> DataFrame:
    """Find runs of consecutive years below the threshold. `recovered` is true if the next year has a value."""

    def is_below_threshold(index: Column) -> Column:
        return coalesce(get("cells", index) < threshold, lit(False))

    indices = sequence(lit(0), lit(len(years) - 1))
    starts = F.filter(
        indices,
        lambda index: is_below_threshold(index) & ~is_below_threshold(index - 1),
    )
    ends = F.filter(
        indices,
        lambda index: is_below_threshold(index) & ~is_below_threshold(index + 1),
    )
    series_arrays = series.select(
        *NAME_KEYS, pushdown_barrier(year_array(years)).alias("cells")
    )
    first, last = col("first"), col("last")
    return series_arrays.select(
        "*", inline(arrays_zip(starts, ends)).alias("first", "last")
    ).select(
        *NAME_KEYS,
        (first + years[0]).alias("first_year"),
        (last + years[0]).alias("last_year"),
        array_min(F.slice("cells", first + 1, last - first + 1)).alias("min_value"),
        get("cells", last + 1).isNotNull().alias("recovered"),
    )


def outliers(
    series: DataFrame,
    mad_factor: float = 10,
    tolerance: float = 1e-6,
    min_values: int = 8,
    years: range = PANEL_YEARS,
) -> DataFrame:
    """Find values more than `mad_factor` median absolute deviations (MAD) plus `tolerance` from the series median."""
    values = col("amounts")

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("series_median"))

    observations = (
        to_series_arrays(series, years=years)
        .where(size(values) >= min_values)
        .withColumn("series_median", pushdown_barrier(array_median(values)))
        .withColumn(
            "series_mad",
            pushdown_barrier(array_median(transform(values, abs_deviation))),
        )
        .select("*", posexplode(values).alias("place", "obs_value"))
    )
    return observations.where(
        abs_deviation(col("obs_value")) - mad_factor * col("series_mad") > tolerance
    ).select(
        *NAME_KEYS,
        get("years", "place").alias("obs_year"),
        "obs_value",
        "series_median",
        "series_mad",
    )
