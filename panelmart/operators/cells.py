"""Deduplicate panel rows to one value per country, indicator and year.

A *series* holds one country's values for one indicator. A *cell* is its value for one year: the
maximum reported by any panel row. Deduplication runs in wide format, so each series' keys are
shuffled once rather than once per year. The data is unpivoted to long format afterwards, within
each task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    count,
    get,
    isnull,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from panelmart.functions.columns import pushdown_barrier
from panelmart.study import NAME_KEYS, PANEL_YEARS, STUDY_INDICATORS, year_columns


def filter_indicators(
    df: DataFrame, indicators: Iterable[str] = STUDY_INDICATORS
) -> DataFrame:
    """Keep rows whose indicator name exactly matches one of `indicators`."""
    return df.where(col("indicator_name").isin(list(indicators)))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct non-null values in ascending order, for use as column names or class labels."""
    return sorted(
        value
        for (value,) in filter_not_null(df, [column])
        .select(column)
        .distinct()
        .collect()
    )


def max_per_indicator(value: Column, indicators: Mapping[str, str]) -> list[Column]:
    """Build aggregates that pivot each indicator's maximum `value` into a column, given {column: indicator name}."""
    indicator = col("indicator_name")
    return [
        F.max(when(indicator == name, value)).alias(column)
        for column, name in indicators.items()
    ]


def to_series(
    panel: DataFrame, keys: Sequence[str] = NAME_KEYS, years: range = PANEL_YEARS
) -> DataFrame:
    """Deduplicate to one row per series, taking the maximum for each year. Rows with null keys are dropped."""
    return (
        filter_not_null(panel, keys)
        .groupBy(*keys)
        .agg(*(F.max(column).alias(column) for column in year_columns(years)))
    )


def year_array(years: range = PANEL_YEARS) -> Column:
    """Combine the year columns into one array, preserving nulls."""
    return array(*year_columns(years))


def value_for_year(
    values: Column | str, year: Column, years: range = PANEL_YEARS
) -> Column:
    """Return the element of a `year_array` for `year`, or null if the year is out of range."""
    return get(values, year - years[0])


def to_observations(
    series: DataFrame, id_columns: Sequence[str] = NAME_KEYS, years: range = PANEL_YEARS
) -> DataFrame:
    """Unpivot series to one row per non-null value, with `id_columns`, `obs_year` and `obs_value`."""
    return (
        series.select(
            *id_columns, posexplode(year_array(years)).alias("position", "obs_value")
        )
        .where("obs_value IS NOT NULL")
        .select(
            *id_columns, (col("position") + years[0]).alias("obs_year"), "obs_value"
        )
    )


def to_series_arrays(
    series: DataFrame, id_columns: Sequence[str] = NAME_KEYS, years: range = PANEL_YEARS
) -> DataFrame:
    """Return one row per series with parallel `years` and `amounts` arrays, omitting missing values."""
    year_or_zero = [
        when(isnull(column), 0).otherwise(year)
        for year, column in zip(years, year_columns(years))
    ]
    points = struct(
        array_remove(array(*year_or_zero), 0).alias("years"),
        array_compact(year_array(years)).alias("amounts"),
    )
    return series.select(*id_columns, pushdown_barrier(points).alias("points")).select(
        *id_columns, "points.*"
    )


def reported_observations(panel: DataFrame, years: range = PANEL_YEARS) -> DataFrame:
    """Return cells in long format, each with its count of reporting rows and a flag for conflicting values."""
    columns = year_columns(years)
    series = (
        filter_not_null(panel, NAME_KEYS)
        .groupBy(*NAME_KEYS)
        .agg(
            array(*map(F.max, columns)).alias("highs"),
            array(*map(F.min, columns)).alias("lows"),
            array(*map(count, columns)).alias("counts"),
        )
    )
    year_index = col("place")
    cells = series.select("*", posexplode_outer("highs").alias("place", "obs_value"))
    return cells.where("obs_value IS NOT NULL").select(
        *NAME_KEYS,
        (year_index + years[0]).alias("obs_year"),
        "obs_value",
        get("counts", year_index).alias("n_reports"),
        (get("lows", year_index) < col("obs_value")).alias("conflicting"),
    )
