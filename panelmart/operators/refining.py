"""Transform the wide panel into the trusted panel, then aggregate it to one row per country."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    get,
    greatest,
    map_from_entries,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    when,
)

from panelmart.errors import SchemaMismatchError
from panelmart.functions.columns import quoted
from panelmart.functions.csv import COUNTRY_FIELD, INDICATOR_FIELD, LABEL_FIELDS
from panelmart.functions.means import (
    complete_mean,
    count_present,
    present_mean,
    zero_filled_mean,
)
from panelmart.operators.cells import (
    distinct_values,
    max_per_indicator,
    filter_indicators,
    filter_not_null,
)
from panelmart.operators.ordering import with_row_index
from panelmart.operators.stacking import indexed_names
from panelmart.scratch import materialize
from panelmart.study import (
    NAME_KEYS,
    COUNTRY_KEY,
    STUDY,
    STUDY_INDICATORS,
    TRUSTED_YEARS,
    measure_name,
    year_columns,
)

# Up to this limit, one conditional aggregate per measure is faster than building a map and saves a shuffle.
# Streaming queries cannot aggregate twice, so they always use conditional aggregates.
_NARROW_MATRIX_MAX_MEASURES = 32


def slice_panel(panel: DataFrame, n_years: int = len(TRUSTED_YEARS)) -> DataFrame:
    """Select by position the country, the indicator and the `n_years` columns before the final, incomplete year."""
    columns = panel.columns
    if len(columns) < LABEL_FIELDS + n_years + 1:
        raise SchemaMismatchError(
            f"{len(columns)} columns cannot hold the labels, {n_years} years and one more"
        )
    selected_cols = [
        columns[COUNTRY_FIELD],
        columns[INDICATOR_FIELD],
        *columns[-n_years - 1 : -1],
    ]
    return panel.select(*map(quoted, selected_cols))


def to_trusted(
    panel: DataFrame, indicators: Sequence[str] = STUDY_INDICATORS
) -> DataFrame:
    """Convert a typed raw panel to the trusted panel, preserving duplicate rows and null countries."""
    return filter_indicators(slice_panel(panel), indicators)


def indicator_names(panel: DataFrame) -> list[str]:
    """Return the distinct indicator names in ascending order, for use as pivot columns."""
    return distinct_values(panel, "indicator_name")


def country_matrix(
    panel: DataFrame,
    indicators: Sequence[str] = STUDY_INDICATORS,
    mean: Column | None = None,
) -> DataFrame:
    """Pivot to one row per non-null country: 'Country', then 'Avg <indicator>' columns in ascending order.

    Values are matched by indicator name: missing rows give null and duplicates resolve to the maximum
    mean, so neither can shift a value into another column. `mean` is the row-level expression, by default
    the zero-filled decade mean. It is evaluated before the shuffle, so only one value per measure is
    shuffled instead of ten. Supports streaming.
    """
    names = sorted(set(indicators))
    valid_rows = filter_not_null(filter_indicators(panel, names), NAME_KEYS)
    means = valid_rows.select(
        *NAME_KEYS, (zero_filled_mean() if mean is None else mean).alias("avg_value")
    )
    if not names:
        matrix = means.select("country_name")
    elif panel.isStreaming or len(names) <= _NARROW_MATRIX_MAX_MEASURES:
        indicators_by_alias = {f"_{index}": name for index, name in enumerate(names)}
        matrix = means.groupBy("country_name").agg(
            *max_per_indicator(col("avg_value"), indicators_by_alias)
        )
    else:
        # Safe to broadcast: there is one row per output column, so the size is bounded by the schema.
        indicator_lookup = broadcast(
            indexed_names(panel.sparkSession, names, "indicator_name")
        )
        by_series = means.join(indicator_lookup, "indicator_name").groupBy(
            "country_name", "place"
        )
        cells = by_series.agg(F.max("avg_value").alias("avg_value"))
        # A pivot would allocate a buffer slot per column for every country in a task. A map stores only the
        # reported values and is expanded into columns one row at a time.
        value_map = map_from_entries(collect_list(struct("place", "avg_value")))
        country_maps = (
            cells.repartition("country_name")
            .groupBy("country_name")
            .agg(value_map.alias("reported"))
        )
        matrix = country_maps.selectExpr(
            "country_name", *(f"reported[{index}]" for index in range(len(names)))
        )
    return matrix.toDF(COUNTRY_KEY, *map(measure_name, names))


def with_short_names(matrix: DataFrame) -> DataFrame:
    """Select the country and study indicator columns, renamed to `country`, `avg_life_female` and so on."""
    source_cols = [matrix.columns[0], *map(measure_name, STUDY.values())]
    return matrix.select(*map(quoted, source_cols)).toDF(
        "country", *(f"avg_{short_name}" for short_name in STUDY)
    )


def study_means(panel: DataFrame, indicators: Mapping[str, str] = STUDY) -> DataFrame:
    """Return `country_name` and each indicator's decade mean under its short name, using only complete rows."""
    short_names = sorted(indicators, key=indicators.get)
    return country_matrix(panel, list(indicators.values()), complete_mean()).toDF(
        "country_name", *short_names
    )


def series_means(
    panel: DataFrame, mean: Column | None = None, keys: Sequence[str] = NAME_KEYS
) -> DataFrame:
    """Return each series' maximum non-null row mean as `avg_value`. By default, skip rows with missing years."""
    means = panel.select(
        *keys, (complete_mean() if mean is None else mean).alias("avg_value")
    )
    return (
        filter_not_null(means, means.columns)
        .groupBy(*keys)
        .agg(F.max("avg_value").alias("avg_value"))
    )


def mean_variants(panel: DataFrame) -> DataFrame:
    """Compute three means per row: zero-filled, zero-filled including the last trusted year, and ignoring nulls."""
    return panel.select(
        *NAME_KEYS,
        count_present().alias("n_years"),
        zero_filled_mean().alias("avg_value"),
        zero_filled_mean(TRUSTED_YEARS).alias("avg_with_last"),
        present_mean().alias("avg_present"),
    )


def slice_country(panel: DataFrame, country: str) -> DataFrame:
    """Return one country's row means, indexed from 0 by indicator and then value. Duplicates are preserved."""
    means = filter_not_null(
        panel.where(col("country_name") == country), NAME_KEYS
    ).select(
        "indicator_name",
        zero_filled_mean().alias("avg_value"),
        monotonically_increasing_id().alias("copy"),
    )
    # The IDs distribute duplicate rows across tasks; checkpointing keeps them stable across retries.
    indexed = with_row_index(
        materialize(means), ["indicator_name", "avg_value", "copy"]
    )
    return indexed.select("row_index", "indicator_name", "avg_value")


def rolling_means(
    panel: DataFrame, end_years: range, window_size: int = 10
) -> DataFrame:
    """Compute each series' zero-filled mean over the `window_size` years ending in each of `end_years`.

    A window is `complete` if at least one row of the series has a value for every year in it.
    """
    window_cols = year_columns(end_years)
    mean_exprs = [
        complete_mean(range(end_year - window_size + 1, end_year + 1))
        for end_year in end_years
    ]
    row_means = (
        filter_not_null(panel, NAME_KEYS)
        .select(*NAME_KEYS, *mean_exprs)
        .toDF(*NAME_KEYS, *window_cols)
    )
    series = row_means.groupBy(*NAME_KEYS).agg(
        count("*").alias("n_rows"),
        array(*map(count, window_cols)).alias("counts"),
        array(*map(F.max, window_cols)).alias("means"),
    )
    n_complete = get("counts", "place")
    incomplete_row_mean = when(n_complete < col("n_rows"), 0).cast("float")
    return series.select("*", posexplode_outer("means").alias("place", "mean")).select(
        *NAME_KEYS,
        (col("place") + end_years[0]).alias("last_year"),
        greatest("mean", incomplete_row_mean).alias("avg_value"),
        (n_complete > 0).alias("complete"),
    )
