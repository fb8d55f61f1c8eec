"""Forecast each series one year ahead."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    shiftright,
    size,
    try_divide,
    var_pop,
    when,
)

from panelmart.functions.columns import pushdown_barrier
from panelmart.functions.numbers import array_median, clip, growth_rate
from panelmart.operators.cells import filter_not_null, year_array
from panelmart.operators.joins import broadcast_if_small
from panelmart.scratch import materialize
from panelmart.study import (
    NAME_KEYS,
    PANEL_YEARS,
    TRUSTED_YEARS,
    year_column,
    year_columns,
)

_MAX_DRIFT = 0.1
# The last value is an outlier if it deviates from the median of the last three by more than this fraction.
_MAX_PLAUSIBLE_JUMP = 0.5


def forecast(
    series: DataFrame, year: int = TRUSTED_YEARS[-1], n_required: int = 10
) -> DataFrame:
    """Return `forecast` and `actual` for `year`, for series with values in all `n_required` preceding years.

    The last value is extrapolated using the series' median annual growth rate, which is robust to shocks
    and data errors. That rate is shrunk towards the indicator mean in proportion to its noise. The
    shrinkage is estimated across countries from how well growth in one half of the history predicts
    growth in the other. No data from `year` or later is used for the forecast.
    """
    history_years = range(PANEL_YEARS[0], year)
    series_stats = materialize(
        _summarize_history(
            filter_not_null(series, year_columns(history_years[-n_required:])),
            history_years,
        )
    )
    last, recent, drift, early, late = map(
        col, ("last", "recent", "drift", "early", "late")
    )

    # The covariance of the two halves estimates the between-country variance of true growth.
    signal_ratio = try_divide(covar_pop(early, late), var_pop((early + late) / 2))
    reliability = clip(coalesce(signal_ratio, lit(1.0)), 0, 1)
    indicator_stats = series_stats.groupBy("indicator_name").agg(
        avg(drift).alias("common_drift"), reliability.alias("trust")
    )

    base_value = when(
        F.abs(last - recent) > _MAX_PLAUSIBLE_JUMP * F.abs(recent), recent
    ).otherwise(last)
    expected_growth = col("common_drift") + col("trust") * (drift - col("common_drift"))
    return series_stats.join(
        broadcast_if_small(indicator_stats), "indicator_name"
    ).select(
        *NAME_KEYS,
        (base_value + F.abs(base_value) * expected_growth).alias("forecast"),
        "actual",
    )


def _summarize_history(series: DataFrame, history_years: range) -> DataFrame:
    """Compute each series' levels (`last`, `recent`), growth (`drift`, `early`, `late`) and next `actual` value."""

    def estimate_drift(rates: Column) -> Column:
        return clip(coalesce(array_median(rates), lit(0.0)), -_MAX_DRIFT, _MAX_DRIFT)

    growth_rates = array(
        *(
            growth_rate(before, after)
            for before, after in pairwise(map(col, year_columns(history_years)))
        )
    )
    valid_rates = col("steps")
    midpoint = shiftright(size(valid_rates), 1)
    return series.withColumn(
        "steps", pushdown_barrier(array_compact(growth_rates))
    ).select(
        *NAME_KEYS,
        col(year_column(history_years.stop)).alias("actual"),
        col(year_column(history_years[-1])).alias("last"),
        array_median(array_compact(year_array(history_years[-3:]))).alias("recent"),
        estimate_drift(valid_rates).alias("drift"),
        estimate_drift(F.slice(valid_rates, 1, midpoint)).alias("early"),
        estimate_drift(F.slice(valid_rates, midpoint + 1, size(valid_rates))).alias(
            "late"
        ),
    )
