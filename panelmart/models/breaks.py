"""Detect structural breaks: persistent level shifts in a series, such as those caused by a methodology change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    forall,
    get,
    greatest,
    lit,
    posexplode,
    rint,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from panelmart.functions.columns import pushdown_barrier
from panelmart.functions.numbers import array_median
from panelmart.operators.cells import to_series_arrays
from panelmart.study import NAME_KEYS, DECADE

# Converts a median absolute deviation to a standard deviation, assuming normally distributed noise.
_MAD_TO_STD = 1.4826
# Noise floors: half a unit for integer-valued series, and a fraction of the level for all series.
_ROUNDING_NOISE = 0.5
_RELATIVE_NOISE = 0.001
# Minimum window size at either end of a series, and the score threshold multiplier that applies there.
_END_RUN, _END_FACTOR = 2, 2


def detect_level_breaks(
    series: DataFrame,
    min_score: float = 5,
    min_shift: float = 0.03,
    window_size: int = 3,
    mean_years: range = DECADE,
) -> DataFrame:
    """Return one row per level break, dated by the first year at the new level.

    After detrending by the median drift, the `window_size` values after a break must all be above, or all
    below, the `window_size` values before it. This excludes misplaced decimal points and transient shocks
    of up to two years. `score` is the gap between the two windows in units of the series' annual noise.
    `shift` is the detrended jump, which must exceed `min_shift` as a fraction of the level. `splits_mean`
    flags breaks for which the mean over `mean_years` would mix both levels.

    Near either end of a series, the shorter window needs only two values, but the score threshold doubles.
    """
    series_arrays = to_series_arrays(series).where(
        size("amounts") >= 2 * window_size + 2
    )
    shift = col("shift")
    noise = col("noise")
    break_index = col("step") + 1

    def has_full_windows(length: int) -> Column:
        return break_index.between(length, size("amounts") - length)

    # The gap cannot exceed the shift, so prefilter to the few large shifts before scoring.
    candidates = (
        _with_shifts(series_arrays)
        .where(greatest(array_max("shifts"), -array_min("shifts")) >= min_score * noise)
        .select("*", posexplode("shifts").alias("step", "shift"))
        .where(
            (F.abs(shift) >= min_score * noise)
            & has_full_windows(min(window_size, _END_RUN))
        )
    )

    def year_at(offset: int) -> Column:
        return get("years", break_index + offset)

    def value_at(offset: int) -> Column:
        return get("amounts", break_index + offset)

    def detrend(offsets: range) -> Column:
        return array(
            *(
                value_at(offset) - col("drift") * (year_at(offset) - year_at(0))
                for offset in offsets
            )
        )

    before = detrend(range(-window_size, 0))
    after = detrend(range(window_size))
    gap = when(shift > 0, array_min(after) - array_max(before)).otherwise(
        array_min(before) - array_max(after)
    )
    level = greatest(F.abs(value_at(-1)), F.abs(value_at(0)))
    score = try_divide(
        gap, greatest(noise, _RELATIVE_NOISE * level) * sqrt(year_at(0) - year_at(-1))
    )
    breaks = candidates.where(F.abs(shift) > min_shift * level).select(
        *NAME_KEYS,
        year_at(0).alias("break_year"),
        year_at(-1).alias("year_before"),
        value_at(-1).alias("value_before"),
        value_at(0).alias("value_after"),
        shift,
        pushdown_barrier(score).alias("score"),
        ((year_at(-1) >= mean_years[0]) & (year_at(0) <= mean_years[-1])).alias(
            "splits_mean"
        ),
        when(has_full_windows(window_size), min_score)
        .otherwise(_END_FACTOR * min_score)
        .alias("needed"),
    )
    return breaks.where("score >= needed").drop("needed")


def _with_shifts(series_arrays: DataFrame) -> DataFrame:
    """Add `drift` (median annual change), `shifts` (detrended differences) and `noise` (their robust scale)."""

    def diff_at(array_col: str, index: Column) -> Column:
        return get(array_col, index + 1) - get(array_col, index)

    indices = sequence(lit(0), size("amounts") - 2)
    drift = array_median(
        transform(indices, lambda i: diff_at("amounts", i) / diff_at("years", i))
    )
    shifts = transform(
        indices, lambda i: diff_at("amounts", i) - col("drift") * diff_at("years", i)
    )
    robust_std = _MAD_TO_STD * array_median(transform("shifts", F.abs))
    rounding_noise = when(
        forall("amounts", lambda value: value == rint(value)), _ROUNDING_NOISE
    )
    return (
        series_arrays.withColumn("drift", pushdown_barrier(drift))
        .withColumn("shifts", pushdown_barrier(shifts))
        .withColumn("noise", pushdown_barrier(greatest(robust_std, rounding_noise)))
    )
