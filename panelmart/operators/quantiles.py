"""Exact descriptive statistics for groups of any size.

Spark's `percentile` buffers a group's values in a single task's memory. This module instead builds a
histogram in one pass to compute the moments and locate the bins containing the quartiles. A second pass
sorts only the values in those bins, across as many tasks as needed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    ln,
    signum,
    var_pop,
    when,
)

from panelmart.operators.joins import broadcast_if_small
from panelmart.operators.ordering import RunningAggregate, with_running

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("n_values", "mean", "std", "min_value", *QUARTILES, "max_value")

# Bins are 3% wide. The logarithm of a double lies within 750 of zero, so a group has fewer than
# 100,000 bins, and usually a few hundred.
_BINS_PER_LOG_UNIT = 32
_MAX_LOG = 750


def describe_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `STATISTICS` of the double column `value` per group with non-null keys and at least one value.

    Nulls and NaNs are ignored. Quartiles are interpolated at position p * (n - 1), and `std` is the
    sample standard deviation. The input is read twice, so materialize it if it is expensive to compute.
    """
    binned = df.dropna(subset="value").withColumn("bin", _bin_index(col("value")))
    target_bins = broadcast_if_small(_quartile_bins(binned, keys))
    bin_keys = [*keys, "bin"]
    # Spark pushes a broadcast join below the aggregation. A shuffle join stays above it, on deduplicated values.
    candidates = (
        binned.groupBy(*bin_keys, "value")
        .agg(count("*").alias("n"))
        .join(target_bins, bin_keys, "semi")
    )
    ranked = with_running(
        candidates, bin_keys, ["value"], below_in_bin=RunningAggregate("sum", "n")
    ).join(target_bins, bin_keys)
    start_rank = col("below_bin") + col("below_in_bin")

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when((start_rank <= rank) & (rank < start_rank + col("n")), col("value"))
        )

    def compute_statistic(name: str) -> Column:
        if name not in QUARTILES:
            return F.max(name)
        position = _quantile_position(QUARTILES[name])
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*keys).agg(
        *(compute_statistic(name).alias(name) for name in STATISTICS)
    )


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index that increases monotonically with the value."""
    magnitude = floor(
        (least(ln(F.abs(value)), lit(_MAX_LOG)) + _MAX_LOG) * _BINS_PER_LOG_UNIT
    )
    return when(value == 0, 0).otherwise((signum(value) * magnitude).cast("int"))


def _quantile_position(level: float) -> Column:
    return level * (col("n_values") - 1)


def _quartile_bins(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bins needed to interpolate each group's quartiles (at most six), with the group's moments."""
    histogram = binned.groupBy(*keys, "bin").agg(
        count("*").alias("n"),
        avg("value").alias("centre"),
        var_pop("value").alias("spread"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, bin_mean, group_mean, start_rank = map(col, ("n", "centre", "mean", "below_bin"))
    bin_stats = histogram.withColumns(
        {
            "below_bin": F.sum(n).over(cumulative_window) - n,
            "n_values": F.sum(n).over(group_window),
            "mean": F.sum(n * bin_mean).over(group_window)
            / F.sum(n).over(group_window),
            "min_value": F.min("low").over(group_window),
            "max_value": F.max("high").over(group_window),
        }
    ).withColumn(
        "squares",
        F.sum(n * (col("spread") + (bin_mean - group_mean) ** 2)).over(group_window),
    )

    is_quartile_bin = reduce(
        or_,
        [
            (start_rank - 1 < position) & (position < start_rank + n)
            for position in map(_quantile_position, QUARTILES.values())
        ],
    )
    # Special-case constant groups so floating-point error cannot shift the mean or give a non-zero variance.
    return bin_stats.where(is_quartile_bin).selectExpr(
        *keys,
        "bin",
        "below_bin",
        "n_values",
        "if(min_value = max_value, min_value, mean) AS mean",
        "sqrt(try_divide(if(min_value = max_value, 0, squares), n_values - 1)) AS std",
        "min_value",
        "max_value",
    )
