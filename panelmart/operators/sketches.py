"""Single-pass approximate aggregations and sampling for panels too large to profile exactly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline_outer,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from panelmart.functions.columns import string_array
from panelmart.functions.means import zero_filled_mean
from panelmart.functions.numbers import has_multiple_values
from panelmart.operators.cells import to_observations, filter_not_null, year_array
from panelmart.operators.quantiles import QUARTILES
from panelmart.operators.refining import series_means
from panelmart.operators.stacking import unpivot_columns
from panelmart.scratch import materialize


def estimate_quartiles(panel: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each indicator's exact count, min and max over all years, and its quartiles within `rank_error`."""
    observations = to_observations(
        filter_not_null(panel, ["indicator_name"]), ["indicator_name"]
    )
    stats = observations.groupBy("indicator_name").agg(
        count("*").alias("n_values"),
        F.min("obs_value").alias("min_value"),
        percentile_approx(
            "obs_value", list(QUARTILES.values()), int(1 / rank_error)
        ).alias("quartiles"),
        F.max("obs_value").alias("max_value"),
    )
    quartiles = [
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats.select(
        "indicator_name", "n_values", "min_value", *quartiles, "max_value"
    )


def estimate_distinct(panel: DataFrame, log2_buckets: int = 15) -> DataFrame:
    """Compute each indicator's row count, approximate distinct country and value counts, and variation flag.

    The default HyperLogLog sketch has a standard error of 0.6%. Estimates are unaffected by
    duplicates and row order. The variation flag is exact.
    """

    def approx_distinct(value: Column) -> Column:
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), log2_buckets)
        # An unmerged sketch's estimate depends on insertion order. A self-union makes it order-independent.
        return coalesce(hll_sketch_estimate(hll_union(sketch, sketch)), lit(0))

    cells = filter_not_null(panel, ["indicator_name"]).select(
        "indicator_name",
        "country_name",
        posexplode(year_array()).alias("place", "value"),
    )
    # Keep the first year even when its value is null, so that each input row is counted exactly once.
    is_first_year = col("place") == 0
    value = col("value")
    by_indicator = cells.where(is_first_year | value.isNotNull()).groupBy(
        "indicator_name"
    )
    return by_indicator.agg(
        count_if(is_first_year).alias("n_rows"),
        approx_distinct(when(is_first_year, col("country_name"))).alias(
            "approx_countries"
        ),
        approx_distinct(value).alias("approx_values"),
        has_multiple_values(value).alias("has_variation"),
    )


def frequent_codes(
    df: DataFrame, dimensions: Mapping[str, str], min_share: float = 0.01
) -> DataFrame:
    """Find the codes that occur in at least `min_share` of the non-null rows of each dimension's column.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is sized for an
    error of 5% of `min_share`, and the threshold is 10% below `min_share`, so there are no false negatives.
    """
    threshold = 0.9 * min_share
    n_counters = int(3.5 * 20 / min_share)
    sketch = call_function(
        "approx_top_k", "value", lit(int(2 / threshold)), lit(n_counters)
    )
    codes = unpivot_columns(df, [], list(dimensions.values()), "string").where(
        "value IS NOT NULL"
    )
    top_codes = (
        codes.groupBy("place")
        .agg(sketch.alias("top"), count("*").alias("n"))
        .select("*", inline_outer("top"))
    )
    return top_codes.where(col("count") >= threshold * col("n")).select(
        get(string_array(dimensions), "place").alias("dimension"),
        col("item").alias("code"),
        col("count").alias("approx_count"),
    )


def sample_countries(panel: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """Sample `n` countries uniformly for each indicator, with their zero-filled decade means.

    Rows are ranked by a seeded hash of the indicator and country names, so the sample is deterministic
    regardless of row order. Spark keeps only each task's top `n` rows per indicator before the shuffle.
    """
    means = materialize(series_means(panel, zero_filled_mean()))
    sample_hash = xxhash64(lit(seed).cast("bigint"), "indicator_name", "country_name")
    row_number = F.row_number().over(
        Window.partitionBy("indicator_name").orderBy(sample_hash, "country_name")
    )
    sampled = means.withColumn("turn", row_number).where(col("turn") <= n)
    country_counts = means.groupBy("indicator_name").agg(
        count("*").alias("n_countries")
    )
    return sampled.join(country_counts, "indicator_name").select(
        "indicator_name", "country_name", "n_countries", "avg_value"
    )
