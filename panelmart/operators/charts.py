"""Build dashboard chart datasets from the refined matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from panelmart.errors import NoNumericColumnError
from panelmart.operators.ordering import bucket_index, with_row_index
from panelmart.operators.profiling import numeric_columns
from panelmart.operators.stacking import unpivot_columns
from panelmart.study import COUNTRY_KEY


def chart_series(matrix: DataFrame) -> DataFrame:
    """Return each measure's values by country row index. `draw_line` is false for constant measures."""
    ranges = _value_ranges(matrix)
    points = _unpivot_measures(
        matrix, with_row_index(matrix, [COUNTRY_KEY]), [COUNTRY_KEY, "row_index"]
    )
    return points.join(ranges, "measure").select(
        "measure",
        col(COUNTRY_KEY).alias("country"),
        "row_index",
        col("value").alias("avg_value"),
        coalesce(col("low") < col("high"), lit(False)).alias("draw_line"),
    )


def measure_variation_stats(matrix: DataFrame) -> DataFrame:
    """Return each measure's exact non-null, zero and distinct counts, and whether it has variation to plot."""
    by_measure = _unpivot_measures(matrix, matrix).groupBy("measure")
    counts = by_measure.agg(
        count("value").alias("n_values"),
        count_if(col("value") == 0).alias("n_zeros"),
        count_distinct("value").alias("n_unique"),
    )
    return counts.withColumn("has_variation", col("n_unique") > 1)


def histograms(matrix: DataFrame, n_bins: int = 20) -> DataFrame:
    """Count countries in `n_bins` equal-width bins per measure, including empty bins."""
    values = (
        _unpivot_measures(matrix, matrix)
        .where("value IS NOT NULL")
        .join(_value_ranges(matrix), "measure")
    )
    low = col("low")
    value_range = col("high") - col("low")
    bin_index = least(
        floor(n_bins * (col("value") - low) / value_range).cast("int"), lit(n_bins - 1)
    )
    bin_counts = values.groupBy(
        "measure",
        "low",
        "high",
        when(value_range == 0, 0).otherwise(bin_index).alias("bin"),
    ).count()
    measures = bin_counts.groupBy("measure", "low", "high").agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    return measures.withColumn(
        "bin", explode(sequence(lit(0), lit(n_bins - 1)))
    ).select(
        "measure",
        "bin",
        (low + col("bin") * value_range / n_bins).alias("bin_start"),
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("n_countries"),
    )


def downsample(matrix: DataFrame, n_points: int = 200) -> DataFrame:
    """Downsample each measure to at most `n_points` segments, preserving each segment's minimum and maximum."""
    segments = with_row_index(matrix, [COUNTRY_KEY]).withColumn(
        "segment", bucket_index(n_points)
    )
    points = _unpivot_measures(matrix, segments, [COUNTRY_KEY, "segment"])
    return points.groupBy("measure", "segment").agg(
        F.min(COUNTRY_KEY).alias("first_country"),
        count("*").alias("n_countries"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
    )


def _unpivot_measures(
    matrix: DataFrame, df: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `df` into `measure` and `value` pairs, one for each numeric column of `matrix`."""
    measures = numeric_columns(matrix)
    if not measures:
        raise NoNumericColumnError(f"none of the columns {matrix.columns} is numeric")
    dtypes = dict(matrix.dtypes)
    data_type = (
        "float" if all(dtypes[name] == "float" for name in measures) else "double"
    )
    return unpivot_columns(df, id_columns, measures, data_type).select(
        *id_columns, col("name").alias("measure"), "value"
    )


def _value_ranges(matrix: DataFrame) -> DataFrame:
    """Return each measure's `low` and `high`. Safe to broadcast, as it has at most one row per matrix column."""
    value = col("value").cast("double")
    by_measure = _unpivot_measures(matrix, matrix).groupBy("measure")
    return broadcast(
        by_measure.agg(F.min(value).alias("low"), F.max(value).alias("high"))
    )
