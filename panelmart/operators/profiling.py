"""Previews, shapes and descriptive statistics for any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType, StringType

from panelmart.functions.columns import quoted, string_array
from panelmart.operators.cells import to_observations, to_series
from panelmart.operators.ordering import with_row_index
from panelmart.operators.quantiles import describe_values
from panelmart.operators.stacking import indexed_names, unpivot_columns
from panelmart.scratch import materialize


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of columns with a numeric data type."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns, regardless of their contents."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and column count."""
    return df.count(), len(df.columns)


def preview(df: DataFrame, sort_key: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows by `sort_key`, each with a zero-based index and the full DataFrame's shape."""
    first_rows = df.orderBy(quoted(sort_key)).limit(n)
    sorted_rows = first_rows.agg(
        sort_array(
            collect_list(struct(quoted(sort_key), struct("*").alias("row")))
        ).alias("rows")
    )
    return sorted_rows.select(posexplode("rows.row").alias("row_index", "row")).select(
        "row_index",
        "row.*",
        df.agg(count("*")).scalar().alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's data type, kind and non-null count, plus the DataFrame's shape, in a single pass."""
    names, types = zip(*df.dtypes)
    numeric_cols = set(numeric_columns(df))
    text_cols = set(text_columns(df))
    kinds = [
        "numeric" if name in numeric_cols else "text" if name in text_cols else "other"
        for name in names
    ]
    aliases = [f"_{index}" for index in range(len(names))]
    totals = df.toDF(*aliases).agg(
        count("*").alias("n_rows"), array(*map(count, aliases)).alias("filled")
    )
    return totals.select(
        "n_rows", posexplode_outer("filled").alias("column_index", "n_filled")
    ).select(
        get(string_array(names), "column_index").alias("column_name"),
        "column_index",
        get(string_array(types), "column_index").alias("data_type"),
        get(string_array(kinds), "column_index").alias("column_kind"),
        "n_filled",
        "n_rows",
        lit(len(names)).alias("n_columns"),
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Compute each text column's non-null count, distinct count and mode. Ties go to the smallest value."""
    columns = text_columns(df)
    by_column = _value_counts(df, columns).groupBy("place")
    statistics = by_column.agg(
        F.sum("n").alias("n_values"),
        count("*").alias("n_unique"),
        F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
        F.max("n").alias("top_count"),
    )
    return _fill_missing_column_stats(
        statistics, columns, counts=["n_values", "n_unique"]
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute each numeric column's count, mean, sample standard deviation, min, max and exact quartiles."""
    columns = numeric_columns(df)
    values = unpivot_columns(df, [], columns, "double").drop("name")
    return _fill_missing_column_stats(
        describe_values(values, ["place"]), columns, counts=["n_values"]
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one row of statistics per text or numeric column. Statistics that do not apply are null."""
    return describe_text(df).unionByName(describe_numeric(df), allowMissingColumns=True)


def describe_indicator_years(panel: DataFrame) -> DataFrame:
    """Compute exact statistics across countries for each indicator and year."""
    # Sort by indicator so each task builds one indicator's histograms at a time, which fit in the CPU cache.
    series = materialize(
        to_series(panel).drop("country_name").sortWithinPartitions("indicator_name")
    )
    values = to_observations(series, ["indicator_name"]).withColumnRenamed(
        "obs_value", "value"
    )
    return describe_values(values, ["indicator_name", "obs_year"])


def sorted_labels(panel: DataFrame) -> DataFrame:
    """Return distinct country and indicator names, indexed from 0 in ascending order within each dimension."""
    counts = _value_counts(panel, ["country_name", "indicator_name"])
    return with_row_index(counts, ["value"], ["place"]).selectExpr(
        "if(place = 0, 'country', 'indicator') AS dimension",
        "value AS label",
        "row_index AS label_index",
        "n AS n_rows",
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (`n`) of each non-null `value` per text column, identified by its index (`place`)."""
    values = unpivot_columns(df, [], columns, "string").where("value IS NOT NULL")
    return values.groupBy("place", "value").agg(count("*").alias("n"))


def _fill_missing_column_stats(
    statistics: DataFrame, columns: Sequence[str], counts: list[str]
) -> DataFrame:
    """Join column names to the statistics, adding a row with zero counts for each column with no values."""
    column_names = indexed_names(statistics.sparkSession, columns, "column_name")
    # Safe to broadcast: there is one row per column, so the size is bounded by the schema.
    return (
        column_names.join(broadcast(statistics), "place", "left")
        .drop("place")
        .fillna(0, counts)
    )
