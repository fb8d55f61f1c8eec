"""Data profiling queries for the panel: labels, column profiles, approximate statistics and samples."""

from pyspark.sql import DataFrame, SparkSession

from panelmart.operators import profiling, sketches
from panelmart.operators.refining import slice_country
from panelmart.plans import common_sql as sql
from panelmart.sources.tables import read_panel, read_table
from panelmart.study import year_columns

_LABELS = ["country_name", "country_code", "indicator_name", "indicator_code"]


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel's distinct countries and indicators with their row counts, indexed in ascending order."""
    return profiling.sorted_labels(read_panel(spark, data_dir))


DISTINCT_LABELS_SQL = """
SELECT dimension, label, row_number() OVER (PARTITION BY dimension ORDER BY label) - 1 AS label_index,
       count(*) AS n_rows
FROM (SELECT unnest(['country', 'indicator']) AS dimension, unnest([country_name, indicator_name]) AS label
      FROM raw_panel)
WHERE label NOTNULL GROUP BY 1, 2
"""


def country_slice(
    spark: SparkSession, data_dir: str, country: str = "All Reporting Areas"
) -> DataFrame:
    """Return one country's ten-year means for all its indicators, in indicator order."""
    return slice_country(read_panel(spark, data_dir), country)


COUNTRY_SLICE_SQL = f"""
SELECT row_number() OVER (ORDER BY indicator_name, avg_value) - 1 AS row_index, *
FROM (SELECT indicator_name, {sql.ZERO_FILLED_MEAN} AS avg_value FROM raw_panel
      WHERE country_name = 'All Reporting Areas' AND indicator_name NOTNULL)
"""


def panel_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's shape, and each column's data type and non-null count."""
    return profiling.column_info(read_panel(spark, data_dir))


PANEL_COLUMN_INFO_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {index} AS column_index,
               if(typeof(max({column})) = 'DOUBLE', 'double', 'string') AS data_type,
               if(data_type = 'double', 'numeric', 'text') AS column_kind,
               count({column}) AS n_filled, count(*) AS n_rows, 29 AS n_columns FROM raw_panel"""
    for index, column in enumerate(_LABELS + year_columns())
)


def panel_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each text column in the panel."""
    return profiling.describe_text(read_panel(spark, data_dir))


PANEL_DESCRIBE_TEXT_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_unique,
               first({column} ORDER BY n DESC, {column}) AS top_value, max(n) AS top_count
        FROM (SELECT {column}, count(*) AS n FROM raw_panel WHERE {column} NOTNULL GROUP BY 1)"""
    for column in _LABELS
)


def indicator_year_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics across countries for every indicator and year."""
    return profiling.describe_indicator_years(read_panel(spark, data_dir))


INDICATOR_YEAR_DESCRIBE_SQL = f"""
WITH {sql.cells()}
SELECT indicator_name, obs_year, count(*) AS n_values, avg(obs_value) AS mean, stddev_samp(obs_value) AS std,
       min(obs_value) AS min_value, quantile_cont(obs_value, 0.25) AS p25, quantile_cont(obs_value, 0.5) AS p50,
       quantile_cont(obs_value, 0.75) AS p75, max(obs_value) AS max_value
FROM cells GROUP BY 1, 2
"""


def approx_indicator_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's quartiles over all countries and years in one pass, within 0.1% rank error."""
    return sketches.estimate_quartiles(read_panel(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's distinct country and value counts, and flag whether its values vary."""
    return sketches.estimate_distinct(read_panel(spark, data_dir))


def approx_most_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries and indicators that account for at least 1% of revisions, with approximate counts."""
    dimensions = {"country": "country_code", "indicator": "indicator_code"}
    return sketches.frequent_codes(
        read_table(spark, data_dir, "cell_revisions"), dimensions
    )


def stratified_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible stratified sample of twenty countries per indicator, so rare indicators are included."""
    return sketches.sample_countries(read_panel(spark, data_dir))
