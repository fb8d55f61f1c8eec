"""Serving queries over the refined zone for the SQL report, the data service and the dashboard."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelmart.jobs.profiling import profile_zone
from panelmart.operators import charts, measures, profiling
from panelmart.operators.refining import (
    country_matrix,
    indicator_names,
    to_trusted,
    with_short_names,
)
from panelmart.plans import common_sql as sql
from panelmart.scratch import scratch_folder
from panelmart.sources.catalog import countries_below, publish_refined
from panelmart.sources.exports import read_json_records, write_json_records
from panelmart.sources.tables import read_panel, read_table
from panelmart.sources.zones import read_refined, write_zone
from panelmart.study import (
    LIFE_TOTAL,
    LOW_LIFE_EXPECTANCY,
    STUDY,
    STUDY_INDICATORS,
    measure_name,
)

log = logging.getLogger(__name__)

DATABASE = "panelmart_scratch"


def _write_refined(
    spark: SparkSession, data_dir: str, reported_only: bool = False
) -> str:
    """Write the panel's refined zone to a new folder and return its path."""
    refined_path = scratch_folder(spark, "refined")
    trusted = to_trusted(read_panel(spark, data_dir))
    write_zone(
        country_matrix(
            trusted, indicator_names(trusted) if reported_only else STUDY_INDICATORS
        ),
        refined_path,
    )
    return refined_path


def _build_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_refined(spark, _write_refined(spark, data_dir))


def _publish(spark: SparkSession, data_dir: str, table: str) -> str:
    refined_path = _write_refined(spark, data_dir)
    return publish_refined(
        spark,
        refined_path,
        DATABASE,
        table,
        database_location=scratch_folder(spark, "database"),
    )


def publish_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the refined zone as an external table, and read it by name."""
    return with_short_names(spark.table(_publish(spark, data_dir, "country_means")))


PUBLISH_REFINED_TABLE_SQL = sql.matrix_of("raw_panel")


def low_life_expectancy_query(
    spark: SparkSession,
    data_dir: str,
    measure: str = measure_name(LIFE_TOTAL).lower(),
    threshold: float = LOW_LIFE_EXPECTANCY,
) -> DataFrame:
    """Run the SQL report of countries with mean life expectancy below 70, including means zero-filled due to gaps."""
    table = _publish(spark, data_dir, "life_report_means")
    return countries_below(spark, table, measure, threshold).toDF(
        "country", "avg_life_total"
    )


LOW_LIFE_EXPECTANCY_QUERY_SQL = f"""
WITH {sql.MATRIX} SELECT country, avg_life_total FROM matrix WHERE avg_life_total < 70
"""


def measure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures of a refined zone built from only the study indicators present in the panel."""
    return measures.list_measures(
        read_refined(spark, _write_refined(spark, data_dir, reported_only=True))
    )


MEASURE_CATALOG_SQL = f"""
SELECT 'Avg ' || indicator_name AS measure, CAST(rank() OVER (ORDER BY indicator_name) AS INT) AS column_index,
       'float' AS data_type
FROM raw_panel WHERE {sql.IS_STUDY_INDICATOR} GROUP BY indicator_name
"""


def measure_by_name(
    spark: SparkSession, data_dir: str, name: str = " avg NUMBER of infant deaths "
) -> DataFrame:
    """Return one measure for all countries, matched by name ignoring case and surrounding spaces."""
    measure_df = measures.select_measure(_build_refined(spark, data_dir), name)
    stored_name = lit(measure_df.columns[1]).alias("requested_data_column")
    return measure_df.toDF("country", "avg_value").select(
        "country", stored_name, "avg_value"
    )


MEASURE_BY_NAME_SQL = f"""
WITH {sql.MEASURE_VALUES}
SELECT country, measure AS requested_data_column, avg_value FROM measure_values
WHERE measure = 'Avg Number of infant deaths'
"""


def measure_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every measure as the JSON records that the data service returns, and read them back."""
    folder = scratch_folder(spark, "export")
    write_json_records(
        measures.to_json_records(_build_refined(spark, data_dir)), folder
    )
    return measures.parse_json_records(read_json_records(spark, folder))


def measure_json_response(
    spark: SparkSession,
    data_dir: str,
    name: str = " avg LIFE expectancy at birth, total (years) ",
) -> DataFrame:
    """Build the data service's response end to end: look up the requested measure and return it as JSON records."""
    records = measures.parse_json_records(
        measures.measure_records(_build_refined(spark, data_dir), name)
    )
    return records.select(
        "country", "requested_data_column", "avg_value", "json_record"
    )


def resolve_measure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logged measure requests in bulk, returning the matched measure or the service's error for each."""
    matrix = _build_refined(spark, data_dir)
    log.info(
        "callers who ask for an unknown measure may choose from %s",
        measures.measure_names(matrix),
    )
    return measures.resolve_requests(
        read_table(spark, data_dir, "measure_requests"), matrix
    ).drop("available")


RESOLVE_MEASURE_REQUESTS_SQL = f"""
WITH {sql.MEASURE_VALUES},
sizes AS (
    SELECT measure, count(country) AS n_records, count(avg_value) AS n_values
    FROM (SELECT unnest([{sql.MEASURE_NAMES}]) AS measure)
    LEFT JOIN measure_values USING (measure) GROUP BY 1)
SELECT DISTINCT request_id,
       CASE WHEN coalesce(column_param, '') = '' THEN 'missing'
            WHEN {sql.normalize_text('column_param')} = 'country' THEN 'key_column'
            WHEN measure NOTNULL THEN 'ok' ELSE 'not_found' END AS outcome,
       CASE outcome WHEN 'ok' THEN 200 WHEN 'not_found' THEN 404 ELSE 400 END AS status,
       measure, n_records, n_values
FROM measure_requests LEFT JOIN sizes ON lower(measure) = {sql.normalize_text('column_param')}
WHERE route = '/all-countries-data-column'
"""


def refined_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five countries of the refined matrix, with its shape."""
    return profiling.preview(
        with_short_names(_build_refined(spark, data_dir)), "country"
    )


REFINED_PREVIEW_SQL = f"""
WITH {sql.MATRIX}
SELECT CAST(row_number() OVER (ORDER BY country) - 1 AS INT) AS row_index, *, count(*) OVER () AS n_rows,
       7 AS n_columns
FROM matrix QUALIFY row_index < 5
"""


def dashboard_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined zone's shape, and each column's stored data type and non-null count."""
    return profiling.column_info(_build_refined(spark, data_dir))


DASHBOARD_COLUMN_INFO_SQL = f"""
WITH {sql.MATRIX}
SELECT unnest(['Country', {sql.MEASURE_NAMES}]) AS column_name, unnest(range(7))::INT AS column_index,
       if(column_index = 0, 'string', 'float') AS data_type, if(column_index = 0, 'text', 'numeric') AS column_kind,
       unnest(filled) AS n_filled, n_rows, 7 AS n_columns
FROM (SELECT count(*) AS n_rows, [count(country), {", ".join(f"count(avg_{short})" for short in STUDY)}] AS filled
      FROM matrix)
"""


def measure_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's non-null, zero and distinct values to determine which suit a line chart."""
    return charts.measure_variation_stats(_build_refined(spark, data_dir))


MEASURE_VARIATION_SQL = f"""
WITH {sql.MEASURE_VALUES}
SELECT measure, count(avg_value) AS n_values, count(*) FILTER (avg_value = 0) AS n_zeros,
       count(DISTINCT avg_value) AS n_unique, n_unique > 1 AS has_variation
FROM measure_values GROUP BY 1
"""


def dashboard_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for every text and numeric column of the refined zone."""
    return profile_zone(
        spark, _write_refined(spark, data_dir), require_rows=False
    ).statistics


DASHBOARD_DESCRIBE_SQL = f"""
WITH {sql.MEASURE_VALUES}
SELECT 'Country' AS column_name, count(*) AS n_values, count(DISTINCT country) AS n_unique,
       min(country) AS top_value, max(1::BIGINT) AS top_count
FROM matrix
UNION ALL BY NAME
SELECT measure AS column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT unnest([{sql.MEASURE_NAMES}]) AS measure)
LEFT JOIN (SELECT measure, avg_value::DOUBLE AS value FROM measure_values) USING (measure) GROUP BY 1
"""


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and bar chart data for each measure by country index, flagging which suit a line chart."""
    return charts.chart_series(_build_refined(spark, data_dir))


DASHBOARD_CHART_SERIES_SQL = f"""
WITH {sql.MEASURE_VALUES}
SELECT measure, country, row_number() OVER (PARTITION BY measure ORDER BY country) - 1 AS row_index, avg_value,
       count(DISTINCT avg_value) OVER (PARTITION BY measure) > 1 AS draw_line
FROM measure_values
"""


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram per measure, for when there are too many countries to plot individually."""
    return charts.histograms(_build_refined(spark, data_dir))


MEASURE_HISTOGRAMS_SQL = f"""
WITH {sql.MEASURE_VALUES},
ranged AS (
    SELECT measure, avg_value::DOUBLE AS v, min(v) OVER whole AS lo, max(v) OVER whole AS hi
    FROM measure_values WHERE avg_value NOTNULL WINDOW whole AS (PARTITION BY measure))
SELECT measure, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_start,
       count(*) FILTER (bin = if(hi = lo, 0, least(floor(20 * (v - lo) / (hi - lo)), 19))) AS n_countries
FROM (SELECT *, unnest(range(20)) AS bin FROM ranged) GROUP BY measure, bin, lo, hi
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each measure's line chart to at most 200 points, preserving each segment's min and max."""
    return charts.downsample(_build_refined(spark, data_dir))


CHART_DOWNSAMPLE_SQL = f"""
WITH {sql.MEASURE_VALUES},
placed AS (
    SELECT *, 200 * (row_number() OVER (PARTITION BY measure ORDER BY country) - 1)
              // count(*) OVER (PARTITION BY measure) AS segment
    FROM measure_values)
SELECT measure, segment::INT AS segment, min(country) AS first_country, count(*) AS n_countries,
       min(avg_value) AS min_value, max(avg_value) AS max_value, avg(avg_value::DOUBLE) AS mean
FROM placed GROUP BY 1, 2
"""
