"""Pipelines that build the raw, trusted and refined zones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmart.functions.columns import moment
from panelmart.functions.means import present_mean
from panelmart.jobs.cleaning import clean_panel, clean_raw_zone
from panelmart.jobs.landing import land_files, open_ledger
from panelmart.jobs.refining import refine_trusted_zone, write_matrix
from panelmart.jobs.refresh import Lake, refresh, resume
from panelmart.operators import refining
from panelmart.operators.cells import reported_observations, filter_not_null
from panelmart.operators.deliveries import is_panel_file
from panelmart.operators.measures import measure_names
from panelmart.operators.stacking import unpivot_columns
from panelmart.plans import common_sql as sql
from panelmart.scratch import materialize, save_result, scratch_folder
from panelmart.sources.exports import read_csv_export, write_csv
from panelmart.sources.tables import read_panel, read_table
from panelmart.sources.zones import (
    case_sensitivity_for,
    from_trusted_layout,
    read_refined,
    read_trusted,
    replace_table,
    to_trusted_layout,
)
from panelmart.study import (
    NAME_KEYS,
    COUNTRY_KEY,
    DECADE,
    STUDY_INDICATORS,
    TRUSTED_YEARS,
)


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all downloads and return each path's current version, size, hash, and upload and failure counts."""
    lake = Lake(scratch_folder(spark, "lake"))
    land_files(read_table(spark, data_dir, "extracted_files"), lake.raw, lake.ledger)
    return open_ledger(spark, lake.ledger).read().drop("fetched_at", "error")


LAND_RAW_ZONE_SQL = """
SELECT rel_path, landed.file_id, strlen(landed.file_text) AS n_bytes, sha256(landed.file_text) AS sha256,
       uploads, failures
FROM (SELECT rel_path, count(file_text) AS uploads, count(*) - count(file_text) AS failures,
             last({'file_id': file_id, 'file_text': file_text} ORDER BY fetched_at, file_id)
                 FILTER (file_text NOTNULL) AS landed
      FROM extracted_files WHERE rel_path <> 'data.zip' GROUP BY 1)
"""


def clean_csv_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and clean the panel files, and return the trusted zone: two name columns and eleven year columns."""
    lake = Lake(scratch_folder(spark, "lake"))
    land_files(
        read_table(spark, data_dir, "extracted_files").where(is_panel_file()),
        lake.raw,
        lake.ledger,
    )
    clean_raw_zone(
        spark,
        lake.raw,
        lake.trusted,
        report=lake.verdicts,
        ledger=open_ledger(spark, lake.ledger).read(),
    )
    return read_trusted(spark, lake.trusted)


CLEAN_CSV_TO_TRUSTED_SQL = (
    f"WITH {sql.trusted_records_ctes()} SELECT * EXCLUDE (file_id) FROM trusted"
)


def clean_typed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the typed panel's columns by position, filter to the study indicators, and return the trusted zone."""
    trusted_path = scratch_folder(spark, "trusted")
    clean_panel(read_panel(spark, data_dir), trusted_path)
    return read_trusted(spark, trusted_path)


CLEAN_TYPED_PANEL_SQL = f"""
SELECT country_name, indicator_name, {sql.render_per_year('y{y}', TRUSTED_YEARS)} FROM raw_panel WHERE {sql.IS_STUDY_INDICATOR}
"""


def refine_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted and refined zones from the typed panel, and return six decade means per country."""
    lake = Lake(scratch_folder(spark, "lake"))
    clean_panel(read_panel(spark, data_dir), lake.trusted)
    refine_trusted_zone(spark, lake.trusted, lake.refined, STUDY_INDICATORS)
    return refining.with_short_names(read_refined(spark, lake.refined))


REFINE_COUNTRY_MATRIX_SQL = sql.matrix_of("raw_panel")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, clean and refine all downloads, and return the refined zone."""
    lake = Lake(scratch_folder(spark, "lake"))
    refresh(spark, read_table(spark, data_dir, "extracted_files"), lake)
    return refining.with_short_names(read_refined(spark, lake.refined))


FULL_REFRESH_SQL = f"WITH {sql.trusted_records_ctes()} {sql.matrix_of('trusted')}"


def refresh_after_stop(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Simulate a refresh interrupted after cleaning, and return the refined zone before and after it resumes.

    The initial refresh processes files fetched before `first_run`; the interrupted one processes all files.
    """
    lake = Lake(scratch_folder(spark, "lake"))
    files_df = read_table(spark, data_dir, "extracted_files")

    def read_refined_snapshot(phase: str) -> DataFrame:
        matrix_df = refining.with_short_names(read_refined(spark, lake.refined))
        return matrix_df.select(lit(phase).alias("phase"), "country", "avg_life_total")

    refresh(spark, files_df.where(col("fetched_at") < moment(first_run)), lake)
    refresh(spark, files_df, lake, until="clean")
    stopped_df = materialize(read_refined_snapshot("stopped"))
    resume(spark, lake)
    return stopped_df.union(read_refined_snapshot("restarted"))


REFRESH_AFTER_STOP_SQL = f"""
SELECT 'stopped' AS phase, country, avg_life_total FROM (
    WITH {sql.trusted_records_ctes(f"{sql.ALL_PANEL_FILES} AND fetched_at < '2025-03-15' {sql.LATEST_ONLY}")}
    {sql.matrix_of('trusted')})
UNION ALL
SELECT 'restarted', country, avg_life_total FROM ({FULL_REFRESH_SQL})
"""


def refine_skipping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a country matrix that averages the non-null values of the eleven years instead of zero-filling."""
    matrix_df = refining.country_matrix(
        read_panel(spark, data_dir), mean=present_mean(TRUSTED_YEARS)
    )
    return refining.with_short_names(
        replace_table(matrix_df, scratch_folder(spark, "refined"))
    )


REFINE_SKIPPING_GAPS_SQL = sql.matrix_of(
    "raw_panel", sql.mean_of_present(TRUSTED_YEARS)
)


def refine_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a country matrix with one column per catalogued indicator, and return its non-null values unpivoted."""
    panel_df = filter_not_null(read_panel(spark, data_dir), NAME_KEYS)
    reported_df = panel_df.select("indicator_name").distinct()
    indicators = refining.indicator_names(
        reported_df.join(
            read_table(spark, data_dir, "indicators"), "indicator_name", "semi"
        )
    )
    refined_path = scratch_folder(spark, "refined")
    write_matrix(panel_df, refined_path, indicators)
    with case_sensitivity_for(spark, indicators):
        matrix_df = read_refined(spark, refined_path)
        values_df = unpivot_columns(
            matrix_df, [COUNTRY_KEY], measure_names(matrix_df), "float"
        ).where("value IS NOT NULL")
        values_df = save_result(values_df, "values")
    return values_df.selectExpr(
        f"{COUNTRY_KEY} AS country",
        "name AS column_name",
        "place + 1 AS column_index",
        "value AS avg_value",
    )


REFINE_ALL_INDICATORS_SQL = f"""
SELECT country_name AS country, 'Avg ' || indicator_name AS column_name,
       CAST(dense_rank() OVER (ORDER BY indicator_name) AS INT) AS column_index,
       max({sql.ZERO_FILLED_MEAN}) AS avg_value
FROM raw_panel SEMI JOIN indicators USING (indicator_name)
WHERE country_name NOTNULL GROUP BY country_name, indicator_name
"""


def row_mean_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three means for each panel row: standard, including 2023, and ignoring nulls."""
    return refining.mean_variants(read_panel(spark, data_dir))


ROW_MEAN_VARIANTS_SQL = f"""
SELECT country_name, indicator_name, CAST(list_count([{sql.render_per_year('y{y}', DECADE)}]) AS INT) AS n_years,
       {sql.ZERO_FILLED_MEAN} AS avg_value, coalesce({sql.mean_of(TRUSTED_YEARS)}, 0::FLOAT) AS avg_with_last,
       {sql.mean_of_present(DECADE)} AS avg_present
FROM raw_panel
"""


def trusted_csv_export(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the trusted panel as CSV with a header, then read it back."""
    trusted_df = to_trusted_layout(refining.to_trusted(read_panel(spark, data_dir)))
    export_path = scratch_folder(spark, "export")
    write_csv(trusted_df, export_path, single_file)
    return from_trusted_layout(read_csv_export(spark, export_path, trusted_df.schema))


TRUSTED_CSV_EXPORT_SQL = f"""
SELECT nullif(country_name, '') AS country_name, indicator_name, {sql.render_per_year('y{y}', TRUSTED_YEARS)}
FROM raw_panel WHERE {sql.IS_STUDY_INDICATOR}
"""


def panel_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel in long format, with one value per country, indicator and year, partitioned by year."""
    observations_df = reported_observations(read_panel(spark, data_dir))
    return replace_table(
        observations_df,
        scratch_folder(spark, "observations"),
        partition_by=["obs_year"],
    )


PANEL_TO_OBSERVATIONS_SQL = f"""
WITH {sql.REPORTS}
SELECT country_name, indicator_name, obs_year, max(reports.obs_value) AS obs_value, count(*) AS n_reports,
       count(DISTINCT reports.obs_value) > 1 AS conflicting
FROM reports WHERE country_name NOTNULL AND indicator_name NOTNULL GROUP BY 1, 2, 3
"""
