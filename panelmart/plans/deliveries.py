"""Audit queries for downloads and the CSV files they contain."""

from pyspark.sql import DataFrame, SparkSession

from panelmart.jobs.quarantine import quarantine_records
from panelmart.operators import deliveries, panel_files
from panelmart.operators.published_history import published_history
from panelmart.plans import common_sql as sql
from panelmart.scratch import scratch_folder
from panelmart.sources.tables import read_table
from panelmart.sources.zones import replace_table


def _all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extracted_files").where(
        deliveries.is_panel_file()
    )


def _current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.current_panel_files(
        read_table(spark, data_dir, "extracted_files")
    )


def download_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploaded, failed and changed files per download, and flag whether a refresh is needed."""
    return deliveries.download_changes(read_table(spark, data_dir, "extracted_files"))


DOWNLOAD_CHANGE_REPORT_SQL = """
WITH compared AS (
    SELECT *, rel_path <> 'data.zip' AND file_text NOTNULL AS uploaded,
           lag(file_text) OVER (PARTITION BY rel_path, file_text ISNULL ORDER BY fetched_at, file_id) AS previous
    FROM extracted_files)
SELECT download_id, max(fetched_at) AS fetched_at, count(*) FILTER (uploaded) AS n_uploaded,
       count(*) FILTER (rel_path <> 'data.zip' AND NOT uploaded) AS n_failed,
       count(*) FILTER (rel_path = 'data.zip') AS n_skipped,
       count(*) FILTER (uploaded AND previous ISNULL) AS n_new,
       count(*) FILTER (uploaded AND previous <> file_text) AS n_changed,
       n_failed = 0 AS succeeded,
       bool_or(uploaded AND ends_with(rel_path, '/panel.csv') AND previous IS DISTINCT FROM file_text)
           AS needs_refresh
FROM compared GROUP BY 1
"""


def request_data_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete download as of each request, and its age at that time."""
    requests = read_table(spark, data_dir, "measure_requests")
    return deliveries.data_freshness(
        requests, read_table(spark, data_dir, "extracted_files")
    )


REQUEST_DATA_AGE_SQL = """
WITH complete AS (
    SELECT download_id, max(fetched_at) AS done_at FROM extracted_files GROUP BY 1
    HAVING count(*) FILTER (file_text ISNULL AND rel_path <> 'data.zip') = 0)
SELECT request_id, download_id, (epoch_us(requested_at) - epoch_us(done_at)) // 1000000 AS age_seconds
FROM (SELECT DISTINCT request_id, requested_at FROM measure_requests)
ASOF LEFT JOIN (SELECT done_at, max(download_id) AS download_id FROM complete GROUP BY 1) ON requested_at >= done_at
"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each panel file version has the expected columns at the expected positions."""
    return panel_files.check_headers(_all_versions(spark, data_dir))


_NAMES_YEARS = (
    "len([name FOR name IN header[-12:-2] IF regexp_full_match(name, '[0-9]{4}')]) = 11"
)
_YEARS_RISE = "[TRY_CAST(name AS INT) - TRY_CAST(header[-12] AS INT) FOR name IN header[-12:-2]] = range(11)"


def _header_status_sql(min_columns: int, otherwise: str) -> str:
    return f"""CASE
        WHEN file_text ISNULL THEN 'unreadable' WHEN header ISNULL THEN 'empty'
        WHEN ({sql.HAS_LABELS}) IS NOT TRUE THEN 'wrong_labels' WHEN len(header) < {min_columns} THEN 'too_few_columns'
        WHEN NOT {_NAMES_YEARS} THEN 'not_years' WHEN NOT {_YEARS_RISE} THEN 'year_gap'
        WHEN header[-12] <> '2013' THEN 'other_years' ELSE {otherwise} END"""


CSV_HEADER_CHECK_SQL = f"""
WITH {sql.parsed_files_ctes(sql.ALL_PANEL_FILES)}
SELECT file_id, rel_path, {_header_status_sql(16, "if(n ISNULL, 'no_records', 'ok')")} AS verdict,
       if(file_text NOTNULL, coalesce(len(header), 0), NULL)::INT AS n_columns,
       if(file_text NOTNULL, coalesce(n, 0), NULL) AS n_records
FROM files LEFT JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM records GROUP BY 1) USING (file_id)
"""


def panel_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each panel file's current version is accepted, along with its last accepted version.

    An office whose latest delivery is rejected is silently dropped from the refined zone.
    """
    return panel_files.path_status(_all_versions(spark, data_dir))


PANEL_FILE_STATUS_SQL = f"""
WITH {sql.parsed_files_ctes(sql.ALL_PANEL_FILES)},
judged AS (SELECT *, {_header_status_sql(15, "'ok'")} AS outcome FROM files LEFT JOIN headers USING (file_id))
SELECT *, n_accepted > 0 AND verdict <> 'ok' AS dropped_out FROM (
    SELECT rel_path, count(*) AS n_versions, count(*) FILTER (outcome = 'ok') AS n_accepted,
           last(file_id ORDER BY fetched_at, file_id) FILTER (outcome <> 'unreadable') AS file_id,
           last(outcome ORDER BY outcome <> 'unreadable', fetched_at, file_id) AS verdict,
           last(file_id ORDER BY fetched_at, file_id) FILTER (outcome = 'ok') AS last_accepted_id,
           max(fetched_at) FILTER (outcome = 'ok') AS last_accepted_at
    FROM judged GROUP BY 1)
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each current panel file to reveal year columns that would not load as numeric."""
    return panel_files.infer_types(_current_versions(spark, data_dir))


CSV_TYPE_INFERENCE_SQL = f"""
WITH {sql.parsed_files_ctes()},
named AS (
    SELECT file_id, rel_path, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
    FROM files JOIN headers USING (file_id)),
filled AS (
    SELECT * FROM (SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM records)
    WHERE field NOTNULL)
SELECT rel_path, CAST(place - 1 AS INT) AS column_index, column_name,
       CASE WHEN count(field) = 0 OR count({sql.try_cast_double('field')}) < count(field) THEN 'string'
            WHEN NOT bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'double'
            WHEN count(TRY_CAST(field AS INT)) = count(field) THEN 'int'
            WHEN count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint' ELSE 'double' END AS inferred_type,
       count(field) AS n_filled
FROM named LEFT JOIN filled USING (file_id, place) GROUP BY rel_path, place, column_name
"""


def csv_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that a permissive read would silently pad, truncate or null out, with location and reason."""
    return quarantine_records(
        _current_versions(spark, data_dir), scratch_folder(spark, "quarantine")
    ).records


CSV_RECORD_QUARANTINE_SQL = f"""
WITH {sql.parsed_files_ctes()}
SELECT * FROM (
    SELECT rel_path, line_no,
           CASE WHEN fields IS NOT DISTINCT FROM header THEN 'repeated_header'
                WHEN len(fields) < len(header) THEN 'too_few_fields'
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN country_name ISNULL OR indicator_name ISNULL THEN 'no_name'
                WHEN list_count([{sql.try_cast_double('field')} FOR field IN fields[5:]]) < list_count(fields[5:])
                    THEN 'not_a_number' END AS reason,
           line AS line_text
    FROM records WHERE {sql.HAS_LABELS})
WHERE reason NOTNULL
"""


def csv_positional_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's ten-year means by column position, so the window shifts with the years in each release."""
    return panel_files.positional_means(_current_versions(spark, data_dir))


CSV_POSITIONAL_MEANS_SQL = f"""
WITH {sql.parsed_files_ctes()}
SELECT rel_path, country_name, indicator_name, first_year, first_year + 9 AS last_year,
       max({sql.ZERO_FILLED_MEAN}) AS avg_value
FROM (SELECT rel_path, country_name, indicator_name, TRY_CAST(header[-12] AS INT) AS first_year, {sql.WINDOW_YEAR_COLUMNS}
      FROM records WHERE {sql.HAS_LABELS} AND {_NAMES_YEARS} AND {_YEARS_RISE})
WHERE country_name NOTNULL AND {sql.IS_STUDY_INDICATOR} GROUP BY 1, 2, 3, 4
"""


def csv_union_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all current panel files, regardless of year range, to one long-format table with source file and line."""
    union = panel_files.union_by_year(_current_versions(spark, data_dir))
    return replace_table(union, scratch_folder(spark, "union"))


_YEAR_FIELDS = f"""year_fields AS (
    SELECT * EXCLUDE (name, field), TRY_CAST(name AS INT) AS obs_year, {sql.try_cast_double('field')} AS obs_value
    FROM (SELECT file_id, rel_path, line_no, country_name, indicator_name,
                 generate_subscripts(header, 1) AS place, unnest(header) AS name, unnest(fields) AS field
          FROM records WHERE {sql.HAS_LABELS} AND fields IS DISTINCT FROM header)
    WHERE regexp_full_match(name, '[0-9]{{4}}'))"""

CSV_UNION_BY_YEAR_SQL = f"""
WITH {sql.parsed_files_ctes()}, {_YEAR_FIELDS}
SELECT rel_path, line_no, obs_year, country_name, indicator_name, obs_value FROM year_fields
QUALIFY row_number() OVER (PARTITION BY rel_path, line_no, obs_year ORDER BY place) = 1 AND obs_value NOTNULL
"""


def csv_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values across current panel files. A refresh silently resolves these to the maximum mean."""
    return panel_files.conflicts_between_files(_current_versions(spark, data_dir))


CSV_FILE_CONFLICTS_SQL = f"""
SELECT country_name, indicator_name, obs_year, count(*) AS n_files,
       min(value) AS min_value, first(rel_path ORDER BY value, rel_path) AS min_path,
       max(value) AS max_value, first(rel_path ORDER BY value DESC, rel_path) AS max_path
FROM (SELECT country_name, indicator_name, obs_year, rel_path, max(obs_value) AS value
      FROM ({CSV_UNION_BY_YEAR_SQL}) WHERE country_name NOTNULL AND indicator_name NOTNULL GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING count(DISTINCT value) > 1
"""


def csv_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values added, removed or changed by the latest version of each panel file."""
    return panel_files.diff_last_versions(_all_versions(spark, data_dir))


CSV_VERSION_DIFF_SQL = f"""
WITH {sql.parsed_files_ctes(sql.ALL_PANEL_FILES)}, {_YEAR_FIELDS},
aged AS (
    SELECT file_id, row_number() OVER (PARTITION BY rel_path ORDER BY fetched_at DESC, file_id DESC) AS age
    FROM files JOIN headers USING (file_id) WHERE {sql.HAS_LABELS}
    QUALIFY count(*) OVER (PARTITION BY rel_path) > 1),
sides AS (
    SELECT rel_path, country_name, indicator_name, obs_year,
           max(obs_value) FILTER (age = 2) AS old_value, max(obs_value) FILTER (age = 1) AS new_value
    FROM year_fields JOIN aged USING (file_id) WHERE country_name NOTNULL AND indicator_name NOTNULL GROUP BY ALL)
SELECT rel_path, country_name, indicator_name, obs_year,
       CASE WHEN old_value ISNULL THEN 'added' WHEN new_value ISNULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_value, new_value
FROM sides WHERE old_value IS DISTINCT FROM new_value
"""


def backfill_refined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an SCD Type 2 table of the values published by each 20-minute refresh and overwritten by the next."""
    history = published_history(read_table(spark, data_dir, "extracted_files"))
    return replace_table(history, scratch_folder(spark, "history"))


BACKFILL_REFINED_HISTORY_SQL = f"""
WITH {sql.trusted_records_ctes(sql.ALL_PANEL_FILES)},
spans AS (
    SELECT file_id,
           time_bucket(INTERVAL 20 MINUTES, fetched_at - INTERVAL 1 MICROSECOND) + INTERVAL 20 MINUTES AS start,
           lead(start) OVER (PARTITION BY rel_path ORDER BY fetched_at, file_id) AS stop
    FROM files WHERE file_text NOTNULL),
refreshes AS (SELECT start AS moment, lead(start) OVER (ORDER BY start) AS next_moment FROM spans GROUP BY start),
published AS (
    SELECT country_name, indicator_name, moment, next_moment, max({sql.ZERO_FILLED_MEAN}) AS avg_value
    FROM trusted JOIN spans USING (file_id) JOIN refreshes ON start <= moment AND (stop ISNULL OR moment < stop)
    WHERE country_name NOTNULL GROUP BY 1, 2, 3, 4),
marked AS (
    SELECT *, coalesce(lag(next_moment) OVER pair = moment AND lag(avg_value) OVER pair = avg_value, false) AS goes_on
    FROM published WINDOW pair AS (PARTITION BY country_name, indicator_name ORDER BY moment))
SELECT country_name AS country, indicator_name, min(moment) AS valid_from,
       last(next_moment ORDER BY moment) AS valid_to, avg_value
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY country_name, indicator_name ORDER BY moment) AS run
      FROM marked)
GROUP BY country_name, indicator_name, run, avg_value
"""
