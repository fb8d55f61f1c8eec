"""Backfills for the streaming jobs. Each replays a full table through its job in several batches."""

from pyspark.sql import DataFrame, SparkSession

from panelmart.plans import common_sql as sql
from panelmart.scratch import scratch_folder
from panelmart.sources.tables import read_table
from panelmart.streaming.counters import RequestOutcomes, RevisionWindows
from panelmart.streaming.files import LiveRefresh, TrustedHistory
from panelmart.streaming.job import StreamJob
from panelmart.streaming.panel import LiveMatrix
from panelmart.streaming.revisions import LatestCells, ThresholdAlerts
from panelmart.study import LIFE_TOTAL


def _backfill(kind: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    job = kind.open(spark, scratch_folder(spark, "stream"), data_dir)
    return job.backfill(read_table(spark, data_dir, kind.input_table))


def stream_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel files as they arrive, appending each version's records to the trusted history exactly once."""
    return _backfill(TrustedHistory, spark, data_dir)


STREAM_CLEAN_FILES_SQL = (
    f"WITH {sql.trusted_records_ctes(sql.ALL_PANEL_FILES)} SELECT * FROM trusted"
)


def stream_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the refined matrix as downloads replace files."""
    return _backfill(LiveRefresh, spark, data_dir)


STREAM_FULL_REFRESH_SQL = (
    f"WITH {sql.trusted_records_ctes()} {sql.matrix_of('trusted')}"
)


def stream_refined_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the refined matrix as panel rows arrive."""
    return _backfill(LiveMatrix, spark, data_dir)


STREAM_REFINED_MATRIX_SQL = sql.matrix_of("raw_panel")


def stream_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of every revised cell, handling late and duplicate revisions."""
    return _backfill(LatestCells, spark, data_dir)


STREAM_LATEST_CELLS_SQL = """
SELECT country_code, indicator_code, obs_year, new_value AS obs_value, revision_id, published_at
FROM cell_revisions WHERE country_code NOTNULL AND indicator_code NOTNULL AND obs_year NOTNULL
QUALIFY new_value NOTNULL AND row_number() OVER (
    PARTITION BY country_code, indicator_code, obs_year ORDER BY published_at DESC, revision_id DESC) = 1
"""


def stream_revision_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per topic in 20-minute tumbling windows."""
    return _backfill(RevisionWindows, spark, data_dir)


STREAM_REVISION_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 20 MINUTES, published_at) AS window_start, coalesce(topic, '(unknown)') AS topic,
       count(*) AS n_revisions, count(*) FILTER (new_value ISNULL) AS n_withdrawn,
       count(*) FILTER (received_at > published_at + INTERVAL 20 MINUTES) AS n_late
FROM (SELECT DISTINCT * FROM cell_revisions) LEFT JOIN indicators USING (indicator_code) GROUP BY 1, 2
"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a revision moves a country's life expectancy for a year across the threshold of 70."""
    return _backfill(ThresholdAlerts, spark, data_dir)


STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {sql.cells('country_code', 'indicator_code')},
arrivals AS (
    SELECT DISTINCT cell_revisions.* FROM cell_revisions JOIN indicators USING (indicator_code)
    WHERE indicator_name = '{LIFE_TOTAL}' AND country_code NOTNULL AND obs_year BETWEEN 2000 AND 2024),
applied AS (
    SELECT * FROM arrivals a WHERE NOT EXISTS (
        SELECT 1 FROM arrivals b
        WHERE b.country_code = a.country_code AND b.indicator_code = a.indicator_code AND b.obs_year = a.obs_year
          AND (b.received_at, b.revision_id) < (a.received_at, a.revision_id)
          AND (b.published_at, b.revision_id) > (a.published_at, a.revision_id)))
SELECT revision_id, country_code, obs_year,
       if(row_number() OVER cell = 1, obs_value, lag(new_value) OVER cell) AS old_value, new_value,
       if(new_value < 70, 'fell_below', 'reached_70') AS direction
FROM applied LEFT JOIN cells USING (country_code, indicator_code, obs_year)
WINDOW cell AS (PARTITION BY country_code, indicator_code, obs_year ORDER BY received_at, revision_id)
QUALIFY (old_value < 70) <> (new_value < 70)
"""


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct callers per hour for each measure and each type of invalid measure name."""
    return _backfill(RequestOutcomes, spark, data_dir)


STREAM_REQUEST_OUTCOMES_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour_start,
       CASE WHEN coalesce(column_param, '') = '' THEN 'missing'
            WHEN {sql.normalize_text('column_param')} = 'country' THEN 'key_column'
            ELSE coalesce(measure, 'not_found') END AS outcome,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT caller_id) AS n_callers
FROM measure_requests
LEFT JOIN (SELECT unnest([{sql.MEASURE_NAMES}]) AS measure)
    ON lower(measure) = {sql.normalize_text('column_param')}
WHERE route = '/all-countries-data-column' GROUP BY 1, 2
"""
