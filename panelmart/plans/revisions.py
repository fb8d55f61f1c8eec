"""Queries that apply published revisions and track their history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmart.functions.columns import moment
from panelmart.jobs.revising import RevisedMeans, RevisedPanel
from panelmart.operators.batches import split_into_batches
from panelmart.operators.cells import filter_indicators
from panelmart.operators.joins import filter_by_allowlist
from panelmart.operators.revisions import means_as_of, value_history
from panelmart.plans import common_sql as sql
from panelmart.scratch import scratch_folder
from panelmart.sources.tables import read_panel, read_table
from panelmart.sources.zones import replace_table
from panelmart.study import DECADE, PANEL_YEARS


def _read_study_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, filtered to the study indicators' codes from the indicator reference table."""
    codes = filter_indicators(read_table(spark, data_dir, "indicators")).select(
        "indicator_code"
    )
    return filter_by_allowlist(read_table(spark, data_dir, table), codes)


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide panel, upsert batches of revisions in arrival order, and return the table."""
    panel = RevisedPanel(spark, scratch_folder(spark, "revised"))
    panel.initialize(read_panel(spark, data_dir))
    for revisions in split_into_batches(
        read_table(spark, data_dir, "cell_revisions"), col("received_at")
    ):
        panel.merge(revisions)
    return panel.read()


MERGE_REVISIONS_SQL = f"WITH {sql.revised_panel(PANEL_YEARS)} SELECT * FROM revised"


def incremental_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the study indicators' means, update only those affected by revisions, and return the changes."""
    means = RevisedMeans(spark, scratch_folder(spark, "means"))
    means.initialize(_read_study_rows(spark, data_dir, "raw_panel"))
    return means.apply(_read_study_rows(spark, data_dir, "cell_revisions"))


INCREMENTAL_REFINE_SQL = f"""
WITH {sql.revised_panel(DECADE)}
SELECT country_code, indicator_code, old_avg, new_avg
FROM (SELECT country_code, indicator_code, {sql.ZERO_FILLED_MEAN} AS new_avg FROM revised)
LEFT JOIN (SELECT country_code, indicator_code, {sql.ZERO_FILLED_MEAN} AS old_avg FROM unrevised)
    USING (country_code, indicator_code)
JOIN indicators USING (indicator_code)
WHERE {sql.IS_STUDY_INDICATOR} AND old_avg IS DISTINCT FROM new_avg
"""


def decade_means_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Compute point-in-time means of the study indicators, applying only the revisions received by `time`."""
    panel = _read_study_rows(spark, data_dir, "raw_panel")
    revisions = _read_study_rows(spark, data_dir, "cell_revisions")
    return means_as_of(panel, revisions, moment(time))


DECADE_MEANS_AS_OF_SQL = f"""
WITH received AS (SELECT * FROM cell_revisions WHERE received_at <= '2025-03-15'),
{sql.revised_panel(DECADE, 'received')}
SELECT country_code, indicator_code, {sql.ZERO_FILLED_MEAN} AS avg_value, n_revised
FROM revised JOIN indicators USING (indicator_code) WHERE {sql.IS_STUDY_INDICATOR}
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each revised cell's versions with validity intervals (SCD Type 2), so past figures can be reproduced."""
    history = value_history(read_table(spark, data_dir, "cell_revisions"))
    return replace_table(history, scratch_folder(spark, "history"))


REVISION_HISTORY_SQL = """
WITH kept AS (
    SELECT * FROM cell_revisions WHERE country_code NOTNULL AND indicator_code NOTNULL AND obs_year NOTNULL
    QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, obs_year, published_at
                               ORDER BY revision_id DESC) = 1),
starts AS (
    SELECT * FROM kept WINDOW cell AS (PARTITION BY country_code, indicator_code, obs_year ORDER BY published_at)
    QUALIFY row_number() OVER cell = 1 OR lag(new_value) OVER cell IS DISTINCT FROM new_value)
SELECT country_code, indicator_code, obs_year, CAST(row_number() OVER cell AS INT) AS version_no, revision_id,
       new_value AS obs_value, published_at AS valid_from, lead(published_at) OVER cell AS valid_to
FROM starts WINDOW cell AS (PARTITION BY country_code, indicator_code, obs_year ORDER BY published_at)
"""
