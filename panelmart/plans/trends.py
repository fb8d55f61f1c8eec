"""Time series and trend queries over the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelmart.operators import series
from panelmart.operators.cells import filter_indicators, to_series
from panelmart.operators.refining import rolling_means
from panelmart.plans import common_sql as sql
from panelmart.sources.tables import read_panel
from panelmart.study import DECADE, LIFE_TOTAL, LOW_LIFE_EXPECTANCY, PANEL_YEARS

_WINDOW_ENDS = PANEL_YEARS[len(DECADE) - 1 :]


def latest_available_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per country and indicator, and its lag behind the indicator's latest year."""
    return series.latest_values(read_panel(spark, data_dir))


LATEST_AVAILABLE_VALUES_SQL = f"""
WITH {sql.cells()}
SELECT country_name, indicator_name, max(obs_year) AS latest_year, arg_max(obs_value, obs_year) AS latest_value,
       max(latest_year) OVER (PARTITION BY indicator_name) - latest_year AS years_behind
FROM cells GROUP BY 1, 2
"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's change in the study indicators between consecutive calendar years."""
    return series.yearly_changes(
        to_series(filter_indicators(read_panel(spark, data_dir)))
    )


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {sql.cells()}
SELECT country_name, indicator_name, later.obs_year, later.obs_value,
       later.obs_value - earlier.obs_value AS abs_change, abs_change / nullif(abs(earlier.obs_value), 0) AS rel_change
FROM cells later JOIN cells earlier USING (country_name, indicator_name)
WHERE later.obs_year = earlier.obs_year + 1 AND {sql.IS_STUDY_INDICATOR}
"""


def rolling_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refined zone's ten-year mean for every rolling window that the panel covers."""
    return rolling_means(
        filter_indicators(read_panel(spark, data_dir)), _WINDOW_ENDS, len(DECADE)
    )


ROLLING_DECADE_MEANS_SQL = f"""
SELECT country_name, indicator_name, last_year, max(coalesce(mean, 0::FLOAT)) AS avg_value, count(mean) > 0 AS complete
FROM (SELECT country_name, indicator_name, unnest({list(_WINDOW_ENDS)}) AS last_year,
             unnest([{", ".join(sql.mean_of(range(end - 9, end + 1)) for end in _WINDOW_ENDS)}]) AS mean
      FROM raw_panel WHERE country_name NOTNULL AND {sql.IS_STUDY_INDICATOR})
GROUP BY 1, 2, 3
"""


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linearly interpolated values for the missing years within each series."""
    return series.interpolate(to_series(read_panel(spark, data_dir)))


INTERPOLATE_GAPS_SQL = f"""
WITH {sql.cells()},
spans AS (
    SELECT country_name, indicator_name, obs_year AS year_before, obs_value AS value_before,
           lead(obs_year) OVER own AS year_after, lead(obs_value) OVER own AS value_after
    FROM cells WINDOW own AS (PARTITION BY country_name, indicator_name ORDER BY obs_year))
SELECT country_name, indicator_name, obs_year::INT AS obs_year, year_before, year_after,
       (value_before * (year_after - obs_year) + value_after * (obs_year - year_before))
           / (year_after - year_before) AS filled_value
FROM (SELECT *, unnest(range(year_before + 1, year_after)) AS obs_year FROM spans)
"""


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series, and flag whether it has any variation to chart."""
    return series.linear_trends(to_series(read_panel(spark, data_dir)))


SERIES_TRENDS_SQL = f"""
WITH {sql.cells()}
SELECT country_name, indicator_name, count(*)::INT AS n_years, count(DISTINCT obs_value) > 1 AS has_variation,
       if(has_variation, regr_slope(obs_value, obs_year), 0) AS slope,
       if(has_variation, corr(obs_value, obs_year) ^ 2, NULL) AS r_squared
FROM cells GROUP BY 1, 2 HAVING n_years >= 2
"""


def low_life_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive years in which a country's life expectancy was below 70, and why each ended."""
    life_expectancy = to_series(
        filter_indicators(read_panel(spark, data_dir), [LIFE_TOTAL])
    )
    end_reason = when(col("recovered"), f"reached_{LOW_LIFE_EXPECTANCY}").otherwise(
        "no_data"
    )
    runs = series.runs_below_threshold(life_expectancy, LOW_LIFE_EXPECTANCY)
    return runs.select(
        "country_name",
        "first_year",
        "last_year",
        "min_value",
        end_reason.alias("ending"),
    )


LOW_LIFE_SPELLS_SQL = f"""
WITH {sql.cells()},
life AS (SELECT * FROM cells WHERE indicator_name = '{LIFE_TOTAL}'),
spells AS (
    SELECT country_name, min(obs_year) AS first_year, max(obs_year) AS last_year, min(obs_value) AS min_value
    FROM (SELECT *, obs_year - row_number() OVER (PARTITION BY country_name ORDER BY obs_year) AS spell
          FROM life WHERE obs_value < 70)
    GROUP BY country_name, spell)
SELECT spells.*, if(obs_year NOTNULL, 'reached_70', 'no_data') AS ending
FROM spells LEFT JOIN life ON life.country_name = spells.country_name AND obs_year = last_year + 1
"""
