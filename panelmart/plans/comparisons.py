"""Queries that compare sexes, countries, regions and indicators."""

from pyspark.sql import DataFrame, SparkSession

from panelmart.operators import comparisons, correlations
from panelmart.operators.cells import filter_indicators, to_series
from panelmart.operators.hierarchy import roll_up
from panelmart.operators.refining import series_means
from panelmart.plans import common_sql as sql
from panelmart.sources.tables import read_panel, read_table
from panelmart.study import DECADE, INFANT_DEATHS, LIFE_TOTAL, POPULATION, RATES


def gender_gap_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender gaps in mean life expectancy and adult mortality for each country."""
    return comparisons.gender_gaps(read_panel(spark, data_dir))


GENDER_GAP_BY_COUNTRY_SQL = f"""
SELECT country AS country_name, avg_life_female::DOUBLE - avg_life_male::DOUBLE AS life_gap,
       avg_mortality_male::DOUBLE - avg_mortality_female::DOUBLE AS mortality_gap,
       avg_mortality_male::DOUBLE / nullif(avg_mortality_female::DOUBLE, 0) AS mortality_ratio
FROM ({sql.matrix_of('raw_panel', sql.mean_of(DECADE))}) WHERE coalesce(life_gap, mortality_gap) NOTNULL
"""


def continent_income_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the study indicators by continent and income group, with all subtotals."""
    study_panel = filter_indicators(read_panel(spark, data_dir))
    return comparisons.group_cube(study_panel, read_table(spark, data_dir, "countries"))


CONTINENT_INCOME_CUBE_SQL = f"""
WITH {sql.decade_means('country_code')}
SELECT indicator_name, breakdown,
       if(breakdown IN ('both', 'continent'), coalesce(continent, '(unknown)'), '(all)') AS continent,
       if(breakdown IN ('both', 'income'), coalesce(income_group, '(unknown)'), '(all)') AS income_group,
       count(*) AS n_countries, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, avg_value::DOUBLE AS value, unnest(['both', 'continent', 'income', 'total']) AS breakdown
      FROM means JOIN countries USING (country_code) WHERE {sql.IS_STUDY_INDICATOR})
GROUP BY 1, 2, 3, 4
"""


def group_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cross-country variance explained by continent and by income group."""
    study_panel = filter_indicators(read_panel(spark, data_dir))
    return comparisons.variance_shares(
        study_panel, read_table(spark, data_dir, "countries")
    )


GROUP_VARIANCE_SHARES_SQL = f"""
WITH {sql.decade_means('country_code')},
members AS (
    SELECT indicator_name, avg_value::DOUBLE AS value, unnest(['continent', 'income_group']) AS attribute,
           unnest([coalesce(continent, '(unknown)'), coalesce(income_group, '(unknown)')]) AS label
    FROM means JOIN countries USING (country_code) WHERE {sql.IS_STUDY_INDICATOR})
SELECT indicator_name, attribute, count(DISTINCT label) AS n_groups, count(*) AS n_countries,
       var_pop(group_mean) / nullif(var_pop(value), 0) AS between_share
FROM (SELECT *, avg(value) OVER (PARTITION BY indicator_name, attribute, label) AS group_mean FROM members)
GROUP BY 1, 2
"""


def continent_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure convergence in life expectancy and mortality among each continent's countries over the decade."""
    rates = filter_indicators(read_panel(spark, data_dir), RATES.values())
    return comparisons.convergence(rates, read_table(spark, data_dir, "countries"))


CONTINENT_CONVERGENCE_SQL = f"""
WITH ends AS (
    SELECT country_code, indicator_name, max(y2013) AS a, max(y2022) AS b FROM raw_panel
    WHERE indicator_name IN ({sql.names(RATES.values())}) GROUP BY 1, 2 HAVING a NOTNULL AND b NOTNULL)
SELECT coalesce(continent, '(unknown)') AS continent, indicator_name, count(*) AS n_countries,
       avg(b - a) AS mean_change, stddev_pop(a) AS std_first, stddev_pop(b) AS std_last,
       if(count(DISTINCT a) > 1, covar_pop(a, b) / var_pop(a) - 1, NULL) AS slope,
       if(count(DISTINCT a) > 1 AND count(DISTINCT b) > 1, corr(a, b), NULL) AS persistence
FROM ends JOIN countries USING (country_code) GROUP BY 1, 2
"""


def weighted_continent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted life expectancy and adult mortality by continent, area type and year."""
    return comparisons.weighted_trends(
        read_panel(spark, data_dir), read_table(spark, data_dir, "countries")
    )


_PEOPLE = f"""people AS (
    SELECT country_code, obs_year, obs_value AS n_people FROM cells
    WHERE indicator_name = '{POPULATION}' AND obs_value > 0)"""

WEIGHTED_CONTINENT_TREND_SQL = f"""
WITH {sql.cells('country_code')}, {_PEOPLE}
SELECT coalesce(continent, '(unknown)') AS continent, coalesce(area_kind, '(unknown)') AS area_kind,
       indicator_name, obs_year, count(*) AS n_countries, sum(n_people) AS population,
       sum(obs_value * n_people) / population AS weighted_mean
FROM cells JOIN people USING (country_code, obs_year) JOIN countries USING (country_code)
WHERE indicator_name IN ({sql.names(RATES.values())}) GROUP BY 1, 2, 3, 4
"""


def infant_death_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's share and cumulative share of yearly infant deaths, and its rate per 100,000 people."""
    return comparisons.death_concentration(
        read_panel(spark, data_dir), read_table(spark, data_dir, "countries")
    )


INFANT_DEATH_BURDEN_SQL = f"""
WITH {sql.cells('country_code')}, {_PEOPLE},
burdens AS (
    SELECT country_code, obs_year, coalesce(area_kind, '(unknown)') AS area_kind, obs_value AS deaths
    FROM cells JOIN countries USING (country_code) WHERE indicator_name = '{INFANT_DEATHS}' AND obs_value > 0)
SELECT burdens.*, deaths / sum(deaths) OVER peers AS death_share,
       sum(deaths) OVER (peers ORDER BY deaths DESC) / sum(deaths) OVER peers AS running_share,
       deaths * 100000 / n_people AS per_100k
FROM burdens LEFT JOIN people USING (country_code, obs_year) WINDOW peers AS (PARTITION BY obs_year, area_kind)
"""


def country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their ten-year mean for each study indicator."""
    return comparisons.rank_countries(filter_indicators(read_panel(spark, data_dir)))


COUNTRY_RANKINGS_SQL = f"""
WITH {sql.decade_means()}
SELECT indicator_name, country_name, avg_value, rank() OVER (whole ORDER BY avg_value DESC) AS value_rank,
       count(*) OVER whole AS n_countries, (rank() OVER (whole ORDER BY avg_value) - 1) / n_countries AS share_below
FROM means WHERE {sql.IS_STUDY_INDICATOR} WINDOW whole AS (PARTITION BY indicator_name)
"""


def indicator_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten countries for each indicator and year."""
    return comparisons.top_and_bottom_n(to_series(read_panel(spark, data_dir)))


INDICATOR_EXTREMES_SQL = f"WITH {sql.cells()} " + " UNION ALL ".join(
    f"""SELECT indicator_name, obs_year, '{side}' AS side,
               CAST(row_number() OVER (PARTITION BY indicator_name, obs_year
                                       ORDER BY obs_value {direction}, country_name) AS INT) AS place,
               country_name, obs_value
        FROM cells QUALIFY place <= 10"""
    for side, direction in (("top", "DESC"), ("bottom", "ASC"))
)


def life_expectancy_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's Spearman rank correlation with life expectancy across countries."""
    return correlations.rank_correlations(
        series_means(read_panel(spark, data_dir)), LIFE_TOTAL
    )


LIFE_EXPECTANCY_CORRELATES_SQL = f"""
WITH {sql.decade_means()},
pairs AS (
    SELECT other.indicator_name, other.avg_value AS x, life.avg_value AS y
    FROM means other JOIN means life USING (country_name)
    WHERE life.indicator_name = '{LIFE_TOTAL}' AND other.indicator_name <> life.indicator_name),
ranks AS (
    SELECT indicator_name,
           rank() OVER (whole ORDER BY x) + count(*) OVER (whole ORDER BY x) AS x_rank,
           rank() OVER (whole ORDER BY y) + count(*) OVER (whole ORDER BY y) AS y_rank
    FROM pairs WINDOW whole AS (PARTITION BY indicator_name))
SELECT indicator_name, count(*) AS n_countries,
       if(count(DISTINCT x_rank) > 1 AND count(DISTINCT y_rank) > 1, corr(x_rank, y_rank), NULL) AS rank_correlation
FROM ranks GROUP BY 1 HAVING n_countries >= 10
"""


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations over all countries and years that have both values."""
    return correlations.pairwise_correlations(read_panel(spark, data_dir))


INDICATOR_CORRELATIONS_SQL = f"""
WITH {sql.cells()}
SELECT a.indicator_name AS indicator_a, b.indicator_name AS indicator_b, count(*) AS n_pairs,
       if(min(a.obs_value) < max(a.obs_value) AND min(b.obs_value) < max(b.obs_value),
          corr(a.obs_value, b.obs_value), NULL) AS correlation
FROM cells a JOIN cells b USING (country_name, obs_year)
WHERE a.indicator_name < b.indicator_name GROUP BY 1, 2 HAVING n_pairs >= 30
"""


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, year: int = DECADE[-1]
) -> DataFrame:
    """Roll up life expectancy statistics for the given year over all descendants of each area."""
    life_expectancy = filter_indicators(read_panel(spark, data_dir), [LIFE_TOTAL])
    values = to_series(life_expectancy, ["country_code"], range(year, year + 1))
    areas = read_table(spark, data_dir, "countries").select(
        "country_code", "parent_code"
    )
    summaries = roll_up(
        areas.join(values, "country_code", "left").toDF("area", "parent", "value")
    )
    return summaries.toDF(
        "country_code",
        "n_members",
        "n_levels",
        "n_reporting",
        "min_life",
        "max_life",
        "mean_life",
    )


HIERARCHY_ROLLUP_SQL = f"""
WITH RECURSIVE chains(member, area, visited) AS (
    SELECT country_code, parent_code, [country_code] FROM countries WHERE parent_code <> country_code
    UNION ALL
    SELECT member, parent_code, list_append(visited, area) FROM chains JOIN countries ON area = country_code
    WHERE parent_code <> area AND NOT list_contains(visited, parent_code)),
life AS (
    SELECT country_code AS member, max(y2022) AS value FROM raw_panel WHERE indicator_name = '{LIFE_TOTAL}' GROUP BY 1)
SELECT country_code, count(member) AS n_members, coalesce(max(len(visited)), 0)::INT AS n_levels,
       count(value) AS n_reporting, min(value) AS min_life, max(value) AS max_life, avg(value) AS mean_life
FROM countries LEFT JOIN chains ON area = country_code LEFT JOIN life USING (member) GROUP BY 1
"""
