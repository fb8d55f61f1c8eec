"""Data quality checks for issues in the raw panel and their impact on the refined zone."""

from pyspark.sql import DataFrame, SparkSession

from panelmart.jobs.conforming import conform_panel
from panelmart.operators import quality, series
from panelmart.operators.aliases import find_alias_groups
from panelmart.operators.cells import filter_indicators, to_series
from panelmart.operators.refining import slice_panel
from panelmart.plans import common_sql as sql
from panelmart.scratch import scratch_folder
from panelmart.sources.tables import read_panel, read_table
from panelmart.sources.zones import read_zone
from panelmart.study import (
    DECADE,
    INFANT_DEATHS,
    LIFE_TOTAL,
    PANEL_YEARS,
    POPULATION,
    STUDY,
    STUDY_INDICATORS,
    TRUSTED_YEARS,
)


def panel_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for one row per country and study indicator, reporting missing, duplicate and null-country rows."""
    return quality.key_violations(slice_panel(read_panel(spark, data_dir)))


PANEL_KEY_VIOLATIONS_SQL = f"""
WITH found AS (
    SELECT country_name, indicator_name, count(*) AS n_rows,
           count(DISTINCT [{sql.render_per_year('y{y}', TRUSTED_YEARS)}]) AS n_variants
    FROM raw_panel WHERE {sql.IS_STUDY_INDICATOR} GROUP BY 1, 2),
expected AS (
    SELECT country_name, unnest([{sql.names(STUDY_INDICATORS)}]) AS indicator_name
    FROM (SELECT DISTINCT country_name FROM found WHERE country_name NOTNULL))
SELECT country_name, indicator_name,
       CASE WHEN n_rows ISNULL THEN 'missing' WHEN n_variants = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
       coalesce(n_rows, 0) AS n_rows
FROM expected LEFT JOIN found USING (country_name, indicator_name) WHERE n_rows IS DISTINCT FROM 1
UNION ALL
SELECT NULL, indicator_name, 'no_country', n_rows FROM found WHERE country_name ISNULL
"""


def panel_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panel codes and names that do not match the country or indicator reference table."""
    panel = read_panel(spark, data_dir)
    mismatches = quality.label_mismatches(
        panel, read_table(spark, data_dir, "countries"), "country"
    )
    return mismatches.union(
        quality.label_mismatches(
            panel, read_table(spark, data_dir, "indicators"), "indicator"
        )
    )


PANEL_REFERENCE_CHECK_SQL = """
WITH checked AS (
    SELECT 'country' AS dimension, p.country_code AS panel_code, p.country_name AS panel_name,
           c.country_code AS listed_code, c.country_name AS listed_name
    FROM raw_panel p LEFT JOIN countries c ON p.country_code = c.country_code
    UNION ALL
    SELECT 'indicator', p.indicator_code, p.indicator_name, i.indicator_code, i.indicator_name
    FROM raw_panel p LEFT JOIN indicators i ON p.indicator_code = i.indicator_code)
SELECT dimension, panel_code, panel_name,
       CASE WHEN panel_code ISNULL THEN 'no_code' WHEN listed_code ISNULL THEN 'unknown_code'
            WHEN panel_name ISNULL THEN 'no_name' ELSE 'other_name' END AS problem,
       listed_name, count(*) AS n_rows
FROM checked WHERE (panel_name = listed_name) IS NOT TRUE GROUP BY ALL
"""


def zero_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zero in the refined matrix by cause, and flag false positives in the below-70 report."""
    return quality.explain_zeros(read_panel(spark, data_dir))


ZERO_FILL_AUDIT_SQL = f"""
WITH zeros AS (
    SELECT country_name, indicator_name, max(mean) = 0 AS true_zero, {sql.render_per_year('max(y{y}) AS y{y}', DECADE)}
    FROM (SELECT *, {sql.mean_of(DECADE)} AS mean FROM raw_panel WHERE country_name NOTNULL AND {sql.IS_STUDY_INDICATOR})
    GROUP BY 1, 2 HAVING max(coalesce(mean, 0)) = 0),
described AS (
    SELECT *, CAST(list_count([{sql.render_per_year('y{y}', DECADE)}]) AS INT) AS n_years,
           {sql.mean_of_present(DECADE)} AS avg_present
    FROM zeros)
SELECT country_name AS country, indicator_name,
       CASE WHEN true_zero THEN 'true_zero' WHEN n_years = 0 THEN 'no_data' ELSE 'gap' END AS cause,
       n_years, avg_present, (indicator_name = '{LIFE_TOTAL}' AND avg_present >= 70) IS TRUE AS false_alarm
FROM described
"""


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the raw to the refined zone, including rows dropped for a misspelt indicator."""
    return quality.count_row_outcomes(read_panel(spark, data_dir))


ZONE_RECONCILIATION_SQL = f"""
WITH fated AS (
    SELECT country_name, 1 AS one,
           CASE WHEN indicator_name ISNULL THEN 'no_indicator'
                WHEN NOT {sql.IS_STUDY_INDICATOR} THEN if(
                    {sql.normalize_text('indicator_name')} IN ({sql.names(STUDY_INDICATORS).lower()}),
                    'near_miss', 'other_indicator')
                WHEN country_name ISNULL THEN 'no_country'
                WHEN row_number() OVER (PARTITION BY country_name, indicator_name) = 1 THEN 'refined'
                ELSE 'repeat' END AS fate
    FROM raw_panel)
SELECT fate, count(one) AS n_rows, count(DISTINCT country_name) AS n_countries
FROM (SELECT unnest([{sql.names(quality.ROW_OUTCOMES)}]) AS fate) LEFT JOIN fated USING (fate) GROUP BY 1
"""


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly reporting coverage for each indicator in the reference table."""
    return quality.coverage(
        read_panel(spark, data_dir), read_table(spark, data_dir, "indicators")
    )


INDICATOR_COVERAGE_SQL = f"""
WITH {sql.REPORTS},
listed AS (SELECT indicator_code, count(DISTINCT country_code) AS n FROM raw_panel GROUP BY 1),
reporting AS (SELECT indicator_code, obs_year, count(DISTINCT country_code) AS n FROM reports GROUP BY 1, 2)
SELECT indicator_code, obs_year::INT AS obs_year, coalesce(listed.n, 0) AS n_listed,
       coalesce(reporting.n, 0) AS n_reporting, n_reporting / nullif(n_listed, 0) AS coverage
FROM (SELECT indicator_code, unnest(range(2000, 2025)) AS obs_year FROM indicators)
LEFT JOIN listed USING (indicator_code) LEFT JOIN reporting USING (indicator_code, obs_year)
"""


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each series, such as misplaced decimal points, using median absolute deviation."""
    return series.outliers(to_series(read_panel(spark, data_dir)))


VALUE_OUTLIERS_SQL = f"""
WITH {sql.cells()},
centred AS (
    SELECT *, median(obs_value) OVER own AS series_median FROM cells
    WINDOW own AS (PARTITION BY country_name, indicator_name) QUALIFY count(*) OVER own >= 8)
SELECT *, median(abs(obs_value - series_median)) OVER (PARTITION BY country_name, indicator_name) AS series_mad
FROM centred QUALIFY abs(obs_value - series_median) - 10 * series_mad > 0.000001
"""


def sex_total_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years in which a country's total life expectancy is not between the female and male values."""
    return quality.totals_outside_sex_range(read_panel(spark, data_dir))


SEX_TOTAL_CONSISTENCY_SQL = f"""
WITH {sql.cells()}
SELECT country_name, obs_year, f.obs_value AS life_female, m.obs_value AS life_male, t.obs_value AS life_total,
       if(life_total > life_male, 'above_both', 'below_both') AS problem
FROM cells f JOIN cells m USING (country_name, obs_year) JOIN cells t USING (country_name, obs_year)
WHERE f.indicator_name = '{STUDY["life_female"]}' AND m.indicator_name = '{STUDY["life_male"]}'
  AND t.indicator_name = '{LIFE_TOTAL}'
  AND t.obs_value NOT BETWEEN least(f.obs_value, m.obs_value) AND greatest(f.obs_value, m.obs_value)
"""


def member_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years in which population or infant deaths summed over direct child areas exceed the parent's by over 1%."""
    counts_df = filter_indicators(
        read_panel(spark, data_dir), [POPULATION, INFANT_DEATHS]
    )
    return quality.member_sum_violations(
        counts_df, read_table(spark, data_dir, "countries")
    )


MEMBER_SUM_CHECK_SQL = f"""
WITH {sql.cells('country_code')},
counted AS (
    SELECT * FROM cells JOIN countries USING (country_code)
    WHERE indicator_name IN ({sql.names([POPULATION, INFANT_DEATHS])})),
members AS (
    SELECT parent_code AS country_code, indicator_name, obs_year, sum(obs_value) AS members_value,
           count(*) AS n_members
    FROM counted WHERE parent_code <> counted.country_code GROUP BY 1, 2, 3)
SELECT country_code, indicator_name, obs_year, obs_value AS own_value, members_value, n_members
FROM counted JOIN members USING (country_code, indicator_name, obs_year)
WHERE members_value - obs_value > 0.01 * abs(obs_value)
"""


def country_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases that split one country across refined rows, linking them transitively by shared codes."""
    return find_alias_groups(read_panel(spark, data_dir))


COUNTRY_ALIAS_GROUPS_SQL = """
WITH RECURSIVE
uses AS (SELECT DISTINCT country_name AS name, country_code AS code FROM raw_panel WHERE country_name NOTNULL),
sizes AS (SELECT country_name AS name, count(*) AS n_rows FROM raw_panel WHERE country_name NOTNULL GROUP BY 1),
reach(country_name, name) AS (
    SELECT name, name FROM sizes
    UNION
    SELECT country_name, there.name FROM reach JOIN uses here USING (name) JOIN uses there USING (code))
SELECT country_name, first(name ORDER BY sizes.n_rows DESC, name) AS main_name,
       max(sizes.n_rows) FILTER (name = country_name) AS n_rows,
       count(DISTINCT name) AS n_names, count(DISTINCT code) AS n_codes
FROM reach JOIN sizes USING (name) JOIN uses USING (name) GROUP BY 1
"""


def conform_panel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform misspelt, missing and unknown labels to the reference tables, and return the stored panel."""
    folder = scratch_folder(spark, "conformed")
    reference_tables = [
        read_table(spark, data_dir, name) for name in ("countries", "indicators")
    ]
    conform_panel(
        read_panel(spark, data_dir),
        *reference_tables,
        f"{folder}/panel",
        f"{folder}/quarantine",
    )
    return read_zone(spark, f"{folder}/panel")


CONFORM_PANEL_LABELS_SQL = f"""
SELECT c.country_code, i.indicator_code, c.country_name, i.indicator_name,
       {sql.render_per_year('max(y{y}) AS y{y}', PANEL_YEARS)}, count(*) AS n_rows,
       count(*) FILTER ([p.country_code, p.indicator_code, p.country_name, p.indicator_name]
           IS DISTINCT FROM [c.country_code, i.indicator_code, c.country_name, i.indicator_name]) AS n_repaired
FROM (SELECT *, {sql.resolve_code('country', 'countries')} AS meant_country,
             {sql.resolve_code('indicator', 'indicators')} AS meant_indicator
      FROM raw_panel) p
JOIN countries c ON c.country_code = meant_country JOIN indicators i ON i.indicator_code = meant_indicator
GROUP BY 1, 2, 3, 4
"""
