"""Data quality checks for the raw panel and reconciliation reports for the refined zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    getbit,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    sequence,
    struct,
    when,
)

from panelmart.functions.columns import string_array
from panelmart.functions.means import (
    complete_mean,
    count_present,
    present_mean,
    zero_filled_mean,
)
from panelmart.functions.text import fold_name, fold_name_column
from panelmart.operators.cells import (
    max_per_indicator,
    value_for_year,
    filter_indicators,
    to_observations,
    to_series,
    filter_not_null,
)
from panelmart.operators.joins import join_lookup
from panelmart.study import (
    AREA_KEYS,
    CODE_KEYS,
    NAME_KEYS,
    DECADE,
    LIFE_TOTAL,
    LOW_LIFE_EXPECTANCY,
    PANEL_YEARS,
    STUDY,
    STUDY_INDICATORS,
    year_columns,
)

ROW_OUTCOMES = (
    "no_indicator",
    "near_miss",
    "other_indicator",
    "no_country",
    "refined",
    "repeat",
)


def key_violations(
    trusted: DataFrame, indicators: Sequence[str] = STUDY_INDICATORS
) -> DataFrame:
    """Find (country, indicator) keys that do not have exactly one row in the trusted panel.

    A key is 'missing', 'repeated' (exact duplicates) or 'conflicting'. Rows with a null country are
    counted per indicator as 'no_country'.
    """
    distinct_rows = (
        filter_indicators(trusted, indicators)
        .groupBy(trusted.columns)
        .agg(count("*").alias("copies"))
    )
    # Give each country one array element per indicator to detect missing keys without a join.
    indicator_counts = [
        when(col("indicator_name") == name, col("copies")) for name in indicators
    ]
    country_counts = distinct_rows.groupBy("country_name").agg(
        array(*map(F.sum, indicator_counts)).alias("rows"),
        array(*map(count, indicator_counts)).alias("variants"),
    )
    key_counts = country_counts.select(
        "*", posexplode(string_array(indicators)).alias("place", "indicator_name")
    )
    n_rows = coalesce(get("rows", "place"), lit(0))
    has_country = isnotnull("country_name")
    problem = (
        when(~has_country, "no_country")
        .when(n_rows == 0, "missing")
        .when(get("variants", "place") == 1, "repeated")
        .otherwise("conflicting")
    )
    n_expected = has_country.cast("int")
    return key_counts.where(n_rows != n_expected).select(
        *NAME_KEYS, problem.alias("problem"), n_rows.alias("n_rows")
    )


def label_mismatches(
    panel: DataFrame, reference: DataFrame, dimension: str
) -> DataFrame:
    """Find codes and names of a dimension ('country' or 'indicator') that do not match its reference table.

    Rows are aggregated before the join, so each distinct label is looked up only once.
    """
    label_cols = [f"{dimension}_code", f"{dimension}_name"]
    label_counts = (
        panel.groupBy(label_cols).count().toDF("panel_code", "panel_name", "n_rows")
    )
    lookup = (
        reference.select(label_cols)
        .toDF("panel_code", "listed_name")
        .withColumn("is_listed", lit(True))
    )
    problem = (
        when(isnull("panel_code"), "no_code")
        .when(isnull("is_listed"), "unknown_code")
        .when(isnull("panel_name"), "no_name")
        .when(~equal_null("panel_name", "listed_name"), "other_name")
    )
    return (
        join_lookup(label_counts, lookup, ["panel_code"], ["panel_name"], "left")
        .withColumn("problem", problem)
        .where("problem IS NOT NULL")
        .select(
            lit(dimension).alias("dimension"),
            "panel_code",
            "panel_name",
            "problem",
            "listed_name",
            "n_rows",
        )
    )


def explain_zeros(
    panel: DataFrame, threshold: float = LOW_LIFE_EXPECTANCY
) -> DataFrame:
    """Classify the cause of each zero in the refined matrix and flag false low life expectancy alerts."""
    by_series = filter_not_null(filter_indicators(panel), NAME_KEYS).groupBy(*NAME_KEYS)
    series = by_series.agg(
        F.max(zero_filled_mean()).alias("refined"),
        bool_or(complete_mean().eqNullSafe(0)).alias("true_zero"),
        *(F.max(column).alias(column) for column in year_columns(DECADE)),
    )
    zeros = series.where("refined = 0").withColumns(
        {"n_years": count_present(), "avg_present": present_mean()}
    )
    cause = (
        when(col("true_zero"), "true_zero")
        .when(col("n_years") == 0, "no_data")
        .otherwise("gap")
    )
    is_false_alarm = (col("indicator_name") == LIFE_TOTAL) & (
        col("avg_present") >= threshold
    )
    return zeros.select(
        col("country_name").alias("country"),
        "indicator_name",
        cause.alias("cause"),
        "n_years",
        "avg_present",
        coalesce(is_false_alarm, lit(False)).alias("false_alarm"),
    )


def count_row_outcomes(
    panel: DataFrame, indicators: Sequence[str] = STUDY_INDICATORS
) -> DataFrame:
    """Count the raw rows and countries for each raw-to-refined outcome in `ROW_OUTCOMES`."""
    indicator = col("indicator_name")
    has_country = isnotnull("country_name")
    drop_reason = (
        when(indicator.isNull(), "no_indicator")
        .when(indicator.isin(list(indicators)), when(~has_country, "no_country"))
        .when(
            fold_name_column(indicator).isin(list(map(fold_name, indicators))),
            "near_miss",
        )
        .otherwise("other_indicator")
    )
    is_retained = isnull("lost_as")
    n_refined = sum(
        (
            bool_or(is_retained & (indicator == name)).cast("bigint")
            for name in indicators
        ),
        lit(0),
    )
    by_country = panel.withColumn("lost_as", drop_reason).groupBy("country_name")
    country_counts = by_country.agg(
        *(
            count_if(col("lost_as") == outcome).alias(outcome)
            for outcome in ROW_OUTCOMES[:-2]
        ),
        n_refined.alias("refined"),
        (count_if(is_retained) - n_refined).alias("repeat"),
    )

    def summarize_outcome(outcome: str) -> Column:
        return struct(
            lit(outcome).alias("fate"),
            coalesce(F.sum(outcome), lit(0)).alias("n_rows"),
            count_if((col(outcome) > 0) & has_country).alias("n_countries"),
        )

    return country_counts.agg(
        array(*map(summarize_outcome, ROW_OUTCOMES)).alias("fates")
    ).select(inline_outer("fates"))


def coverage(
    panel: DataFrame, catalogue: DataFrame, years: range = PANEL_YEARS
) -> DataFrame:
    """For each catalogued indicator and year, compute the fraction of its countries with a non-null value."""
    # Encode each series' non-null years as a bitmask to reduce shuffle size.
    year_bits = [
        when(isnull(column), 0).otherwise(1 << index)
        for index, column in enumerate(year_columns(years))
    ]
    series = (
        filter_not_null(panel, CODE_KEYS)
        .groupBy(*CODE_KEYS)
        .agg(bit_or(sum(year_bits)).alias("reported"))
    )
    counts = series.groupBy("indicator_code").agg(
        count("*").alias("n_listed"),
        array(
            *(F.sum(getbit("reported", lit(index))) for index in range(len(years)))
        ).alias("per_year"),
    )
    catalogue_counts = catalogue.select("indicator_code").join(
        counts, "indicator_code", "left"
    )
    n_reporting = value_for_year("per_year", col("obs_year"), years)
    return catalogue_counts.withColumn(
        "obs_year", explode(sequence(lit(years[0]), lit(years[-1])))
    ).select(
        "indicator_code",
        "obs_year",
        coalesce("n_listed", lit(0)).alias("n_listed"),
        coalesce(n_reporting, lit(0)).alias("n_reporting"),
        (n_reporting / col("n_listed")).alias("coverage"),
    )


def totals_outside_sex_range(panel: DataFrame) -> DataFrame:
    """Find years in which a country's total life expectancy is above or below both the female and male values."""
    life_indicators = {
        short_name: STUDY[short_name]
        for short_name in ("life_female", "life_male", "life_total")
    }
    # Repartition by country before unpivoting to avoid shuffling one row per year.
    values = to_observations(
        to_series(filter_indicators(panel, life_indicators.values())).repartition(
            "country_name"
        )
    )
    pivoted = values.groupBy("country_name", "obs_year").agg(
        *max_per_indicator(col("obs_value"), life_indicators)
    )
    female, male, total = map(col, life_indicators)
    is_above = (total > female) & (total > male)
    is_below = (total < female) & (total < male)
    problem = when(is_above, "above_both").when(is_below, "below_both")
    return pivoted.withColumn("problem", problem).where("problem IS NOT NULL")


def member_sum_violations(
    panel: DataFrame, countries: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find cells where the sum of an area's direct members exceeds its value by more than the relative `tolerance`.

    This is always an error for population counts, even if some members have no data. A sum below
    the area's value is inconclusive and is not reported.
    """
    series = to_series(panel, AREA_KEYS).join(
        countries.select("country_code", "parent_code"), "country_code"
    )
    # Emit each value for both its own area and its parent to avoid a self-join.
    area_codes = array("country_code", nullif("parent_code", "country_code"))
    area_series = series.select(
        "*", posexplode(area_codes).alias("links", "area")
    ).where("area IS NOT NULL")
    own_value, member_value = (
        when(col("links") == depth, col("obs_value")) for depth in (0, 1)
    )
    values = to_observations(area_series, ["area", "indicator_name", "links"])
    cells = values.groupBy(
        col("area").alias("country_code"), "indicator_name", "obs_year"
    ).agg(
        F.max(own_value).alias("own_value"),
        F.sum(member_value).alias("members_value"),
        count(member_value).alias("n_members"),
    )
    return cells.where(
        col("members_value") - col("own_value") > tolerance * F.abs("own_value")
    )
