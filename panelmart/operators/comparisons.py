"""Comparisons across countries and country groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    grouping_id,
    lit,
    pmod,
    regr_slope,
    row_number,
    sequence,
    sort_array,
    stddev_pop,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from panelmart.functions.columns import string_array
from panelmart.functions.numbers import correlation, has_multiple_values
from panelmart.operators.cells import (
    value_for_year,
    filter_indicators,
    to_observations,
    to_series,
    filter_not_null,
    year_array,
)
from panelmart.operators.joins import broadcast_if_small
from panelmart.operators.ordering import with_rank_counts
from panelmart.operators.refining import series_means, study_means
from panelmart.operators.stacking import unpivot_columns
from panelmart.study import (
    AREA_KEYS,
    DECADE,
    INFANT_DEATHS,
    PANEL_YEARS,
    POPULATION,
    RATES,
    STUDY,
    UNKNOWN,
    year_columns,
)

_SEX_SPECIFIC_INDICATORS = (
    "life_female",
    "life_male",
    "mortality_female",
    "mortality_male",
)
# With this many buckets per rank, only slightly more than `n` cells pass a pruning threshold.
_BUCKETS_PER_RANK = 4
_COUNTRY_SAMPLING_FACTOR = 8


def gender_gaps(panel: DataFrame) -> DataFrame:
    """Compute per-country gaps in life expectancy (female - male) and mortality (male - female) where data exists."""
    gaps = study_means(
        panel, {key: STUDY[key] for key in _SEX_SPECIFIC_INDICATORS}
    ).selectExpr(
        "country_name",
        "double(life_female) - life_male AS life_gap",
        "double(mortality_male) - mortality_female AS mortality_gap",
        "try_divide(double(mortality_male), mortality_female) AS mortality_ratio",
    )
    return gaps.where("life_gap IS NOT NULL OR mortality_gap IS NOT NULL")


def group_cube(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate each indicator's decade means by continent and income group, by each alone, and overall."""
    indicator = "indicator_name"
    continent = "continent"
    income = "income_group"
    means = _join_country_attributes(
        series_means(panel, keys=AREA_KEYS), countries, [continent, income]
    )
    # Ordered by `grouping_id`.
    breakdowns = {
        "both": [continent, income],
        "continent": [continent],
        "income": [income],
        "total": [],
    }
    value = col("avg_value").cast("double")
    cube = means.groupingSets(
        [[indicator, *dims] for dims in breakdowns.values()],
        indicator,
        continent,
        income,
    ).agg(
        get(string_array(breakdowns), grouping_id().cast("int")).alias("breakdown"),
        count("*").alias("n_countries"),
        avg(value).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return cube.fillna("(all)", [continent, income]).select(
        indicator,
        "breakdown",
        continent,
        income,
        "n_countries",
        "mean",
        "min_value",
        "max_value",
    )


def variance_shares(
    panel: DataFrame,
    countries: DataFrame,
    attributes: Sequence[str] = ("continent", "income_group"),
) -> DataFrame:
    """Compute the between-group share of variance in decade means for each indicator and attribute.

    A share near 1 means the attribute (e.g. continent) explains almost all the variance; near 0, almost
    none. The share is null if all countries have the same mean.
    """
    means = _join_country_attributes(
        series_means(panel, keys=AREA_KEYS), countries, attributes
    )
    memberships = unpivot_columns(
        means, ["indicator_name", "avg_value"], attributes, "string"
    )
    group_stats = memberships.groupBy(
        "indicator_name", col("name").alias("attribute"), "value"
    ).agg(
        count("*").alias("n"),
        avg("avg_value").alias("centre"),
        var_pop("avg_value").alias("spread"),
    )
    n, group_mean = col("n"), col("centre")
    ss_within = F.sum(n * col("spread"))
    ss_between = when(
        has_multiple_values(group_mean),
        F.sum(n * group_mean**2) - F.sum(n * group_mean) ** 2 / F.sum(n),
    ).otherwise(0.0)
    return group_stats.groupBy("indicator_name", "attribute").agg(
        count("*").alias("n_groups"),
        F.sum(n).alias("n_countries"),
        try_divide(ss_between, ss_between + ss_within).alias("between_share"),
    )


def convergence(
    panel: DataFrame, countries: DataFrame, years: range = DECADE
) -> DataFrame:
    """Measure convergence between countries for each continent and indicator.

    Only countries with values in both the first and last year are included. `slope` comes from
    regressing the change on the initial value; a negative slope means lagging countries are catching
    up. `std_first` and `std_last` show whether dispersion has also decreased, and `persistence` is the
    correlation between the two years.
    """
    endpoint_columns = year_columns([years[0], years[-1]])
    first, last = map(col, endpoint_columns)
    series = _join_country_attributes(
        filter_not_null(to_series(panel, AREA_KEYS, years), endpoint_columns),
        countries,
        ["continent"],
    )
    return series.groupBy("continent", "indicator_name").agg(
        count("*").alias("n_countries"),
        avg(last - first).alias("mean_change"),
        stddev_pop(first).alias("std_first"),
        stddev_pop(last).alias("std_last"),
        when(has_multiple_values(first), regr_slope(last - first, first)).alias(
            "slope"
        ),
        correlation(first, last).alias("persistence"),
    )


def weighted_trends(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute population-weighted rates by continent and year. Area kinds overlap, so they are grouped separately."""
    observations = _values_with_population(
        panel, list(RATES.values()), countries
    ).where("people > 0")
    return observations.groupBy(
        "continent", "area_kind", "indicator_name", "obs_year"
    ).agg(
        count("*").alias("n_countries"),
        F.sum("people").alias("population"),
        (F.sum(col("obs_value") * col("people")) / F.sum("people")).alias(
            "weighted_mean"
        ),
    )


def death_concentration(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each area's share of annual infant deaths within its area kind, and its deaths per 100,000 people."""
    observations = _values_with_population(panel, [INFANT_DEATHS], countries).where(
        "obs_value > 0"
    )
    deaths = observations.selectExpr(
        "country_code",
        "obs_year",
        "area_kind",
        "obs_value AS deaths",
        "if(people > 0, obs_value * 100000 / people, NULL) AS per_100k",
    )
    return with_rank_counts(
        deaths, ["obs_year", "area_kind"], "deaths", "country_code", weight="deaths"
    ).selectExpr(
        "country_code",
        "obs_year",
        "area_kind",
        "deaths",
        "deaths / total AS death_share",
        "least((above + tied) / total, 1D) AS running_share",
        "per_100k",
    )


def rank_countries(panel: DataFrame) -> DataFrame:
    """Rank countries by descending decade mean for each indicator. Ties share a rank."""
    return with_rank_counts(
        series_means(panel), ["indicator_name"], "avg_value", "country_name"
    ).selectExpr(
        "indicator_name",
        "country_name",
        "avg_value",
        "above + 1 AS value_rank",
        "total AS n_countries",
        "(total - above - tied) / total AS share_below",
    )


def top_and_bottom_n(series: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom `n` countries per indicator and year, breaking ties by ascending name.

    Ranking requires a sort, so cells that cannot be in the top or bottom `n` are pruned first. Spark
    then applies the rank limit within each task before the shuffle, which handles large groups of ties.
    """
    with_thresholds = series.join(
        broadcast_if_small(_pruning_thresholds(series, n)), "indicator_name", "left"
    )
    value = col("obs_value")
    year = col("obs_year")
    is_prunable = (value_for_year("bottom_bars", year) < value) & (
        value < value_for_year("top_bars", year)
    )
    candidates = to_observations(
        with_thresholds, ["indicator_name", "country_name", "top_bars", "bottom_bars"]
    ).where(~is_prunable.eqNullSafe(True))
    rank_window = Window.partitionBy("obs_year", "indicator_name", "side").orderBy(
        when(col("side") == "top", -value).otherwise(value), "country_name"
    )
    return (
        candidates.withColumn("side", explode(string_array(["top", "bottom"])))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= n)
        .select(
            "indicator_name", "obs_year", "side", "place", "country_name", "obs_value"
        )
    )


def _pruning_thresholds(series: DataFrame, n: int) -> DataFrame:
    """Compute top and bottom thresholds per indicator and year, each with at least `n` countries at or beyond it.

    Countries are hashed into a fixed number of buckets. Bucket maxima come from distinct countries, so
    the n-th largest is a valid top threshold. It is null if fewer than `n` buckets have a value.
    Any subset of countries gives valid thresholds, so only a sample is used. This leaves a few more
    candidates, but avoids materializing the series or shuffling all of them twice.
    """
    columns = year_columns()
    bucket = pmod(xxhash64("country_name"), _BUCKETS_PER_RANK * n)
    sampled = series.where(pmod(F.hash("country_name"), _COUNTRY_SAMPLING_FACTOR) == 0)
    bucket_extrema = sampled.groupBy("indicator_name", bucket).agg(
        array(*map(F.max, columns)).alias("highs"),
        array(*map(F.min, columns)).alias("lows"),
    )

    def yearly_thresholds(extrema_column: str, ascending: bool) -> Column:
        def threshold_at(year_index: Column) -> Column:
            values = array_compact(
                transform(
                    collect_list(extrema_column), lambda extrema: extrema[year_index]
                )
            )
            return get(sort_array(values, ascending), n - 1)

        return transform(sequence(lit(0), lit(len(PANEL_YEARS) - 1)), threshold_at)

    return bucket_extrema.groupBy("indicator_name").agg(
        yearly_thresholds("highs", ascending=False).alias("top_bars"),
        yearly_thresholds("lows", ascending=True).alias("bottom_bars"),
    )


def _join_country_attributes(
    df: DataFrame, countries: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Inner join `attributes` from the country reference table, filling null attributes with '(unknown)'."""
    return df.join(
        countries.select("country_code", *attributes).fillna(UNKNOWN, list(attributes)),
        "country_code",
    )


def _values_with_population(
    panel: DataFrame, indicators: list[str], countries: DataFrame
) -> DataFrame:
    """Return yearly indicator values for areas in `countries`, with area kind, continent and population (`people`).

    Joins run in wide format, where a series is one row rather than 25.
    """
    series = to_series(filter_indicators(panel, indicators), AREA_KEYS)
    population = to_series(filter_indicators(panel, [POPULATION]), ["country_code"])
    joined = series.join(
        population.select("country_code", year_array().alias("people")),
        "country_code",
        "left",
    )
    enriched = _join_country_attributes(joined, countries, ["continent", "area_kind"])
    observations = to_observations(
        enriched, [*AREA_KEYS, "continent", "area_kind", "people"]
    )
    return observations.withColumn("people", value_for_year("people", col("obs_year")))
