"""ML queries over the panel. Predictive models also return held-out actuals so their error can be evaluated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmart.models import predictors, profiles
from panelmart.models.breaks import detect_level_breaks
from panelmart.models.effects import fit_adjusted_trends
from panelmart.models.forecasting import forecast
from panelmart.models.imputation import impute
from panelmart.operators.cells import filter_indicators, to_series
from panelmart.operators.refining import indicator_names
from panelmart.sources.tables import read_panel, read_table
from panelmart.study import LIVING_CONDITIONS, RATES


def _living_conditions(spark: SparkSession, data_dir: str) -> list[str]:
    return indicator_names(
        read_table(spark, data_dir, "indicators").where(
            col("topic") == LIVING_CONDITIONS
        )
    )


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by life expectancy and adult mortality."""
    return profiles.find_nearest_neighbours(
        profiles.build_health_profiles(read_panel(spark, data_dir))
    )


def health_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by life expectancy and adult mortality."""
    return profiles.cluster_profiles(
        profiles.build_health_profiles(read_panel(spark, data_dir))
    )


def health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country on the first principal component of life expectancy and adult mortality."""
    return profiles.first_principal_component(
        profiles.build_health_profiles(read_panel(spark, data_dir))
    )


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit global trends in life expectancy and adult mortality, adjusted for which countries report."""
    return fit_adjusted_trends(
        to_series(filter_indicators(read_panel(spark, data_dir), RATES.values()))
    )


def life_expectancy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict life expectancy from living conditions, including where it is not reported."""
    return predictors.regress_indicator(
        read_panel(spark, data_dir), _living_conditions(spark, data_dir)
    )


def income_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's income group from living conditions, including for unlabelled countries."""
    countries = read_table(spark, data_dir, "countries")
    return predictors.classify_income(
        read_panel(spark, data_dir), countries, _living_conditions(spark, data_dir)
    )


def forecast_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each study series for 2023, which many countries have not reported yet."""
    return forecast(to_series(filter_indicators(read_panel(spark, data_dir))))


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing years that cause zero-filled refined means, masking 2014 and 2021 for held-out countries."""
    return impute(
        read_panel(spark, data_dir),
        held_out=predictors.is_held_out(),
        hidden_years=(2014, 2021),
    )


def series_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the years with a level shift in each series, and flag shifts that the decade mean spans."""
    return detect_level_breaks(to_series(read_panel(spark, data_dir)))
