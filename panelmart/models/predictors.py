"""Predict life expectancy and income group from indicators of living conditions.

Entire countries are held out for evaluation to avoid leakage, since a country's years are correlated.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    right,
)

from panelmart.functions.columns import string_array
from panelmart.functions.numbers import array_median, clip
from panelmart.models.scaling import standardize
from panelmart.operators.cells import (
    distinct_values,
    max_per_indicator,
    filter_indicators,
    to_observations,
    to_series_arrays,
    to_series,
    filter_not_null,
)
from panelmart.study import AREA_KEYS, DECADE, LIFE_TOTAL, LOW_LIFE_EXPECTANCY

# Clip features at this many standard deviations to limit the impact of outliers such as misplaced decimal points.
_MAX_Z_SCORE = 4


def is_held_out() -> Column:
    """Return whether a country is in the 20% holdout set excluded from all training: codes ending in 0 or 1."""
    return right("country_code", lit(1)).isin("0", "1")


def regress_indicator(
    panel: DataFrame,
    predictors: Sequence[str],
    target: str = LIFE_TOTAL,
    prior: float = LOW_LIFE_EXPECTANCY,
) -> DataFrame:
    """Predict the target by linear regression for every country and year with all predictors present.

    Returns `country_code`, `obs_year`, `held_out`, `actual` and `predicted`. If there are no training
    rows, every prediction falls back to `prior`.
    """
    features = _feature_columns(predictors)
    series = to_series(filter_indicators(panel, [*predictors, target]), AREA_KEYS)
    # Repartition by country while still in wide format to avoid shuffling the per-year rows.
    observations = to_observations(series.repartition("country_code"), AREA_KEYS)
    pivoted = _pivot_indicators(
        observations,
        ["country_code", "obs_year"],
        col("obs_value"),
        features | {"actual": target},
    )
    is_training = isnotnull("actual") & ~col("held_out")
    scaled, n_training = _with_z_scores(
        filter_not_null(pivoted, ["country_code", *features]),
        list(features),
        is_training,
    )
    predicted = lit(float(prior))
    if n_training:
        estimator = LinearRegression(solver="normal", regParam=1e-6)
        model = estimator.fit(
            _to_training_data(scaled.where(is_training), col("actual"))
        )
        predicted = _linear_predictor(model.coefficients.toArray(), model.intercept)
    return scaled.select(
        "country_code", "obs_year", "held_out", "actual", predicted.alias("predicted")
    )


def classify_income(
    panel: DataFrame, countries: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Predict each registered country's income group from the decade medians of its predictors.

    Returns `country_code`, `held_out`, `income_group` and `predicted_group`. The model is a
    multinomial logistic regression. The prediction is null only if there are no training rows.
    """
    features = _feature_columns(predictors)
    series = to_series(filter_indicators(panel, predictors), AREA_KEYS, DECADE)
    reported = to_series_arrays(series, AREA_KEYS, DECADE).where("size(amounts) > 0")
    medians = reported.withColumn("median", array_median(col("amounts")))
    pivoted = _pivot_indicators(medians, ["country_code"], col("median"), features)
    labeled = pivoted.join(
        countries.select("country_code", "income_group"), "country_code"
    )
    is_training = isnotnull("income_group") & ~col("held_out")
    scaled, _ = _with_z_scores(labeled, list(features), is_training)
    classes = distinct_values(scaled.where(is_training), "income_group")
    predicted_index = lit(0)
    if len(classes) > 1:
        label = array_position(string_array(classes), col("income_group")) - 1
        estimator = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4)
        model = estimator.fit(_to_training_data(scaled.where(is_training), label))
        margins = array(
            *map(
                _linear_predictor,
                model.coefficientMatrix.toArray(),
                model.interceptVector.toArray(),
            )
        )
        predicted_index = array_position(margins, array_max(margins)).cast("int") - 1
    predicted = get(string_array(classes), predicted_index)
    return scaled.select(
        "country_code", "held_out", "income_group", predicted.alias("predicted_group")
    )


def _feature_columns(indicators: Sequence[str]) -> dict[str, str]:
    return {f"x{i}": name for i, name in enumerate(indicators)}


def _pivot_indicators(
    df: DataFrame, keys: Sequence[str], value: Column, indicators: Mapping[str, str]
) -> DataFrame:
    """Group by `keys`, pivot each indicator's maximum value into its own column, and add `held_out`."""
    return df.groupBy(*keys).agg(
        *max_per_indicator(value, indicators), is_held_out().alias("held_out")
    )


def _with_z_scores(
    df: DataFrame, features: Sequence[str], is_training: Column
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame with a `scores` array of feature z-scores, and the training row count.

    Scaling statistics come from the training rows only. Missing or constant features get a z-score of 0.
    """
    df, z_scores, n_training = standardize(df, features, is_training)
    clipped = [
        clip(coalesce(score, lit(0.0)), -_MAX_Z_SCORE, _MAX_Z_SCORE)
        for score in z_scores
    ]
    return df.withColumn("scores", array(clipped or [lit(0.0)])), n_training


def _to_training_data(df: DataFrame, label: Column) -> DataFrame:
    return df.select(
        array_to_vector(col("scores")).alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_predictor(weights: Sequence[float], intercept: float) -> Column:
    """Express a fitted linear model as a Column, so it compiles with the query and no model is shipped to tasks."""
    terms = (get("scores", i) * float(weight) for i, weight in enumerate(weights))
    return sum(terms, lit(float(intercept)))
