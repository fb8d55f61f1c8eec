"""Estimate global trends, using fixed effects to adjust for changes in the set of reporting countries."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    isnull,
    lit,
    try_divide,
    when,
)

from panelmart.functions.means import count_present, sum_present
from panelmart.operators.cells import to_observations
from panelmart.session import pickle_module_by_value
from panelmart.study import PANEL_YEARS, year_columns

pickle_module_by_value(__name__)

_SCHEMA = "indicator_name string, obs_year int, n_countries bigint, raw_mean double, adjusted_mean double"


def fit_adjusted_trends(series: DataFrame) -> DataFrame:
    """Return each indicator's raw annual mean and its adjusted mean from a country and year fixed-effects model.

    Demeaning each series eliminates the country effects. This leaves one least-squares normal equation
    per year, whose coefficients are sums over countries. Spark aggregates them in a single pass, and a
    task solves each indicator's small system exactly. The adjusted mean is null unless all years are
    connected through shared countries, because the model otherwise has no unique solution.
    """
    columns = year_columns()
    weight = col("share")
    value = col("obs_value")
    weighted = series.withColumn(
        "share", try_divide(lit(1.0), count_present(PANEL_YEARS))
    ).withColumns(
        {
            "level": sum_present(PANEL_YEARS) * weight,
            "shares": array(
                *(when(isnull(column), 0.0).otherwise(weight) for column in columns)
            ),
        }
    )
    observations = to_observations(
        weighted, ["indicator_name", "share", "level", "shares"]
    )
    equations = observations.groupBy("indicator_name", "obs_year").agg(
        count("*").alias("n_countries"),
        avg(value).alias("raw_mean"),
        F.sum(value - col("level")).alias("excess"),
        F.sum(weight).alias("weight"),
        F.sum(value * weight).alias("weighted_value"),
        array(*(F.sum(get("shares", i)) for i in range(len(columns)))).alias("overlap"),
    )
    return equations.groupBy("indicator_name").applyInPandas(
        _solve_fixed_effects, _SCHEMA
    )


def _solve_fixed_effects(years: pd.DataFrame) -> pd.DataFrame:
    """Solve one indicator's normal equations, given one row per year."""
    overlap = np.stack(years["overlap"])[:, years["obs_year"] - PANEL_YEARS[0]]
    is_connected = np.linalg.matrix_power(overlap > 0, len(years)).all()
    adjusted = np.nan
    if is_connected:
        # Year effects are identified only up to a constant; adding a constant to every entry makes them sum to 0.
        matrix = (
            np.diag(years["n_countries"])
            - overlap
            + years["n_countries"].mean() / len(years)
        )
        year_effects = np.linalg.solve(matrix, years["excess"])
        mean_country_effect = (
            years["weighted_value"].sum() - years["weight"] @ year_effects
        ) / years["weight"].sum()
        adjusted = year_effects + mean_country_effect
    return years[["indicator_name", "obs_year", "n_countries", "raw_mean"]].assign(
        adjusted_mean=adjusted
    )
