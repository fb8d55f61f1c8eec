"""Feature scaling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, stddev_pop, when

from panelmart.functions.numbers import has_multiple_values
from panelmart.scratch import materialize_with_metrics


class StandardizationResult(NamedTuple):
    """The materialized `rows`, a z-score expression per selected column, and the number of rows used for fitting."""

    rows: DataFrame
    scores: list[Column]
    n_learned: int


def standardize(
    df: DataFrame, columns: Sequence[str], fit_filter: Column | None = None
) -> StandardizationResult:
    """Materialize `df` and, in the same pass, fit z-score scaling for `columns` on rows matching `fit_filter`.

    Uses the population standard deviation. Constant columns score 0.
    """
    fit_filter = lit(True) if fit_filter is None else fit_filter
    moment_aggs = {}
    for column in columns:
        value = when(fit_filter, col(column))
        moment_aggs[f"mean_{column}"] = avg(value)
        moment_aggs[f"std_{column}"] = when(
            has_multiple_values(value), stddev_pop(value)
        )
    df, metrics = materialize_with_metrics(
        df, n_learned=count_if(fit_filter), **moment_aggs
    )

    def z_score(column: str) -> Column:
        mean = metrics[f"mean_{column}"]
        std = metrics[f"std_{column}"]
        return (col(column) - mean) / std if std else lit(0.0)

    return StandardizationResult(
        df, [z_score(column) for column in columns], metrics["n_learned"]
    )
