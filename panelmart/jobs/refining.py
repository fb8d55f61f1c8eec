"""Refine the trusted zone into one row per country."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from panelmart.errors import KeyViolationError, SchemaMismatchError
from panelmart.functions.means import present_mean, zero_filled_mean
from panelmart.operators.quality import key_violations
from panelmart.operators.refining import country_matrix, indicator_names
from panelmart.sources.storage import validate_overwrite_target
from panelmart.sources.zones import (
    case_sensitivity_for,
    read_trusted,
    trusted_years,
    write_zone,
)

log = logging.getLogger(__name__)

_MAX_EXAMPLES_SHOWN = 5


def refine_trusted_zone(
    spark: SparkSession,
    trusted_path: str,
    refined_path: str,
    indicators: Sequence[str] | None = None,
    strict: bool = False,
    include_last_year: bool = False,
    skip_gaps: bool = False,
) -> int:
    """Overwrite the refined zone with per-country indicator means and return the row count.

    By default, every indicator in the trusted zone gets a column, the last year is excluded from the
    mean, and the mean is 0 if any year is missing. With `strict`, null countries and missing or
    duplicate rows raise `KeyViolationError` and leave the refined zone unchanged.
    """
    validate_overwrite_target(spark, trusted_path, refined_path)
    panel_df = read_trusted(spark, trusted_path)
    years = trusted_years(panel_df)[: None if include_last_year else -1]
    if not years:
        raise SchemaMismatchError(
            f"{trusted_path} has no year to average before its last"
        )
    if indicators is None:
        indicators = indicator_names(panel_df)
    if strict:
        sample_violations = key_violations(panel_df, indicators).take(
            _MAX_EXAMPLES_SHOWN
        )
        if sample_violations:
            raise KeyViolationError(
                f"{trusted_path} lacks one row per country and indicator, for example: {sample_violations}"
            )
    mean_expr = present_mean(years) if skip_gaps else zero_filled_mean(years)
    n_countries = write_matrix(panel_df, refined_path, indicators, mean_expr)
    log.info("refined %s: %d countries", trusted_path, n_countries)
    return n_countries


def write_matrix(
    panel_df: DataFrame,
    refined_path: str,
    indicators: Sequence[str],
    mean_expr: Column | None = None,
) -> int:
    """Overwrite a refined zone with the panel's country-by-indicator matrix and return the row count.

    Indicators that differ only in case get separate columns. Reading such a zone requires the
    `case_sensitivity_for` context or a session with `spark.sql.caseSensitive` enabled.
    """
    with case_sensitivity_for(panel_df.sparkSession, indicators):
        return write_zone(country_matrix(panel_df, indicators, mean_expr), refined_path)
