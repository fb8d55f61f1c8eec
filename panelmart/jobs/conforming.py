"""Conform panel labels to the reference tables so that variants do not split countries or drop study rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelmart.operators.labels import repaired_series, unresolved_rows, resolve_labels
from panelmart.sources.zones import write_zone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConformResult:
    """Counts of series written and rows quarantined."""

    n_series: int
    n_quarantined: int


def conform_panel(
    panel_df: DataFrame,
    countries_df: DataFrame,
    indicators_df: DataFrame,
    conformed_path: str,
    quarantine_path: str,
) -> ConformResult:
    """Overwrite `conformed_path` with the conformed panel and `quarantine_path` with the unresolved rows."""
    resolved_df = resolve_labels(panel_df, countries_df, indicators_df)
    result = ConformResult(
        n_series=write_zone(repaired_series(resolved_df), conformed_path),
        n_quarantined=write_zone(unresolved_rows(resolved_df), quarantine_path),
    )
    log.log(
        logging.WARNING if result.n_quarantined else logging.INFO,
        "conformed into %s: %s",
        conformed_path,
        result,
    )
    return result
