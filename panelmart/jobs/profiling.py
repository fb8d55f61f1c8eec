"""Profile a stored zone for display in a dashboard."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelmart.operators.profiling import describe, numeric_columns, shape, text_columns
from panelmart.sources.zones import read_zone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ZoneProfile:
    """A zone's shape, numeric and text column names, and per-column `statistics`."""

    n_rows: int
    n_columns: int
    numeric_columns: list[str]
    text_columns: list[str]
    statistics: DataFrame = field(repr=False)


def profile_zone(
    spark: SparkSession, path: str, require_rows: bool = True
) -> ZoneProfile:
    """Profile any Parquet zone. Missing, empty and unreadable zones each raise a different error."""
    df = read_zone(spark, path, require_rows=require_rows)
    profile = ZoneProfile(
        *shape(df), numeric_columns(df), text_columns(df), describe(df)
    )
    log.info("profiled %s: %s", path, profile)
    return profile
