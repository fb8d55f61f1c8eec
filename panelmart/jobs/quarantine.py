"""Quarantine malformed CSV records that cleaning would silently pad, truncate or null out."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from panelmart.operators.panel_files import validate_records
from panelmart.scratch import materialize_with_metrics
from panelmart.sources.zones import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """Record totals and the two stored tables: invalid `records` and per-file valid/invalid `counts`."""

    n_good: int
    n_bad: int
    records: DataFrame = field(repr=False)
    counts: DataFrame = field(repr=False)


def quarantine_records(files_df: DataFrame, quarantine_path: str) -> QuarantineResult:
    """Overwrite the quarantine with the invalid records in `files_df`, which must have one version per path."""
    is_invalid = isnotnull("reason")
    # Aggregate each file's valid records into one row so that a single parse produces both outputs.
    grouped_df = (
        validate_records(files_df)
        .groupBy(
            "rel_path",
            when(is_invalid, col("line_no")).alias("line_no"),
            "reason",
            when(is_invalid, col("line")).alias("line_text"),
        )
        .agg(count("line").alias("n_records"))
    )
    n_good = coalesce(F.sum(when(~is_invalid, col("n_records"))), lit(0))
    n_bad = count("reason")
    grouped_df, metrics = materialize_with_metrics(
        grouped_df, n_good=n_good, n_bad=n_bad
    )
    file_counts_df = grouped_df.groupBy("rel_path").agg(
        n_good.alias("n_good"), n_bad.alias("n_bad")
    )
    result = QuarantineResult(
        **metrics,
        records=replace_table(
            grouped_df.where(is_invalid).drop("n_records"), f"{quarantine_path}/records"
        ),
        counts=replace_table(file_counts_df, f"{quarantine_path}/counts"),
    )
    log.log(
        logging.WARNING if result.n_bad else logging.INFO,
        "quarantined in %s: %s",
        quarantine_path,
        result,
    )
    return result
