"""Clean raw panels into the trusted zone, keeping two name columns, eleven years and the study indicators."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from panelmart.functions import csv
from panelmart.operators.cells import filter_indicators
from panelmart.operators.deliveries import is_panel_file
from panelmart.operators.panel_files import matches_indicators, parse_trusted_records
from panelmart.operators.refining import slice_panel, to_trusted
from panelmart.scratch import with_observation, scratch_folder
from panelmart.sources.exports import read_wide_csv
from panelmart.sources.raw_zone import list_files, read_first_lines, read_lines
from panelmart.sources.storage import validate_overwrite_target
from panelmart.sources.zones import (
    from_trusted_layout,
    replace_table,
    to_trusted_layout,
    trusted_years,
    write_zone,
)
from panelmart.study import (
    NAME_KEYS,
    PANEL_SUFFIX,
    STUDY_INDICATORS,
    TRUSTED_YEARS,
    year_columns,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """Cleaning filters: the indicators and years to keep from files whose path ends in `suffix`."""

    indicators: Sequence[str] = STUDY_INDICATORS
    years: range = TRUSTED_YEARS
    suffix: str = PANEL_SUFFIX


STUDY_SELECTION = Selection()


@dataclass(frozen=True)
class CleaningResult:
    """Result of a cleaning run. `rejected` contains the `rel_path` and `verdict` of each rejected file."""

    n_files: int
    n_rejected: int
    n_records: int
    rejected: DataFrame = field(repr=False)


def clean_raw_zone(
    spark: SparkSession,
    raw_path: str,
    trusted_path: str,
    selection: Selection = STUDY_SELECTION,
    report: str | None = None,
    ledger: DataFrame | None = None,
) -> CleaningResult:
    """Overwrite the trusted zone with the selected records from every CSV panel file under `raw_path`.

    Files may start at different years, so each is sliced using its own header. A file is rejected
    unless the selected years immediately precede its last column. Per-file validation results are written
    to a table at `report`, which defaults to a scratch folder. Validation reads only the first line of
    each file. Only accepted files are read in full, and only selected records are shuffled.

    If the landing `ledger` is provided, it supplies the files to clean, which avoids listing the raw zone.
    """
    report = report or scratch_folder(spark, "verdicts")
    for target_path in (trusted_path, report):
        validate_overwrite_target(spark, raw_path, target_path)
    files_df = (
        list_files(spark, raw_path)
        if ledger is None
        else ledger.where("file_id IS NOT NULL")
    )
    is_accepted = col("verdict") == "ok"
    validation_df, observation = with_observation(
        _validate_headers(
            read_first_lines(files_df.where(is_panel_file(selection.suffix)), raw_path),
            selection.years,
        ),
        n_files=count("*"),
        n_rejected=count_if(~is_accepted),
    )
    validation_df = replace_table(validation_df, report)

    lines_df = read_lines(
        validation_df.where(is_accepted).select("rel_path", "n_bytes", "window_start"),
        raw_path,
    )
    selected_df = lines_df.where(matches_indicators(col("line"), selection.indicators))
    # The filter is highly selective, so rebalance to avoid writing one small file per scan task.
    records_df = parse_trusted_records(selected_df, [], selection.years).hint(
        "rebalance", "country_name"
    )
    result = CleaningResult(
        n_files=observation.get["n_files"],
        n_rejected=observation.get["n_rejected"],
        n_records=write_zone(to_trusted_layout(records_df), trusted_path),
        rejected=validation_df.where(~is_accepted).select("rel_path", "verdict"),
    )
    log.log(
        logging.WARNING if result.n_rejected else logging.INFO,
        "cleaned %s: %s",
        raw_path,
        result,
    )
    return result


def _validate_headers(first_lines_df: DataFrame, years: range) -> DataFrame:
    """Return each file's header validation status (`verdict`) and year window offset (`window_start`)."""
    line, header = col("line"), col("header")
    return first_lines_df.withColumn(
        "header", when(line != "", csv.split_fields(line))
    ).select(
        "rel_path",
        "n_bytes",
        when(line.isNull(), "unreadable")
        .otherwise(csv.validate_header(header, years))
        .alias("verdict"),
        csv.year_window_start(header, len(years)).alias("window_start"),
    )


def clean_panel(
    panel_df: DataFrame, trusted_path: str, indicators: Sequence[str] = STUDY_INDICATORS
) -> int:
    """Rebuild the trusted zone from an already typed raw panel and return the row count."""
    return write_zone(to_trusted_layout(to_trusted(panel_df, indicators)), trusted_path)


def clean_release(
    spark: SparkSession,
    csv_path: str,
    trusted_path: str,
    indicators: Sequence[str] = STUDY_INDICATORS,
    infer_types: bool = False,
) -> int:
    """Rebuild the trusted zone from a single-header CSV release, using that release's trailing year window.

    Year columns are stored as doubles, and non-numeric values become null. With `infer_types`, each
    year column's type is instead inferred from all records in the release, which costs an extra scan.
    """
    validate_overwrite_target(spark, csv_path, trusted_path)
    sliced_df = slice_panel(
        read_wide_csv(spark, csv_path, infer_types, n_labels=csv.LABEL_FIELDS)
    )
    panel_df = (
        sliced_df.toDF(*NAME_KEYS, *year_columns(trusted_years(sliced_df)))
        if infer_types
        else from_trusted_layout(sliced_df)
    )
    return write_zone(
        to_trusted_layout(filter_indicators(panel_df, indicators)), trusted_path
    )
