"""Ingest downloaded files into the raw zone.

A ledger tracks the current version of each path, so late-arriving versions do not overwrite newer ones
and unchanged files are not rewritten. The raw zone is the source of truth: a file that is in the ledger
but missing or corrupt in the zone is rewritten whenever its version is delivered again.

A file that cannot be read or written counts as a failure and has its `error` recorded in the ledger,
without blocking other files. If the zone is not writable at all, the job fails.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from panelmart.functions.columns import moment
from panelmart.operators.deliveries import is_archive, latest_versions, version_struct
from panelmart.operators.joins import fetch_by_key, total_bytes
from panelmart.scratch import materialize_with_metrics, with_observation
from panelmart.sources.keyed_table import KeyedTable
from panelmart.sources.raw_zone import (
    copy_files,
    inspect_files,
    list_files,
    write_files,
)

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "rel_path string, fetched_at timestamp_ntz, file_id bigint, n_bytes bigint, sha256 string, "
    "uploads bigint, failures bigint, error string"
)


@dataclass(frozen=True)
class LandingResult:
    """Result of a landing run. `batch` is its batch ID in the ledger."""

    batch: int
    uploads: int
    failures: int
    n_written: int

    @property
    def succeeded(self) -> bool:
        return self.failures == 0


def open_ledger(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that tracks each raw zone path's current version and the counts from its last landing."""
    return KeyedTable(spark, path, _LEDGER_SCHEMA, ["rel_path"])


def land(
    spark: SparkSession, source: DataFrame | str, raw_path: str, ledger_path: str
) -> LandingResult:
    """Ingest either a file table or an extracted download folder into the raw zone."""
    if isinstance(source, str):
        return land_folder(spark, source, raw_path, ledger_path)
    return land_files(source, raw_path, ledger_path)


def land_files(files_df: DataFrame, raw_path: str, ledger_path: str) -> LandingResult:
    """Write the latest readable version of each path in `files_df` to `raw_path`, excluding the archive.

    An unreadable version counts as a failure, but does not overwrite anything or fail the job.
    """
    ledger = open_ledger(files_df.sparkSession, ledger_path)
    files_df = files_df.where(~is_archive())
    incoming_df = _with_current_version(latest_versions(files_df), ledger)
    current_version = struct("held.fetched_at", "held.file_id")
    needs_write = isnull("held") | (version_struct() > current_version)
    if ledger.next_batch():
        incoming_df = inspect_files(incoming_df, raw_path)
        needs_write |= (version_struct() == current_version) & ~equal_null(
            "found.sha256", "held.sha256"
        )
    incoming_df = incoming_df.withColumn(
        "wanted", isnotnull("file_id") & needs_write
    ).drop("found")
    incoming_df, metrics = materialize_with_metrics(
        incoming_df, n_bytes=total_bytes(incoming_df)
    )

    contents_df = files_df.select(
        "file_id", col("file_text").cast("binary").alias("content")
    )
    written_df = write_files(
        fetch_by_key(
            contents_df, incoming_df.where("wanted"), "file_id", metrics["n_bytes"]
        ),
        raw_path,
    )
    return _commit_to_ledger(
        written_df.unionByName(
            incoming_df.where("NOT wanted"), allowMissingColumns=True
        ),
        ledger,
    )


def land_folder(
    spark: SparkSession, source_path: str, raw_path: str, ledger_path: str
) -> LandingResult:
    """Copy new and changed files from an extracted download to `raw_path`, excluding the archive.

    Files are versioned by landing run, so the latest run wins. Changes against the raw zone are detected
    by size and hash, ignoring modification times. Tasks stream the contents, so files can be any size.
    """
    ledger = open_ledger(spark, ledger_path)
    files_df = list_files(spark, source_path).where(~is_archive())
    now = moment(datetime.now(UTC).replace(tzinfo=None))
    incoming_df = files_df.withColumn("fetched_at", now).selectExpr(
        "*", f"{ledger.next_batch()}L AS file_id", "1L AS uploads", "0L AS failures"
    )
    return _commit_to_ledger(
        copy_files(_with_current_version(incoming_df, ledger), source_path, raw_path),
        ledger,
    )


def _with_current_version(incoming_df: DataFrame, ledger: KeyedTable) -> DataFrame:
    """Add a `held` struct column with each path's current version from the ledger."""
    entries_df = ledger.read().select(
        "rel_path", struct("fetched_at", "file_id", "n_bytes", "sha256").alias("held")
    )
    return incoming_df.join(entries_df, "rel_path", "left")


def _commit_to_ledger(writes_df: DataFrame, ledger: KeyedTable) -> LandingResult:
    """Trigger the file writes and commit their results to the ledger."""
    failure_flag = isnotnull("error").cast("bigint")
    # A file that an earlier attempt wrote but never committed still counts as changed for downstream stages.
    is_changed = col("written") | (
        isnotnull("receipt") & ~equal_null("receipt.sha256", "held.sha256")
    )
    writes_df, observation = with_observation(
        writes_df.withColumns(
            {
                "uploads": col("uploads") - failure_flag,
                "failures": col("failures") + failure_flag,
            }
        ),
        uploads=coalesce(F.sum("uploads"), lit(0)),
        failures=coalesce(F.sum("failures"), lit(0)),
        n_written=count_if(is_changed),
    )
    landed_version = when(
        is_changed, struct("fetched_at", "file_id", "receipt.*")
    ).otherwise(col("held"))
    batch_id = ledger.next_batch()
    entries_df = writes_df.withColumn("landed", landed_version).select(
        "rel_path", "landed.*", "uploads", "failures", "error"
    )
    ledger.commit(batch_id, entries_df)
    result = LandingResult(batch_id, **observation.get)
    log.log(logging.INFO if result.succeeded else logging.WARNING, "landed: %s", result)
    return result
