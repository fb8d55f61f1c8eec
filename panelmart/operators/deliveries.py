"""Track downloads and the file versions they contain.

Most versions are superseded, and their contents make up nearly all of the data. Versions are therefore
selected by metadata, and only the selected contents are fetched, by unique `file_id`. Superseded
contents are never shuffled, regardless of the number of paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from panelmart.operators.joins import fetch_by_key
from panelmart.operators.ordering import RunningAggregate, with_running
from panelmart.scratch import materialize
from panelmart.study import ARCHIVE_PATH, PANEL_SUFFIX


def is_archive() -> Column:
    """Return whether `rel_path` refers to the downloaded archive itself."""
    return col("rel_path") == ARCHIVE_PATH


def is_panel_file(suffix: str = PANEL_SUFFIX) -> Column:
    """Return whether `rel_path` refers to a panel file."""
    return col("rel_path").endswith(suffix)


def version_struct(*payload: str) -> Column:
    """Build a struct that sorts a path's versions by `fetched_at`, then `file_id`, and includes `payload` columns."""
    return struct("fetched_at", "file_id", *payload)


def latest_versions(files: DataFrame) -> DataFrame:
    """Return each path's latest readable `fetched_at` and `file_id`, if any, and its `uploads` and `failures` counts.

    The filter for unreadable versions is pushed down to the scan, which skips pages that contain none.
    """
    failed = files.where("file_text IS NULL").select(
        "file_id", lit(True).alias("failed")
    )
    versions = files.select("rel_path", "fetched_at", "file_id").join(
        failed, "file_id", "left"
    )
    by_path = versions.select(
        "rel_path", when(isnull("failed"), version_struct()).alias("readable")
    ).groupBy("rel_path")
    return by_path.agg(
        F.max("readable").alias("latest"),
        count("readable").alias("uploads"),
        count_if(isnull("readable")).alias("failures"),
    ).select("rel_path", "latest.*", "uploads", "failures")


def current_panel_files(files: DataFrame, suffix: str = PANEL_SUFFIX) -> DataFrame:
    """Return the latest readable version of each panel file, including its contents."""
    versions = files.where(is_panel_file(suffix))
    return fetch_by_key(
        versions, latest_versions(versions).select("file_id"), "file_id"
    )


def download_changes(files: DataFrame, suffix: str = PANEL_SUFFIX) -> DataFrame:
    """Count uploaded, failed, new and changed files per download, and flag whether a refresh is needed.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    digest = when(~is_archive(), unhex(sha2("file_text", 256)))
    versions = materialize(files.withColumn("digest", digest).drop("file_text"))
    is_uploaded = isnotnull("digest")
    last_upload = RunningAggregate("max", when(is_uploaded, version_struct("digest")))
    with_previous = with_running(
        versions, ["rel_path"], ["fetched_at", "file_id"], previous=last_upload
    )

    is_failed = ~is_uploaded & ~is_archive()
    is_new = is_uploaded & isnull("previous")
    is_changed = coalesce(col("digest") != col("previous.digest"), lit(False))
    return with_previous.groupBy("download_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        count_if(is_uploaded).alias("n_uploaded"),
        count_if(is_failed).alias("n_failed"),
        count_if(is_archive()).alias("n_skipped"),
        count_if(is_new).alias("n_new"),
        count_if(is_changed).alias("n_changed"),
        bool_and(~is_failed).alias("succeeded"),
        bool_or((is_new | is_changed) & is_panel_file(suffix)).alias("needs_refresh"),
    )


def complete_downloads(files: DataFrame) -> DataFrame:
    """Return downloads with no failed files, ignoring the archive, along with their latest `fetched_at`."""
    downloads = files.groupBy("download_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        bool_and(isnotnull("file_text") | is_archive()).alias("complete"),
    )
    return downloads.where("complete").drop("complete")


def data_freshness(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest complete download at or before each request, and its age in whole seconds.

    This as-of join unions requests and downloads into one timeline and forward-fills the latest
    download, so a request is never paired with more than one download.
    """
    request_events = requests.selectExpr(
        "requested_at AS moment", "request_id"
    ).distinct()
    download_events = complete_downloads(files).selectExpr(
        "fetched_at AS moment", "download_id"
    )
    timeline = request_events.unionByName(download_events, allowMissingColumns=True)
    last_download = RunningAggregate(
        "max", when(isnotnull("download_id"), struct("moment", "download_id"))
    )
    # Downloads have a null `request_id` and nulls sort first, so they precede requests with the same timestamp.
    forward_filled = with_running(
        timeline, [], ["moment", "request_id"], latest=last_download
    )
    return forward_filled.where("request_id IS NOT NULL").selectExpr(
        "request_id",
        "latest.download_id AS download_id",
        "(moment - latest.moment) DIV INTERVAL 1 SECOND AS age_seconds",
    )
