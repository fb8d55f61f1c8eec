"""Reconstruct the values published by past refreshes from file versions, without replaying the refreshes.

Refreshes are numbered chronologically. Each file version is active for an interval of refresh numbers, and
a published value is the maximum mean over the active intervals.

A running maximum cannot evict an expired interval, so each interval is split into two halves. Its level is
the highest bit in which its start and stop differ. With time divided into blocks of 2^level refreshes, the
endpoints fall in adjacent blocks: one half runs from the start to the end of its block, and the other from
the beginning of the next block to the stop. At a given refresh, a level's active intervals are therefore
those that have started in the current block and those that will stop in it. This needs two running maxima
per level and only two rows per interval. They are computed in slices, so neither a hot key (a country and
indicator present in every file) nor a long timeline ends up in a single task.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    equal_null,
    expr,
    get,
    greatest,
    isnotnull,
    octet_length,
    posexplode,
    shiftright,
    struct,
    when,
)

from panelmart.functions.columns import string_array
from panelmart.functions.means import zero_filled_mean
from panelmart.operators.cells import max_per_indicator, filter_not_null
from panelmart.operators.deliveries import is_panel_file, version_struct
from panelmart.operators.joins import fetch_by_key
from panelmart.operators.ordering import SLICE, RunningAggregate, Sliced, with_running
from panelmart.operators.panel_files import SMALL_FILE_BYTES, clean_files
from panelmart.scratch import materialize_with_metrics
from panelmart.study import NAME_KEYS, STUDY, STUDY_INDICATORS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Indicator names would dominate the shuffle size, so use their index in `STUDY` until the final projection.
_PAIR = ("country_name", "indicator_no")
# Size slices by row count: each is sorted with one extra column per level, which shuffle bytes do not reflect.
SPANS_PER_SLICE = 25_000


def published_history(files: DataFrame, minutes: int = 20) -> DataFrame:
    """Return one row per country, study indicator and run of refreshes (`minutes` apart) with the same value.

    Each value is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null for the current value).
    """
    versions = files.where(is_panel_file() & isnotnull("file_text"))
    refresh_versions = (
        versions.withColumn("n_bytes", octet_length("file_text"))
        .groupBy("rel_path", _next_refresh(minutes).alias("start"))
        .agg(F.max(version_struct("n_bytes")).alias("latest"))
    )
    refresh_versions, version_metrics = materialize_with_metrics(
        refresh_versions,
        first=F.min("start"),
        last=F.max("start"),
        largest=F.max("latest.n_bytes"),
    )
    first_refresh = version_metrics["first"] or 0
    n_levels = ((version_metrics["last"] or 0) - first_refresh).bit_length()

    intervals = with_running(
        refresh_versions,
        ["rel_path"],
        ["start"],
        stop=RunningAggregate("min", "start", "after"),
    ).selectExpr(
        "latest.file_id",
        f"start - {first_refresh}L AS start",
        f"coalesce(stop - {first_refresh}L, {1 << n_levels}L) AS stop",
    )
    has_large_file = (version_metrics["largest"] or 0) > SMALL_FILE_BYTES
    records = clean_files(
        fetch_by_key(versions, intervals, "file_id"),
        ["file_id", "start", "stop"],
        spread=has_large_file,
    )
    means, interval_metrics = materialize_with_metrics(
        _max_per_interval(records), n_spans=count("*")
    )

    has_changed = ~equal_null("previous.mean", "mean")
    changes = (
        _max_over_active_intervals(means, interval_metrics["n_spans"], n_levels)
        .with_running(
            _PAIR, previous=RunningAggregate("max", struct("refresh", "mean"))
        )
        .where(has_changed)
        .with_running(_PAIR, next_change=RunningAggregate("min", "refresh", "after"))
    )

    def to_timestamp_sql(refresh_col: str) -> str:
        return f"{_EPOCH} + ({refresh_col} + {first_refresh}L) * INTERVAL {minutes} MINUTES"

    history = changes.rows.withColumn(
        "indicator_name", get(string_array(STUDY_INDICATORS), "indicator_no")
    )
    return history.where("mean IS NOT NULL").selectExpr(
        "country_name AS country",
        "indicator_name",
        f"{to_timestamp_sql('refresh')} AS valid_from",
        f"{to_timestamp_sql('next_change')} AS valid_to",
        "mean AS avg_value",
    )


def _next_refresh(minutes: int) -> Column:
    """Return the number of the first refresh at or after `fetched_at`."""
    epoch_micros = f"((fetched_at - {_EPOCH}) div INTERVAL 1 MICROSECOND)"
    period_micros = minutes * 60_000_000
    return expr(
        f"({epoch_micros} + pmod(-{epoch_micros}, {period_micros}L)) div {period_micros}L"
    )


def _max_per_interval(records: DataFrame) -> DataFrame:
    """Return the maximum `mean` per country, indicator and interval. A country's indicators shuffle as one row."""
    by_interval = filter_not_null(records, NAME_KEYS).groupBy(
        "country_name", "start", "stop"
    )
    pivoted = by_interval.agg(*max_per_indicator(zero_filled_mean(), STUDY))
    means = pivoted.select(
        "country_name",
        "start",
        "stop",
        posexplode(array(*STUDY)).alias("indicator_no", "mean"),
    )
    return means.where("mean IS NOT NULL")


def _max_over_active_intervals(means: DataFrame, n_spans: int, n_levels: int) -> Sliced:
    """Return the maximum active `mean`, or null, per country and indicator at each interval endpoint (`refresh`)."""
    endpoints = means.selectExpr(
        *_PAIR, "stack(2, start, stop, stop, start) AS (refresh, other_end)", "mean"
    )
    n_slices = min(
        n_spans // SPANS_PER_SLICE + 1,
        int(means.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sliced = Sliced.along(
        endpoints.where(col("refresh") < 1 << n_levels),
        [*_PAIR, "refresh", "other_end"],
        n_slices,
    )
    sliced = _with_half_interval_max(
        sliced, "after", n_levels, next_end=RunningAggregate("min", "refresh", "after")
    )
    sliced = _with_half_interval_max(sliced, "before", n_levels)

    # Keep the last row per refresh: only that row reflects all intervals that start or stop at the refresh.
    last_per_refresh = sliced.where(~equal_null("next_end", "refresh"))
    max_mean = greatest(
        "mean_before", expr("if(refresh < other_end, mean, NULL)"), "mean_after"
    )
    return last_per_refresh.select(
        SLICE, *last_per_refresh.keys, max_mean.alias("mean")
    ).materialized()


def _with_half_interval_max(
    endpoints: Sliced,
    frame: Literal["before", "after"],
    n_levels: int,
    **extra_aggs: RunningAggregate,
) -> Sliced:
    """Add the maximum mean of the half-intervals covering each row, computing `extra_aggs` in the same pass.

    The column is `mean_before` for halves that start before the row, or `mean_after` for those that stop after it.
    """
    direction = 1 if frame == "before" else -1
    is_opening_endpoint = (col("other_end") - col("refresh")) * direction > 0
    level_aggs, active_means = {}, []
    for level in range(n_levels + 1):
        level_col = f"level_{level}"
        block = shiftright("refresh", level) * direction
        is_at_level = expr(f"shiftright(refresh ^ other_end, {level}) = 1")
        # Structs compare field by field, so this selects the maximum mean of the nearest block that has one.
        level_aggs[level_col] = RunningAggregate(
            "max",
            when(
                is_opening_endpoint & is_at_level, struct(block.alias("block"), "mean")
            ),
            frame,
        )
        active_means.append(
            when(col(f"{level_col}.block") == block, col(f"{level_col}.mean"))
        )
    max_mean = array_max(array(*active_means)).alias(f"mean_{frame}")
    return endpoints.with_running(_PAIR, **level_aggs, **extra_aggs).select(
        *endpoints.rows.columns, *extra_aggs, max_mean
    )
