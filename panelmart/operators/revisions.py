"""Cell-level revisions. The latest `published_at` takes precedence, with `revision_id` as the tiebreaker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_zip_with,
    max_by,
    nvl2,
    struct,
    try_element_at,
)

from panelmart.functions.columns import pushdown_barrier
from panelmart.functions.means import zero_filled_mean
from panelmart.operators.cells import to_series, filter_not_null
from panelmart.operators.ordering import RunningAggregate, Sliced, with_running
from panelmart.study import CODE_KEYS, CELL_KEYS, DECADE, PANEL_YEARS, year_column

REVISION_TYPE = (
    "struct<published_at: timestamp_ntz, revision_id: bigint, new_value: double>"
)


def revision_struct() -> Column:
    """Build a `REVISION_TYPE` struct. Structs compare field by field, so the maximum is the latest revision."""
    return struct("published_at", "revision_id", "new_value")


def has_valid_cell_key(years: range | None = PANEL_YEARS) -> Column:
    """Check that both codes and the year are set, and the year is in `years` unless that is None. Never null."""
    has_keys = (
        isnotnull("country_code") & isnotnull("indicator_code") & isnotnull("obs_year")
    )
    return (
        has_keys
        if years is None
        else has_keys & col("obs_year").between(years[0], years[-1])
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each cell in the `winner` column."""
    return revisions.groupBy(*CELL_KEYS).agg(F.max(revision_struct()).alias("winner"))


def series_updates(revisions: DataFrame, years: range = PANEL_YEARS) -> DataFrame:
    """Build an `updates` map per series from revised year to latest revision. `years` bounds the map size."""
    by_series = latest_revisions(revisions.where(has_valid_cell_key(years))).groupBy(
        *CODE_KEYS
    )
    return by_series.agg(
        map_from_entries(collect_list(struct("obs_year", "winner"))).alias("updates")
    )


def apply_updates(
    series: DataFrame, updates: DataFrame, years: range = PANEL_YEARS
) -> DataFrame:
    """Apply the updates and return only the updated or inserted series.

    The `applied` map tracks the revision in effect for each revised year. Updates that are not
    newer are ignored, so out-of-order and duplicate revisions are safe to apply.
    """

    def is_newer(year: Column, update: Column) -> Column:
        return coalesce(update > try_element_at("applied", year), lit(True))

    joined = updates.join(series, list(CODE_KEYS), "left")
    changed = joined.withColumn(
        "newer", pushdown_barrier(map_filter("updates", is_newer))
    ).where("size(newer) > 0")
    applied = coalesce(
        map_zip_with("applied", "newer", lambda _, old, new: coalesce(new, old)),
        "newer",
    )
    return changed.withColumns(
        _corrected_years("newer", years) | {"applied": applied}
    ).select(series.columns)


def means_as_of(panel: DataFrame, revisions: DataFrame, as_of: Column) -> DataFrame:
    """Compute the point-in-time zero-filled decade mean for each series.

    Only revisions received at or before `as_of` are applied; `n_revised` is the number of years they revised.
    """
    updates = series_updates(revisions.where(col("received_at") <= as_of), DECADE)
    series = to_series(panel, CODE_KEYS, DECADE).join(updates, list(CODE_KEYS), "full")
    return series.withColumns(_corrected_years("updates", DECADE)).select(
        *CODE_KEYS,
        zero_filled_mean().alias("avg_value"),
        count_corrected("updates").alias("n_revised"),
    )


def count_corrected(updates_col: str) -> Column:
    """Count the years in an updates map, returning 0 if the map is null."""
    return coalesce(array_size(map_keys(updates_col)), lit(0))


def _corrected_years(updates_col: str, years: range) -> dict[str, Column]:
    """Build the year columns with an updates map applied. An update with a null value sets the cell to null."""
    corrected = {}
    for year in years:
        update = try_element_at(updates_col, lit(year))
        corrected[year_column(year)] = nvl2(
            update, update["new_value"], year_column(year)
        )
    return corrected


def value_history(revisions: DataFrame) -> DataFrame:
    """Build each cell's SCD Type 2 history in publication order, with versions valid in [`valid_from`, `valid_to`).

    Revisions with the same `published_at` are deduplicated to the highest `revision_id`. A revision that
    leaves the value unchanged creates no version. Heavily revised cells are spread across tasks to handle skew.
    """
    by_publish_time = filter_not_null(revisions, CELL_KEYS).groupBy(
        *CELL_KEYS, "published_at"
    )
    deduplicated = by_publish_time.agg(
        F.max("revision_id").alias("revision_id"),
        max_by("new_value", "revision_id").alias("new_value"),
    )
    starts_version = isnull("previous") | ~col("previous.new_value").eqNullSafe(
        col("new_value")
    )
    versions = (
        Sliced.along(deduplicated, [*CELL_KEYS, "published_at"])
        .with_running(CELL_KEYS, previous=RunningAggregate("max", revision_struct()))
        .where(starts_version)
        .with_running(
            CELL_KEYS,
            n_earlier=RunningAggregate("sum", lit(1)),
            valid_to=RunningAggregate("min", "published_at", "after"),
        )
    )
    return versions.rows.selectExpr(
        *CELL_KEYS,
        "int(n_earlier + 1) AS version_no",
        "revision_id",
        "new_value AS obs_value",
        "published_at AS valid_from",
        "valid_to",
    )


def effective_revisions(revisions: DataFrame, cell_state: DataFrame) -> DataFrame:
    """Return the distinct revisions that take effect in arrival order, each with the `old_value` it replaces.

    `cell_state` holds each cell's current revision in `winner`, which sorts before the incoming revisions.
    For a value that was never revised, `winner` has a null timestamp and compares as older than any revision.
    """
    combined = revisions.unionByName(
        cell_state.select(*CELL_KEYS, "winner.*"), allowMissingColumns=True
    ).distinct()
    with_previous = with_running(
        combined,
        CELL_KEYS,
        ["received_at", "revision_id"],
        held=RunningAggregate("max", revision_struct()),
    )
    applied = with_previous.where(
        isnotnull("received_at") & (isnull("held") | (revision_struct() > col("held")))
    )
    return applied.select(*revisions.columns, col("held.new_value").alias("old_value"))
