"""Aggregate over all descendants of each area in a hierarchy.

The transitive closure is never built. Partial aggregates propagate up the hierarchy by 1, 2,
4, ... hops (pointer doubling), so the state stays at one row per area and a chain of depth n takes
about log n iterations. A parent with many children is a hot key both in the aggregations, which
use map-side partial aggregation, and in the ancestor lookup, which is broadcast or salted.

The hierarchy may contain cycles. The descendants of an area on a cycle are the other areas on that
cycle and all subtrees attached to it. Pointer doubling never reaches a root there, so it is only
used to order each cycle's areas; running aggregates over that order then compute the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from panelmart.operators.joins import join_lookup
from panelmart.operators.ordering import RunningAggregate, with_running
from panelmart.scratch import materialize, with_observation, save_step, scratch_folder

# Summary fields and their merge functions. `height` is the maximum hop count from any summarised area.
_MERGE_AGGS = {
    "n": "sum",
    "n_values": "sum",
    "total": "sum",
    "low": "min",
    "high": "max",
    "height": "max",
}
_COUNTS_AND_VALUES = [field for field in _MERGE_AGGS if field != "height"]


def roll_up(areas: DataFrame) -> DataFrame:
    """Aggregate each area's descendants, given one row per `area` with its `parent` and `value`.

    Returns `area`, `n_members`, `n_levels`, `n_values`, `min_value`, `max_value` and `mean`.
    """
    state, has_cycles = _run_pointer_doubling(areas)
    contributions = state.where("NOT reached").select(
        col("parent").alias("area"), *_shift_summary_height(1)
    )
    if has_cycles:
        contributions = contributions.unionByName(
            _cycle_contributions(state.where("reached"), contributions)
        )
    return (
        state.select("area")
        .join(contributions.groupBy("area").agg(*_merge_summary_aggs()), "area", "left")
        .selectExpr(
            "area",
            "coalesce(n, 0) AS n_members",
            "coalesce(height, 0) AS n_levels",
            "coalesce(n_values, 0) AS n_values",
            "low AS min_value",
            "high AS max_value",
            "try_divide(total, n_values) AS mean",
        )
    )


def _initial_summary() -> list[Column]:
    """Return the summary columns for a single area."""
    value = col("value")
    exprs = [
        lit(1).cast("bigint"),
        value.isNotNull().cast("bigint"),
        value,
        value,
        value,
        lit(0),
    ]
    return [expr.alias(name) for name, expr in zip(_MERGE_AGGS, exprs)]


def _shift_summary_height(hops: int) -> list[Column | str]:
    """Return the summary columns with `height` increased by `hops`."""
    return [*_COUNTS_AND_VALUES, (col("height") + hops).alias("height")]


def _merge_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that merge summaries."""
    return [
        call_function(agg_name, field).alias(field)
        for field, agg_name in _MERGE_AGGS.items()
    ]


def _run_pointer_doubling(areas: DataFrame) -> tuple[DataFrame, bool]:
    """Run pointer doubling until only areas on cycles are still `reached` by a descendant.

    Returns the final state and whether any cycles exist. Areas outside cycles hold the summary of their
    subtree, including themselves. Areas on cycles hold `mark`: the cycle's minimum area and the hop count to it.
    """
    scratch_dir = scratch_folder(areas.sparkSession, "hierarchy")
    initial_mark = struct(col("area").alias("cycle"), lit(0).alias("links"))
    state = save_step(areas, scratch_dir).select(
        "*", col("parent").alias("up"), initial_mark.alias("mark"), *_initial_summary()
    )
    hops, prev_n_reached = 1, None
    while True:
        state, observation = with_observation(
            _pointer_doubling_step(state, hops),
            n_reached=count_if("reached"),
            n_remarked=count_if(col("reached") & col("remarked")),
        )
        state = save_step(state, scratch_dir)
        metrics = observation.get
        if metrics["n_reached"] == 0 or (
            metrics["n_reached"] == prev_n_reached and metrics["n_remarked"] == 0
        ):
            return state, metrics["n_reached"] > 0
        hops = 2 * hops
        prev_n_reached = metrics["n_reached"]


def _pointer_doubling_step(state: DataFrame, hops: int) -> DataFrame:
    """Run one pointer doubling iteration.

    On input, `up` is the ancestor `hops` levels above, and the summary and mark cover distances less than `hops`.
    """
    with_ancestor = state.where("up IS NOT NULL")
    propagated = with_ancestor.select(
        col("up").alias("area"), lit(True).alias("sent"), *_shift_summary_height(hops)
    )
    ancestor_mark = struct("mark.cycle", (col("mark.links") + hops).alias("links"))
    ancestors = state.select(
        col("area").alias("up"),
        col("up").alias("next_up"),
        ancestor_mark.alias("far_mark"),
    )
    pointer_updates = join_lookup(
        with_ancestor.select("area", "up"), ancestors, ["up"], ["area"]
    ).drop("up")
    combined = (
        state.select("area", "parent", "value", "mark", *_MERGE_AGGS)
        .unionByName(propagated, allowMissingColumns=True)
        .unionByName(pointer_updates, allowMissingColumns=True)
    )
    merged = combined.groupBy("area").agg(
        F.max("parent").alias("parent"),
        F.max("value").alias("value"),
        F.max("next_up").alias("up"),
        least(F.min("mark"), F.min("far_mark")).alias("mark"),
        (F.min("far_mark") < F.min("mark")).alias("remarked"),
        (count("sent") > 0).alias("reached"),
        *_merge_summary_aggs(),
    )
    # Drop parents that are missing from the input: they receive summaries but have no mark.
    return merged.where("mark IS NOT NULL")


def _cycle_contributions(
    cycle_areas: DataFrame, child_summaries: DataFrame
) -> DataFrame:
    """For each area on a cycle, return the summaries of the cycle's other areas and their subtrees."""
    subtrees = (
        cycle_areas.select("area", *_initial_summary())
        .unionByName(child_summaries)
        .groupBy("area")
        .agg(*_merge_summary_aggs())
    )
    marked_subtrees = cycle_areas.select("area", "mark.*").join(subtrees, "area")
    relative_to_mark = materialize(
        marked_subtrees.withColumn("height", col("height") + col("links"))
    )
    running_aggs = {
        f"{frame}_{field}": RunningAggregate(agg_name, field, frame)
        for frame in ("before", "after")
        for field, agg_name in _MERGE_AGGS.items()
    }
    windowed = with_running(
        relative_to_mark,
        ["cycle"],
        ["links"],
        length=RunningAggregate("sum", lit(1), "all"),
        **running_aggs,
    )

    def build_summary(frame: str, wrap_offset: Column | int) -> Column:
        height = (col(f"{frame}_height") - col("links") + wrap_offset).cast("int")
        return struct(
            *(col(f"{frame}_{field}").alias(field) for field in _COUNTS_AND_VALUES),
            height.alias("height"),
        )

    # Paths from areas closer to the mark wrap around the cycle, so add the cycle length.
    return windowed.select(
        "area",
        inline(
            array(build_summary("after", 0), build_summary("before", col("length")))
        ),
    )
