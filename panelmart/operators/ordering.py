"""Window functions over groups that are too large for one task.

A standard window processes a whole group in one task. Here the rows are first range-partitioned by
the sort keys into slices of similar size. The window runs within each slice, and its result is
combined with carry-in aggregates from the group's other slices. These come from a summary table
with at most two rows per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelmart.operators.joins import broadcast_if_small
from panelmart.scratch import materialize, materialize_with_metrics

SLICE = "_slice"
_FUNCTIONS = {"sum": F.sum, "max": F.max, "min": F.min}
# `monotonically_increasing_id` stores the zero-based row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of `value` over a group's rows strictly before or after the current row, or over all of them.

    For an empty frame, the sum is 0 and the minimum and maximum are null.
    """

    function: Literal["sum", "max", "min"]
    value: Column | str
    frame: Literal["before", "after", "all"] = "before"

    def aggregate(self) -> Column:
        """Return the aggregate expression without a window."""
        return _FUNCTIONS[self.function](self.value)

    def over(self, group_keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        window = Window.partitionBy(*group_keys)
        if self.frame != "all":
            # Spark recomputes an unbounded following frame for every row, so 'after' reverses the sort instead.
            direction = desc if self.frame == "after" else asc
            window = window.orderBy(*map(direction, order)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate().over(window)

    def combine(self, carry_in: Column, local_result: Column) -> Column:
        """Combine the cross-slice carry-in with the window result within the row's own slice."""
        if self.frame == "all":
            return coalesce(carry_in, local_result)
        if self.function == "sum":
            return coalesce(carry_in, lit(0)) + coalesce(local_result, lit(0))
        return (
            greatest(carry_in, local_result)
            if self.function == "max"
            else least(carry_in, local_result)
        )


@dataclass(frozen=True, eq=False)
class Sliced:
    """Range-partitioned `rows`, with one partition per slice and the slice ID in the `SLICE` column."""

    rows: DataFrame
    keys: list[str]
    # The same rows before repartitioning or adding columns, which is enough to compute slice summaries.
    source: DataFrame
    # Slice boundaries: hashes of the key prefixes of the first row in every slice except the first.
    edges: list[int]
    n_slices: int

    @classmethod
    def along(
        cls, rows: DataFrame, keys: Sequence[str], n_slices: int | None = None
    ) -> "Sliced":
        """Range-partition rows by two or more ascending keys. Rows with identical keys share a slice.

        Without `n_slices`, adaptive query execution sizes the slices by their shuffle bytes.
        """
        partitioned = (
            rows.repartitionByRange(*keys)
            if n_slices is None
            else rows.repartitionByRange(n_slices, *keys)
        )
        indexed = partitioned.sortWithinPartitions(*keys[:-1]).withColumns(
            {SLICE: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        is_boundary = (col(SLICE) > 0) & (col("_id") % _IDS_PER_PARTITION == 0)
        prefix_hashes = array(
            *(xxhash64(*keys[:length]) for length in range(1, len(keys)))
        )
        # Range bounds come from a sample, so checkpoint to keep the slice assignment stable.
        checkpointed, metrics = materialize_with_metrics(
            indexed,
            last=F.max(SLICE),
            edges=flatten(collect_set(when(is_boundary, prefix_hashes))),
        )
        checkpointed = checkpointed.drop("_id")
        n_slices = (metrics["last"] or 0) + 1
        return cls(
            checkpointed.repartitionById(n_slices, SLICE),
            list(keys),
            checkpointed,
            list(metrics["edges"]),
            n_slices,
        )

    def where(self, condition: Column) -> "Sliced":
        """Filter the rows, preserving their slice assignment."""
        filtered = self.rows.where(condition)
        return replace(self, rows=filtered, source=filtered)

    def select(self, *columns: Column | str) -> "Sliced":
        """Select columns, which must include `SLICE` and the keys. Call `materialized` before aggregating new ones."""
        return replace(self, rows=self.rows.select(*columns))

    def materialized(self) -> "Sliced":
        """Materialize the rows in their current slices so that later summaries do not recompute them."""
        checkpointed = materialize(self.rows)
        return replace(
            self,
            rows=checkpointed.repartitionById(self.n_slices, SLICE),
            source=checkpointed,
        )

    def with_running(
        self, group_keys: Sequence[str], **columns: RunningAggregate
    ) -> "Sliced":
        """Add running aggregates. `group_keys` must be a non-null prefix of the keys; the rest define the order."""
        partition_keys = [SLICE, *group_keys]
        order = self.keys[len(group_keys) :]
        rows, carry_in = self.rows, dict.fromkeys(columns, lit(None))
        if self.edges:
            rows, carry_in = rows.join(
                broadcast(self._carried(group_keys, columns)), partition_keys, "left"
            ), col("_carried")
        results = {
            name: agg.combine(carry_in[name], agg.over(partition_keys, order))
            for name, agg in columns.items()
        }
        return replace(self, rows=rows.withColumns(results).drop("_carried"))

    def _carried(
        self, group_keys: Sequence[str], columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the cross-slice carry-in aggregates for each slice and group.

        A group that spans several slices must start one of them, so only groups at slice boundaries are
        aggregated. This limits the output to each slice's first and last group, regardless of data size.
        """
        boundaries = self.source.sparkSession.createDataFrame(
            pa.table({"_edge": self.edges})
        )
        boundary_groups = self.source.join(
            broadcast(boundaries), xxhash64(*group_keys) == col("_edge"), "semi"
        )
        partial_aggs = boundary_groups.groupBy(SLICE, *group_keys).agg(
            *(agg.aggregate().alias(name) for name, agg in columns.items())
        )
        carry_exprs = [
            replace(agg, value=name).over(group_keys, [SLICE]).alias(name)
            for name, agg in columns.items()
        ]
        return partial_aggs.select(
            SLICE, *group_keys, struct(*carry_exprs).alias("_carried")
        )


def with_running(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates in ascending `order` within each group, or globally if `group_keys` is empty.

    Group keys must not be null. Rows that tie on `order` go to the same task, so end it with a
    high-cardinality column.
    """
    if not group_keys:
        return with_running(
            rows.withColumn("_whole", lit(0)), ["_whole"], order, **columns
        ).drop("_whole")
    return (
        Sliced.along(rows, [*group_keys, *order])
        .with_running(group_keys, **columns)
        .rows.drop(SLICE)
    )


def with_row_index(
    rows: DataFrame, order: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `row_index`, a consecutive zero-based index within each group, and `group_size`.

    The rows are shuffled once, into sorted slices. A row's index is its position within its slice and
    group, offset by the group's row count in earlier slices. Group keys must not be null.
    """
    sort_keys = [*group_keys, *order]
    partition_keys = [SLICE, *group_keys]
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    checkpointed = materialize(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    slice_stats = checkpointed.groupBy(partition_keys).agg(
        count("*").alias("n"), F.min("_id").alias("first"), lit(0).alias("_whole")
    )
    n_preceding, n_total = (
        RunningAggregate("sum", "n", frame).over(["_whole", *group_keys], [SLICE])
        for frame in ("before", "all")
    )
    offsets = slice_stats.select(
        *partition_keys,
        (coalesce(n_preceding, lit(0)) - col("first")).alias("_shift"),
        n_total.alias("_size")
    )
    # Without group keys there is only one offset per slice, so broadcasting is always safe.
    with_offsets = checkpointed.join(
        broadcast_if_small(offsets) if group_keys else broadcast(offsets),
        partition_keys,
    )
    indexed = with_offsets.withColumns(
        {"row_index": col("_id") + col("_shift"), "group_size": col("_size")}
    )
    return indexed.drop(SLICE, "_id", "_shift", "_size")


def bucket_index(n_buckets: int) -> Column:
    """Return a row's zero-based bucket among `n_buckets` equal-sized buckets per group. Requires `with_row_index`."""
    return call_function("div", n_buckets * col("row_index"), "group_size").cast("int")


def with_rank_counts(
    rows: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    id_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Add the count, or summed `weight`, of a group's rows `above` each row's value, `tied` with it, and in `total`.

    `id_column` identifies a row within its group, which lets a long run of ties span several slices.
    """
    row_weight = lit(1) if weight is None else weight
    preceding_sum = RunningAggregate("sum", row_weight)
    total_sum = RunningAggregate("sum", row_weight, "all")
    ranked = (
        Sliced.along(
            rows.withColumn("_falling", -col(value_column)),
            [*group_keys, "_falling", id_column],
        )
        .with_running(group_keys, _ahead=preceding_sum, total=total_sum)
        .with_running(
            [*group_keys, "_falling"], _tied_ahead=preceding_sum, tied=total_sum
        )
    )
    return ranked.rows.selectExpr(
        *rows.columns, "_ahead - _tied_ahead AS above", "tied", "total"
    )
