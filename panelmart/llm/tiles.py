"""Run pairwise comparisons within hash buckets in bounded-size tiles, so bucket sizes never need to be capped.

A bucket too large for one tile is split into chunks, and each tile compares two chunks. Members of the same
group (`clan`) are already connected and need no comparison. Single-group buckets therefore produce no tiles,
and chunks of a bucket's largest group are never paired with each other. The cost of a large duplicate cluster
is its size times the number of other rows in its buckets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import StructType

from panelmart.llm.arrays import (
    bounded_slices,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from panelmart.operators.joins import join_lookup
from panelmart.session import task_count


def assign_tiles(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Return one row per member and `tile`, with its `side`. Requires `bucket`, `id` and `clan`; keeps all columns.

    Each pair of bucket members from different groups is compared in exactly one tile. Within a tile, rows on
    side -1 are compared with rows on side 1, or all rows are on side 0 and are compared with each other.
    """
    group_sizes = members.groupBy("bucket", "clan").agg(count("*").alias("n"))
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("n", "clan")).alias("core"), F.sum("n").alias("n")
    )
    layout = bucket_stats.where("n > core.n").selectExpr(
        "bucket",
        f"if(n > {chunk_rows}, core.clan, NULL) AS core_clan",
        f"if(n > {chunk_rows}, ceil(core.n / {chunk_rows}), 0) AS n_core",
        f"ceil((n - core.n) / {chunk_rows}) AS n_outer",
    )
    chunk_expr = "if(clan = core_clan, n_outer + pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_outer))"
    return (
        join_lookup(members, layout, ["bucket"], ["id"])
        .withColumn("chunk", expr(chunk_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0, n_outer + if(chunk < n_outer, n_core, 0) - 1))"),
        )
        .withColumn(
            "tile",
            expr("xxhash64(bucket, least(chunk, other), greatest(chunk, other))"),
        )
        .select(
            *members.columns, "tile", expr("tinyint(sign(chunk - other))").alias("side")
        )
    )


def map_tiles(
    tiled: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `compare_fn` to batches of complete tiles, each sorted by side."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile"):
            yield from compare_fn(tiles)

    partitioned = tiled.repartition(task_count(tiled.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "bucket", "side").mapInArrow(
        map_partition, schema
    )


def tile_sides(tiles: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the two row slices to compare for each tile in a batch. They are identical for a self-comparison."""
    offsets, splits = _tile_bounds(tiles)
    for start, split, stop in zip(offsets, splits, offsets[1:]):
        yield slice(start, stop if tiles["side"][start].as_py() == 0 else split), slice(
            split, stop
        )


def iter_cross_group_pairs(
    tiles: pa.RecordBatch, max_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the cross-group pairs to compare in a batch of tiles, about `max_pairs` at a time."""
    offsets, splits = _tile_bounds(tiles)
    side = tiles["side"].to_numpy()
    group_ids = tiles["clan"].to_numpy()
    rows = np.arange(len(tiles))
    tile_indices = offsets_to_row_indices(offsets)
    starts = np.where(side == 0, rows + 1, splits[tile_indices])
    n_pairs = np.where(side == 1, 0, offsets[tile_indices + 1] - starts)
    for row_slice in bounded_slices(n_pairs, max_pairs):
        a = np.repeat(rows[row_slice], n_pairs[row_slice])
        b = concat_ranges(starts[row_slice], n_pairs[row_slice])
        is_cross_group = group_ids[a] != group_ids[b]
        yield a[is_cross_group], b[is_cross_group]


def _tile_bounds(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile offsets and the row index where side -1 ends in each tile."""
    offsets = run_offsets(tiles["tile"].to_numpy(), tiles["bucket"].to_numpy())
    return offsets, offsets[:-1] + np.add.reduceat(
        tiles["side"].to_numpy() < 0, offsets[:-1]
    )
