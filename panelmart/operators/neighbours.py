"""Exact k-nearest-neighbour search for low-dimensional data.

A k-d tree partitions the space into regions with similar point counts. Each point is first queried
against its own region, which gives an upper bound on its neighbour distance, and then only against
regions within that radius. A finer k-d tree inside each region avoids an all-pairs comparison.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, row_number, sqrt

from panelmart.operators.joins import join_lookup
from panelmart.scratch import materialize, materialize_with_metrics
from panelmart.session import pickle_module_by_value, task_count

pickle_module_by_value(__name__)

_SAMPLE_PER_REGION = 32
_MAX_SAMPLE = 500_000
_LEAF_SIZE = 128


class _Cut(NamedTuple):
    """A k-d tree node that splits one `axis` at `value`. Each child is another node or a leaf region ID."""

    axis: int
    value: float
    below: "_Cut | int"
    above: "_Cut | int"


def nearest_neighbours(
    points: DataFrame, axes: Sequence[str], k: int, region_size: int = 50_000
) -> DataFrame:
    """Find each point's `k` nearest neighbours. Requires a unique string `name` and non-null double `axes`.

    Returns `name`, `place` (the rank), `peer` and the Euclidean `distance`. Ties are broken by ascending name.
    The input is read twice, so materialize it if it is expensive.
    """
    axes = list(axes)
    # Among points with identical coordinates, only the first k + 1 can be neighbours of any point.
    # The remaining duplicates take their neighbours from those without a search.
    duplicate_rank = row_number().over(Window.partitionBy(axes).orderBy("name"))
    retained = points.withColumn("copy", duplicate_rank).where(col("copy") <= k + 1)
    retained, metrics = materialize_with_metrics(
        retained, n=F.count("*"), n_crowds=count_if(col("copy") > k)
    )

    n_regions = max(task_count(points.sparkSession), metrics["n"] // region_size)
    region_tree = _build_region_tree(retained.select(axes), metrics["n"], n_regions)
    candidates = _find_candidates(
        retained.select("name", *axes), axes, k, region_tree, n_regions
    )
    distance = sqrt("squared")
    rank = row_number().over(Window.partitionBy("name").orderBy(distance, "peer"))
    nearest = candidates.select(
        "name", rank.alias("place"), "peer", distance.alias("distance")
    ).where(col("place") <= k)
    if not metrics["n_crowds"]:
        return nearest
    duplicate_peers = retained.where(col("copy") <= k).selectExpr(
        *axes, "copy AS place", "name AS peer"
    )
    duplicate_matches = join_lookup(
        points.join(retained.select("name"), "name", "anti"),
        duplicate_peers,
        axes,
        ["name"],
    )
    return nearest.union(duplicate_matches.select("name", "place", "peer", lit(0.0)))


def _build_region_tree(points: DataFrame, n_points: int, n_regions: int) -> _Cut | int:
    """Build a k-d tree from a bounded sample. The splits affect load balancing only, never the results."""
    sample_size = min(_SAMPLE_PER_REGION * n_regions, _MAX_SAMPLE)
    sample = (
        points.sample(min(1.0, sample_size / max(n_points, 1)), seed=0)
        .toArrow()
        .to_pandas()
        .to_numpy()
    )
    return _build_kd_tree(sample, max(1.5 * len(sample) / n_regions, 8), count())


def _find_candidates(
    points: DataFrame, axes: list[str], k: int, region_tree: _Cut | int, n_tasks: int
) -> DataFrame:
    """Return `name`, `peer` and `squared` distance for up to k + 1 candidates per point and searched region."""

    def assign_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Assign each point to its own `region` or, given a squared radius `reach`, to every region within it."""
        for batch in batches:
            sq_radius = batch["reach"].to_numpy() if "reach" in batch else None
            region_ids, row_indexes = zip(
                *_regions_within_radius(region_tree, batch[axes].to_numpy(), sq_radius)
            )
            yield batch.iloc[np.concatenate(row_indexes)].assign(
                region=np.repeat(region_ids, list(map(len, row_indexes)))
            )

    def search_region(
        queries: pd.DataFrame, region_points: pd.DataFrame
    ) -> pd.DataFrame:
        """Find each query's nearest points in one region and set `reach` to the largest squared distance."""
        region_points = region_points.sort_values("name")
        names = region_points["name"].to_numpy()
        sq_radius = queries["reach"].to_numpy() if "reach" in queries else np.inf
        # Request k + 1 neighbours because a point matches itself in its own region.
        sq_distances, neighbour_ids = _knn_search(
            queries[axes].to_numpy(), sq_radius, region_points[axes].to_numpy(), k + 1
        )
        return queries.assign(
            reach=sq_distances[:, -1],
            peers=pd.Series(
                [names[row[row >= 0]] for row in neighbour_ids], queries.index, object
            ),
            squares=pd.Series(
                [row[np.isfinite(row)] for row in sq_distances], queries.index, object
            ),
        )

    def group_by_region(df: DataFrame) -> GroupedData:
        """Group by region with a fixed partition count, since the search is CPU-bound and AQE sizes tasks by bytes."""
        return df.repartitionById(n_tasks, "region").groupBy("region")

    point_schema = (
        f"name string, {', '.join(f'{axis} double' for axis in axes)}, region int"
    )
    result_schema = (
        f"{point_schema}, reach double, peers array<string>, squares array<double>"
    )
    local_groups = group_by_region(points.mapInPandas(assign_regions, point_schema))
    local_results = materialize(
        local_groups.applyInPandas(lambda pdf: search_region(pdf, pdf), result_schema)
    )

    bounded_queries = local_results.selectExpr("name", *axes, "reach", "region AS home")
    routed_queries = bounded_queries.mapInPandas(
        assign_regions, f"{point_schema}, reach double, home int"
    )
    remote_queries = group_by_region(
        routed_queries.where("region != home").drop("home")
    )
    region_points = group_by_region(local_results.select("region", "name", *axes))
    candidates = local_results.union(
        remote_queries.cogroup(region_points).applyInPandas(
            search_region, result_schema
        )
    )
    return candidates.selectExpr(
        "name", "inline(arrays_zip(peers, squares)) AS (peer, squared)"
    ).where("peer != name")


def _build_kd_tree(
    points: np.ndarray, leaf_size: float, leaf_ids: Iterator[int]
) -> _Cut | int:
    """Split at the median of the widest-spread axis until each leaf fits `leaf_size` or holds identical points."""
    if len(points) <= leaf_size or (points == points[0]).all():
        return next(leaf_ids)
    axis = int(np.abs(points - np.median(points, axis=0)).sum(axis=0).argmax())
    values = points[:, axis]
    split_value = float(min(np.median(values), values[values < values.max()].max()))
    below = points[values <= split_value]
    above = points[values > split_value]
    return _Cut(
        axis,
        split_value,
        _build_kd_tree(below, leaf_size, leaf_ids),
        _build_kd_tree(above, leaf_size, leaf_ids),
    )


def _regions_within_radius(
    node: _Cut | int, points: np.ndarray, sq_radius: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region ID with the indexes of the points within squared distance `sq_radius` of it.

    If `sq_radius` is None, only the points inside the region are included.
    """
    # `sq_gaps` holds each point's per-axis squared distance to the current node's bounding box.
    stack = [(node, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, row_indexes, sq_gaps = stack.pop()
        if len(row_indexes) == 0:
            continue
        if isinstance(node, int):
            yield node, row_indexes
            continue
        axis, split_value, below, above = node
        offsets = points[row_indexes, axis] - split_value
        for child, inside in ((below, offsets <= 0), (above, offsets > 0)):
            child_sq_gaps = sq_gaps.copy()
            child_sq_gaps[~inside, axis] = offsets[~inside] ** 2
            in_range = (
                inside
                if sq_radius is None
                else child_sq_gaps.sum(axis=1) <= sq_radius[row_indexes]
            )
            stack.append((child, row_indexes[in_range], child_sq_gaps[in_range]))


def _knn_search(
    queries: np.ndarray, sq_radius: np.ndarray | float, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indexes of each query's `k` nearest points, padded with inf and -1.

    Points whose squared distance exceeds a query's `sq_radius` may be missed.
    """
    tree = _build_kd_tree(points, _LEAF_SIZE, count())
    leaf_members = dict(_regions_within_radius(tree, points, None))
    sq_distances = np.full((len(queries), k), np.inf)
    neighbour_ids = np.full((len(queries), k), -1)

    def update_top_k(leaf: int, rows: np.ndarray) -> None:
        leaf_distances = (
            (queries[rows, None, :] - points[leaf_members[leaf]]) ** 2
        ).sum(axis=2)
        distances = np.hstack([sq_distances[rows], leaf_distances])
        indexes = np.hstack(
            [
                neighbour_ids[rows],
                np.broadcast_to(leaf_members[leaf], leaf_distances.shape),
            ]
        )
        top_k = np.lexsort((indexes, distances))[:, :k]
        sq_distances[rows], neighbour_ids[rows] = np.take_along_axis(
            distances, top_k, 1
        ), np.take_along_axis(indexes, top_k, 1)

    initial_leaf = np.empty(len(queries), dtype=int)
    for leaf, rows in _regions_within_radius(tree, queries, None):
        initial_leaf[rows] = leaf
        update_top_k(leaf, rows)
    for leaf, rows in _regions_within_radius(
        tree, queries, np.minimum(sq_radius, sq_distances[:, -1])
    ):
        update_top_k(leaf, rows[initial_leaf[rows] != leaf])
    return sq_distances, neighbour_ids
