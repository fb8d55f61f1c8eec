"""Spearman and Pearson correlations between indicators."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from panelmart.functions.means import count_present
from panelmart.functions.numbers import correlation
from panelmart.operators.cells import to_series
from panelmart.operators.joins import broadcast_if_small
from panelmart.operators.ordering import with_rank_counts
from panelmart.scratch import materialize
from panelmart.session import pickle_module_by_value
from panelmart.study import PANEL_YEARS, year_columns

pickle_module_by_value(__name__)

_YEARS = year_columns()
_TILE_KEYS = ["country_name", "low_block", "high_block"]
_PAIR_KEYS = ["indicator_a", "indicator_b"]
# Statistics for each side of a pair over pairwise-complete cells: mean, centred sum of squares, min and max.
# Each maps to the aggregation that merges its partials once they are recentred on a common mean.
_MOMENT_AGGS = {"mean": "first", "squares": "sum", "low": "min", "high": "max"}
_MAX_STACK_ENTRIES = 1 << 16
_PARTIAL_SCHEMA = (
    "indicator_a string, indicator_b string, n double, products double, "
    + ", ".join(f"{moment}_{side} double" for side in "ab" for moment in _MOMENT_AGGS)
)


def rank_correlations(
    means: DataFrame, target: str, min_countries: int = 10
) -> DataFrame:
    """Compute the Spearman correlation of each indicator's means with the target's, over countries that have both.

    Both sides are ranked within those countries only, and ties get their average rank.
    """
    means = materialize(means)
    is_target = col("indicator_name") == target
    target_means = means.where(is_target).select(
        "country_name", col("avg_value").alias("target_value")
    )
    exploded_pair = posexplode(array("avg_value", "target_value")).alias(
        "side", "value"
    )
    pair_values = (
        means.where(~is_target)
        .join(target_means, "country_name")
        .select("indicator_name", "country_name", exploded_pair)
    )
    average_rank = col("above") + col("tied") / 2
    ranks = (
        with_rank_counts(
            pair_values, ["indicator_name", "side"], "value", "country_name"
        )
        .groupBy("indicator_name", "country_name")
        .agg(
            *(
                F.max(when(col("side") == side, average_rank)).alias(name)
                for side, name in enumerate("xy")
            )
        )
    )
    correlations = ranks.groupBy("indicator_name").agg(
        count("*").alias("n_countries"), correlation("x", "y").alias("rank_correlation")
    )
    return correlations.where(col("n_countries") >= min_countries)


def pairwise_correlations(
    panel: DataFrame, min_pairs: int = 30, block_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of each indicator pair, over the countries and years that report both.

    Row pairs are never shuffled. Each task stacks the indicator-by-year matrices of countries with the
    same series count, runs a batched matrix multiplication, and keeps one set of moments per indicator pair.
    """
    partials = _partition_into_tiles(panel, min_pairs, block_size).mapInPandas(
        lambda batches: _partial_moments(batches, capacity=4 * block_size**2),
        _PARTIAL_SCHEMA,
    )
    n = col("n")
    pair_window = Window.partitionBy(_PAIR_KEYS)

    def mean_shift(side: str) -> Column:
        """Return the difference between a task's partial mean and the pair's overall mean."""
        mean = col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def centred_norm(side: str) -> Column:
        """Return the square root of a side's centred sum of squares, or null if the side is constant."""
        sum_squares = F.sum(col(f"squares_{side}") + n * col(f"shift_{side}") ** 2)
        return when(F.min(f"low_{side}") < F.max(f"high_{side}"), sqrt(sum_squares))

    sum_products = F.sum(col("products") + n * col("shift_a") * col("shift_b"))
    by_pair = partials.withColumns(
        {f"shift_{side}": mean_shift(side) for side in "ab"}
    ).groupBy(_PAIR_KEYS)
    correlations = by_pair.agg(
        F.sum(n).cast("bigint").alias("n_pairs"),
        try_divide(sum_products, centred_norm("a") * centred_norm("b")).alias(
            "correlation"
        ),
    )
    return correlations.where(col("n_pairs") >= min_pairs)


def _partition_into_tiles(
    panel: DataFrame, min_pairs: int, block_size: int
) -> DataFrame:
    """Partition and sort series by tile: a whole country, or a pair of blocks if the country has many series.

    Indicators with fewer than `min_pairs` values cannot appear in the result and are filtered out.
    """
    panel = panel.where(coalesce(*_YEARS).isNotNull())
    value_counts = panel.groupBy("indicator_name").agg(
        F.sum(count_present(PANEL_YEARS)).alias("n_values")
    )
    block_counts = panel.groupBy("country_name").agg(
        ceil(approx_count_distinct("indicator_name", 0.2) / block_size)
        .cast("int")
        .alias("n_blocks")
    )
    tiled = (
        to_series(panel)
        .join(
            broadcast_if_small(value_counts.where(col("n_values") >= min_pairs)),
            "indicator_name",
            "semi",
        )
        .join(
            broadcast_if_small(block_counts.where("n_blocks > 1")),
            "country_name",
            "left",
        )
        .fillna(1, "n_blocks")
        .withColumn("block", pmod(F.hash("indicator_name"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
    )
    partitioned = tiled.select(
        *_TILE_KEYS, "block", "indicator_name", *_YEARS
    ).repartition(*_TILE_KEYS)
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "indicator_name")


def _partial_moments(
    batches: Iterator[pd.DataFrame], capacity: int
) -> Iterator[pd.DataFrame]:
    """Yield one task's moments per indicator pair, flushing when the merged buffer exceeds `capacity` pairs.

    Within the task, each pair is encoded as one integer that packs its two indicators' indices in `names`.
    """
    names, buffer = pd.Index([], dtype=object), []
    for pdf in _rebatch_by_tile(batches):
        names = names.append(pd.Index(pdf["indicator_name"]).difference(names))
        for partial in _pair_moments(pdf, names.get_indexer(pdf["indicator_name"])):
            buffer.append(partial)
            if sum(map(len, buffer)) > 2 * capacity:
                buffer = [_merge_moments(buffer)]
                if len(buffer[0]) > capacity:
                    yield _decode_pair_names(buffer.pop(), names)
    if buffer:
        yield _decode_pair_names(_merge_moments(buffer), names)


def _rebatch_by_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch sorted rows on tile boundaries. A batch's last tile is buffered, as it may continue in the next batch."""
    remainder = None
    for batch in batches:
        pdf = pd.concat([remainder, batch], ignore_index=True)
        last_tile_start = _tile_starts(pdf)[-1]
        yield pdf.iloc[:last_tile_start]
        remainder = pdf.iloc[last_tile_start:]
    if remainder is not None:
        yield remainder


def _tile_starts(pdf: pd.DataFrame) -> np.ndarray:
    return np.flatnonzero((pdf[_TILE_KEYS] != pdf[_TILE_KEYS].shift()).any(axis=1))


def _pair_moments(
    pdf: pd.DataFrame, indicator_ids: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield moments for the series pairs in complete tiles, stacking tiles of equal size."""
    values = pdf[_YEARS].to_numpy()
    blocks = pdf["block"].to_numpy()
    starts = _tile_starts(pdf)
    is_diagonal = (pdf["low_block"] == pdf["high_block"]).to_numpy()
    sizes = np.diff(starts, append=len(pdf))
    for size in np.unique(sizes[sizes > 1]):
        tiles = starts[sizes == size, None] + np.arange(size)
        tiles_per_stack = max(_MAX_STACK_ENTRIES // size**2, 1)
        for stack in np.split(
            tiles, range(tiles_per_stack, len(tiles), tiles_per_stack)
        ):
            moments = _stack_moments(values[stack])
            # Count pairs within a block only in that block's diagonal tile.
            pair_mask = is_diagonal[stack, None] | (
                blocks[stack, None] != blocks[stack][:, None]
            )
            tile, a, b = np.nonzero(np.triu(pair_mask & (moments["n"] > 0), 1))
            columns = {
                "pair": indicator_ids[stack[tile, a]] << 32
                | indicator_ids[stack[tile, b]]
            }
            columns |= {name: moments[name][tile, a, b] for name in ("n", "products")}
            for name in _MOMENT_AGGS:
                columns |= {
                    f"{name}_a": moments[name][tile, a, b],
                    f"{name}_b": moments[name][tile, b, a],
                }
            yield pd.DataFrame(columns)


def _stack_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute moments of a (tile, series, year) array. Entry [t, i, j] describes series i over years shared with j."""
    is_present = ~np.isnan(values)
    weights = is_present.astype(float)
    # Centre each series on its median to keep the squares small and avoid catastrophic cancellation.
    median = np.take_along_axis(
        np.sort(values), is_present.sum(axis=2, keepdims=True) // 2, axis=2
    )
    centred = np.where(is_present, values - median, 0.0)
    n = weights @ weights.mT
    sums = centred @ weights.mT
    means = sums / np.maximum(n, 1)
    shared_values = np.where(
        np.moveaxis(is_present, 2, 0)[:, :, None],
        np.moveaxis(values, 2, 0)[..., None],
        np.nan,
    )
    return {
        "n": n,
        "products": centred @ centred.mT - sums * means.mT,
        "mean": means + median,
        "squares": (centred * centred) @ weights.mT - sums * means,
        "low": np.fmin.reduce(shared_values),
        "high": np.fmax.reduce(shared_values),
    }


def _merge_moments(partials: list[pd.DataFrame]) -> pd.DataFrame:
    """Merge partial moments into one row per pair, using the update formula of Chan, Golub and LeVeque (1979)."""
    pdf = pd.concat(partials, ignore_index=True)
    pair_codes = pd.factorize(pdf["pair"])[0]
    n = pdf["n"]
    shifts = {}
    for side in "ab":
        mean = (
            np.bincount(pair_codes, n * pdf[f"mean_{side}"])
            / np.bincount(pair_codes, n)
        )[pair_codes]
        shifts[side], pdf[f"mean_{side}"] = pdf[f"mean_{side}"] - mean, mean
        pdf[f"squares_{side}"] += n * shifts[side] ** 2
    pdf["products"] += n * shifts["a"] * shifts["b"]
    aggs = {
        f"{name}_{side}": agg for name, agg in _MOMENT_AGGS.items() for side in "ab"
    }
    return pdf.groupby("pair", as_index=False, sort=False).agg(
        {"n": "sum", "products": "sum"} | aggs
    )


def _decode_pair_names(moments: pd.DataFrame, names: pd.Index) -> pd.DataFrame:
    a, b = np.divmod(moments["pair"].to_numpy(), 1 << 32)
    return moments.drop(columns="pair").assign(
        indicator_a=names[a], indicator_b=names[b]
    )
