"""Exact top-k inner product search that prunes candidates using a table of pivot distances.

Each vector's Euclidean distances to a set of pivots are precomputed. By the triangle inequality,
max |d(q, p) - d(x, p)| over the pivots p is a lower bound on d(q, x), and since
2 q.x = |q|^2 + |x|^2 - d(q, x)^2 it gives an upper bound on the score. Candidates are scored in descending
order of that bound until it falls below the k-th best score (Mico, Oncina and Vidal, "LAESA", 1994).

Queries and candidates are cogrouped in blocks of bounded size, so neither is broadcast or collected. The
pruning rate depends on the data: it is high for clustered vectors and low for vectors spread uniformly
over many dimensions.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from panelmart.llm.arrays import to_matrix, matrix_to_list_array
from panelmart.llm.documents import hash_sample
from panelmart.scratch import (
    save_step,
    save_step_with_metrics,
    scratch_folder,
    workspace,
)

_FOUND = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_FIRST_STEP = 32
# Distances are stored in single precision, so bounds are widened by this relative tolerance.
_ROUNDING = 1e-6


class PivotTable(NamedTuple):
    """Vectors with their ids, squared norms, and distances to the pivots (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x), so scores are exact regardless of summation order.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm so large
    that its scores could overflow 64 bits.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return when(squared_norm_bound < 2.0**63, transform(scaled, lambda x: floor(x)))


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between pivots (rows) and vectors (columns)."""
    return np.array(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], np.float32
    )


def cast_to_exact_dtype(*tables: PivotTable) -> list[PivotTable]:
    """Cast the tables' vectors to the fastest dtype that represents all inner products exactly.

    By the Cauchy-Schwarz inequality no partial sum exceeds the largest squared norm.
    """
    max_squared_norm = max(table.squares.max(initial=0) for table in tables)
    dtype = (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**53 else np.int64
    )
    return [table._replace(vectors=table.vectors.astype(dtype)) for table in tables]


def search_table(
    table: PivotTable, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of one query's top k candidates, and the number of candidates scored."""
    diffs = table.distances - distances[:, None]
    distance_bounds = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
    squared_norms = table.squares + float(query @ query)
    score_bounds = (squared_norms - distance_bounds**2) / 2 + _ROUNDING * (
        squared_norms + distances.max() ** 2
    )
    pending = np.argsort(-score_bounds)
    pending = pending[table.ids[pending] != query_id]

    ids = scores = np.empty(0, np.int64)
    n_scored = 0
    while len(pending):
        batch, pending = np.split(pending, [max(_FIRST_STEP, k, n_scored)])
        n_scored += len(batch)
        batch_scores = (table.vectors.take(batch, axis=0) @ query).astype(np.int64)
        meets_cutoff = batch_scores >= scores[-1] if len(scores) else slice(None)
        ids = np.append(ids, table.ids[batch][meets_cutoff])
        scores = np.append(scores, batch_scores[meets_cutoff])
        top_k = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[top_k], scores[top_k]
        # A candidate whose bound equals the k-th score may still win the tie-break on id.
        pending = pending[score_bounds[pending] >= scores[-1]]
    return ids, scores, n_scored


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    n_pivots: int = 32,
    pivot_sample: int = 2048,
    query_block: int = 16_384,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`, such as the output of `quantize`. Pivots are chosen
    from at most `pivot_sample` candidates; they affect only the runtime, never the result.

    Ties are broken by the smaller id. Candidates with the query's own id are excluded, and if fewer than
    `k` remain, all are returned. Rows with a null id or vector are dropped. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately, while queries are deduplicated by id, keeping the
    greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    tables_dir = scratch_folder(spark, "pivot-tables")
    with workspace(spark, "pivots") as work_dir:
        metrics = {"n": count("*"), "width": F.max(size("vector"))}
        queries = (
            _select_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        queries, query_stats = save_step_with_metrics(queries, work_dir, **metrics)
        candidates, candidate_stats = save_step_with_metrics(
            _select_valid_vectors(candidates), work_dir, **metrics
        )
        n_dims = max(query_stats["width"] or 1, candidate_stats["width"] or 1)

        sample = hash_sample(
            candidates, col("vec_id"), candidate_stats["n"], pivot_sample
        ).toArrow()
        pivots = choose_pivots(to_matrix(sample["vector"], n_dims), n_pivots)
        queries, candidates = (
            save_step(_with_distances(rows, pivots), tables_dir)
            for rows in (queries, candidates)
        )

    def search_block(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        query_table, table = cast_to_exact_dtype(
            _to_pivot_table(query_rows, pivots), _to_pivot_table(candidate_rows, pivots)
        )
        results = [np.empty((3, 0), np.int64)]
        for query_id, query, distances in zip(
            query_table.ids, query_table.vectors, query_table.distances.T
        ):
            ids, scores, _ = search_table(table, query_id, query, distances, k)
            results.append(np.array([np.full_like(ids, query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), _FOUND)

    n_blocks = {
        "query_block": max(math.ceil(query_stats["n"] / query_block), 1),
        "candidate_block": max(math.ceil(candidate_stats["n"] / candidate_block), 1),
    }

    def group_by_block_pair(rows: DataFrame, block_col: str, other_col: str):
        rows = rows.withColumn(block_col, pmod("lot", lit(n_blocks[block_col]))).drop(
            "lot"
        )
        return rows.withColumn(
            other_col, explode(sequence(lit(0), lit(n_blocks[other_col] - 1)))
        ).groupBy(*n_blocks)

    cogrouped = group_by_block_pair(queries, "query_block", "candidate_block").cogroup(
        group_by_block_pair(candidates, "candidate_block", "query_block")
    )
    results = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the pivot `distances` and a salt column, `lot`, that distributes even identical rows uniformly."""

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(
                to_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            yield batch.append_column("distances", matrix_to_list_array(distances.T))

    with_distances = rows.mapInArrow(
        append_distances, "vec_id long, vector array<long>, distances array<float>"
    )
    return with_distances.withColumn("lot", F.hash(monotonically_increasing_id()))


def _to_pivot_table(rows: pa.Table, pivots: np.ndarray) -> PivotTable:
    vectors = to_matrix(rows["vector"], pivots.shape[1])
    distances = np.ascontiguousarray(to_matrix(rows["distances"], len(pivots)).T)
    return PivotTable(
        rows["vec_id"].to_numpy(),
        vectors,
        np.square(vectors).sum(axis=1, dtype=np.float64),
        distances,
    )
