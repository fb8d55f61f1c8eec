"""Group near-duplicate embeddings, using binary codes to prune pairs before computing exact cosine similarity.

1. Identical vectors are collapsed into one representative with a count.
2. Each representative gets two binary codes with correction factors, one per side of a comparison, and a
   bucket in each of several random-hyperplane LSH tables. The bits per table grow with the number of
   vectors to keep buckets small, and the number of tables grows with the bits to maintain recall.
3. Only the codes are shuffled to the buckets, where inner products are estimated tile by tile. A pair is a
   candidate if its upper confidence bound reaches the threshold, and is handled in the first table where it collides.
4. The few rows in candidate pairs are joined back to their vectors, and those pairs are verified in double
   precision. Tasks emit link counts and spanning star graphs, never the pairs themselves.

By the triangle inequality, all vectors within half the threshold angle of one point are linked. The centroids
of very large groups are estimated from a sample, and these cliques are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, posexplode, size

from panelmart.llm.arrays import to_matrix, matrix_to_list_array, lengths_to_offsets
from panelmart.llm.binary_codes import BinaryCoder, inner_product_std, l2_normalize
from panelmart.llm.documents import hash_sample, deduplicate_by_id
from panelmart.llm.graph import find_component_roots, local_connected_components
from panelmart.llm.tiles import assign_tiles, map_tiles, tile_sides
from panelmart.operators.joins import broadcast_if_small, join_lookup
from panelmart.scratch import save_result, save_step, save_step_with_metrics, workspace

# The coder for each side of a comparison, keyed by the name of its code column.
Coders = dict[str, BinaryCoder]

_CODE_COLUMNS = ("left_code", "right_code")
_CLIQUE_SAMPLE_ROWS = 4
_COMPONENTS_PER_BATCH = 1 << 20
_FLOAT_ROUNDING, _DOUBLE_ROUNDING = 1e-5, 1e-12


@dataclass(frozen=True)
class VectorDedupConfig:
    """Similarity threshold and search settings for near-duplicate vector detection.

    `miss` is the probability that a pair exactly at the `threshold` shares no LSH bucket. The confidence
    bound is `deviations` standard deviations wide. Clique detection samples at most `sample_rows` vectors.
    """

    threshold: float = 0.95
    miss: float = 1e-4
    deviations: float = 5.0
    code_bits: int = 128
    bucket_rows: int = 512
    chunk_rows: int = 1024
    sample_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.miss < 1:
            raise ValueError("threshold and miss must lie between 0 and 1")

    def table_shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and the bits per table needed for `n_vectors` vectors."""
        n_bits = math.ceil(math.log2(max(n_vectors / self.bucket_rows, 2)))
        bit_collision_prob = 1 - math.acos(self.threshold) / math.pi
        return (
            math.ceil(math.log(self.miss) / math.log1p(-(bit_collision_prob**n_bits))),
            n_bits,
        )


def group_duplicate_embeddings(
    embeddings_df: DataFrame, config: VectorDedupConfig = VectorDedupConfig()
) -> DataFrame:
    """Group near-duplicate vectors, returning `vec_id`, the direct link count `n_links`, `component_id` and `kept`.

    Two rows are linked if the cosine similarity of their `embedding` values is at least the threshold. The
    minimum id in each connected component is its `component_id`, and that row is marked as `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector, and rows
    with a null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    is_finite = "coalesce(abs(x) < double('infinity'), false)"
    is_valid = f"forall(embedding, x -> {is_finite}) AND exists(embedding, x -> x != 0)"
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id", f"if({is_valid}, embedding, NULL) AS vector"
    )
    vectors_df = deduplicate_by_id(vectors_df, "vec_id", "vector")

    with workspace(embeddings_df.sparkSession, "embedding-dedup") as scratch_dir:
        distinct_df = (
            vectors_df.dropna()
            .groupBy("vector")
            .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        )
        distinct_df, metrics = save_step_with_metrics(
            distinct_df, scratch_dir, n=count("*"), width=F.max(size("vector"))
        )
        dim = metrics["width"] or 1
        rng = np.random.default_rng(config.seed)
        coders = {
            side: BinaryCoder.random(dim, config.code_bits, rng)
            for side in _CODE_COLUMNS
        }
        index_df = _with_clique_representatives(
            save_step(
                _build_index(distinct_df, metrics["n"], dim, coders, config),
                scratch_dir,
            )
        )

        bucket_links_df = save_step(
            _find_bucket_links(index_df, dim, coders, config), scratch_dir
        )
        links_df = (
            bucket_links_df.selectExpr("id AS node", "root")
            .union(index_df.select("id", "clan"))
            .where("node != root")
        )
        roots_df = find_component_roots(links_df, scratch_dir).toDF("id", "root")
        external_counts_df = bucket_links_df.groupBy("id").agg(
            F.sum("n_links").alias("n_strangers")
        )
        components_df = (
            index_df.join(external_counts_df, "id", "left")
            .join(roots_df, "id", "left")
            .selectExpr(
                "vector",
                "clan_size - 1 + coalesce(n_strangers, 0) AS n_links",
                "coalesce(root, id) AS root",
            )
        )

        groups_df = join_lookup(
            vectors_df,
            components_df.where("n_links > 0"),
            ["vector"],
            ["vec_id"],
            "left",
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        return save_result(
            groups_df.withColumn("kept", expr("vec_id = component_id")),
            "embedding-groups",
        )


def find_clique_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the large near-duplicate groups in a sample, largest first."""
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    centroids = np.empty((0, unit_vectors.shape[1]))
    is_unassigned = np.ones(len(unit_vectors), bool)
    for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
        group_mask = is_similar[row] & is_unassigned
        if group_mask.sum() >= _CLIQUE_SAMPLE_ROWS:
            centroids = np.vstack([centroids, unit_vectors[group_mask].mean(axis=0)])
            is_unassigned &= ~group_mask
    return l2_normalize(centroids)


def _build_index(
    distinct_df: DataFrame,
    n_vectors: int,
    dim: int,
    coders: Coders,
    config: VectorDedupConfig,
) -> DataFrame:
    """Add each vector's two binary codes, LSH bucket `keys` and `clique` number (0 if it is not in a clique)."""
    n_tables, n_bits = config.table_shape(n_vectors)
    hyperplanes = np.random.default_rng([config.seed, 1]).standard_normal(
        (n_tables, dim, n_bits)
    )
    sample = hash_sample(
        distinct_df, col("id"), n_vectors, config.sample_rows
    ).toArrow()
    centroids = find_clique_centroids(
        l2_normalize(to_matrix(sample["vector"], dim)), config.threshold
    )
    half_angle_cosine = math.sqrt((1 + config.threshold) / 2) + _DOUBLE_ROUNDING

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = l2_normalize(to_matrix(batch["vector"], dim))
            columns = {name: batch[name] for name in batch.column_names}
            for side, coder in coders.items():
                bits, factors = coder.encode(unit_vectors)
                columns[side] = pa.StructArray.from_arrays(
                    [matrix_to_list_array(bits), factors], ["bits", "factor"]
                )
            keys = np.column_stack(
                [
                    (unit_vectors @ planes > 0) @ (1 << np.arange(n_bits))
                    for planes in hyperplanes
                ]
            )
            cliques = np.column_stack(
                [
                    np.full(len(unit_vectors), half_angle_cosine),
                    unit_vectors @ centroids.T,
                ]
            ).argmax(axis=1)
            yield pa.record_batch(
                columns
                | {
                    "keys": matrix_to_list_array(keys.astype(np.int32)),
                    "clique": cliques,
                }
            )

    codes_ddl = ", ".join(
        f"{side} struct<bits: array<long>, factor: float>" for side in coders
    )
    return distinct_df.mapInArrow(
        index_batches,
        f"{distinct_df.schema.toDDL()}, {codes_ddl}, keys array<int>, clique long",
    )


def _with_clique_representatives(index_df: DataFrame) -> DataFrame:
    """Add the clique's minimum id as `clan` and row count as `clan_size`, defaulting to the vector's own id and count."""
    cliques_df = (
        index_df.where("clique > 0")
        .groupBy("clique")
        .agg(F.min("id").alias("first"), F.sum("copies").alias("n"))
    )
    joined_df = index_df.join(broadcast_if_small(cliques_df), "clique", "left")
    labeled_df = joined_df.withColumns(
        {"clan": coalesce("first", "id"), "clan_size": coalesce("n", "copies")}
    )
    return labeled_df.drop("clique", "first", "n")


def _find_bucket_links(
    index_df: DataFrame, dim: int, coders: Coders, config: VectorDedupConfig
) -> DataFrame:
    """Return partial counts (`n_links`) of each vector's links outside its clique, each with a local component `root`."""

    def filter_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(len(tiles), bool)
        for pairs in _candidate_pairs(tiles, dim, coders, config):
            is_candidate[pairs] = True
        yield tiles.filter(is_candidate)

    def verify_candidates(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = tiles["id"].to_numpy()
        copy_counts = tiles["copies"].to_numpy()
        unit_vectors = l2_normalize(to_matrix(tiles["vector"], dim))
        for pairs in _candidate_pairs(tiles, dim, coders, config):
            chunks = np.array_split(
                pairs, pairs.size * dim // _COMPONENTS_PER_BATCH + 1, axis=1
            )
            cosines = np.concatenate(
                [np.einsum("ij,ij->i", *unit_vectors[chunk]) for chunk in chunks]
            )
            links = pairs[:, cosines >= config.threshold]
            rows, roots = local_connected_components(*links)
            n_links = np.bincount(
                links.ravel(), copy_counts[links[::-1].ravel()]
            ).astype(np.int64)
            yield pa.record_batch(
                {"id": ids[rows], "n_links": n_links[rows], "root": ids[roots]}
            )

    bucketed_df = index_df.select(
        "*", posexplode("keys").alias("table", "key")
    ).selectExpr(
        "xxhash64(table, key) AS bucket",
        "id",
        "clan",
        *_CODE_COLUMNS,
        "slice(keys, 1, table) AS earlier_keys",
    )
    tiled_df = assign_tiles(bucketed_df, config.chunk_rows)
    candidates_df = map_tiles(tiled_df, filter_candidates, tiled_df.schema).join(
        index_df.select("id", "copies", "vector").hint("merge"), "id"
    )
    return map_tiles(
        candidates_df, verify_candidates, "id long, n_links long, root long"
    )


def _candidate_pairs(
    tiles: pa.RecordBatch, dim: int, coders: Coders, config: VectorDedupConfig
) -> Iterator[np.ndarray]:
    """Yield a 2 x N index array per tile of pairs the codes cannot rule out, skipping collisions in earlier tables."""

    def decode_side(side: str) -> tuple[np.ndarray, np.ndarray]:
        coder, (bits, factors) = coders[side], tiles[side].flatten()
        return coder.decode(
            to_matrix(bits, coder.n_bits // 64), factors.to_numpy()
        ), coder.noise(factors.to_numpy())

    (left_vectors, left_variances), (right_vectors, right_variances) = map(
        decode_side, _CODE_COLUMNS
    )
    ids = tiles["id"].to_numpy()
    representative_ids = tiles["clan"].to_numpy()
    earlier_keys = tiles["earlier_keys"]
    keys = earlier_keys.flatten().to_numpy()
    n_earlier_tables = earlier_keys.value_lengths().to_numpy()
    key_offsets = lengths_to_offsets(n_earlier_tables)

    for left, right in tile_sides(tiles):
        std = inner_product_std(
            left_variances[left, None], right_variances[right], dim, config.threshold
        )
        upper_bounds = (
            left_vectors[left] @ right_vectors[right].T + config.deviations * std
        )
        a, b = np.nonzero(upper_bounds >= config.threshold - _FLOAT_ROUNDING)
        a, b = a + left.start, b + right.start
        pairs = np.array([a, b])[
            :,
            (representative_ids[a] != representative_ids[b])
            & ((ids[a] < ids[b]) | (left != right)),
        ]
        for table_index in range(n_earlier_tables[left.start]):
            pairs = pairs[:, np.not_equal(*keys[key_offsets[pairs] + table_index])]
        if pairs.size:
            yield pairs
