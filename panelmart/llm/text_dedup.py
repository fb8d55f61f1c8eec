"""Group near-duplicate documents using b-bit MinHash candidates verified against the full texts.

1. Collapse documents with identical shingle sets to one representative.
2. Hash each representative to one LSH bucket per band, and keep only those that share a bucket.
3. Compare each one with the hub of each of its buckets: the member whose shared buckets have the largest
   total size. This connects a cluster of near duplicates of any size in linear time.
4. Exhaustively search buckets that still span several components, tile by tile, for links between them.
   This recovers any links missed by step 3.

In steps 3 and 4, pairs are prefiltered on estimated similarity before their texts are fetched. Pairs are
shuffled as adjacency lists, and texts once per `cell`: a pair of size-bounded blocks (`ward`) of related documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    posexplode,
    struct,
    xxhash64,
)

from panelmart.llm import arrays
from panelmart.llm.documents import filter_by_id, deduplicate_by_id, text_column
from panelmart.llm.graph import LINK_SCHEMA, to_star_links, find_component_roots
from panelmart.llm.minhash import MinHasher
from panelmart.llm.shingles import hashed_shingles, numbered_shingles
from panelmart.llm.tiles import iter_cross_group_pairs, assign_tiles, map_tiles
from panelmart.operators.joins import broadcast_if_small, join_lookup
from panelmart.scratch import save_result, save_step, workspace
from panelmart.session import task_count

_SKETCH_SCHEMA = "id long, n_shingles long, fingerprint binary, signature array<long>"
_REQUEST_SCHEMA = "cell long, id long, partners array<long>"
_SLICE_BYTES = 1 << 20
_PAIRS_AT_ONCE = 1 << 13
_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TextDedupConfig:
    """Near-duplicate detection settings. `chunk_rows` and `ward_shingles` size the work without affecting results."""

    hasher: MinHasher = MinHasher()
    shingle_words: int = 5
    chunk_rows: int = 1024
    ward_shingles: int = 500_000


def near_duplicate_groups(
    docs: DataFrame, matching: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the hasher's
    threshold. The minimum ID in each connected component is its `component_id` and identifies the document
    to keep. Texts are never truncated.

    Null or blank texts have no shingles and no links. Rows are deduplicated by ID, keeping the maximum text,
    and rows with a null ID are excluded. Other columns are ignored, and empty input produces an empty result.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint").alias("id"), text_column()),
        "id",
        "text",
    )
    with workspace(docs.sparkSession, "text-dedup") as steps:
        sketches = _with_representatives(
            save_step(_compute_sketches(texts, matching), steps), steps
        )
        candidates = _find_candidate_sketches(
            sketches.where("n_shingles > 0 AND id = representative"), matching, steps
        )

        roots = find_component_roots(
            _confirm(_hub_candidates(candidates, matching), texts, matching, steps),
            steps,
        )
        cross_component_links = _confirm(
            _tile_candidates(candidates, roots, matching), texts, matching, steps
        )
        roots = find_component_roots(roots.unionByName(cross_component_links), steps)

        with_roots = join_lookup(
            sketches,
            roots.toDF("representative", "root"),
            ["representative"],
            ["id"],
            "left",
        )
        groups = with_roots.selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(root, representative) AS component_id",
        )
        return save_result(
            groups.withColumn("kept", expr("doc_id = component_id")), "text-groups"
        )


def drop_near_duplicates(
    docs: DataFrame, matching: TextDedupConfig = TextDedupConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns. Rows with a null ID are always kept."""
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        near_duplicate_groups(unique_docs, matching).where("NOT kept").select("doc_id")
    )
    return filter_by_id(unique_docs, duplicate_ids, "anti").union(
        docs.where("doc_id IS NULL")
    )


def _compute_sketches(texts: DataFrame, matching: TextDedupConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, _SLICE_BYTES, row_bytes=512):
            shingles, offsets = hashed_shingles(batch["text"], matching.shingle_words)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes)
                        for hashes in np.split(shingles, offsets[1:-1])
                    ],
                    "signature": arrays.matrix_to_list_array(
                        matching.hasher.signatures(shingles, offsets).view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _with_representatives(sketches: DataFrame, steps: str) -> DataFrame:
    """Add `representative`, the minimum ID among documents with the same 128-bit shingle set fingerprint."""
    by_fingerprint = sketches.where("n_shingles > 0").groupBy("fingerprint")
    duplicates = (
        by_fingerprint.agg(F.min("id").alias("first"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = join_lookup(sketches, duplicates, ["fingerprint"], ["id"], "left")
    return save_step(
        joined.selectExpr(
            "id", "n_shingles", "signature", "coalesce(first, id) AS representative"
        ),
        steps,
    )


def _find_candidate_sketches(
    sketches: DataFrame, matching: TextDedupConfig, steps: str
) -> DataFrame:
    """Return sketches that share a bucket, with their shared `bands`, total bucket size (`company`) and block (`ward`).

    Documents with the same minimum ID across their buckets are likely to be compared with the same neighbors.
    They are assigned to one block, which is split as needed to keep block sizes near `ward_shingles`.
    """
    bands = sketches.select("id", posexplode("signature").alias("band", "word"))
    members = bands.select("id", "band", xxhash64("band", "word").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n"), F.min("id").alias("first"))
        .where("n > 1")
    )
    doc_stats = (
        join_lookup(members, shared_buckets, ["bucket"], ["id"])
        .groupBy("id")
        .agg(
            collect_list("band").alias("bands"),
            F.sum("n").alias("company"),
            F.min("first").alias("home"),
        )
    )
    candidates = save_step(sketches.drop("representative").join(doc_stats, "id"), steps)

    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum("n_shingles") / matching.ward_shingles).alias("n_wards")
    )
    with_block_counts = join_lookup(
        candidates, block_counts.where("n_wards > 1"), ["home"], ["id"], "left"
    )
    block_id = expr("xxhash64(home, pmod(xxhash64(id), coalesce(n_wards, 1)))")
    return save_step(
        with_block_counts.withColumn("ward", block_id).drop("home", "n_wards"), steps
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    """Explode candidates to one row per document and shared bucket."""
    exploded = candidates.withColumn("band", explode("bands")).drop("bands")
    return exploded.withColumn("bucket", expr("xxhash64(band, signature[band])"))


def _hub_candidates(candidates: DataFrame, matching: TextDedupConfig) -> DataFrame:
    """Build verification requests that pair each document with the hubs of its buckets."""
    members = _explode_buckets(candidates).select("bucket", "id", "company")
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "id"))["id"].alias("hub")
    )
    edges = (
        join_lookup(members, hubs, ["bucket"], ["id"])
        .where("id != hub")
        .select("id", "hub")
        .distinct()
    )

    sketch = struct("id", "ward", "n_shingles", "signature")
    hub_sketches = candidates.select(col("id").alias("hub"), sketch.alias("b"))
    pairs = join_lookup(
        edges.join(candidates.select("id", sketch.alias("a")), "id"),
        hub_sketches,
        ["hub"],
        ["id"],
    )

    def prefilter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_estimate = matching.hasher.least_estimate()
        for batch in batches:
            stacked = pa.RecordBatch.from_struct_array(
                pa.concat_arrays([batch["a"], batch["b"]])
            )
            sketches = _SketchBatch(stacked, matching.hasher, min_estimate)
            yield sketches.requests(
                [sketches.promising(*np.arange(len(stacked)).reshape(2, -1))]
            )

    return pairs.select("a", "b").mapInArrow(prefilter_pairs, _REQUEST_SCHEMA)


def _tile_candidates(
    candidates: DataFrame, roots: DataFrame, matching: TextDedupConfig
) -> DataFrame:
    """Build verification requests for pairs that share a bucket but are not yet in the same component."""
    with_roots = candidates.join(
        broadcast_if_small(roots.toDF("id", "root")), "id", "left"
    )
    members = _explode_buckets(
        with_roots.withColumn("clan", coalesce("root", "id")).drop("root", "company")
    )
    min_estimate = matching.hasher.least_estimate()

    def prefilter_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sketches = _SketchBatch(tiles, matching.hasher, min_estimate)
        band = tiles["band"].to_numpy()
        pairs, n_pairs = [], 0
        for a, b in iter_cross_group_pairs(tiles, _PAIRS_AT_ONCE):
            # A pair appears once per shared band, so deduplicate by keeping only the first.
            is_first_band = (sketches.signatures[a] == sketches.signatures[b]).argmax(
                axis=1
            ) == band[a]
            pairs.append(sketches.promising(a[is_first_band], b[is_first_band]))
            if (n_pairs := n_pairs + pairs[-1].shape[1]) >= _PAIRS_PER_BATCH:
                yield sketches.requests(pairs)
                pairs, n_pairs = [], 0
        if n_pairs:
            yield sketches.requests(pairs)

    return map_tiles(
        assign_tiles(members, matching.chunk_rows), prefilter_pairs, _REQUEST_SCHEMA
    )


class _SketchBatch:
    """A task-local batch of sketches. Pairs are represented as (2, n) arrays of row indices."""

    def __init__(self, batch: pa.RecordBatch, hasher: MinHasher, min_estimate: float):
        self.ids, self.wards, self.sizes = (
            batch[name].to_numpy() for name in ("id", "ward", "n_shingles")
        )
        self.signatures = arrays.to_matrix(batch["signature"], hasher.n_bands).view(
            np.uint64
        )
        self._hasher = hasher
        self._least_estimate = min_estimate

    def promising(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the pairs that pass both the size-ratio and estimated-similarity filters."""
        smaller = np.minimum(self.sizes[a], self.sizes[b])
        larger = np.maximum(self.sizes[a], self.sizes[b])
        estimates = self._hasher.estimate(self.signatures[a] ^ self.signatures[b])
        return np.array([a, b])[
            :,
            _meets_threshold(smaller, larger, self._hasher)
            & (estimates >= self._least_estimate),
        ]

    def requests(self, pairs: list[np.ndarray]) -> pa.RecordBatch:
        """Build one request per document and `cell` that needs its text. Each pair is listed in one direction."""
        a, b = np.hstack(pairs)
        blocks = np.sort([self.wards[a], self.wards[b]], axis=0).view(np.uint64)
        cell_ids = np.tile((arrays.splitmix64(blocks[0]) + blocks[1]).view(np.int64), 2)
        rows = np.concatenate([a, b])
        order = np.lexsort((rows, cell_ids))
        offsets = arrays.run_offsets(cell_ids[order], rows[order])
        is_source = order < len(a)
        neighbors = arrays.to_list_array(
            self.ids[b[order[is_source]]], arrays.lengths_to_offsets(is_source)[offsets]
        )
        group_starts = order[offsets[:-1]]
        return pa.record_batch(
            {
                "cell": cell_ids[group_starts],
                "id": self.ids[rows[group_starts]],
                "partners": neighbors,
            }
        )


def _meets_threshold(
    part: np.ndarray, whole: np.ndarray, hasher: MinHasher
) -> np.ndarray:
    """Check whether `part / whole` is at least the hasher's threshold, using exact integer arithmetic."""
    threshold = Fraction(round(hasher.threshold * 10**6), 10**6)
    return part * threshold.denominator >= whole * threshold.numerator


def _confirm(
    requests: DataFrame, texts: DataFrame, matching: TextDedupConfig, steps: str
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return links with the same connected components as the matches."""
    neighbors = array_distinct(flatten(collect_list("partners")))
    requests = save_step(
        requests.groupBy("id", "cell").agg(neighbors.alias("partners")), steps
    )
    with_texts = filter_by_id(texts, requests.select("id").distinct(), "semi").join(
        requests.hint("merge"), "id"
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(
            arrays.slice_text_batches(batches, _SLICE_BYTES), "cell"
        ):
            yield _verify_candidates(batch, matching)

    partitioned = with_texts.repartition(
        task_count(texts.sparkSession), "cell"
    ).sortWithinPartitions("cell")
    return partitioned.mapInArrow(verify_batches, LINK_SCHEMA)


def _verify_candidates(
    batch: pa.RecordBatch, matching: TextDedupConfig
) -> pa.RecordBatch:
    shingles, offsets = numbered_shingles(batch["text"], matching.shingle_words)
    ids = batch["id"].to_numpy()
    sizes = np.diff(offsets)
    id_order = np.argsort(ids)
    neighbors = id_order[
        np.searchsorted(ids[id_order], batch["partners"].flatten().to_numpy())
    ]
    neighbor_offsets = arrays.lengths_to_offsets(
        batch["partners"].value_lengths().to_numpy()
    )

    component = ids.copy()
    in_current_doc = np.zeros(len(shingles), bool)
    for row in np.flatnonzero(np.diff(neighbor_offsets)):
        candidates = neighbors[neighbor_offsets[row] : neighbor_offsets[row + 1]]
        candidates = candidates[component[candidates] != component[row]]
        doc_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_current_doc[doc_shingles] = True
        is_shared = in_current_doc[
            shingles[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_doc[doc_shingles] = False
        n_shared = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes[candidates])[:-1]
        )
        matches = candidates[
            _meets_threshold(
                n_shared, sizes[row] + sizes[candidates] - n_shared, matching.hasher
            )
        ]
        component[np.isin(component, component[matches])] = component[row]
    return to_star_links(ids, component)
