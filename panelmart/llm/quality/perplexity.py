"""Compute document perplexity by joining trigrams to the shards of a model.

A cell is a task that scores a subset of trigrams against one shard. To handle skew, such as a bigram
that makes up a third of the corpus, a hot shard is replicated across cells in proportion to its load, and
the input partitions are divided among the replicas. Partial sums are then routed by source partition.
Both choices keep shuffle payloads large, since a task writes one per shard regardless of the number of
cells. Sums do not depend on how a partition's rows were batched, so any task can safely be retried.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from panelmart.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from panelmart.llm.quality.parcels import (
    PARCEL_SCHEMA,
    serialize_by_target,
    deserialize_batches,
    aggregate_by_key,
    deserialize_columns,
)
from panelmart.llm.quality.trigram_model import (
    Shard,
    TrigramModel,
    pack_token_pair,
    make_lookup,
    assign_shards,
)
from panelmart.llm.quality.vocabulary import FIRST_WORD_ID, Lexicon, map_with_lexicon
from panelmart.operators.joins import broadcast_if_small
from panelmart.session import task_count

# Log-probabilities are summed as fixed-point integers, so the result is independent of summation order.
# Each position is rounded twice: once for its token cost and once for its shard term.
_FIXED_POINT_SCALE = 1 << 13
_LOAD_SAMPLE_FRACTION = 0.05
# Sort key that places a cell's trigrams after the two parts of its shard.
_TRIGRAMS_PART = 2


def compute_perplexities(
    texts: DataFrame, model: TrigramModel, cell_trigrams: int = 4_000_000
) -> DataFrame:
    """Return `n_tokens` and `perplexity` per key, given rows with a non-null `key` and a `text`.

    Rows that share a key are scored together, and keys without words are omitted. Shards with
    fewer than `cell_trigrams` trigrams to score are not replicated.
    """
    other_costs = model.other_costs
    smoothing = model.smoothing
    n_shards = model.n_shards
    shard_load = _estimate_shard_load(texts, model)
    target_load = max(cell_trigrams, shard_load.sum() / task_count(texts.sparkSession))
    n_replicas = np.maximum(np.rint(shard_load / target_load).astype(np.int64), 1)
    cell_offsets = lengths_to_offsets(n_replicas)
    n_cells = int(cell_offsets[-1])

    def route_trigrams(
        lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        target_cells = cell_offsets[:-1] + partition_id % n_replicas
        known_tokens = np.append(
            np.arange(FIRST_WORD_ID), lexicon.words["token"].to_numpy()
        )
        get_cost = make_lookup(
            known_tokens,
            _to_fixed_point(np.append(other_costs, lexicon.words["cost"].to_numpy())),
            0,
        )
        for batch in batches:
            row_indices, *tokens = lexicon.trigrams(batch["text"])
            keys = batch["key"].to_numpy()[row_indices]
            shards = assign_shards(pack_token_pair(*tokens[1:]), n_shards)
            # Attach each text's total token cost to its first trigram.
            costs = np.zeros(len(row_indices), np.int64)
            starts = run_offsets(row_indices)[:-1]
            costs[starts] = np.add.reduceat(get_cost(tokens[2]), starts)
            yield serialize_by_target(
                target_cells[shards],
                keys,
                np.full(len(keys), partition_id % n_cells),
                costs,
                *tokens,
            )

    def score_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, batches = _read_leading_shard(batches)
        scorer = shard.scorer(smoothing)
        for keys, source_partitions, costs, *tokens in deserialize_batches(batches):
            offsets = run_offsets(keys)
            starts, n_tokens = offsets[:-1], np.diff(offsets)
            sums = np.add.reduceat(
                costs.astype(np.int64) - _to_fixed_point(scorer(*tokens)), starts
            )
            # Applying a backoff early can make a partial sum negative. Payload values are unsigned, so split by sign.
            yield serialize_by_target(
                source_partitions[starts],
                keys[starts],
                n_tokens,
                sums.clip(0),
                (-sums).clip(0),
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, n_tokens, pos_sums, neg_sums = (
            column.astype(np.int64)
            for column in aggregate_by_key(deserialize_batches(batches), 4)
        )
        yield pa.record_batch(
            {"key": keys, "n": n_tokens, "ticks": pos_sums - neg_sums}
        )

    cells = pa.table(
        {
            "target": offsets_to_row_indices(cell_offsets),
            "cell": np.arange(n_cells, dtype=np.int32),
        }
    )
    shards = model.shards.join(
        broadcast_if_small(texts.sparkSession.createDataFrame(cells)), "target"
    )
    trigrams = map_with_lexicon(
        texts.select("key", "text"),
        model.words,
        route_trigrams,
        PARCEL_SCHEMA,
        model.folder,
    )
    return (
        trigrams.withColumn("part", lit(_TRIGRAMS_PART))
        .union(shards.select("cell", "parcel", "part"))
        .repartitionById(n_cells, "target")
        .sortWithinPartitions("part")
        .mapInArrow(score_trigrams, PARCEL_SCHEMA)
        .repartitionById(n_cells, "target")
        .mapInArrow(merge_partial_sums, "key long, n long, ticks long")
        .groupBy("key")
        .agg(
            F.sum("n").alias("n_tokens"),
            exp(F.sum("ticks") / F.sum("n") / _FIXED_POINT_SCALE).alias("perplexity"),
        )
    )


def _estimate_shard_load(texts: DataFrame, model: TrigramModel) -> np.ndarray:
    """Estimate the number of trigrams routed to each shard. Used only for load balancing."""
    n_shards = model.n_shards

    def count_by_shard(
        lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(
                assign_shards(
                    pack_token_pair(*lexicon.trigrams(batch["text"])[2:]), n_shards
                )
            )
            yield pa.record_batch(
                {"shard": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    sample = texts.select("text").sample(_LOAD_SAMPLE_FRACTION, seed=0)
    counts = map_with_lexicon(
        sample, model.words, count_by_shard, "shard long, n long", model.folder
    )
    totals = counts.groupBy("shard").agg(F.sum("n").alias("n")).toArrow()
    return (
        np.bincount(totals["shard"].to_numpy(), totals["n"].to_numpy(), n_shards)
        / _LOAD_SAMPLE_FRACTION
    )


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _FIXED_POINT_SCALE).astype(np.int64)


def _read_leading_shard(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Shard, Iterator[pa.RecordBatch]]:
    """Return the shard in a cell's first two rows (absent if the shard is empty) and the remaining batches."""
    parts = []
    for batch in batches:
        n_parts = np.searchsorted(batch["part"].to_numpy(), _TRIGRAMS_PART)
        parts += [
            deserialize_columns(payload.as_py())
            for payload in batch["parcel"][:n_parts]
        ]
        if n_parts < len(batch):
            return Shard(*parts), itertools.chain([batch[n_parts:]], batches)
    return Shard(*parts), batches
