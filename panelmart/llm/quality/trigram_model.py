"""An interpolated modified Kneser-Ney trigram model with sharded counts that are never collected on one node.

Let D be the discounts, M(uv) the total discount mass of context uv, and N(vw) the continuation count of vw
(the number of distinct tokens that precede it). Then

    P(w | uv) = M(uv) / c(uv) * ((c(uvw) - D) / M(uv) + P(w | v))
    P(w | v)  = (N(vw) - D) / N(v) + M(v) / N(v) * P(w)

The model is sharded by bigram. The shard for vw stores the trigrams uvw with the counts needed to compute
their M(uv), the counts of vw as a context, and the unigram statistics of v and w. The backoff weight
M(uv) / c(uv) is applied one position early, where uv is the shard key. Each token w has a position-independent
cost of -log(M(w) / N(w) * P(w)), and summing these costs scores a text as if all its bigrams were unseen.
Each position then needs one lookup in one shard to get the correction for observed n-grams. The number of
entries per bigram is bounded by the vocabulary size, which limits the skew from hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, greatest, least, lit, when

from panelmart.llm.arrays import offsets_to_row_indices, run_offsets, splitmix64
from panelmart.llm.kneser_ney import lookup_discounts, estimate_discounts
from panelmart.llm.quality.parcels import (
    PARCEL_SCHEMA,
    Columns,
    serialize_by_target,
    deserialize_batches,
    argsort_by_keys,
    narrowed,
    aggregate_by_key,
    deserialize_columns,
)
from panelmart.llm.quality.vocabulary import (
    FIRST_WORD_ID,
    MAX_TOKEN_ID,
    TOKEN_BITS,
    Lexicon,
    Vocabulary,
    map_with_lexicon,
)
from panelmart.scratch import save_step, save_step_with_metrics

# Statistics per token v: N(v), the number of distinct tokens preceding v, and the counts of counts
# (1, 2, 3, 4 or more than 4) for bigrams vw and trigrams uvw.
_COUNT_CLASSES = range(1, 6)
_PAIR_CLASSES, _TRIGRAM_CLASSES = (
    [f"{name}_{n}" for n in _COUNT_CLASSES] for name in ("pairs", "trigrams")
)
_STAT_COLUMNS = ["followers", "leaders", *_PAIR_CLASSES, *_TRIGRAM_CLASSES]
_LOWER_ORDER_COLUMNS = ["scale", "backoff", "unigram"]
_ENTRY_COLUMNS = 6


def pack_token_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two token IDs into one integer key that preserves their sort order."""
    return np.left_shift(first, TOKEN_BITS, dtype=np.int64) | second


def assign_shards(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Hash-partition keys evenly across shards."""
    return (splitmix64(keys.view(np.uint64)) >> 1).view(np.int64) % n_shards


def make_lookup(keys: np.ndarray, values: np.ndarray, default: float):
    """Build a vectorized key-value lookup that returns `default` for missing keys."""
    index, values = pd.Index(keys), np.append(values, default)
    return lambda query_keys: values[index.get_indexer(query_keys)]


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney discounts shared by all shards."""

    trigram_discounts: np.ndarray
    pair_discounts: np.ndarray


class Shard:
    """A model shard loaded in a task. The shard is empty if constructed without arguments.

    `entries` is sorted by bigram vw and then by u + 1, with 0 marking a context entry. Each entry has a count
    and the number of tokens that follow its context once, twice, and more than twice. `lower_orders` holds the
    sorted tokens of the shard's bigrams, each with the float32 bit patterns of 1 / N(v), M(v) / N(v) and P(w).
    """

    def __init__(
        self, entries: Columns | None = None, lower_orders: Columns | None = None
    ):
        entries = entries or list(np.empty((_ENTRY_COLUMNS, 0), np.int64))
        self._lower_orders = lower_orders or list(
            np.empty((1 + len(_LOWER_ORDER_COLUMNS), 0), np.int64)
        )
        is_context = entries[1] == 0
        self._trigrams, self._contexts = (
            [column[mask] for column in entries] for mask in (~is_context, is_context)
        )
        self._offsets = run_offsets(self._trigrams[0])
        self._pairs, self._leaders = self._trigrams[0][self._offsets[:-1]], np.diff(
            self._offsets
        )

    def figures(self) -> dict[str, np.ndarray]:
        """Compute partial statistics for each `token` in this shard's bigrams."""
        token_indices, tokens = pd.factorize(
            np.concatenate([self._pairs >> TOKEN_BITS, self._pairs & MAX_TOKEN_ID])
        )
        v, w = np.split(token_indices, 2)
        stats = np.zeros((len(_STAT_COLUMNS), len(tokens)), np.int64)
        (context_totals, n_predecessors), (pair_classes, trigram_classes) = stats[
            :2
        ], np.split(stats[2:], 2)
        np.add.at(context_totals, v, self._leaders)
        np.add.at(n_predecessors, w, 1)
        np.add.at(pair_classes, (np.minimum(self._leaders, 5) - 1, v), 1)
        np.add.at(
            trigram_classes,
            (np.minimum(self._trigrams[2], 5) - 1, np.repeat(v, self._leaders)),
            1,
        )
        return {"token": tokens} | dict(zip(_STAT_COLUMNS, stats))

    def scorer(self, smoothing: Smoothing):
        """Build a function that maps trigram arrays (u, v, w) to log-probability terms, excluding per-token costs."""
        tokens, *bits = self._lower_orders
        scale, backoff, unigram = (
            column.astype(np.uint32).view(np.float32).astype(np.float64)
            for column in bits
        )
        first, second = map(
            pd.Index(tokens).get_indexer,
            (self._pairs >> TOKEN_BITS, self._pairs & MAX_TOKEN_ID),
        )
        backoff_probs = backoff[first] * unigram[second]
        pair_terms = (
            self._leaders - lookup_discounts(self._leaders, smoothing.pair_discounts)
        ) * scale[first]
        pair_index = pd.Index(self._pairs)
        pair_gains = np.append(pair_terms / backoff_probs, 0)

        discounts = smoothing.trigram_discounts
        pair_rows = offsets_to_row_indices(self._offsets)
        (_, u_keys, counts), masses = self._trigrams[:3], sum(
            map(np.multiply, discounts[1:], self._trigrams[3:])
        )
        trigram_gains = (
            (counts - lookup_discounts(counts, discounts))
            / masses
            / backoff_probs[pair_rows]
        )
        lookup_gain = make_lookup(
            pack_token_pair(pair_rows, u_keys - 1), trigram_gains, 0
        )
        (keys, _, counts), masses = self._contexts[:3], sum(
            map(np.multiply, discounts[1:], self._contexts[3:])
        )
        # Every context is also a trigram suffix, because texts start and end with the same two boundary tokens.
        next_backoffs = np.ones(len(pair_gains))
        next_backoffs[np.searchsorted(self._pairs, keys)] = masses / counts

        def score_trigrams(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
            pair = pair_index.get_indexer(pack_token_pair(v, w))
            return np.log(
                (1 + pair_gains[pair] + lookup_gain(pack_token_pair(pair, u)))
                * next_backoffs[pair]
            )

        return score_trigrams


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model backed by tables under `folder`.

    `words` is the vocabulary with each word's `cost`, and `other_costs` holds the costs of token IDs below
    `FIRST_WORD_ID`. Of the `n_shards` shards, each non-empty one has two serialized rows in `shards`: its entries
    (`part` 0) and its lower-order parameters (`part` 1).
    """

    words: DataFrame
    other_costs: np.ndarray
    smoothing: Smoothing
    shards: DataFrame
    n_shards: int
    folder: str


def train_model(
    texts: DataFrame, vocabulary: Vocabulary, folder: str, n_shards: int
) -> TrigramModel:
    """Train a trigram model on the `text` column and save its shards under `folder`.

    Trigram counts are pre-aggregated map-side. The first shuffle groups them by context, and the second moves
    each trigram to the shard of its last two tokens. Aim for about one million words per shard.
    """

    def count_trigrams(
        lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, u, v, w = lexicon.trigrams(batch["text"])
            order = argsort_by_keys(contexts := pack_token_pair(u, v), w)
            offsets = run_offsets(contexts[order], w[order])
            rows = order[offsets[:-1]]
            yield serialize_by_target(
                assign_shards(contexts[rows], n_shards),
                contexts[rows],
                w[rows],
                np.diff(offsets),
            )

    def aggregate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = _build_entries(
            *aggregate_by_key(deserialize_batches(batches), 3, n_keys=2)
        )
        yield serialize_by_target(assign_shards(entries[0], n_shards), *entries)

    def merge_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = aggregate_by_key(
            deserialize_batches(batches), _ENTRY_COLUMNS, n_keys=2
        )
        yield serialize_by_target(
            np.full(len(entries[0]), TaskContext.get().partitionId()), *entries
        )

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            stats = Shard(deserialize_columns(row["parcel"])).figures()
            yield pa.record_batch(
                {"target": np.full(len(stats["token"]), row["target"], np.int32)}
                | stats
            )

    def serialize_lower_orders(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("token")
        bits = (rows[name].to_numpy().view(np.uint32) for name in _LOWER_ORDER_COLUMNS)
        return pa.table(
            serialize_by_target(
                rows["target"].to_numpy(), rows["token"].to_numpy(), *bits
            )
        )

    shards = map_with_lexicon(
        texts.select("text"), vocabulary.words, count_trigrams, PARCEL_SCHEMA, folder
    )
    for step in (aggregate_contexts, merge_entries):
        shards = shards.repartitionById(n_shards, "target").mapInArrow(
            step, PARCEL_SCHEMA
        )
    shards = save_step(shards, folder)

    schema = ", ".join(
        ["target int", *(f"{name} long" for name in ["token", *_STAT_COLUMNS])]
    )
    shard_stats = save_step(shards.mapInArrow(compute_shard_stats, schema), folder)
    smoothing, token_params = _fit_smoothing(shard_stats, vocabulary.n_tokens, folder)
    shard_params = shard_stats.select("target", "token").join(
        token_params.hint("merge"), "token"
    )
    lower_orders = save_step(
        shard_params.groupBy("target").applyInArrow(
            serialize_lower_orders, PARCEL_SCHEMA
        ),
        folder,
    )
    shards = shards.withColumn("part", lit(0)).union(
        lower_orders.withColumn("part", lit(1))
    )

    costs = token_params.selectExpr("token", "-ln(backoff) - ln(unigram) AS cost")
    words = save_step(vocabulary.words.join(costs.hint("merge"), "token"), folder)
    other_costs = np.array(
        [
            cost
            for _, cost in sorted(costs.where(col("token") < FIRST_WORD_ID).collect())
        ]
    )
    return TrigramModel(words, other_costs, smoothing, shards, n_shards, folder)


def shard_count(n_words: float, words_per_shard: int) -> int:
    """Return the number of shards needed for a corpus of `n_words` words."""
    return max(math.ceil(n_words / words_per_shard), 1)


def _build_entries(pairs: np.ndarray, w: np.ndarray, counts: np.ndarray) -> Columns:
    """Build sorted entries from sorted trigrams (`pairs` uv, `w`). All trigrams of each context must be present."""
    offsets = run_offsets(pairs)
    count_columns = (counts, counts == 1, counts == 2, counts > 2)
    contexts = [pairs[offsets[:-1]], np.zeros(len(offsets) - 1, np.uint8)]
    contexts += [
        narrowed(np.add.reduceat(column, offsets[:-1], dtype=np.uint64))
        for column in count_columns
    ]
    trigrams = [
        pack_token_pair(pairs & MAX_TOKEN_ID, w),
        narrowed((pairs >> TOKEN_BITS) + 1),
        counts,
    ]
    trigrams += [
        np.repeat(n_successors, np.diff(offsets)) for n_successors in contexts[3:]
    ]
    order = argsort_by_keys(*map(np.concatenate, zip(contexts[:2], trigrams[:2])))
    return [np.concatenate(columns)[order] for columns in zip(contexts, trigrams)]


def _fit_smoothing(
    shard_stats: DataFrame, n_tokens: int, folder: str
) -> tuple[Smoothing, DataFrame]:
    """Aggregate `shard_stats` into the discounts and a per-token table of 1 / N(v), M(v) / N(v) and P(w)."""
    sums = shard_stats.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in _STAT_COLUMNS)
    )
    sums = (
        shard_stats.sparkSession.range(n_tokens)
        .toDF("token")
        .join(sums.hint("merge"), "token", "left")
        .fillna(0)
    )
    context_total = col("followers")
    count = col("leaders")
    token_classes = {
        f"tokens_{n}": count_if(least(count, lit(5)) == n) for n in _COUNT_CLASSES
    }
    sums, totals = save_step_with_metrics(
        sums, folder, **token_classes, **{name: F.sum(name) for name in _STAT_COLUMNS}
    )
    token_discounts, pair_discounts, trigram_discounts = (
        estimate_discounts([totals[name] for name in names][:4])
        for names in (token_classes, _PAIR_CLASSES, _TRIGRAM_CLASSES)
    )

    discount = get(lit(token_discounts.tolist()), least(count, lit(3)).cast("int"))
    discount_sum = float(
        lookup_discounts(_COUNT_CLASSES, token_discounts)
        @ [totals[name] for name in token_classes]
    )
    unigram = (
        (count - discount + discount_sum / n_tokens) / totals["leaders"]
        if totals["leaders"]
        else lit(1 / n_tokens)
    )
    mass = sum(
        col(name) * float(d)
        for name, d in zip(
            _PAIR_CLASSES, lookup_discounts(_COUNT_CLASSES, pair_discounts)
        )
    )
    scale = 1 / greatest(context_total, lit(1))
    backoff = when(context_total > 0, mass * scale).otherwise(1)
    columns = (
        value.cast("float").alias(name)
        for name, value in zip(_LOWER_ORDER_COLUMNS, (scale, backoff, unigram))
    )
    return Smoothing(trigram_discounts, pair_discounts), sums.select("token", *columns)
