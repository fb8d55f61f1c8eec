"""Bloom filter cascade for exact set membership over a known universe of keys, using a few bits per member.

Level 0 is a Bloom filter of the member keys. Level 1 holds the non-members that pass level 0, level 2
holds the members that pass level 1, and so on until a level has no false positives. A key is a member
if and only if it passes an odd number of levels before being rejected (Larisch et al., "CRLite",
2017). Keys outside the universe may produce false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_or,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from panelmart.llm.arrays import to_list_array, lengths_to_offsets, splitmix64
from panelmart.scratch import save_step_with_metrics, workspace

_MAX_HASHES = 24
_LATER_LEVEL_HASHES = 3
# Upper bound on the cascade size per member key: 35 bits in level 0 and about 10 across the remaining levels.
BYTES_PER_KEY = 8


def fingerprint(*columns: Column) -> Column:
    """Hash the columns into the 128-bit fingerprint used as a cascade key."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, with hash functions seeded by its `depth` in the cascade."""

    depth: int
    n_hashes: int
    words: np.ndarray

    def probes(self, keys: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash function."""
        high, low = (half.to_numpy().view(np.uint64) for half in keys.flatten())
        for hash_index in range(self.n_hashes):
            hashes = splitmix64(
                splitmix64(high + (self.depth * _MAX_HASHES + hash_index)) ^ low
            )
            yield ((hashes >> 6) % len(self.words)).astype(np.int64), np.uint64(1) << (
                hashes & 63
            )

    def passes(self, keys: pa.StructArray) -> np.ndarray:
        """Return a boolean mask of the keys whose bits are all set in the filter."""
        return np.all(
            [
                self.words[word_indices] & masks != 0
                for word_indices, masks in self.probes(keys)
            ],
            axis=0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter of the member keys, followed by filters of each preceding level's false positives."""

    levels: tuple[BloomLevel, ...]

    @property
    def n_bytes(self) -> int:
        """Total size of all levels in bytes."""
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, keys: pa.StructArray) -> np.ndarray:
        """Return a boolean mask of the fingerprints that are members of the set."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.passes(keys.take(candidate_indices))
            ]
            is_member[candidate_indices] = level.depth % 2 == 0
        return is_member


def cascade_contains(cascade: BloomCascade, fingerprints: Column) -> Column:
    """Map an array column of fingerprints to an array of membership flags."""

    @arrow_udf("array<boolean>")
    def probe(keys: pa.Array) -> pa.Array:
        return to_list_array(
            cascade.contains(keys.flatten()),
            lengths_to_offsets(keys.value_lengths().to_numpy()),
        )

    return probe(fingerprints)


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade that is exact for `universe_df`. Both inputs hold fingerprints in `key`, duplicates allowed.

    The universe is counted and then filtered by level 0, but never shuffled. Level 0 is sized to produce about
    as many false positives as there are members, so later steps process data comparable in size to `members_df`.
    """
    levels: list[BloomLevel] = []
    with workspace(members_df.sparkSession, "cascade") as scratch_dir:
        members_df, metrics = save_step_with_metrics(
            members_df.select("key").distinct(), scratch_dir, n=count("*")
        )
        if not metrics["n"]:
            return BloomCascade(())
        n_universe = universe_df.agg(approx_count_distinct("key.high")).first()[0]
        n_hashes = min(
            math.ceil(math.log2(max(n_universe / metrics["n"], 2))), _MAX_HASHES
        )
        levels.append(_build_level(members_df, metrics["n"], 0, n_hashes))

        positives_df = _filter_by_level(
            universe_df.select("key"), levels[0]
        ).withColumn("listed", lit(False))
        candidates_df = positives_df.union(members_df.withColumn("listed", lit(True)))
        candidates_df = candidates_df.groupBy("key").agg(
            F.max("listed").alias("listed")
        )
        while True:
            is_false_positive = col("listed") == (len(levels) % 2 == 0)
            candidates_df, metrics = save_step_with_metrics(
                candidates_df, scratch_dir, n=count_if(is_false_positive)
            )
            if not metrics["n"]:
                return BloomCascade(tuple(levels))
            levels.append(
                _build_level(
                    candidates_df.where(is_false_positive),
                    metrics["n"],
                    len(levels),
                    _LATER_LEVEL_HASHES,
                )
            )
            candidates_df = _filter_by_level(candidates_df, levels[-1])


def _filter_by_level(df: DataFrame, level: BloomLevel) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (batch.filter(level.passes(batch["key"])) for batch in batches),
        df.schema,
    )


def _build_level(
    keys_df: DataFrame, n_keys: int, depth: int, n_hashes: int
) -> BloomLevel:
    """Build a Bloom filter with a 50% fill ratio. Executors set the bits; only the filter's words are collected."""
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)

    def create_empty_level() -> BloomLevel:
        return BloomLevel(depth, n_hashes, np.zeros(n_words, np.uint64))

    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_level = create_empty_level()
        for batch in batches:
            for word_indices, masks in empty_level.probes(batch["key"]):
                yield pa.record_batch(
                    {"word": word_indices, "bits": masks.view(np.int64)}
                )

    masks_df = keys_df.select("key").mapInArrow(emit_bit_masks, "word long, bits long")
    words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    level = create_empty_level()
    level.words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return level
