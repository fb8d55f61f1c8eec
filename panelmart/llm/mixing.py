"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mixed stream is
a sequence of slots holding one block each. For a source with share w, block j (zero-based) is released
at slot floor(j / w) and due before slot ceil((j + 1) / w). Released blocks are scheduled earliest
deadline first. After any t slots, each source's block count then differs from w * t by less than one
(Baruah et al., "Proportionate Progress", 1996).

With integer weights, the schedule's period is their sum. The period is split into segments that are
scheduled in parallel, each starting from the exact state a sequential run would have reached.
Each block's slot is computed from the first period, so the corpus is never sorted on a single node.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, xxhash64

from panelmart.llm.documents import (
    document_key,
    rehash_duplicate_draws,
    text_length,
    with_offsets,
)
from panelmart.operators.joins import broadcast_if_small
from panelmart.session import task_count

BLOCK_SIZE = 8192
_SLOTS_PER_SEGMENT = 100_000


@dataclass(frozen=True)
class Mixture:
    """A stream of `n_slots` blocks of `block_size`, allocated to sources in proportion to integer `weights`.

    An exhausted source restarts from the beginning. After `epochs` passes, its remaining slots stay empty.
    The key None represents documents with a null source.
    """

    weights: Mapping[str | None, int]
    n_slots: int
    block_size: int = BLOCK_SIZE
    epochs: int = 1

    def __post_init__(self):
        if any(
            not isinstance(weight, int) or weight < 0
            for weight in self.weights.values()
        ):
            raise ValueError(
                "weights must be whole numbers, none negative; write 0.7 to 0.3 as 7 to 3"
            )
        if self.block_size < 1 or self.epochs < 1:
            raise ValueError("block_size and epochs must be positive")


def build_damped_mixture(
    docs: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> Mixture:
    """Build a mixture, weighted by character count, that downsamples large sources and repeats no document.

    Sources up to the average size are used in full. A source r times the average is scaled to r ** exponent
    times the average. Each weight is the source's block count. One total per source is collected to the
    driver, which assumes a small number of sources, as the weights mapping already does.
    """
    sizes = dict(
        docs.groupBy(col("source").cast("string"))
        .agg(F.sum(_at_least_one(text_length())))
        .collect()
    )
    mean_size = sum(sizes.values()) / max(len(sizes), 1)
    block_counts = {
        source: math.ceil(
            min(size, mean_size * (size / mean_size) ** exponent) / block_size
        )
        for source, size in sizes.items()
    }
    return Mixture(block_counts, sum(block_counts.values()), block_size)


def earliest_deadline_first(
    weights: Sequence[int],
    scheduled_counts: Sequence[int] | None = None,
    n_slots: int | None = None,
) -> list[tuple[int, int]]:
    """Return the (source, block) pair for each slot of one period, breaking ties by lowest source index.

    Optionally resume from `scheduled_counts`, the blocks already scheduled per source, for at most `n_slots`.
    """
    scheduled_counts = scheduled_counts or [0] * len(weights)
    period = sum(weights)
    start = sum(scheduled_counts)
    pending = sorted(
        (block * period // weights[source], source, block)
        for source, block in enumerate(scheduled_counts)
    )
    released: list[tuple[int, int, int]] = []
    schedule = []
    for slot in range(start, period)[:n_slots]:
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            heapq.heappush(
                released, (-(-(block + 1) * period // weights[source]), source, block)
            )
        _, source, block = heapq.heappop(released)
        schedule.append((source, block))
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
    return schedule


def find_low_backlog_slots(
    weights: Sequence[int], start: int, n_slots: int
) -> np.ndarray:
    """For each n up to the source count, return the segment's last slot with a backlog of at most n, or -1 if none.

    The backlog counts released but unscheduled blocks. Each slot consumes one, so scheduling order does not affect it.
    """
    period = sum(weights)
    prior_counts = _count_released_blocks(weights, start)
    block_ranges = map(
        range, prior_counts, _count_released_blocks(weights, start + n_slots)
    )
    releases = [
        block * period // weight - start
        for weight, blocks in zip(weights, block_ranges)
        for block in blocks
    ]
    backlog = (
        sum(prior_counts)
        - start
        + np.cumsum(np.bincount(np.array(releases, np.int64), minlength=n_slots) - 1)
    )
    last_slots = np.full(len(weights) + 1, -1)
    np.maximum.at(last_slots, backlog, start + np.arange(n_slots))
    return np.maximum.accumulate(last_slots)


def iter_segment_states(
    weights: Sequence[int], n_slots: int, low_backlog_slots: Iterable[Sequence[int]]
) -> Iterator[list[int]]:
    """Yield per-source scheduled block counts, initially and after each segment, from `find_low_backlog_slots` output.

    Only a source's most recently released block can still be unscheduled. Whenever more of those had been
    released than the backlog held, the ones with the earliest deadlines must already have been scheduled.
    """
    period, last_slots = sum(weights), -1
    yield [0] * len(weights)
    for segment_number, segment_slots in enumerate(low_backlog_slots, 1):
        slot = segment_number * n_slots
        last_slots = np.maximum(last_slots, segment_slots)
        backlog = []
        block_counts = _count_released_blocks(weights, slot)
        windows = (
            ((n - 1) * period // weight, -(-n * period // weight))
            for n, weight in zip(block_counts, weights)
        )
        for (release, deadline), source in sorted(zip(windows, range(len(weights)))):
            heapq.heappush(backlog, (deadline, source))
            if len(backlog) > np.searchsorted(last_slots, release):
                heapq.heappop(backlog)
        for _, source in backlog:
            block_counts[source] -= 1
        yield block_counts


def schedule_blocks(
    docs: DataFrame, mixture: Mixture, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return the position of each document chunk in the mixed stream, one row per document, block and epoch.

    `size` is the document size and defaults to the character count; pass a token count, or `lit(1)` to mix by
    document count. The result has `doc_id`, `source`, `epoch`, the chunk's range `[start, end)` in the document,
    the source's `block`, the chunk's `position` in that block, the block's `release`, `deadline` and `slot`,
    and `selected`, which is true if the slot falls within the stream.

    Null and empty texts have size 1, and long texts span multiple blocks. Null is treated as its own source.
    Sources without a weight get no slots and are not selected. Rows with null or duplicate ids each get
    their own position. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_blocks(docs, col("doc_id"), mixture, size, seed).withColumnRenamed(
        "document", "doc_id"
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return the selected documents, unsplit and with all columns, ordered by start position in the stream."""
    scheduled = _assign_blocks(docs, struct("*"), mixture, size, seed)
    return (
        scheduled.where("selected AND start = 0")
        .orderBy("slot", "position")
        .select("document.*")
    )


def _count_released_blocks(weights: Sequence[int], slot: int) -> list[int]:
    period = sum(weights)
    return [-(-slot * weight // period) for weight in weights]


def _at_least_one(size: Column) -> Column:
    return greatest(size.cast("bigint"), lit(1))


def _assign_blocks(
    docs: DataFrame, payload: Column, mixture: Mixture, size: Column | None, seed: int
) -> DataFrame:
    sized_docs = docs.select(
        payload.alias("document"),
        col("source").cast("string").alias("source"),
        _at_least_one(text_length() if size is None else size).alias("size"),
        xxhash64(document_key(), lit(seed)).alias("draw"),
    )
    sources, schedule = _build_source_schedule(sized_docs, mixture)
    block_size = f"{mixture.block_size}L"
    period = f"{sum(mixture.weights.values())}L"
    chunks = (
        with_offsets(rehash_duplicate_draws(sized_docs, ["source", "size"]), "source")
        .join(sources, col("source").eqNullSafe(col("name")), "left")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(weight IS NULL, 0, {mixture.epochs - 1}))) AS epoch",
        )
        .withColumn("offset", expr("offset + epoch * coalesce(supply, 0)"))
        .selectExpr(
            "*",
            f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size})) AS block",
        )
        .withColumn("turn", expr("coalesce(block % weight, block)"))
    )
    slot_expr = f"(block div weight) * {period} + first_slot"
    # Use a decimal because the block index times the period can overflow 64 bits.
    decimal_period = f"CAST({period} AS DECIMAL(19))"
    return chunks.join(schedule, ["number", "turn"], "left").selectExpr(
        "document",
        "source",
        "epoch",
        f"greatest(block * {block_size} - offset, 0) AS start",
        f"least((block + 1) * {block_size} - offset, size) AS end",
        "block",
        f"greatest(offset - block * {block_size}, 0) AS position",
        f"block * {decimal_period} div weight AS release",
        f"((block + 1) * {decimal_period} + weight - 1) div weight AS deadline",
        f"{slot_expr} AS slot",
        f"coalesce({slot_expr} < {mixture.n_slots}, false) AS selected",
    )


def _build_source_schedule(
    sized_docs: DataFrame, mixture: Mixture
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted sources with their total sizes, and the block schedule for the first period."""
    spark = sized_docs.sparkSession
    names = sorted(
        (name for name, weight in mixture.weights.items() if weight),
        key=lambda name: (name is None, name),
    )
    weights = [mixture.weights[name] for name in names]

    def create_df(schema: str, **columns: Sequence) -> DataFrame:
        return spark.createDataFrame(
            pa.table({name: list(values) for name, values in columns.items()}), schema
        )

    weighted = create_df(
        "name string, number long, weight long",
        name=names,
        number=range(len(names)),
        weight=weights,
    )
    # Source totals cost a pass over the corpus and are only needed to offset later epochs.
    if mixture.epochs > 1:
        source_totals = sized_docs.groupBy("source").agg(F.sum("size").alias("supply"))
        sources = weighted.join(
            source_totals, col("source").eqNullSafe(col("name"))
        ).drop("source")
    else:
        sources = weighted.withColumn("supply", lit(None).cast("bigint"))
    return broadcast_if_small(sources), broadcast_if_small(
        _schedule_first_period(spark, weights)
    )


def _schedule_first_period(spark: SparkSession, weights: list[int]) -> DataFrame:
    """Assign a slot to each block in the first period. The driver collects only one value per source and segment."""

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            yield pa.record_batch(
                {
                    "start": [start],
                    "lows": [
                        find_low_backlog_slots(weights, start, _SLOTS_PER_SEGMENT)
                    ],
                }
            )

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in (
            counts for batch in batches for counts in batch["supplied"].to_pylist()
        ):
            schedule = np.array(
                earliest_deadline_first(weights, counts, _SLOTS_PER_SEGMENT), np.int64
            ).reshape(-1, 2)
            slots = sum(counts) + np.arange(len(schedule))
            yield pa.record_batch(
                {"number": schedule[:, 0], "turn": schedule[:, 1], "first_slot": slots}
            )

    low_backlog_slots = []
    last_start = sum(weights) - _SLOTS_PER_SEGMENT
    if last_start > 0:
        backlogs = spark.range(0, last_start, _SLOTS_PER_SEGMENT).mapInArrow(
            compute_backlogs, "start long, lows array<long>"
        )
        low_backlog_slots = backlogs.toArrow().sort_by("start")["lows"].to_numpy()
    states = pa.array(
        iter_segment_states(weights, _SLOTS_PER_SEGMENT, low_backlog_slots),
        pa.list_(pa.int64()),
    )
    segments = spark.createDataFrame(pa.table({"supplied": states})).repartition(
        min(len(states), task_count(spark))
    )
    return segments.mapInArrow(
        schedule_segments, "number long, turn long, first_slot long"
    )
