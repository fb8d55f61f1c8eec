"""Build training batches that minimise padding for a given number of tensor shapes.

Documents are tokenized and split into sequences that fit the model's context window. Bucket boundaries
(the padded lengths) are chosen by dynamic programming over the sequence length histogram. Each bucket's
sequences are then grouped into batches within a token budget, either shuffled or in mixed-stream order.
Buckets are interleaved so that all lengths appear throughout a training run.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    transform,
    when,
    xxhash64,
)

from panelmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from panelmart.llm.documents import (
    document_key,
    rehash_duplicate_draws,
    file_position_columns,
    text_column,
    with_offsets,
    with_ordered_offsets,
)
from panelmart.llm.tokenizer import Tokenizer, encode_column
from panelmart.scratch import save_result
from panelmart.session import SMALL_ARROW_BATCHES, settings

_SLICE_BYTES = 8 << 20
_DOCUMENTS_PER_SEGMENT = 1 << 15


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending bucket boundaries that minimise padding for a length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    n_buckets = min(n_buckets, len(lengths))
    # min_cost[b, i] is the minimum token count, including padding, for the i shortest lengths in b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[:, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for stop, length in enumerate(lengths, 1):
        candidate_costs = (
            min_cost[:-1, :stop]
            + (cumulative_counts[stop] - cumulative_counts[:stop]) * length
        )
        min_cost[1:, stop], backpointers[1:, stop] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, stop = [], len(lengths)
    while stop:
        boundaries.append(int(lengths[stop - 1]))
        stop = backpointers[n_buckets + 1 - len(boundaries), stop]
    return boundaries[::-1]


def split_into_sequences(
    texts: DataFrame, tokenizer: Tokenizer, max_length: int, with_tokens: bool
) -> DataFrame:
    """Tokenize each `text` into sequences of `max_length` (the last may be shorter), preserving other columns."""
    passthrough = texts.drop("text").schema

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoding().encode_ordinary
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens = encode_column(batch["text"], encode)
            token_counts = np.diff(tokens.offsets.to_numpy())
            sequence_offsets = lengths_to_offsets(
                np.maximum(-(-token_counts // max_length), 1)
            )
            doc_indices = offsets_to_row_indices(sequence_offsets)
            starts = (
                np.arange(len(doc_indices)) - sequence_offsets[doc_indices]
            ) * max_length
            lengths = np.minimum(token_counts[doc_indices] - starts, max_length).astype(
                np.int32
            )
            columns = {
                name: batch[name].take(doc_indices) for name in passthrough.names
            }
            columns |= {"token_start": starts, "n_tokens": lengths}
            if with_tokens:
                columns["token_ids"] = to_list_array(
                    tokens.values, lengths_to_offsets(lengths)
                )
            yield pa.record_batch(columns)

    schema = f"{passthrough.toDDL()}, token_start long, n_tokens int" + (
        ", token_ids array<int>" if with_tokens else ""
    )
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    with_tokens: bool = False,
    seed: int = 0,
    keep_order: bool = False,
) -> DataFrame:
    """Split documents into token sequences and assign them to batches, returning one row per sequence.

    Each row has `doc_id`, the sequence's `token_start` and `n_tokens`, its `bucket` and `padded_length`,
    its `batch_id` and `batch_row`, and its unpadded `token_ids` if `with_tokens` is set. Batch ids are
    consecutive from 0, with each bucket's batches evenly spaced. A batch holds at most `token_budget`
    tokens including padding, and only a bucket's last batch may be partial.

    Sequences are shuffled within each bucket using `seed`. With `keep_order`, they follow the documents'
    file order instead, which preserves the interleaving of a mixed stream.

    Long texts are split without truncation. A null or empty text produces one row with zero tokens and no
    bucket or batch. Rows with null or duplicate ids are packed normally, and shuffling spreads duplicates
    across batches. Other columns are ignored, and empty input returns no rows.
    Only the length histogram, at most `max_length` rows, is collected to the driver.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "need 1 <= max_length <= token_budget, and at least one bucket"
        )
    order_columns = (
        file_position_columns(docs) if keep_order else [document_key().alias("key")]
    )
    texts = docs.select(col("doc_id").cast("bigint"), *order_columns, text_column())
    with settings(docs.sparkSession, SMALL_ARROW_BATCHES):
        sequences = save_result(
            split_into_sequences(texts, tokenizer, max_length, with_tokens), "sequences"
        )
    histogram = dict(
        sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = [
        sum(histogram.get(n + 1, 0) for n in range(*bounds))
        for bounds in pairwise([0, *boundaries])
    ]
    batch_counts = [
        -(-n // batch_size) for n, batch_size in zip(bucket_counts, batch_sizes)
    ]

    bucket = sum(
        ((col("n_tokens") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    bucketed = sequences.withColumns(
        {"bucket": when(col("n_tokens") > 0, bucket), "size": lit(1)}
    )
    ranked = (
        _with_file_order_offsets(bucketed)
        if keep_order
        else _with_shuffled_offsets(bucketed, seed)
    )
    return ranked.withColumn("capacity", _lookup_by_bucket(batch_sizes)).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        _lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        _batch_id(expr("offset div capacity"), batch_counts).alias("batch_id"),
        expr("int(offset % capacity)").alias("batch_row"),
        *(["token_ids"] if with_tokens else []),
    )


def _with_shuffled_offsets(sequences: DataFrame, seed: int) -> DataFrame:
    hashed = sequences.withColumn("draw", xxhash64("key", "token_start", lit(seed)))
    return with_offsets(rehash_duplicate_draws(hashed, ["n_tokens"]), "bucket")


def _with_file_order_offsets(sequences: DataFrame) -> DataFrame:
    # Sort by file name length first because part file numbers can exceed five digits.
    segment = expr(
        f"struct(length(file) AS width, file, row div {_DOCUMENTS_PER_SEGMENT} AS number)"
    )
    return with_ordered_offsets(sequences, "bucket", segment, ["row", "token_start"])


def _lookup_by_bucket(values: list[int]) -> Column:
    return get(lit(values).cast("array<bigint>"), "bucket")


def _batch_id(batch_index: Column, batch_counts: list[int]) -> Column:
    """Return the global batch id, scheduling batch j of a bucket's n batches at (j + 1/2) / n of the run.

    The id is the number of earlier batches across all buckets. Ties go to the lower bucket.
    """

    def count_preceding(n: Column, other_bucket: Column) -> Column:
        scaled_time = (2 * batch_index + 1) * n - (other_bucket >= col("bucket")).cast(
            "int"
        )
        return shiftright(
            call_function("div", scaled_time, _lookup_by_bucket(batch_counts)) + 1, 1
        )

    preceding = transform(lit(batch_counts).cast("array<bigint>"), count_preceding)
    return when(
        col("bucket").isNotNull(),
        aggregate(preceding, lit(0).cast("bigint"), lambda acc, x: acc + x),
    )
