"""Test that length buckets minimize padding and that batches contain every token exactly once."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from panelmart.llm.mixing import Mixture, mix_documents
from panelmart.llm.packing import optimal_boundaries, pack_batches
from panelmart.llm.tokenizer import Tokenizer, encode_column
from tests.llm.support import create_documents_df, generate_text


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encoding(tokenizer):
    return tokenizer.encoding()


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(bound for bound in boundaries if bound >= length)
        for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    max_length = max(histogram)
    candidates = (
        candidate for n in range(n_buckets) for candidate in combinations(histogram, n)
    )
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, (*candidate, max_length))
        for candidate in candidates
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(
            "as't 1.\n\t\x1c\x85\xa0\u2003\u3000\u00e9\u4e2d\U0001f600", max_size=30
        )
    )
)
def test_encode_column_matches_full_text_encoding(encoding, texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    encode = encoding.encode_ordinary
    assert encode_column(column, encode).to_pylist() == [
        encode(text or "") for text in texts
    ]


@pytest.mark.parametrize("keep_order", [False, True])
def test_batches_fill_token_budget_and_decode_to_original_texts(
    spark, tokenizer, encoding, keep_order
):
    texts = {
        doc_id: generate_text(doc_id, doc_id * 7 % 45 + 1) for doc_id in range(150)
    }
    texts |= {
        200: generate_text(0, 20_000),
        201: "<|endoftext|> \U0001f600",
        None: "no id",
    }
    edge_cases = [(300, ""), (301, None), (302, "twice"), (302, "twice")]
    docs_df = create_documents_df(spark, [*texts.items(), *edge_cases])
    packing_options = {"max_length": 64, "n_buckets": 4, "token_budget": 256}
    rows = pack_batches(
        docs_df, tokenizer, **packing_options, with_tokens=True, keep_order=keep_order
    ).collect()

    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.token_start):
        assert len(row.token_ids) == row.n_tokens
        tokens_by_doc[row.doc_id] += row.token_ids
    assert {
        doc_id: encoding.decode(ids) for doc_id, ids in tokens_by_doc.items()
    } == texts | {300: "", 301: "", 302: "twice" * 2}
    assert {row.doc_id for row in rows if row.batch_id is None} == {300, 301}

    rows = [row for row in rows if row.n_tokens]
    histogram = Counter(row.n_tokens for row in rows)
    assert sum(row.padded_length for row in rows) == count_padded_tokens(
        histogram, optimal_boundaries(histogram, 4)
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(row_indices) == list(range(len(row_indices)))
        for row_indices in batches.values()
    )
    unused_capacity = [
        256 // length - len(row_indices) for (_, length), row_indices in batches.items()
    ]
    assert min(unused_capacity) == 0 and sum(map(bool, unused_capacity)) <= 4


def test_duplicate_rows_are_distributed_across_batches_and_partitions(spark, tokenizer):
    docs_df = create_documents_df(
        spark, [(i if i < 500 else None, "a") for i in range(2000)]
    )
    packed_df = pack_batches(
        docs_df, tokenizer, max_length=8, token_budget=100, with_tokens=True
    )
    packed_pdf = packed_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(packed_pdf.batch_id * 100 + packed_pdf.batch_row) == list(range(2000))
    duplicates_pdf = packed_pdf[packed_pdf.doc_id.isna()]
    assert (
        duplicates_pdf.batch_id.nunique() == 20
        and duplicates_pdf.task.value_counts(normalize=True).max() < 0.5
    )


def test_buckets_are_interleaved_proportionally(spark, tokenizer):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, doc_id % 20 + 1)) for doc_id in range(600)],
    )
    packed_rows = pack_batches(
        docs_df, tokenizer, max_length=32, n_buckets=4, token_budget=96
    ).collect()
    buckets = [
        bucket
        for _, bucket in sorted({(row.batch_id, row.bucket) for row in packed_rows})
    ]
    sort_keys = [
        (Fraction(2 * i + 1, n), bucket)
        for bucket, n in Counter(buckets).items()
        for i in range(n)
    ]
    assert len(set(buckets)) == 4 and buckets == [
        bucket for _, bucket in sorted(sort_keys)
    ]


@pytest.mark.parametrize("stored", [False, True])
def test_each_bucket_preserves_mixed_stream_order(spark, tokenizer, tmp_path, stored):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 30 + 1), None, "ab"[doc_id % 2])
        for doc_id in range(400)
    ]
    mixed_df = mix_documents(
        create_documents_df(spark, rows),
        Mixture({"a": 3, "b": 1}, n_slots=260, block_size=1),
        lit(1),
    )
    position_by_doc = {
        row.doc_id: position for position, row in enumerate(mixed_df.collect())
    }
    if stored:
        mixed_df.withColumn("_metadata", lit("extra")).write.option(
            "maxRecordsPerFile", 25
        ).parquet(f"{tmp_path}/mix")
        mixed_df = spark.read.parquet(f"{tmp_path}/mix")
        assert [row.doc_id for row in mixed_df.collect()] != list(position_by_doc)

    packed_rows = pack_batches(
        mixed_df,
        tokenizer,
        max_length=32,
        n_buckets=3,
        token_budget=128,
        keep_order=True,
    ).collect()
    assert {row.doc_id for row in packed_rows} == set(position_by_doc)
    rows_in_batch_order = sorted(
        packed_rows, key=lambda row: (row.bucket, row.batch_id, row.batch_row)
    )
    assert rows_in_batch_order == sorted(
        packed_rows,
        key=lambda row: (row.bucket, position_by_doc[row.doc_id], row.token_start),
    )


@pytest.mark.parametrize("keep_order", [False, True])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_tokens_produces_no_batches(spark, tokenizer, rows, keep_order):
    packed_df = pack_batches(
        create_documents_df(spark, rows), tokenizer, keep_order=keep_order
    )
    assert [row.batch_id for row in packed_df.collect()] == [None] * len(rows)
