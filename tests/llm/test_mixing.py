"""Test that each source in the mixed stream always deviates from its target share by less than one block."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from panelmart.llm.mixing import (
    Mixture,
    find_low_backlog_slots,
    build_damped_mixture,
    earliest_deadline_first,
    mix_documents,
    schedule_blocks,
    iter_segment_states,
)
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows


def compute_max_lag(sources: list, weights: dict) -> Fraction:
    block_counts, lags = Counter(), []
    for n_slots, source in enumerate(sources, 1):
        block_counts[source] += 1
        lags += [
            abs(Fraction(n_slots * w, sum(weights.values())) - block_counts[name])
            for name, w in weights.items()
        ]
    return max(lags)


@given(st.lists(st.integers(1, 25), min_size=1, max_size=7))
def test_blocks_are_scheduled_between_release_and_deadline(weights):
    schedule = earliest_deadline_first(weights)
    period = sum(weights)
    for slot, (source, block) in enumerate(schedule):
        assert (
            block * period // weights[source]
            <= slot
            < Fraction((block + 1) * period, weights[source])
        )
    assert (
        compute_max_lag([source for source, _ in schedule], dict(enumerate(weights)))
        < 1
    )


@given(
    st.lists(st.integers(1, 4) | st.integers(1, 80), min_size=1, max_size=12),
    st.integers(1, 20),
)
def test_segmented_schedule_matches_single_pass_schedule(weights, n_slots):
    low_backlog_slots = [
        find_low_backlog_slots(weights, start, n_slots)
        for start in range(0, sum(weights) - n_slots, n_slots)
    ]
    segments = [
        earliest_deadline_first(weights, state, n_slots)
        for state in iter_segment_states(weights, n_slots, low_backlog_slots)
    ]
    assert sum(segments, []) == earliest_deadline_first(weights)


def test_blocks_are_full_and_match_weights_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", "b", None, "unweighted"]
    rows = [
        (doc_id, "x" * (doc_id * 37 % 90), None, sources[doc_id % 6])
        for doc_id in range(240)
    ]
    rows += [
        (900, "x" * 1000, None, "b"),
        (901, None, None, "b"),
        (None, "xyz", None, "b"),
        rows[3],
    ]
    mixture = Mixture({"hot": 2, "b": 7, None: 1}, n_slots=110, block_size=50, epochs=2)
    schedule_df = schedule_blocks(create_documents_df(spark, rows), mixture)
    assert collect_sorted_rows(schedule_df) == collect_sorted_rows(
        schedule_blocks(create_documents_df(spark, rows[::-1], 1), mixture)
    )

    chunks = schedule_df.collect()
    stream = [[None] * 50 for _ in range(110)]
    for chunk in (chunk for chunk in chunks if chunk.selected):
        assert chunk.release <= chunk.slot < chunk.deadline
        for position in range(chunk.position, chunk.position + chunk.end - chunk.start):
            assert stream[chunk.slot][position] is None
            stream[chunk.slot][position] = (chunk.source,)
    assert all(len(set(block)) == 1 and block[0] for block in stream)
    assert compute_max_lag([block[0][0] for block in stream], mixture.weights) < 1
    assert {chunk.source for chunk in chunks if chunk.selected and chunk.epoch} == {"b"}
    assert sum(chunk.end - chunk.start for chunk in chunks if not chunk.epoch) == sum(
        len(row[1] or "-") for row in rows
    )
    assert {
        (chunk.slot, chunk.selected) for chunk in chunks if chunk.source == "unweighted"
    } == {(None, False)}


def test_mix_documents_returns_stream_order_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, "text", None, "ab"[doc_id % 2]) for doc_id in range(60)]
    )
    mixed_df = mix_documents(
        docs_df, Mixture({"a": 3, "b": 1}, n_slots=40, block_size=1), size=lit(1)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    rows = mixed_df.collect()
    assert "".join(row.source for row in rows) == "aaab" * 10
    assert len({row.doc_id for row in rows}) == 40 and {row.slot for row in rows} == {
        "extra"
    }


def test_duplicate_rows_are_distributed_across_slots_and_partitions(spark):
    docs_df = create_documents_df(
        spark, [(min(i, 500), "text", None, "a") for i in range(2000)]
    )
    schedule_df = schedule_blocks(
        docs_df, Mixture({"a": 1}, n_slots=20, block_size=100), size=lit(1)
    )
    schedule_pdf = schedule_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(schedule_pdf.slot * 100 + schedule_pdf.position) == list(range(2000))
    duplicates_pdf = schedule_pdf[schedule_pdf.doc_id == 500]
    assert (
        duplicates_pdf.slot.nunique() == 20
        and duplicates_pdf.task.value_counts(normalize=True).max() < 0.5
    )


def test_only_sources_above_average_size_are_damped(spark):
    sizes = {"hot": 1600, "a": 190, "b": 100, "c": 100, None: 10}
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "x" * size, None, name)
            for doc_id, (name, size) in enumerate(sizes.items())
        ],
    )
    assert build_damped_mixture(docs_df, block_size=10) == Mixture(
        {"hot": 80, "a": 19, "b": 10, "c": 10, None: 1}, 120, 10
    )


def test_long_schedule_has_contiguous_slots_and_exact_block_counts(spark):
    sizes = {"a": 70_001, "b": 70_003, "c": 69_997, "d": 70_000, "tiny": 2}
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "x" * size, None, name)
            for doc_id, (name, size) in enumerate(sizes.items())
        ],
    )
    mixture = build_damped_mixture(docs_df, exponent=1, block_size=1)
    assert mixture == Mixture(sizes, sum(sizes.values()), 1)
    schedule_pdf = schedule_blocks(docs_df, mixture).toPandas().sort_values("slot")
    assert schedule_pdf.selected.all() and np.array_equal(
        schedule_pdf.slot, np.arange(sum(sizes.values()))
    )
    assert schedule_pdf.slot.between(
        schedule_pdf.release, schedule_pdf.deadline - 1
    ).all()
    for name, size in sizes.items():
        assert (
            (schedule_pdf.source == name).cumsum() * len(schedule_pdf)
            - (schedule_pdf.slot + 1) * size
        ).abs().max() < len(schedule_pdf)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_all_null_input(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert (
        mix_documents(docs_df, build_damped_mixture(docs_df)).collect()
        == docs_df.collect()
    )


def test_rejects_fractional_weights():
    with pytest.raises(ValueError, match="whole numbers"):
        Mixture({"a": 0.7, "b": 0.3}, 10)
