"""Tests for keyed table upserts and the jobs that merge revisions into those tables."""

import json
import re
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col

from panelmart.errors import SchemaMismatchError
from panelmart.jobs.revising import RevisedMeans, RevisedPanel
from panelmart.operators.batches import split_into_batches
from panelmart.operators.joins import BROADCAST_LIMIT_SETTING, total_bytes
from panelmart.plans.common_sql import ZERO_FILLED_MEAN, revised_panel
from panelmart.plans.revisions import MERGE_REVISIONS_SQL
from panelmart.session import settings
from panelmart.sources.keyed_table import DELETED, KeyedTable
from panelmart.sources.tables import read_panel, read_table
from panelmart.study import DECADE
from tests.support import (
    assert_same_rows,
    frame,
    make_panel_row,
    capture_explain_output,
    make_revision_row,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every=2
    )


def create_changes_df(spark, **values: int | None):
    rows = [(key, value, value is None) for key, value in values.items()]
    return spark.createDataFrame(rows, f"key string, value int, {DELETED} boolean")


def test_table_applies_changes_across_compactions_with_bounded_storage(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "a table 100%"),
        "key string, value int",
        ["key"],
        compact_every=2,
    )
    assert table.read().isEmpty()
    table.initialize(create_changes_df(spark, a=0, z=0))
    table.initialize(create_changes_df(spark, ignored=0))
    expected = {"a": 0, "z": 0}
    batches = [{"a": 1, "b": 1}, {"a": None}, {"c": 3, "x": None}, {"a": 4, "z": None}]
    batches += [{}, {}, {"b": None}, {"a": 7}, {}]
    for batch_id, changes in enumerate(batches):
        table.commit(batch_id, create_changes_df(spark, **changes))
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(table.read().collect()) == expected
    table.commit(8, create_changes_df(spark, c=8))
    assert collect_sorted_rows(
        table.read(matching=create_changes_df(spark, a=0, c=0, z=0).select("key"))
    ) == [("a", 7), ("c", 8)]
    assert len(list(tmp_path.glob("*/slot_*"))) == 4
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("*/base/*/_side=*")
    } == {"_side=0", "_side=1"}
    with pytest.raises(ValueError, match="no longer"):
        table.read(before=3)


def test_merge_reads_and_compacts_only_affected_bucket(
    spark, small_dir, tmp_path, stored_plans
):
    panel = RevisedPanel(spark, str(tmp_path))
    panel.initialize(read_panel(spark, small_dir))
    panel.table.compact_every = 1
    series_key = tuple(panel.read().first())[:2]
    files_before = set(tmp_path.glob("panel/base/*/*/*.parquet"))
    revisions_df = frame(
        spark, "cell_revisions", [make_revision_row(1, (*series_key, 2015), 1.0, 0)]
    )
    [input_file] = panel.table.read(
        matching=revisions_df.select("country_code", "indicator_code")
    ).inputFiles()
    assert spark.read.parquet(unquote(input_file)).count() < panel.read().count() / 8

    panel.merge(revisions_df)
    assert re.search(r"PartitionFilters: \[[^]]*_bucket#\d+ = ", stored_plans[-1])
    panel.merge(revisions_df)
    files_after = set(tmp_path.glob("panel/base/*/*/*.parquet"))
    assert files_before < files_after and len(files_after - files_before) == 1


def test_merge_scans_batch_and_each_table_segment_once(
    spark, small_dir, tmp_path, stored_plans
):
    panel = RevisedPanel(spark, str(tmp_path))
    panel.initialize(read_panel(spark, small_dir))
    batches = split_into_batches(
        read_table(spark, small_dir, "cell_revisions"), col("received_at")
    )
    for n_prior_batches, revisions_df in enumerate(batches):
        stored_plans.clear()
        panel.merge(revisions_df)
        scans = re.findall(r"\) Scan parquet *\nOutput .*", "".join(stored_plans))
        assert sum("obs_year" in scan for scan in scans) == 1
        assert sum("_bucket" in scan for scan in scans) == 1 + n_prior_batches


@pytest.mark.parametrize("limits", [{}, {BROADCAST_LIMIT_SETTING: 0}])
def test_lookup_returns_latest_row_across_base_and_pending_changes(
    spark, table, limits
):
    table.initialize(create_changes_df(spark, a=0, b=0, c=0, d=0, unasked=0))
    table.commit(0, create_changes_df(spark, b=1, c=None, d=1, e=1))
    table.commit(1, create_changes_df(spark, c=2, d=None, e=2))
    lookup_keys_df = spark.createDataFrame(
        [(key,) for key in [*"aabcdez", None]], "key string"
    )
    with settings(spark, limits):
        assert collect_sorted_rows(table.read(1, lookup_keys_df)) == [
            ("a", 0),
            ("b", 1),
            ("d", 1),
            ("e", 1),
        ]
        assert collect_sorted_rows(table.read(matching=lookup_keys_df)) == [
            ("a", 0),
            ("b", 1),
            ("c", 2),
            ("e", 2),
        ]


def get_last_execution_id(spark) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .executionId()
    )


def is_broadcast_within(table: KeyedTable, n_keys: int) -> bool:
    """Return whether a read broadcasts the pending keys when the limit fits `n_keys` single-character keys."""
    key_df = create_changes_df(table.spark, a=0).select("key")
    [bytes_per_key] = key_df.agg(total_bytes(key_df)).first()
    with settings(table.spark, {BROADCAST_LIMIT_SETTING: n_keys * bytes_per_key}):
        return "SortMergeJoin" not in capture_explain_output(table.read())


def test_read_uses_recorded_pending_key_size_without_scanning(spark, table):
    table.compact_every = 3
    table.initialize(create_changes_df(spark, a=0, b=0, z=0))
    for batch_id, changes in [
        (0, {"a": 1, "b": None}),
        (1, {}),
        (2, {"a": 2, "c": 2}),
        (2, {"a": 2, "c": 2}),
    ]:
        table.commit(batch_id, create_changes_df(spark, **changes))
    write_execution_id = get_last_execution_id(spark)
    actual_df = table.read()
    assert get_last_execution_id(spark) == write_execution_id
    assert collect_sorted_rows(actual_df) == [("a", 2), ("c", 2), ("z", 0)]
    assert is_broadcast_within(table, 4) and not is_broadcast_within(table, 3)


def test_unrecorded_key_size_is_computed_until_next_compaction(spark, table, tmp_path):
    table.initialize(create_changes_df(spark, z=0))
    table.commit(0, create_changes_df(spark, a=0, b=0))
    commit_marker = json.loads((tmp_path / "slot_0/_batch_0").read_text())
    (tmp_path / "slot_0/_batch_1").write_text(
        json.dumps(
            {key: commit_marker[key] for key in ("n_buckets", "base", "pending")}
        )
    )
    table.commit(2, create_changes_df(spark, a=None))
    assert is_broadcast_within(table, 3) and not is_broadcast_within(table, 2)
    table.commit(3, create_changes_df(spark, c=3))
    write_execution_id = get_last_execution_id(spark)
    actual_df = table.read()
    assert get_last_execution_id(spark) == write_execution_id
    assert collect_sorted_rows(actual_df) == [("b", 0), ("c", 3), ("z", 0)]
    assert is_broadcast_within(table, 1)


def test_uncommitted_batch_is_not_visible_until_retried(spark, table, tmp_path):
    table.commit(0, create_changes_df(spark, a=1))
    uncommitted_writer = create_changes_df(spark, a=2, b=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "slot_1"))
    assert (table.has(1), collect_sorted_rows(table.read())) == (False, [("a", 1)])
    table.commit(1, create_changes_df(spark, a=3))
    assert (table.has(1), collect_sorted_rows(table.read())) == (True, [("a", 3)])


def test_failure_during_compaction_leaves_table_unchanged(spark, table, monkeypatch):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    table.initialize(create_changes_df(spark, a=0, b=0))
    table.commit(0, create_changes_df(spark, a=1))
    table.commit(1, create_changes_df(spark, b=None))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(KeyedTable, "_mark", simulate_outage)
        table.commit(2, create_changes_df(spark, c=2))
    assert (table.has(2), collect_sorted_rows(table.read())) == (False, [("a", 1)])
    table.commit(2, create_changes_df(spark, c=2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 2)]


def test_unbucketed_table_raises_instead_of_reading_as_empty(table, tmp_path):
    (tmp_path / "changes_0").mkdir()
    with pytest.raises(SchemaMismatchError, match="rebuild"):
        table.read()


def test_batches_contain_each_row_once_in_order(spark, small_dir):
    revisions_df = read_table(spark, small_dir, "cell_revisions")
    batches = [
        collect_sorted_rows(batch_df.select("received_at"))
        for batch_df in split_into_batches(revisions_df, col("received_at"), 4)
    ]
    assert all(batches)
    assert sum(batches, []) == collect_sorted_rows(revisions_df.select("received_at"))


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    panel = RevisedPanel(spark, str(tmp_path))
    panel.initialize(read_panel(spark, awkward_dir))
    older_df, newer_df = split_into_batches(
        read_table(spark, awkward_dir, "cell_revisions"), col("published_at"), 2
    )
    for revisions_df in (newer_df, newer_df, older_df, newer_df):
        RevisedPanel(spark, str(tmp_path)).merge(revisions_df)
    assert panel.table.last_changes().isEmpty()
    assert_same_rows(panel.read().toArrow(), run_sql(MERGE_REVISIONS_SQL, awkward_dir))


def test_invalid_revisions_are_quarantined_once(spark, tmp_path):
    cell_keys = [
        ("a", "x", 2000),
        (None, "x", 2000),
        ("a", None, 2000),
        ("a", "x", None),
        ("a", "x", 2025),
    ]
    revisions_df = frame(
        spark,
        "cell_revisions",
        [
            make_revision_row(revision_id, key, 1.0, 0)
            for revision_id, key in enumerate(cell_keys)
        ],
    )
    panel = RevisedPanel(spark, str(tmp_path))
    for _ in range(2):
        panel.merge(revisions_df.union(revisions_df))
    assert collect_sorted_rows(
        spark.read.parquet(panel.quarantine).select("revision_id")
    ) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(panel.read()) == [("a", "x", 1.0, *[None] * 24, 1)]


def test_merge_handles_empty_batches_and_duplicate_late_or_null_key_revisions(
    spark, tmp_path
):
    panel = RevisedPanel(spark, str(tmp_path))
    series = [
        ("a", [1.0, 5.0]),
        ("a", [2.0, None]),
        ("b", [3.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    panel.initialize(
        frame(
            spark,
            "raw_panel",
            [make_panel_row(country, "x", values, 2000) for country, values in series],
        )
    )
    retraction_row = make_revision_row(1, ("a", "x", 2001), None, 10)
    null_key_row = make_revision_row(2, (None, "x", 2000), 7.0, 0)
    late_row = make_revision_row(3, ("a", "x", 2001), 8.0, 5)
    new_key_row = make_revision_row(4, ("", "x", 2000), 4.0, 0)
    for batch in (
        [],
        [retraction_row, retraction_row, null_key_row],
        [null_key_row],
        [late_row, new_key_row, retraction_row],
    ):
        panel.merge(frame(spark, "cell_revisions", batch))
    actual_df = panel.read().select("country_code", "y2000", "y2001", "n_revised")
    assert collect_sorted_rows(actual_df) == [
        ("", 4.0, None, 1),
        ("a", 2.0, None, 1),
        ("b", 3.0, 3.0, 0),
    ]
    assert [row.asDict() for row in spark.read.parquet(panel.quarantine).collect()] == [
        null_key_row
    ]


def test_only_new_and_changed_means_are_reported(spark, tmp_path):
    means = RevisedMeans(spark, str(tmp_path))
    means.initialize(
        frame(
            spark,
            "raw_panel",
            [make_panel_row(country, "x", [10.0] * 10) for country in "abcd"],
        )
    )
    new_values = {"a": 20.0, "b": 10.0, "c": None, "e": 5.0}
    rows = [
        make_revision_row(ord(country), (country, "x", 2015), value, 0)
        for country, value in new_values.items()
    ]
    changed_df = means.apply(frame(spark, "cell_revisions", rows))
    assert collect_sorted_rows(changed_df) == [
        ("a", "x", 10.0, 11.0),
        ("c", "x", 10.0, 0.0),
        ("e", "x", None, 0.0),
    ]
    assert means.apply(frame(spark, "cell_revisions", rows)).isEmpty()
    assert [row[2] for row in collect_sorted_rows(means.read())] == [
        11.0,
        10.0,
        0.0,
        10.0,
        0.0,
    ]


def test_incremental_means_match_full_rebuild(spark, awkward_dir, tmp_path):
    means = RevisedMeans(spark, str(tmp_path))
    means.initialize(read_panel(spark, awkward_dir))
    for revisions_df in split_into_batches(
        read_table(spark, awkward_dir, "cell_revisions"), col("received_at"), 2
    ):
        means.apply(revisions_df)
    # Revisions for years outside the decade do not add a series to the means table.
    rebuild_sql = f"""
        WITH {revised_panel(DECADE)}
        SELECT country_code, indicator_code, {ZERO_FILLED_MEAN} AS avg_value FROM revised"""
    assert_same_rows(means.read().toArrow(), run_sql(rebuild_sql, awkward_dir))
