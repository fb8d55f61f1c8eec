"""Test the scans and shuffles in Spark's physical plans, and where intermediate data is stored."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from panelmart import scratch
from panelmart.errors import SharedFolderNotSetError
from panelmart.operators.deliveries import current_panel_files, latest_versions
from panelmart.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from panelmart.operators.ordering import with_row_index
from panelmart.operators.panel_files import clean_files, last_two_versions, path_status
from panelmart.operators.refining import country_matrix
from panelmart.plans.registry import QUERIES
from panelmart.session import settings
from panelmart.sources.keyed_table import KeyedTable
from panelmart.sources.storage import Storage
from panelmart.sources.tables import read_panel, read_table
from panelmart.study import NAME_KEYS, DECADE, INFANT_DEATHS, year_columns
from tests.support import capture_explain_output, collect_sorted_rows


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_country_matrix_prunes_columns_pushes_down_filter_and_shuffles_once(
    spark, small_dir
):
    matrix_df = country_matrix(read_panel(spark, small_dir))
    formatted_plan = capture_explain_output(matrix_df, "formatted")
    [read_schema] = re.findall("ReadSchema: (.*)", formatted_plan)
    assert re.findall(r"(\w+):", read_schema) == [*NAME_KEYS, *year_columns(DECADE)]
    assert re.search(r"PushedFilters: .*In\(indicator_name", formatted_plan)
    assert count_shuffles(capture_explain_output(matrix_df)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "year_over_year_change",
        "rolling_decade_means",
        "interpolate_gaps",
        "series_trends",
        "low_life_spells",
        "value_outliers",
        "series_break_detection",
    ],
)
def test_per_series_queries_shuffle_once(spark, small_dir, name):
    assert count_shuffles(capture_explain_output(QUERIES[name](spark, small_dir))) == 1


@pytest.mark.parametrize("name", ["indicator_extremes", "stratified_panel_sample"])
def test_rank_limits_apply_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        capture_explain_output(QUERIES[name](spark, small_dir)),
    )


def test_last_two_versions_applies_rank_limit_before_shuffle(spark, small_dir):
    versions_df = last_two_versions(read_table(spark, small_dir, "extracted_files"))
    assert re.search(r"WindowGroupLimit .*Partial", capture_explain_output(versions_df))


@pytest.mark.parametrize("choose", [latest_versions, last_two_versions, path_status])
def test_version_selection_does_not_sort_or_shuffle_file_text(spark, small_dir, choose):
    formatted_plan = capture_explain_output(
        choose(read_table(spark, small_dir, "extracted_files")), "formatted"
    )
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput .*", formatted_plan
    )
    assert shuffle_and_sort_inputs and not any(
        "file_text" in columns for columns in shuffle_and_sort_inputs
    )


def test_superseded_files_are_filtered_before_shuffle_when_over_broadcast_limit(
    spark, small_dir
):
    files_df = read_table(spark, small_dir, "extracted_files")
    with settings(spark, {BROADCAST_LIMIT_SETTING: 0}):
        current_df = current_panel_files(files_df)
    assert re.search(
        r"Exchange hashpartitioning\(file_id.*\n.*BroadcastHashJoin .*_word.*LeftSemi",
        capture_explain_output(current_df),
    )
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        current_panel_files(files_df)
    )


def test_non_study_indicator_lines_are_filtered_before_shuffle(spark, small_dir):
    plan = capture_explain_output(
        clean_files(read_table(spark, small_dir, "extracted_files"), ["file_id"])
    )
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert INFANT_DEATHS in before_shuffle and INFANT_DEATHS not in after_shuffle


def test_skewed_join_key_is_spread_across_partitions_without_aqe(spark):
    areas_df = spark.range(6000).selectExpr("id AS area", "if(id % 3 > 0, 0, id) AS up")
    parents_df = spark.range(5000).selectExpr("id AS up", "id + 1 AS next_up")
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: 0, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(areas_df, parents_df, ["up"], ["area"], "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            areas_df.join(parents_df, "up", "left")
        )
        assert (
            max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
            < 2600
        )


def test_row_index_shuffles_payload_once(spark, stored_plans):
    indexed_df = with_row_index(
        spark.range(100).selectExpr("-id AS key", "repeat('x', id) AS payload"), ["key"]
    )
    payload_shuffles = re.findall(
        r"\) Exchange\nInput .*payload",
        "".join([*stored_plans, capture_explain_output(indexed_df, "formatted")]),
    )
    assert len(payload_shuffles) == 1
    assert collect_sorted_rows(indexed_df.select("key", "row_index", "group_size")) == [
        (n - 99, n, 100) for n in range(100)
    ]


def test_workspace_deletes_intermediate_data_and_keeps_result(spark):
    with scratch.workspace(spark, "job") as workspace_dir:
        result_df = scratch.save_result(
            scratch.save_step(spark.range(3), workspace_dir), "result"
        )
    assert (Storage(spark, workspace_dir).exists(), result_df.count()) == (False, 3)


def test_indicator_code_filter_is_pushed_down_to_scan(spark, small_dir):
    formatted_plan = capture_explain_output(
        QUERIES["decade_means_as_of"](spark, small_dir), "formatted"
    )
    assert len(re.findall(r"PushedFilters: .*In\(indicator_code", formatted_plan)) == 2


def test_file_is_split_into_lines_once(spark, small_dir):
    assert (
        capture_explain_output(QUERIES["csv_positional_means"](spark, small_dir)).count(
            "split("
        )
        == 1
    )


def test_keyed_table_read_avoids_shuffle_after_small_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.initialize(spark.range(1000))
    table.commit(0, spark.range(999, 1002))
    assert (
        count_shuffles(capture_explain_output(table.read())),
        table.read().count(),
    ) == (0, 1002)


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert checkpoint_dir in scratch.scratch_folder(spark, "any")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SharedFolderNotSetError):
        scratch.materialize(spark.range(1))
