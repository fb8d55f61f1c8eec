"""Test shuffle volume, sorting and aggregation state for tables too large to broadcast. All data is synthetic."""

import re

import pytest

from panelmart.operators.joins import BROADCAST_LIMIT_SETTING
from panelmart.operators.labels import resolve_labels
from panelmart.operators.published_history import published_history
from panelmart.operators.refining import country_matrix
from panelmart.plans.zones import panel_to_observations
from panelmart.session import settings
from panelmart.sources.keyed_table import KeyedTable
from panelmart.study import LIFE_TOTAL, PANEL_YEARS
from tests.support import (
    make_file_row,
    frame,
    make_panel_row,
    make_panel_csv,
    capture_explain_output,
    collect_sorted_rows,
    write_tables,
)

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(executed_df, column: str) -> int:
    """Count the rows written by shuffles that include `column`. The DataFrame must already have been executed."""
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and re.search(
            rf"\b{column}#", node.output().toString()
        ):
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


def test_resolve_labels_shuffles_only_mismatched_rows(spark):
    codes = [f"c{n}" for n in range(200)]
    mismatched_labels = [
        ("c1", "typo"),
        (None, " C2"),
        ("unlisted", "nowhere"),
        (None, None),
    ]
    labels = [*zip(codes, codes), *mismatched_labels]
    panel_df = frame(
        spark,
        "raw_panel",
        [make_panel_row(name, "x", [1.0], country_code=code) for code, name in labels],
    )
    countries_df = frame(
        spark,
        "countries",
        [{"country_code": code, "country_name": code} for code in codes],
    )
    indicators_df = frame(
        spark, "indicators", [{"indicator_code": "x", "indicator_name": "x"}]
    )
    with settings(spark, NO_BROADCAST_CONF):
        resolved_df = resolve_labels(panel_df, countries_df, indicators_df)
        actual = resolved_df.collect()
    expected_countries = [*zip(codes, codes), ("c1", "c1"), ("c2", "c2"), None, None]
    assert {
        (row.country_code, row.country_name): row.country for row in actual
    } == dict(zip(labels, expected_countries))
    assert [row.indicator for row in actual] == [("x", "x")] * len(labels)
    assert count_shuffled_rows(resolved_df, "y2013") == len(mismatched_labels)


def test_observations_are_partitioned_by_year_without_sorting(spark, tmp_path):
    rows = [
        make_panel_row(country, "x", list(map(float, PANEL_YEARS)), PANEL_YEARS[0])
        for country in "ab"
    ]
    observations_df = panel_to_observations(
        spark, write_tables(tmp_path, raw_panel=rows)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and not re.search(r"\bSort\b", write_plan)
    assert {path.split("/")[-2] for path in observations_df.inputFiles()} == {
        f"obs_year={year}" for year in PANEL_YEARS
    }
    assert collect_sorted_rows(observations_df) == [
        (country, "x", year, year, 1, False) for country in "ab" for year in PANEL_YEARS
    ]


@pytest.mark.parametrize("wanted", [None, range(985, 1005)])
def test_keyed_table_shuffles_only_changed_or_requested_rows(spark, tmp_path, wanted):
    table = KeyedTable(spark, str(tmp_path), "id bigint, payload string", ["id"])
    table.initialize(spark.range(1000).selectExpr("id", "'old' AS payload"))
    table.commit(0, spark.range(995, 1002).selectExpr("id", "'new' AS payload"))
    with settings(spark, NO_BROADCAST_CONF):
        result_df = table.read(
            matching=wanted and spark.range(wanted.start, wanted.stop)
        )
        actual = collect_sorted_rows(result_df)
    assert actual == [
        (n, "old" if n < 995 else "new")
        for n in range(1002)
        if wanted is None or n in wanted
    ]
    assert 0 < count_shuffled_rows(result_df, "payload") < 30


def test_history_shuffle_per_record_is_bounded_for_long_time_ranges(spark, monkeypatch):
    n_files, interval_minutes = 60, 100_003
    csv_texts = [make_panel_csv(("x", LIFE_TOTAL, n)) for n in range(n_files)]
    versions = [
        make_file_row(n, f"{n % 7}/panel.csv", text, n * interval_minutes)
        for n, text in enumerate(csv_texts)
    ]
    files_df = frame(spark, "extracted_files", versions)
    checkpointed_dfs = []
    original_checkpoint = type(files_df).checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(files_df), "checkpoint", checkpoint_spy)
    with settings(spark, NO_BROADCAST_CONF):
        history_df = published_history(files_df)
        assert [row[-1] for row in collect_sorted_rows(history_df)] == list(
            range(n_files)
        )
    assert (
        0
        < sum(
            count_shuffled_rows(df, "country_name")
            for df in [*checkpointed_dfs, history_df]
        )
        < 8 * n_files
    )


def test_wide_matrix_avoids_per_column_aggregation_buffers(spark):
    indicator_names = [f"x{n:03}" for n in range(120)]
    series = [
        ("a", "x000", 1.0),
        ("a", "x000", 3.0),
        ("a", "x119", -2.0),
        ("b", "x001", None),
    ]
    panel_df = frame(
        spark,
        "raw_panel",
        [
            make_panel_row(country, name, [value] * 10)
            for country, name, value in series
        ],
    )
    matrix_df = country_matrix(panel_df, indicator_names)
    assert set(
        re.findall(
            r"Aggregate Attributes \[(\d+)]",
            capture_explain_output(matrix_df, "formatted"),
        )
    ) == {"1"}
    assert collect_sorted_rows(matrix_df) == [
        ("a", 3.0, *[None] * 118, -2.0),
        ("b", None, 0.0, *[None] * 118),
    ]
