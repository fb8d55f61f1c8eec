"""End-to-end tests that chain CLI commands in typical operator workflows."""

import json

import pytest

from panelmart.cli import EXIT_FAILURE, EXIT_FILES_FAILED, EXIT_NO_FILES_ACCEPTED, main
from panelmart.plans.registry import QUERIES
from panelmart.study import LIFE_TOTAL, STUDY_INDICATORS, measure_name
from tests.support import (
    LABEL_COLUMNS,
    make_csv_text,
    make_file_row,
    make_panel_row,
    make_panel_csv,
    make_revision_row,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code == EXIT_FAILURE else captured.out

    return run_command


@pytest.fixture
def download(tmp_path):
    (tmp_path / "download").mkdir()
    csv_text = make_panel_csv(
        ("Aland", LIFE_TOTAL, 60), ("Bland", LIFE_TOTAL, 80), years=range(1990, 2026)
    )
    (tmp_path / "download" / "release.csv").write_text(csv_text)
    return tmp_path / "download"


LAYOUT_ARGS = ["--panel-suffix", "release.csv", "--first-year", 2014]


def test_pipeline_runs_from_download_to_reports(spark, run, download, tmp_path):
    lake_dir = tmp_path / "lake"
    refined_dir = tmp_path / "lake" / "refined"
    assert list(
        json.loads(run("refresh", download, lake_dir, *LAYOUT_ARGS, "--until", "land"))
    ) == ["land"]
    assert json.loads(run("resume", lake_dir, *LAYOUT_ARGS))["refine"] == {
        "n_countries": 2
    }

    measures = json.loads(run("list-measures", refined_dir))
    assert measures == {
        "available_data_columns": list(map(measure_name, STUDY_INDICATORS))
    }
    assert "80.0" in run("measure", refined_dir, measure_name(LIFE_TOTAL).upper())
    assert f'{{"Country":"Aland","{measure_name(LIFE_TOTAL)}":60.0}}' in run(
        "measure", refined_dir, measure_name(LIFE_TOTAL).lower(), "--json"
    )
    assert "MeasureNotFound" in run(
        "measure", refined_dir, "height", exit_code=EXIT_FAILURE
    )
    assert "n_rows=2" in run("profile", refined_dir)
    assert "draw_line" in run("chart", refined_dir)
    assert spark.table(run("publish", refined_dir).strip()).count() == 2
    run("below", refined_dir, "--output", tmp_path / "below")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "below"))) == [
        ("Aland", 60.0)
    ]

    run("export-csv", lake_dir / "trusted", tmp_path / "csv", "--single-file")
    run("export-json", refined_dir, tmp_path / "json")
    assert (
        len(list(tmp_path.glob("csv/*.csv"))),
        len(list(tmp_path.glob("json/*=*"))),
    ) == (1, 6)


def test_pipeline_stages_run_individually(run, download, tmp_path):
    raw_dir = tmp_path / "raw"
    ledger_dir = tmp_path / "ledger"
    trusted_dir = tmp_path / "trusted"
    assert "ZoneMissing" in run(
        "refine", trusted_dir, tmp_path / "refined", exit_code=EXIT_FAILURE
    )
    run("land", download, raw_dir, ledger_dir)
    assert "other_years" in run(
        "clean",
        raw_dir,
        trusted_dir,
        *LAYOUT_ARGS[:2],
        "--ledger",
        ledger_dir,
        exit_code=EXIT_NO_FILES_ACCEPTED,
    )
    assert "|1990|4|int|numeric|2|" in run(
        "inspect-release", raw_dir / "release.csv"
    ).replace(" ", "")
    assert run("slice-release", raw_dir / "release.csv", trusted_dir) == "2 records\n"
    assert (
        run("refine", trusted_dir, tmp_path / "refined", "--strict") == "2 countries\n"
    )


def test_land_exits_nonzero_on_unreadable_files(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", extracted_files=[make_file_row(1, "a", None)]
    )
    table_path = f"{data_dir}/extracted_files.parquet"
    output = run(
        "land",
        table_path,
        tmp_path / "raw",
        tmp_path / "ledger",
        "--from-table",
        exit_code=EXIT_FILES_FAILED,
    )
    assert "failures=1" in output


def test_refresh_exits_nonzero_when_all_files_are_rejected(run, download, tmp_path):
    stage_results = json.loads(
        run(
            "refresh",
            download,
            tmp_path / "lake",
            *LAYOUT_ARGS[:2],
            exit_code=EXIT_NO_FILES_ACCEPTED,
        )
    )
    assert stage_results["clean"]["n_rejected"] == 1


def test_slice_release_preserves_inferred_types_when_requested(spark, run, tmp_path):
    year_values = [7, 0.5, "", "1.2345678E7", "n/a", *[1] * 7]
    (tmp_path / "release.csv").write_text(
        make_csv_text(
            [
                [*LABEL_COLUMNS, *range(2000, 2012)],
                ["007", 1, LIFE_TOTAL, 2, *year_values],
            ]
        )
    )
    run(
        "slice-release", tmp_path / "release.csv", tmp_path / "trusted", "--infer-types"
    )
    trusted_df = spark.read.parquet(str(tmp_path / "trusted"))
    assert trusted_df.columns == [
        "Country Name",
        "Indicator Name",
        *map(str, range(2000, 2011)),
    ]
    assert [dtype for _, dtype in trusted_df.dtypes[2:7]] == [
        "int",
        "double",
        "string",
        "double",
        "string",
    ]
    assert collect_sorted_rows(trusted_df) == [
        ("007", LIFE_TOTAL, 7, 0.5, None, 12345678.0, "n/a", *[1] * 6)
    ]


def test_conform_and_backfill_write_output_tables(run, tmp_path):
    file_rows = [make_file_row(1, "a/panel.csv", make_panel_csv(("a", LIFE_TOTAL, 1)))]
    data_dir = write_tables(
        tmp_path / "data",
        raw_panel=[make_panel_row("a", "x", [])],
        extracted_files=file_rows,
    )
    assert "n_series=0, n_quarantined=1" in run(
        "conform", data_dir, tmp_path / "panel", tmp_path / "quarantine"
    )
    assert (
        run(
            "backfill-history",
            f"{data_dir}/extracted_files.parquet",
            tmp_path / "history",
        )
        == "1 figures\n"
    )


def test_revisions_are_merged_and_streamed(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_panel=[make_panel_row("a", "LIFE", [71.0])],
        indicators=[{"indicator_code": "LIFE", "indicator_name": LIFE_TOTAL}],
        cell_revisions=[make_revision_row(7, ("a", "LIFE", 2013), 69.0, published=0)],
    )
    revisions_path = f"{data_dir}/cell_revisions.parquet"
    panel_path = f"{data_dir}/raw_panel.parquet"
    run(
        "merge",
        revisions_path,
        tmp_path / "revised",
        "--start-from",
        panel_path,
        "--output",
        tmp_path / "merged",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "merged")).select("y2013", "n_revised")
    ) == [(69.0, 1)]

    spark.read.parquet(revisions_path).write.parquet(str(tmp_path / "inbox"))
    for _ in range(2):
        output = run(
            "stream",
            "threshold-alerts",
            tmp_path / "inbox",
            tmp_path / "alerts",
            "--tables",
            data_dir,
        )
        assert output.count("fell_below") == 1


def test_quarantine_prints_counts_per_file(run, tmp_path):
    csv_text = make_panel_csv(("a", "x", 1), ("b", "x", ".."))
    data_dir = write_tables(
        tmp_path / "data", extracted_files=[make_file_row(1, "a/panel.csv", csv_text)]
    )
    output = run(
        "quarantine", f"{data_dir}/extracted_files.parquet", tmp_path / "quarantine"
    )
    assert "|a/panel.csv|1|1|" in output.replace(" ", "")


def test_lists_and_runs_named_queries(run, small_dir):
    assert len(run("list-queries").splitlines()) == len(QUERIES)
    assert "near_miss" in run("query", "zone_reconciliation", small_dir)
