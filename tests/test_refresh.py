"""Tests for the output of the landing, cleaning and refresh jobs, including after failures and reruns."""

import hashlib
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException

from panelmart.errors import OverlappingFoldersError, ZoneMissing
from panelmart.jobs import refresh as refreshing
from panelmart.jobs.cleaning import clean_raw_zone
from panelmart.jobs.landing import land, land_files, land_folder, open_ledger
from panelmart.jobs.quarantine import quarantine_records
from panelmart.jobs.refresh import Lake, refresh, resume
from panelmart.sources.raw_zone import list_files
from panelmart.sources.task_files import TaskFolder
from panelmart.sources.zones import write_zone
from panelmart.study import LIFE_TOTAL, measure_name
from tests.support import make_file_row, frame, make_panel_csv, collect_sorted_rows


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "the lake 100%"))


def read_files(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def create_extracted_files_df(spark, *rows: dict):
    return frame(spark, "extracted_files", rows)


def make_life_expectancy_file_row(
    file_id: int, office: str, minute: float = 0, **values: float
) -> dict:
    csv_text = make_panel_csv(
        *((country, LIFE_TOTAL, value) for country, value in values.items())
    )
    return make_file_row(file_id, f"{office}/panel.csv", csv_text, minute)


def read_life_expectancy_means(spark, lake: Lake) -> dict[str, float]:
    return dict(
        spark.read.parquet(lake.refined)
        .select("Country", measure_name(LIFE_TOTAL))
        .collect()
    )


def test_land_files_preserves_bytes_and_excludes_source_archive(spark, lake):
    text_by_path = {
        "a b/notes.txt": "\ufeffcaf\u00e9\r\n",
        "empty.csv": "",
        "old/data.zip": "inner",
        "_x/plain.gz": "text",
    }
    rows = [
        make_file_row(file_id, path, text)
        for file_id, (path, text) in enumerate(text_by_path.items())
    ]
    result = land_files(
        create_extracted_files_df(spark, *rows, make_file_row(9, "data.zip", None)),
        lake.raw,
        lake.ledger,
    )
    assert (result.succeeded, result.uploads, result.n_written) == (True, 4, 4)
    assert read_files(lake.raw) == {
        path: text.encode() for path, text in text_by_path.items()
    }


def test_failed_files_are_reported_without_overwriting_or_blocking_others(spark, lake):
    files_df = create_extracted_files_df(
        spark,
        make_file_row(1, "a", "old"),
        make_file_row(2, "a", None, 20),
        make_file_row(3, "b", None),
    )
    result = land_files(files_df, lake.raw, lake.ledger)
    assert (result.succeeded, result.uploads, result.failures) == (False, 1, 2)
    assert read_files(lake.raw) == {"a": b"old"}


def test_incremental_landing_writes_only_newer_versions(spark, lake):
    initial_df = create_extracted_files_df(
        spark,
        make_file_row(1, "a", "a2", 20),
        make_file_row(2, "b", "b1"),
        make_file_row(3, "c", "c1"),
    )
    land_files(initial_df, lake.raw, lake.ledger)
    assert land_files(initial_df, lake.raw, lake.ledger).n_written == 0
    late_tied_and_failed_df = create_extracted_files_df(
        spark,
        make_file_row(4, "a", "a1"),
        make_file_row(5, "b", "b2"),
        make_file_row(6, "c", None, 40),
    )
    assert land_files(late_tied_and_failed_df, lake.raw, lake.ledger).n_written == 1
    assert read_files(lake.raw) == {"a": b"a2", "b": b"b2", "c": b"c1"}
    ledger_df = open_ledger(spark, lake.ledger).read()
    assert collect_sorted_rows(ledger_df.select("rel_path", "file_id")) == [
        ("a", 1),
        ("b", 5),
        ("c", 3),
    ]


def test_land_files_rejects_path_traversal(spark, lake):
    with pytest.raises(PythonException, match="not a path inside the folder"):
        land_files(
            create_extracted_files_df(spark, make_file_row(1, "../outside", "x")),
            lake.raw,
            lake.ledger,
        )
    assert not Path(lake.root, "outside").exists()


def test_land_folder_copies_files_unchanged(spark, lake, tmp_path):
    contents = {
        "x y/50%+1.bin": bytes(range(256)),
        "top.txt": b"top",
        "empty": b"",
        "_meta/.hidden": b"h",
    }
    for name, content in (contents | {"data.zip": b"zip"}).items():
        path = tmp_path / "unpacked" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    land_folder(spark, str(tmp_path / "unpacked"), lake.raw, lake.ledger)
    assert read_files(lake.raw) == contents


def test_land_folder_rerun_writes_only_changed_files(
    spark, lake, tmp_path, monkeypatch
):
    source_dir = tmp_path / "unpacked"
    source_dir.mkdir()
    large_content = bytes(range(256)) * 10_000
    for name in ("same", "changed"):
        (source_dir / name).write_bytes(b"old")
        os.utime(source_dir / name, (0, 0))
    land_folder(spark, str(source_dir), lake.raw, lake.ledger)
    (source_dir / "changed").write_bytes(large_content)
    (source_dir / "lost after listing").touch()
    stale_listing = list_files(spark, str(source_dir))
    (source_dir / "lost after listing").unlink()
    monkeypatch.setattr("panelmart.jobs.landing.list_files", lambda *_: stale_listing)

    result = land_folder(spark, str(source_dir), lake.raw, lake.ledger)
    assert (result.uploads, result.failures, result.n_written) == (2, 1, 1)
    assert read_files(lake.raw) == {"same": b"old", "changed": large_content}
    entry = open_ledger(spark, lake.ledger).read().where("rel_path = 'changed'").first()
    assert (entry.n_bytes, entry.sha256) == (
        len(large_content),
        hashlib.sha256(large_content).hexdigest(),
    )


@pytest.mark.parametrize("later_time", [1000, 0])
def test_changed_file_is_landed_regardless_of_mtime(spark, lake, tmp_path, later_time):
    (tmp_path / "unpacked").mkdir()
    for content, mtime in ((b"old", 1000), (b"new", later_time)):
        (tmp_path / "unpacked" / "a").write_bytes(content)
        os.utime(tmp_path / "unpacked" / "a", (mtime, mtime))
        assert (
            land_folder(
                spark, str(tmp_path / "unpacked"), lake.raw, lake.ledger
            ).n_written
            == 1
        )
    assert read_files(lake.raw) == {"a": b"new"}


@pytest.fixture(params=["table", "folder"])
def downloads(request, spark, tmp_path):
    """Return files a, b, c and d as a DataFrame or folder path. Each file contains its own name."""
    if request.param == "table":
        return create_extracted_files_df(
            spark, *(make_file_row(ord(name), name, name) for name in "abcd")
        )
    (tmp_path / "unpacked").mkdir()
    for name in "abcd":
        (tmp_path / "unpacked" / name).write_text(name)
    return str(tmp_path / "unpacked")


def test_corrupt_and_deleted_files_are_restored(spark, lake, downloads):
    land(spark, downloads, lake.raw, lake.ledger)
    Path(lake.raw, "a").write_bytes(b"")
    Path(lake.raw, "b").write_bytes(b"x")
    Path(lake.raw, "c").unlink()
    assert land(spark, downloads, lake.raw, lake.ledger).n_written == 3
    assert read_files(lake.raw) == {name: name.encode() for name in "abcd"}


def test_write_failure_is_isolated_recorded_and_retried_on_next_run(
    spark, lake, downloads
):
    # Simulate a write failure by creating a directory at the target path.
    Path(lake.raw, "b").mkdir(parents=True)
    result = land(spark, downloads, lake.raw, lake.ledger)
    assert (result.succeeded, result.uploads, result.failures) == (False, 3, 1)
    assert sorted(read_files(lake.raw)) == ["a", "c", "d"]
    failed_df = open_ledger(spark, lake.ledger).read().where("error IS NOT NULL")
    assert collect_sorted_rows(failed_df.select("rel_path", "file_id")) == [("b", None)]

    Path(lake.raw, "b").rmdir()
    result = land(spark, downloads, lake.raw, lake.ledger)
    assert (result.succeeded, result.n_written, len(read_files(lake.raw))) == (
        True,
        1,
        4,
    )


def test_store_raises_when_entire_zone_is_unwritable(tmp_path):
    (tmp_path / "not a folder").touch()
    with pytest.raises(OSError):
        TaskFolder((tmp_path / "not a folder").as_uri()).store("a", b"a")


@pytest.mark.parametrize("size", [1, 2, 3, 5, 100])
def test_each_line_is_read_once_for_any_split_size(tmp_path, size):
    content = b"ab\r\n\ncdefgh\n\r\ni\rj\nk"
    (tmp_path / "a").write_bytes(content)
    splits = [
        TaskFolder(tmp_path.as_uri()).lines("a", start, start + size)
        for start in range(0, len(content), size)
    ]
    assert [line.as_py() for split in splits for line in split] == [
        b"ab",
        b"",
        b"cdefgh",
        b"",
        b"i\rj",
        b"k",
    ]


def test_task_failure_during_write_preserves_existing_data(spark, tmp_path):
    zone_dir = str(tmp_path / "zone")
    write_zone(spark.range(3), zone_dir)
    files_before = read_files(zone_dir)
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up fault"):
        write_zone(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made-up fault'), id) AS id"
            ),
            zone_dir,
        )
    assert read_files(zone_dir) == files_before

    assert write_zone(spark.range(5, 7), zone_dir) == 2
    assert collect_sorted_rows(spark.read.parquet(zone_dir)) == [(5,), (6,)]
    assert "_SUCCESS" in read_files(zone_dir) and os.listdir(tmp_path) == ["zone"]


def test_cleaning_uses_first_nonblank_line_as_header_across_splits(
    spark, tmp_path, monkeypatch
):
    valid_csv = make_panel_csv(
        *((f"c{i}", LIFE_TOTAL, i) for i in range(300)), years=range(2005, 2025)
    )
    text_by_office = {
        "good": "\ufeff" + "\r\n" * 3000 + valid_csv + make_panel_csv(),
        "late header": "preamble\n" + valid_csv,
    }
    for office, text in text_by_office.items():
        (tmp_path / "raw" / office).mkdir(parents=True)
        (tmp_path / "raw" / office / "panel.csv").write_bytes(text.encode())
    monkeypatch.setattr("panelmart.sources.raw_zone.PIECE_BYTES", 4096)
    result = clean_raw_zone(spark, str(tmp_path / "raw"), str(tmp_path / "trusted"))
    assert collect_sorted_rows(result.rejected) == [
        ("late header/panel.csv", "wrong_labels")
    ]
    trusted_df = spark.read.parquet(str(tmp_path / "trusted"))
    assert collect_sorted_rows(trusted_df.select("2013", "2023")) == [
        (i, i) for i in range(300)
    ]


def test_cleaning_finds_hidden_empty_and_special_character_files_without_ledger(
    spark, lake
):
    offices = [
        "_late/.x",
        "_a=b",
        "x._COPYING_",
        "b+c 5%",
        "#1, or; 2 ",
        "back\\slash",
        "cafe\u0301",
        "_[a]:{b}\tc",
    ]
    file_rows = [
        make_life_expectancy_file_row(i, office, x=i)
        for i, office in enumerate(offices)
    ]
    land_files(
        create_extracted_files_df(
            spark, *file_rows, make_file_row(-1, "d/panel.csv", "")
        ),
        lake.raw,
        lake.ledger,
    )
    result = clean_raw_zone(spark, lake.raw, lake.trusted)
    assert (result.n_files, collect_sorted_rows(result.rejected)) == (
        len(offices) + 1,
        [("d/panel.csv", "empty")],
    )
    assert collect_sorted_rows(spark.read.parquet(lake.trusted).select("2013")) == [
        (i,) for i in range(len(offices))
    ]


def test_missing_landed_file_is_reported_as_unreadable(spark, lake):
    refresh(
        spark,
        create_extracted_files_df(spark, make_life_expectancy_file_row(1, "a", x=60)),
        lake,
        until="land",
    )
    Path(lake.raw, "a", "panel.csv").unlink()
    assert resume(spark, lake, until="clean")["clean"] == {
        "n_files": 1,
        "n_rejected": 1,
        "n_records": 0,
    }
    assert spark.read.parquet(lake.verdicts).first().verdict == "unreadable"


def test_cleaning_raises_on_storage_error_instead_of_skipping_file(spark, lake):
    refresh(
        spark,
        create_extracted_files_df(spark, make_life_expectancy_file_row(1, "a", x=60)),
        lake,
        until="land",
    )
    # Simulate a storage error: the path exists but cannot be read as a file.
    Path(lake.raw, "a", "panel.csv").unlink()
    Path(lake.raw, "a", "panel.csv").mkdir()
    with pytest.raises(PythonException, match="directory"):
        resume(spark, lake)
    assert not Path(lake.trusted).exists()


def test_missing_raw_zone_leaves_trusted_zone_unchanged(spark, lake):
    spark.range(1).write.parquet(lake.trusted)
    with pytest.raises(ZoneMissing):
        clean_raw_zone(spark, lake.raw, lake.trusted)
    assert spark.read.parquet(lake.trusted).count() == 1


@pytest.mark.parametrize("target", ["raw", "raw/", "."])
def test_cleaning_rejects_overlapping_input_and_output_paths(spark, tmp_path, target):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "notes.txt").write_text("kept")
    with pytest.raises(OverlappingFoldersError):
        clean_raw_zone(spark, f"{tmp_path}/raw", f"{tmp_path}/{target}")
    assert read_files(str(tmp_path)) == {"raw/notes.txt": b"kept"}


def test_refresh_reports_stage_metrics_and_is_idempotent(spark, lake):
    invalid_rows = [
        make_file_row(2, "b/panel.csv", "<html>"),
        make_file_row(3, "c/panel.csv", ""),
        make_file_row(4, "d/panel.csv", "\n"),
    ]
    files_df = create_extracted_files_df(
        spark,
        make_life_expectancy_file_row(1, "a", x=60, y=80),
        *invalid_rows,
        make_file_row(5, "e/panel.csv", None),
    )
    for run in range(2):
        assert refresh(spark, files_df, lake) == {
            "land": {
                "batch": run,
                "uploads": 4,
                "failures": 1,
                "n_written": 0 if run else 4,
                "succeeded": False,
            },
            "clean": {"n_files": 4, "n_rejected": 3, "n_records": 2},
            "refine": {"n_countries": 2},
        }
        assert read_life_expectancy_means(spark, lake) == {"x": 60, "y": 80}
    verdicts = collect_sorted_rows(
        spark.read.parquet(lake.verdicts).select("rel_path", "verdict")
    )
    assert [verdict for _, verdict in verdicts] == [
        "ok",
        "wrong_labels",
        "empty",
        "empty",
    ]


def test_failed_refresh_preserves_refined_zone_and_resumes_from_failed_stage(
    spark, lake, monkeypatch
):
    assert resume(spark, lake) == {}
    refresh(
        spark,
        create_extracted_files_df(
            spark,
            make_life_expectancy_file_row(1, "a", x=60),
            make_life_expectancy_file_row(2, "b", y=70),
        ),
        lake,
    )
    files_before = read_files(lake.refined)

    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(refreshing, "refine_trusted_zone", simulate_outage)
        refresh(
            spark,
            create_extracted_files_df(
                spark, make_life_expectancy_file_row(3, "a", 20, z=65)
            ),
            lake,
        )
    assert read_files(lake.refined) == files_before

    monkeypatch.setattr(refreshing, "clean_raw_zone", simulate_outage)
    assert list(resume(spark, Lake(lake.root))) == ["land", "clean", "refine"]
    assert read_life_expectancy_means(spark, lake) == {"y": 70, "z": 65}


def test_refresh_skips_only_completed_stages_with_unchanged_input(spark, lake):
    def refresh_and_list_skipped(*file_rows: dict) -> list[str]:
        results = refresh(
            spark,
            create_extracted_files_df(spark, *file_rows),
            lake,
            skip_unchanged=True,
        )
        return [stage for stage, result in results.items() if result.get("skipped")]

    initial_row = make_life_expectancy_file_row(1, "a", x=60)
    refresh(spark, create_extracted_files_df(spark, initial_row), lake, until="clean")
    assert (
        refresh_and_list_skipped(initial_row),
        read_life_expectancy_means(spark, lake),
    ) == (["clean"], {"x": 60})
    assert refresh_and_list_skipped(initial_row) == ["clean", "refine"]
    assert (
        refresh_and_list_skipped(make_life_expectancy_file_row(2, "a", 20, x=61)),
        read_life_expectancy_means(spark, lake),
    ) == ([], {"x": 61})


def test_quarantine_counts_each_record_once_and_overwrites_on_rerun(spark, tmp_path):
    csv_text = (
        make_panel_csv(("a", "x", 1), ("", "x", 1), ("b", "x", ".."))
        + "\nshort\n"
        + make_panel_csv()
    )
    files_df = create_extracted_files_df(
        spark,
        make_file_row(1, "a/panel.csv", csv_text),
        make_file_row(2, "b/panel.csv", make_panel_csv()),
    )
    quarantine_records(files_df, str(tmp_path))
    result = quarantine_records(files_df, str(tmp_path))
    expected_reasons = [
        (3, "no_name"),
        (4, "not_a_number"),
        (6, "too_few_fields"),
        (7, "repeated_header"),
    ]
    assert (
        collect_sorted_rows(result.records.select("line_no", "reason"))
        == expected_reasons
    )
    assert collect_sorted_rows(result.counts) == [
        ("a/panel.csv", 1, 4),
        ("b/panel.csv", 0, 0),
    ]
