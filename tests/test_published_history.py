"""Test the published value history with many overlapping versions. All files, including malformed ones, are synthetic."""

import random
import re

import pytest

from panelmart.operators import published_history
from panelmart.operators.panel_files import SMALL_FILE_BYTES
from panelmart.plans.deliveries import (
    BACKFILL_REFINED_HISTORY_SQL,
    backfill_refined_history,
)
from panelmart.session import settings
from panelmart.study import INFANT_DEATHS, LIFE_TOTAL, STUDY_INDICATORS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_file_row,
    make_panel_csv,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def generate_file_versions(n_refreshes: int) -> list[dict]:
    """Generate file versions that nearly all share one (country, indicator) key.

    The data includes ties, duplicates, missing values, null names and invalid file contents.
    """
    rng, versions = random.Random(n_refreshes), []
    for file_id in range(400):
        series = [("everywhere", LIFE_TOTAL, rng.randint(-50, 50))]
        for _ in range(rng.randint(0, 4)):
            series_key = rng.choice([*"abcde", None]), rng.choice(
                [LIFE_TOTAL, INFANT_DEATHS, None]
            )
            series += [
                (*series_key, rng.choice([-2, -1, 0, 1, 2, None, ".."]))
            ] * rng.randint(1, 2)
        text = (
            make_panel_csv(*series)
            if rng.random() < 0.85
            else rng.choice([None, "", "<html>", make_panel_csv()])
        )
        versions.append(
            make_file_row(
                file_id,
                f"{rng.randrange(12)}/panel.csv",
                text,
                rng.randint(1, 20 * n_refreshes),
            )
        )
    return versions


@pytest.mark.parametrize("n_refreshes", [1, 64, 5000])
def test_history_with_many_slices_matches_sql_replay_of_refreshes(
    spark, tmp_path, monkeypatch, n_refreshes
):
    monkeypatch.setattr(published_history, "SPANS_PER_SLICE", 1)
    data_dir = write_tables(
        tmp_path, extracted_files=generate_file_versions(n_refreshes)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        history_df = backfill_refined_history(spark, data_dir)
    assert_same_rows(
        history_df.toArrow(), run_sql(BACKFILL_REFINED_HISTORY_SQL, data_dir)
    )


def test_history_deduplicates_file_versions(spark, tmp_path):
    csv_texts = [
        make_panel_csv(("x", LIFE_TOTAL, 70)),
        None,
        make_panel_csv(("x", LIFE_TOTAL, 60), (None, LIFE_TOTAL, 99)),
        "",
    ]
    versions = [
        make_file_row(n, "a/panel.csv", text, 20 * n)
        for n, text in enumerate(csv_texts)
    ]
    history_df = backfill_refined_history(
        spark, write_tables(tmp_path, extracted_files=versions * 2)
    )
    assert collect_sorted_rows(history_df) == [
        ("x", LIFE_TOTAL, make_timestamp(0), make_timestamp(40), 70),
        ("x", LIFE_TOTAL, make_timestamp(40), make_timestamp(60), 60),
    ]


def test_history_preserves_values_without_shuffling_indicator_names(
    spark, tmp_path, stored_plans
):
    valid_series = [("x", name, i) for i, name in enumerate(STUDY_INDICATORS)]
    edge_cases = [
        ("x", LIFE_TOTAL, -1),
        ("y", INFANT_DEATHS, None),
        (None, LIFE_TOTAL, 9),
        ("y", None, 9),
        ("y", "other", 9),
    ]
    versions = [
        make_file_row(0, "a/panel.csv", make_panel_csv(*valid_series, *edge_cases)),
        make_file_row(1, "a/panel.csv", make_panel_csv(), 20),
    ]
    history_df = backfill_refined_history(
        spark, write_tables(tmp_path, extracted_files=versions)
    )
    expected_series = [*valid_series, ("y", INFANT_DEATHS, 0)]
    assert collect_sorted_rows(history_df) == [
        (country, name, make_timestamp(0), make_timestamp(20), value)
        for country, name, value in expected_series
    ]
    shuffle_and_sort_inputs = "".join(
        re.findall(r"\) (?:Exchange|Sort)\nInput .*", "".join(stored_plans))
    )
    assert (
        "country_name#" in shuffle_and_sort_inputs
        and "indicator_name#" not in shuffle_and_sort_inputs
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_lines_are_shuffled_only_when_file_exceeds_size_threshold(
    spark, tmp_path, stored_plans, is_large
):
    padding_line = "z" * 1023 + "\n"
    padding = padding_line * (SMALL_FILE_BYTES // len(padding_line) if is_large else 1)
    csv_texts = [
        make_panel_csv(("x", LIFE_TOTAL, 60)),
        make_panel_csv(("x", LIFE_TOTAL, 70), (None, LIFE_TOTAL, 99)) + padding,
    ]
    versions = [
        make_file_row(n, f"{n}/panel.csv", text, 20 * n)
        for n, text in enumerate([*csv_texts, None, ""])
    ]
    history_df = backfill_refined_history(
        spark, write_tables(tmp_path, extracted_files=versions)
    )
    assert collect_sorted_rows(history_df) == [
        ("x", LIFE_TOTAL, make_timestamp(0), make_timestamp(20), 60),
        ("x", LIFE_TOTAL, make_timestamp(20), None, 70),
    ]
    shuffle_and_sort_inputs = "".join(
        re.findall(r"\) (?:Exchange|Sort)\nInput .*", "".join(stored_plans))
    )
    assert (
        "line#" in shuffle_and_sort_inputs,
        "file_text#" in shuffle_and_sort_inputs,
    ) == (is_large, False)
