"""Tests for reports, using synthetic tables small enough to verify by hand."""

import pytest

from panelmart.functions.columns import moment
from panelmart.operators import comparisons, panel_files, quality, revisions
from panelmart.operators.cells import to_series
from panelmart.study import LIFE_TOTAL
from tests.support import (
    make_timestamp,
    make_file_row,
    frame,
    make_panel_row,
    make_panel_csv,
    make_revision_row,
    collect_sorted_rows,
)


def create_countries_df(spark, column: str, **values: str | None):
    return frame(
        spark,
        "countries",
        [{"country_code": code, column: value} for code, value in values.items()],
    )


def test_top_and_bottom_n_pruning_handles_ties_and_sparse_years(spark):
    countries = [f"c{i:03}" for i in range(300)]
    rows = [
        make_panel_row(country, "x", [i, 1.0, i if i < 2 else None])
        for i, country in enumerate(countries)
    ]
    actual_pdf = comparisons.top_and_bottom_n(
        to_series(frame(spark, "raw_panel", rows)), n=3
    ).toPandas()
    assert actual_pdf.sort_values("place").groupby(["obs_year", "side"])[
        "country_name"
    ].agg(list).to_dict() == {
        (2013, "top"): ["c299", "c298", "c297"],
        (2013, "bottom"): countries[:3],
        (2014, "top"): countries[:3],
        (2014, "bottom"): countries[:3],
        (2015, "top"): ["c001", "c000"],
        (2015, "bottom"): countries[:2],
    }


def test_top_and_bottom_n_includes_single_country_indicators(spark):
    rows = [
        {"country_name": f"c{i}", "indicator_name": f"i{i}", "y2013": 1.0}
        for i in range(20)
    ]
    actual = comparisons.top_and_bottom_n(
        to_series(frame(spark, "raw_panel", rows))
    ).collect()
    assert sorted((row.indicator_name, row.side) for row in actual) == sorted(
        (f"i{i}", side) for i in range(20) for side in ("bottom", "top")
    )


def test_variance_is_decomposed_between_and_within_groups(spark):
    panel_df = frame(
        spark,
        "raw_panel",
        [
            make_panel_row(code, "x", [value] * 10)
            for code, value in zip("abcd", (1, 3, 5, 7))
        ],
    )
    shares_df = comparisons.variance_shares(
        panel_df,
        create_countries_df(spark, "continent", a="North", b="North", c=None, d=None),
    )
    assert collect_sorted_rows(shares_df) == [
        ("x", "continent", 2, 4, pytest.approx(0.8)),
        ("x", "income_group", 1, 4, 0.0),
    ]


def test_convergence_is_detected_when_gap_between_countries_halves(spark):
    endpoints = {"a": (50, 65), "b": (70, 75), "c": (60, None)}
    panel_df = frame(
        spark,
        "raw_panel",
        [
            make_panel_row(code, "x", [start, *[None] * 8, end])
            for code, (start, end) in endpoints.items()
        ],
    )
    [actual] = collect_sorted_rows(
        comparisons.convergence(
            panel_df,
            create_countries_df(spark, "continent", a="North", b="North", c="North"),
        )
    )
    assert actual[:3] == ("North", "x", 2)
    assert actual[3:] == pytest.approx((10, 10, 5, -0.5, 1))


def test_member_sum_is_flagged_only_when_it_exceeds_parent_total(spark):
    values_by_code = {
        "whole": [100, 100, 100, None],
        "a": [60, 60, 60, 60],
        "b": [41, 42, None, 60],
    }
    panel_df = frame(
        spark,
        "raw_panel",
        [
            make_panel_row(code, "people", values)
            for code, values in values_by_code.items()
        ],
    )
    hierarchy_df = create_countries_df(
        spark, "parent_code", whole="whole", a="whole", b="whole"
    )
    assert collect_sorted_rows(
        quality.member_sum_violations(panel_df, hierarchy_df)
    ) == [("whole", "people", 2014, 100, 102, 2)]


def test_means_as_of_ignores_revisions_received_after_cutoff(spark):
    panel_df = frame(spark, "raw_panel", [make_panel_row("a", "x", [10.0] * 10)])
    rows = [
        make_revision_row(1, ("a", "x", 2015), 20.0, published=0, received=5),
        make_revision_row(2, ("a", "x", 2015), 30.0, published=1, received=60),
    ]
    revisions_df = frame(spark, "cell_revisions", rows)
    means = [
        collect_sorted_rows(
            revisions.means_as_of(
                panel_df, revisions_df, moment(make_timestamp(minute))
            )
        )
        for minute in (4, 5, 60)
    ]
    assert means == [
        [("a", "x", 10.0, 0)],
        [("a", "x", 11.0, 1)],
        [("a", "x", 12.0, 1)],
    ]


def test_path_is_flagged_dropped_out_when_rejected_version_replaces_accepted(spark):
    file_versions = [
        ("a", make_panel_csv()),
        ("a", "<html>"),
        ("b", make_panel_csv()),
        ("b", None),
        ("c", None),
    ]
    files_df = frame(
        spark,
        "extracted_files",
        [
            make_file_row(file_id, *version)
            for file_id, version in enumerate(file_versions)
        ],
    )
    assert collect_sorted_rows(
        panel_files.path_status(files_df).select(
            "rel_path", "verdict", "last_accepted_id", "dropped_out"
        )
    ) == [
        ("a", "wrong_labels", 0, True),
        ("b", "ok", 2, False),
        ("c", "unreadable", None, False),
    ]


def test_conflicts_between_files_ignores_conflicts_within_a_file(spark):
    text_by_path = {
        "a": make_panel_csv(
            ("x", LIFE_TOTAL, 60),
            ("y", LIFE_TOTAL, 1),
            ("y", LIFE_TOTAL, 2),
            years=range(2020, 2021),
        ),
        "b": make_panel_csv(("x", LIFE_TOTAL, 61), ("y", LIFE_TOTAL, "2.0")),
    }
    files_df = frame(
        spark,
        "extracted_files",
        [
            make_file_row(file_id, *file)
            for file_id, file in enumerate(text_by_path.items())
        ],
    )
    assert collect_sorted_rows(panel_files.conflicts_between_files(files_df)) == [
        ("x", LIFE_TOTAL, 2020, 2, 60, "a", 61, "b")
    ]
