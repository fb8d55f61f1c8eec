"""Tests for refined zone transformations, using a panel small enough to verify by hand."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmart.errors import KeyViolationError, SchemaMismatchError
from panelmart.jobs.cleaning import clean_panel, clean_raw_zone, clean_release
from panelmart.jobs.refining import refine_trusted_zone
from panelmart.operators.refining import country_matrix, slice_country, slice_panel
from panelmart.sources.catalog import countries_below, publish_refined
from panelmart.sources.exports import read_wide_csv
from panelmart.sources.zones import case_sensitivity_for
from panelmart.study import INFANT_DEATHS, LIFE_TOTAL, STUDY, measure_name
from tests.support import (
    LABEL_COLUMNS,
    make_csv_text,
    frame,
    make_panel_row,
    collect_sorted_rows,
)

MORTALITY = STUDY["mortality_male"]

# Two synthetic countries. The default means must exclude 2011, 2012 and the sentinel value 99 in 2023.
RELEASE_CSV = make_csv_text(
    [
        [*LABEL_COLUMNS, *range(2011, 2025)],
        [
            "Aland",
            "AAA",
            LIFE_TOTAL,
            "X1",
            1,
            1,
            60.1,
            60.2,
            60.3,
            60.4,
            60.5,
            60.6,
            60.7,
            60.8,
            60.9,
            61,
            99,
            "",
        ],
        [
            "Aland",
            "AAA",
            MORTALITY,
            "X2",
            1,
            1,
            200,
            201,
            202,
            203,
            "",
            205,
            206,
            207,
            208,
            209,
            99,
            "",
        ],
        ["Aland", "AAA", INFANT_DEATHS, "X3", 1, 1, *[10] * 10, 99, ""],
        ["Bland", "BBB", LIFE_TOTAL, "X1", 1, 1, *[80] * 10, "", ""],
        ["Bland", "BBB", MORTALITY, "X2", 1, 1, *[90] * 10, "", ""],
        ["Bland", "BBB", INFANT_DEATHS, "X3", 1, 1, *range(1, 11), "", ""],
        ["Bland", "BBB", "Other", "X4", 1, 1, "..", *range(2, 11), "", ""],
    ]
)
EXPECTED_REFINED_ROWS = [
    ("Aland", np.float32(60.55), 0.0, 10.0),
    ("Bland", 80.0, 90.0, 5.5),
]


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    (raw_dir / "office").mkdir()
    (raw_dir / "office" / "panel.csv").write_text(RELEASE_CSV)
    return str(raw_dir)


@pytest.fixture(scope="module")
def trusted(spark, raw, tmp_path_factory):
    trusted_dir = str(tmp_path_factory.mktemp("trusted"))
    clean_raw_zone(spark, raw, trusted_dir)
    return trusted_dir


def test_read_wide_csv_infers_column_types(spark, raw):
    dtypes = dict(read_wide_csv(spark, f"{raw}/office").dtypes)
    assert [dtypes[year] for year in ("2011", "2013", "2014", "2024")] == [
        "int",
        "string",
        "double",
        "string",
    ]


def test_trusted_schema_has_two_label_and_eleven_numeric_year_columns(spark, trusted):
    trusted_df = spark.read.parquet(trusted)
    year_dtypes = [(str(year), "double") for year in range(2013, 2024)]
    assert trusted_df.dtypes == [
        ("Country Name", "string"),
        ("Indicator Name", "string"),
        *year_dtypes,
    ]
    assert trusted_df.count() == 6


def test_clean_release_matches_clean_raw_zone(spark, raw, trusted, tmp_path):
    assert clean_release(spark, f"{raw}/office", str(tmp_path)) == 6
    assert (
        spark.read.parquet(str(tmp_path)).dtypes == spark.read.parquet(trusted).dtypes
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(spark.read.parquet(trusted))


def test_refined_zone_has_zero_filled_float_column_per_indicator(
    spark, trusted, tmp_path
):
    for _ in range(2):
        assert refine_trusted_zone(spark, trusted, str(tmp_path), strict=True) == 2
    refined_df = spark.read.parquet(str(tmp_path))
    measure_dtypes = [
        (f"Avg {indicator}", "float")
        for indicator in (LIFE_TOTAL, MORTALITY, INFANT_DEATHS)
    ]
    assert refined_df.dtypes == [("Country", "string"), *measure_dtypes]
    assert collect_sorted_rows(refined_df) == EXPECTED_REFINED_ROWS


def test_zero_filled_mean_falls_below_threshold(spark, trusted, tmp_path):
    refine_trusted_zone(spark, trusted, str(tmp_path))
    table = publish_refined(
        spark, str(tmp_path), "small", "means", [MORTALITY, LIFE_TOTAL, INFANT_DEATHS]
    )
    assert collect_sorted_rows(
        countries_below(spark, table, measure_name(MORTALITY).lower(), 90)
    ) == [("Aland", 0.0)]


@pytest.mark.parametrize(
    ("options", "mortality", "deaths"),
    [
        ({"include_last_year": True}, [0, 0], [199 / 11, 0]),
        ({"skip_gaps": True}, [1841 / 9, 90], [10, 5.5]),
        ({"include_last_year": True, "skip_gaps": True}, [194, 90], [199 / 11, 5.5]),
    ],
)
def test_mean_respects_include_last_year_and_skip_gaps(
    spark, trusted, tmp_path, options, mortality, deaths
):
    refine_trusted_zone(spark, trusted, str(tmp_path), **options)
    actual = [row[2:] for row in collect_sorted_rows(spark.read.parquet(str(tmp_path)))]
    assert actual == list(zip(np.float32(mortality), np.float32(deaths)))


COMPLETE_PANEL_ROWS = [
    make_panel_row(country, name, [1.0] * 11)
    for country in "ab"
    for name in (LIFE_TOTAL, INFANT_DEATHS)
]


@pytest.mark.parametrize(
    ("rows", "problem", "lenient"),
    [
        (COMPLETE_PANEL_ROWS[1:], "missing", (None, 1.0)),
        ([*COMPLETE_PANEL_ROWS, COMPLETE_PANEL_ROWS[0]], "repeated", (1.0, 1.0)),
        (
            [*COMPLETE_PANEL_ROWS[1:], make_panel_row("a", INFANT_DEATHS, [2.0] * 11)],
            "conflicting",
            (None, 2.0),
        ),
        (
            [*COMPLETE_PANEL_ROWS, make_panel_row(None, LIFE_TOTAL, [2.0] * 11)],
            "no_country",
            (1.0, 1.0),
        ),
    ],
)
def test_key_violations_raise_only_in_strict_mode(
    spark, tmp_path, rows, problem, lenient
):
    trusted_dir = str(tmp_path / "trusted")
    refined_dir = str(tmp_path / "refined")
    clean_panel(frame(spark, "raw_panel", rows), trusted_dir)
    refine_trusted_zone(spark, trusted_dir, refined_dir)
    with pytest.raises(KeyViolationError, match=problem):
        refine_trusted_zone(spark, trusted_dir, refined_dir, strict=True)
    assert collect_sorted_rows(spark.read.parquet(refined_dir)) == [
        ("a", *lenient),
        ("b", 1.0, 1.0),
    ]


@pytest.mark.parametrize(
    "years", [["2013"], ["2013", "2015", "2016"], ["2013", "2014 (est.)"], []]
)
def test_invalid_year_columns_raise_schema_mismatch(spark, tmp_path, years):
    columns = ["Country Name", "Indicator Name", *years]
    spark.createDataFrame([["1"] * len(columns)], columns).write.parquet(
        str(tmp_path / "trusted")
    )
    with pytest.raises(SchemaMismatchError):
        refine_trusted_zone(spark, str(tmp_path / "trusted"), str(tmp_path / "refined"))


def test_corrupt_trusted_file_leaves_refined_zone_unchanged(spark, tmp_path):
    trusted_dir = tmp_path / "trusted"
    refined_dir = str(tmp_path / "refined")
    clean_panel(frame(spark, "raw_panel", COMPLETE_PANEL_ROWS), str(trusted_dir))
    refine_trusted_zone(spark, str(trusted_dir), refined_dir)
    (trusted_dir / "part-99999.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refine_trusted_zone(spark, str(trusted_dir), refined_dir, [LIFE_TOTAL])
    assert collect_sorted_rows(spark.read.parquet(refined_dir)) == [
        ("a", 1.0, 1.0),
        ("b", 1.0, 1.0),
    ]


def test_slice_panel_rejects_too_few_year_columns(spark):
    with pytest.raises(SchemaMismatchError):
        slice_panel(frame(spark, "raw_panel", []), n_years=25)


def test_slice_country_returns_no_rows_for_unknown_country(spark):
    assert slice_country(frame(spark, "raw_panel", COMPLETE_PANEL_ROWS), "A").isEmpty()


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.randoms(), st.sampled_from([3, 40]))
def test_country_matrix_matches_reference_implementation(spark, rng, n_indicators):
    indicators = [f"odd.name, `{i}`" for i in range(n_indicators)]
    series = [
        (
            rng.choice("abcde"),
            rng.choice(indicators),
            [rng.choice([None, *range(-5, 30)]) for _ in range(10)],
        )
        for _ in range(40)
    ]

    def compute_expected_mean(country: str, indicator: str) -> float | None:
        rows = [values for *key, values in series if key == [country, indicator]]
        return max(
            (
                0.0 if None in values else np.float32(sum(values) / 10)
                for values in rows
            ),
            default=None,
        )

    matrix_df = country_matrix(
        frame(spark, "raw_panel", [make_panel_row(*row) for row in series]).repartition(
            3
        ),
        indicators,
    )
    assert matrix_df.columns == ["Country", *map(measure_name, sorted(indicators))]
    countries = sorted({row[0] for row in series})
    assert collect_sorted_rows(matrix_df) == [
        (
            country,
            *(
                compute_expected_mean(country, indicator)
                for indicator in sorted(indicators)
            ),
        )
        for country in countries
    ]


def test_indicators_differing_only_in_case_get_separate_columns(spark, tmp_path):
    trusted_dir = str(tmp_path / "trusted")
    refined_dir = str(tmp_path / "refined")
    indicators = ["GDP", "gdp"]
    rows = [
        make_panel_row("a", indicator, [float(value)] * 10)
        for value, indicator in enumerate(indicators, 1)
    ]
    clean_panel(frame(spark, "raw_panel", rows), trusted_dir, indicators)
    refine_trusted_zone(spark, trusted_dir, refined_dir)
    with case_sensitivity_for(spark, indicators):
        assert spark.read.parquet(refined_dir).first().asDict() == {
            "Country": "a",
            "Avg GDP": 1.0,
            "Avg gdp": 2.0,
        }
