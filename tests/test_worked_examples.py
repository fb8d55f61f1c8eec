"""Test named queries on small boundary-case inputs against hand-calculated results."""

import pytest
from pytest import approx

from panelmart.errors import KeyNotAMeasureError, MeasureNotFound, MeasureRequiredError
from panelmart.jobs.conforming import conform_panel
from panelmart.plans.registry import QUERIES
from panelmart.study import (
    INFANT_DEATHS,
    LIFE_TOTAL,
    MEASURE_ROUTE,
    POPULATION,
    STUDY,
    measure_name,
)
from tests.support import (
    LABEL_COLUMNS,
    make_timestamp,
    make_csv_text,
    make_file_row,
    frame,
    make_panel_row,
    make_panel_csv,
    make_revision_row,
    collect_sorted_rows,
    write_tables,
)

LIFE = LIFE_TOTAL
FEMALE = STUDY["life_female"]
MALE = STUDY["life_male"]


@pytest.fixture
def ask(spark, tmp_path):
    """Run a named query on a panel and any other tables, and return its rows in ascending order."""

    def run_query(
        query_name: str, *panel: dict, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[query_name](
                spark,
                write_tables(tmp_path, raw_panel=panel, **tables),
                **options or {},
            )
        )

    return run_query


def make_constant_panel_row(
    country: str | None, indicator: str | None, value: float, **labels
) -> dict:
    """Build a panel row with the same value for every year of the decade."""
    return make_panel_row(country, indicator, [float(value)] * 10, **labels)


def make_country_row(code: str, **columns) -> dict:
    return {"country_code": code, **columns}


def make_request_row(
    request_id: int,
    minute: float,
    column_param: str | None = None,
    caller_id: int | None = None,
    route=MEASURE_ROUTE,
):
    return dict(
        request_id=request_id,
        requested_at=make_timestamp(minute),
        caller_id=caller_id,
        route=route,
        column_param=column_param,
    )


def test_download_change_report(ask):
    files = [
        make_file_row(1, "data.zip", None, 0, 1),
        make_file_row(2, "a/panel.csv", "x", 1, 1),
        make_file_row(3, "a/panel.csv", None, 20, 2),
        make_file_row(4, "notes", "n", 21, 2),
        make_file_row(6, "a/panel.csv", "x", 40, 3),
        make_file_row(5, "a/panel.csv", "y", 60, 4),
    ]
    assert ask("download_change_report", extracted_files=files) == [
        (1, make_timestamp(1), 1, 0, 1, 1, 0, True, True),
        (2, make_timestamp(21), 1, 1, 0, 1, 0, False, False),
        (3, make_timestamp(40), 1, 0, 0, 0, 0, True, False),
        (4, make_timestamp(60), 1, 0, 0, 0, 1, True, True),
    ]


def test_request_data_age(ask):
    files = [
        make_file_row(1, "a", "x", 10, 1),
        make_file_row(2, "data.zip", None, 10, 2),
        make_file_row(3, "a", None, 20, 3),
    ]
    requests = [
        make_request_row(1, 9),
        make_request_row(2, 10),
        make_request_row(3, 30.01),
        make_request_row(3, 30.01),
    ]
    ages = ask("request_data_age", extracted_files=files, measure_requests=requests)
    assert ages == [(1, None, None), (2, 2, 0), (3, 2, 1200)]


def test_csv_type_inference(ask):
    records = [[2**31 - 1, 2**31, 2**63, 1, "", "surplus"], [-(2**31), 1, 1, ".."], [1]]
    text = make_csv_text([["a", "b", "c", "d", ""], *records])
    assert [
        row[1:]
        for row in ask(
            "csv_type_inference",
            extracted_files=[make_file_row(1, "a/panel.csv", text)],
        )
    ] == [
        (0, "a", "int", 3),
        (1, "b", "bigint", 2),
        (2, "c", "double", 2),
        (3, "d", "string", 2),
        (4, None, "string", 0),
    ]


def test_csv_positional_means(ask):
    records = [
        ["a", "", LIFE, "", *range(1, 13)],
        ["a", "", LIFE, "", *[1] * 12],
        ["b", "", LIFE, "", 5],
    ]
    files = [
        make_file_row(
            1,
            "x/panel.csv",
            make_csv_text([[*LABEL_COLUMNS, *range(2001, 2013)], *records]),
        )
    ]
    means = [row[1:] for row in ask("csv_positional_means", extracted_files=files)]
    assert means == [("a", LIFE, 2001, 2010, 5.5), ("b", LIFE, 2001, 2010, 0.0)]


def test_csv_version_diff(ask):
    old_csv = make_csv_text(
        [[*LABEL_COLUMNS, 2000, 2001, 2002], ["a", "", "x", "", 1, 2, 3]]
    )
    new_csv = make_csv_text(
        [[*LABEL_COLUMNS, 2003, 2001, 2000], ["a", "", "x", "", 4, 5, "1.0e0"]]
    )
    versions = [make_panel_csv(("oldest", "x", 1)), old_csv, new_csv, "<html>"]
    files = [
        make_file_row(file_id, "a/panel.csv", text)
        for file_id, text in enumerate(versions)
    ]
    assert [
        row[3:]
        for row in ask(
            "csv_version_diff",
            extracted_files=[*files, make_file_row(9, "b/panel.csv", old_csv)],
        )
    ] == [
        (2001, "changed", 2, 5),
        (2002, "removed", 3, None),
        (2003, "added", None, 4),
    ]


def test_backfill_refined_history(ask):
    def make_panel_file(file_id: int, office: str, minute: float, value: float) -> dict:
        return make_file_row(
            file_id, f"{office}/panel.csv", make_panel_csv(("x", LIFE, value)), minute
        )

    files = [
        make_panel_file(1, "a", 0, 60),
        make_panel_file(2, "b", 1, 99),
        make_panel_file(3, "b", 20, 70),
        make_panel_file(4, "a", 25, 65),
    ]
    files += [
        make_file_row(5, "b/panel.csv", None, 45),
        make_file_row(6, "b/panel.csv", "<html>", 61),
    ]
    files += [
        make_file_row(7, "a/panel.csv", "", 100),
        make_panel_file(0, "a", 1000, 65),
    ]
    assert [
        row[2:] for row in ask("backfill_refined_history", extracted_files=files)
    ] == [
        (make_timestamp(0), make_timestamp(20), 60),
        (make_timestamp(20), make_timestamp(80), 70),
        (make_timestamp(80), make_timestamp(100), 65),
        (make_timestamp(1000), None, 65),
    ]


def test_panel_reference_check(ask):
    labels = [
        ("A", "Aland"),
        ("A", "aland"),
        ("A", "aland"),
        ("A", None),
        ("Z", None),
        (None, "Aland"),
        (None, None),
    ]
    panel = [make_panel_row(name, "x", [], country_code=code) for code, name in labels]
    indicators = [{"indicator_code": "x", "indicator_name": "x"}]
    assert ask(
        "panel_reference_check",
        *panel,
        countries=[make_country_row("A", country_name="Aland")],
        indicators=indicators,
    ) == [
        ("country", None, None, "no_code", None, 1),
        ("country", None, "Aland", "no_code", None, 1),
        ("country", "A", None, "no_name", "Aland", 1),
        ("country", "A", "aland", "other_name", "Aland", 2),
        ("country", "Z", None, "unknown_code", None, 1),
    ]


def test_conform_panel_matches_by_code_then_unambiguous_name(spark, tmp_path):
    names_by_code = {"A": "Caf\u00e9", "B": "Twin", "C": "twin", "D": None, "E": " "}
    labels = [
        ("A", "Caf\u00e9"),
        ("A", "Twin"),
        ("Z", "\xa0CAFE\u0301 "),
        ("D", None),
        (None, "Twin"),
        (None, ""),
    ]
    panel = [
        make_panel_row(name, "x", [float(n)], 2000, country_code=code)
        for n, (code, name) in enumerate(labels)
    ]
    conform_panel(
        frame(spark, "raw_panel", [*panel, make_panel_row("A", "y", [6.0], 2000)]),
        frame(
            spark,
            "countries",
            [
                make_country_row(code, country_name=name)
                for code, name in names_by_code.items()
            ],
        ),
        frame(spark, "indicators", [{"indicator_code": "x", "indicator_name": "x"}]),
        str(tmp_path / "panel"),
        str(tmp_path / "quarantine"),
    )
    assert [
        (*row[:5], *row[-2:])
        for row in collect_sorted_rows(spark.read.parquet(str(tmp_path / "panel")))
    ] == [
        ("A", "x", "Caf\u00e9", "x", 2, 3, 2),
        ("D", "x", None, "x", 3, 1, 0),
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("y2000", "reason")
    )
    assert quarantined == [
        (4, "unknown_country"),
        (5, "unknown_country"),
        (6, "unknown_indicator"),
    ]


def test_zero_fill_audit(ask):
    panel = [
        make_constant_panel_row("a", LIFE, 0),
        make_panel_row("b", LIFE, []),
        make_panel_row("c", LIFE, [69.0, 71.0]),
    ]
    panel += [
        make_panel_row("d", LIFE, [69.5]),
        make_constant_panel_row("e", LIFE, 1),
        make_panel_row("e", LIFE, []),
        make_constant_panel_row(None, LIFE, 0),
    ]
    assert ask("zero_fill_audit", *panel) == [
        ("a", LIFE, "true_zero", 10, 0, False),
        ("b", LIFE, "no_data", 0, None, False),
        ("c", LIFE, "gap", 2, 70, True),
        ("d", LIFE, "gap", 1, 69.5, False),
    ]


def test_zone_reconciliation(ask):
    labels = [("a", LIFE)] * 3 + [
        ("b", LIFE),
        (None, LIFE),
        ("a", f"\xa0{LIFE.upper()}"),
        (None, None),
    ]
    assert ask(
        "zone_reconciliation", *(make_panel_row(*pair, []) for pair in labels)
    ) == [
        ("near_miss", 1, 1),
        ("no_country", 1, 0),
        ("no_indicator", 1, 0),
        ("other_indicator", 0, 0),
        ("refined", 2, 2),
        ("repeat", 2, 1),
    ]


def test_indicator_coverage(ask):
    country_series = [("a", [0.0]), ("a", [0.0]), ("b", []), (None, [1.0])]
    panel = [
        make_panel_row(country, "x", values, 2000) for country, values in country_series
    ]
    rows = ask(
        "indicator_coverage",
        *panel,
        indicators=[{"indicator_code": "x"}, {"indicator_code": "y"}],
    )
    assert len(rows) == 50
    assert (rows[0], rows[1], rows[25]) == (
        ("x", 2000, 2, 1, 0.5),
        ("x", 2001, 2, 0, 0),
        ("y", 2000, 0, 0, None),
    )


def test_value_outliers(ask):
    dispersed_values = [-0.5, 9.0, 9.0, 10.0, 10.0, 11.0, 11.0, 20.0]
    series_by_country = {
        "a": dispersed_values,
        "b": [5.0] * 7 + [5.5],
        "too short": [5.0] * 6 + [99.0],
    }
    panel = [
        make_panel_row(country, "x", series)
        for country, series in series_by_country.items()
    ]
    assert ask("value_outliers", *panel) == [
        ("a", "x", 2013, -0.5, 10, 1),
        ("b", "x", 2020, 5.5, 5, 0),
    ]


def test_sex_total_consistency(ask):
    series_by_indicator = {
        FEMALE: [80.0, 80.0, 70.0, None],
        MALE: [70.0, 70.0, 80.0, 70.0],
        LIFE: [80.0, 81.0, 69.0, 99.0],
    }
    assert ask(
        "sex_total_consistency",
        *(make_panel_row("a", *series) for series in series_by_indicator.items()),
    ) == [
        ("a", 2014, 80, 70, 81, "above_both"),
        ("a", 2015, 70, 80, 69, "below_both"),
    ]


def test_country_alias_groups(ask):
    labels = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("c", "2"),
        ("c", None),
        ("d", None),
        (None, "1"),
    ]
    assert ask(
        "country_alias_groups",
        *(make_panel_row(name, "x", [], country_code=code) for name, code in labels),
    ) == [
        ("a", "b", 1, 3, 2),
        ("b", "b", 2, 3, 2),
        ("c", "b", 2, 3, 2),
        ("d", "d", 1, 1, 0),
    ]


def test_distinct_labels(ask):
    names = ["b", "B", "b", "\U0001f600", "\uff21", None]
    assert ask(
        "distinct_labels", *(make_panel_row(name, "x", []) for name in names)
    ) == [
        ("country", "B", 0, 1),
        ("country", "b", 1, 2),
        ("country", "\uff21", 2, 1),
        ("country", "\U0001f600", 3, 1),
        ("indicator", "x", 0, 6),
    ]


def test_gender_gap_by_country(ask):
    means = {"a": (80, 75, 100, 150), "b": (80, None, 0, 10), "c": (80, None, None, 10)}
    indicators = [FEMALE, MALE, STUDY["mortality_female"], STUDY["mortality_male"]]
    panel = [
        (
            make_panel_row(country, indicator, [1.0])
            if value is None
            else make_constant_panel_row(country, indicator, value)
        )
        for country, values in means.items()
        for indicator, value in zip(indicators, values)
    ]
    assert ask("gender_gap_by_country", *panel) == [
        ("a", 5, 50, 1.5),
        ("b", None, 10, None),
    ]


def test_continent_income_cube(ask):
    countries = [
        make_country_row("a", continent="East", income_group="Low"),
        make_country_row("b", continent="East"),
    ]
    panel = [
        make_constant_panel_row("a", LIFE, 60),
        make_constant_panel_row("b", LIFE, 80),
        make_constant_panel_row("unlisted", LIFE, 1),
    ]
    rows = ask("continent_income_cube", *panel, countries=countries)
    assert [row[1:] for row in rows] == [
        ("both", "East", "(unknown)", 1, 80, 80, 80),
        ("both", "East", "Low", 1, 60, 60, 60),
        ("continent", "East", "(all)", 2, 70, 60, 80),
        ("income", "(all)", "(unknown)", 1, 80, 80, 80),
        ("income", "(all)", "Low", 1, 60, 60, 60),
        ("total", "(all)", "(all)", 2, 70, 60, 80),
    ]


def test_weighted_continent_trend(ask):
    values_by_country = {
        "a": (60.0, 3.0),
        "b": (80.0, 1.0),
        "c": (99.0, 0.0),
        "unlisted": (99.0, 5.0),
    }
    panel = [
        make_panel_row(code, name, [value])
        for code in values_by_country
        for name, value in zip((LIFE, POPULATION), values_by_country[code])
    ]
    rows = ask(
        "weighted_continent_trend",
        *panel,
        countries=[make_country_row(code, continent="East") for code in "abc"],
    )
    assert rows == [("East", "(unknown)", LIFE, 2013, 2, 4, 65)]


def test_infant_death_burden(ask):
    panel = [
        make_panel_row(code, INFANT_DEATHS, [deaths])
        for code, deaths in zip("abcdz", [50.0, 25.0, 25.0, 0.0, 9.0])
    ]
    panel += [
        make_panel_row("a", POPULATION, [200_000.0]),
        make_panel_row("b", POPULATION, [0.0]),
    ]
    assert ask(
        "infant_death_burden",
        *panel,
        countries=[make_country_row(code, area_kind="nation") for code in "abcd"],
    ) == [
        ("a", 2013, "nation", 50, 0.5, 0.5, approx(25)),
        ("b", 2013, "nation", 25, 0.25, 1, None),
        ("c", 2013, "nation", 25, 0.25, 1, None),
    ]


def test_country_rankings(ask):
    panel = [
        make_constant_panel_row(country, LIFE, value)
        for country, value in zip("aabcd", [1, 80, 80, 70, 60])
    ]
    assert [
        row[1:]
        for row in ask("country_rankings", *panel, make_panel_row("gap", LIFE, [99.0]))
    ] == [
        ("a", 80, 1, 4, 0.5),
        ("b", 80, 1, 4, 0.5),
        ("c", 70, 3, 4, 0.25),
        ("d", 60, 4, 4, 0),
    ]


def test_life_expectancy_correlates(ask):
    value_fns = {
        LIFE: lambda n: n,
        "falling": lambda n: -(n**3),
        "flat": lambda n: 1,
        "halves": lambda n: n // 5,
    }
    panel = [
        make_constant_panel_row(f"c{n}", name, value_fn(n))
        for n in range(10)
        for name, value_fn in value_fns.items()
    ]
    rows = ask(
        "life_expectancy_correlates",
        *panel,
        *(make_constant_panel_row(f"c{n}", "too few", n) for n in range(9)),
    )
    assert rows == [
        ("falling", 10, approx(-1)),
        ("flat", 10, None),
        ("halves", 10, approx(2.5 / 8.25**0.5)),
    ]


def test_latest_available_values(ask):
    panel = [
        make_panel_row("a", "x", [5.0, 0.0]),
        make_panel_row("b", "x", [1.0], 2024),
        make_panel_row("b", "x", [2.0], 2024),
    ]
    rows = ask(
        "latest_available_values",
        *panel,
        make_panel_row("c", "x", []),
        make_panel_row(None, "y", [1.0], 2024),
    )
    assert rows == [("a", "x", 2014, 0, 10), ("b", "x", 2024, 2, 0)]


def test_year_over_year_change(ask):
    rows = ask(
        "year_over_year_change", make_panel_row("a", LIFE, [-4.0, 0.0, 3.0, None, 9.0])
    )
    assert [row[2:] for row in rows] == [(2014, 0, 4, 1), (2015, 3, 3, None)]


def test_rolling_decade_means(ask):
    rows = ask(
        "rolling_decade_means",
        make_panel_row("a", LIFE, list(map(float, range(1, 12))), 2000),
    )
    incomplete_windows = [(year, 0, False) for year in range(2011, 2025)]
    assert [row[2:] for row in rows] == [
        (2009, 5.5, True),
        (2010, 6.5, True),
        *incomplete_windows,
    ]


def test_interpolate_gaps(ask):
    rows = ask(
        "interpolate_gaps",
        make_panel_row("a", "x", [None, 10.0, None, None, 4.0, 5.0, None]),
    )
    assert [row[2:] for row in rows] == [
        (2015, 2014, 2017, approx(8)),
        (2016, 2014, 2017, approx(6)),
    ]


def test_series_trends(ask):
    series_by_country = {
        "bent": [0.0, 2.0, 1.0],
        "flat": [0.1, 0.1, 0.1],
        "gap": [1.0, None, 5.0],
        "single": [1.0],
    }
    assert ask(
        "series_trends",
        *(
            make_panel_row(country, "x", series)
            for country, series in series_by_country.items()
        ),
    ) == [
        ("bent", "x", 3, True, approx(0.5), approx(0.25)),
        ("flat", "x", 3, False, 0, None),
        ("gap", "x", 2, True, approx(2), approx(1)),
    ]


def test_low_life_spells(ask):
    assert ask(
        "low_life_spells",
        make_panel_row("a", LIFE, [69.0, 60.0, 70.0, 65.0, None, 69.9], 2019),
    ) == [
        ("a", 2019, 2020, 60, "reached_70"),
        ("a", 2022, 2022, 65, "no_data"),
        ("a", 2024, 2024, 69.9, "no_data"),
    ]


@pytest.mark.parametrize("threshold, countries", [(70, ["a"]), (70.1, ["a", "b"])])
def test_low_life_expectancy_query(ask, threshold, countries):
    panel = [
        make_constant_panel_row("a", LIFE, 69.99),
        make_constant_panel_row("b", LIFE, 70),
        make_constant_panel_row("c", LIFE, 70.1),
    ]
    assert [
        row[0]
        for row in ask(
            "low_life_expectancy_query", *panel, options={"threshold": threshold}
        )
    ] == countries


def test_revision_history(ask):
    revision_specs = [
        (9, 1.0, 0),
        (2, 7.0, 10),
        (3, 1.0, 10),
        (4, None, 20),
        (4, None, 20),
        (5, None, 30),
        (6, 1.0, 40),
    ]
    revisions = [
        make_revision_row(revision_id, ("a", "x", 1990), value, minute)
        for revision_id, value, minute in revision_specs
    ]
    rows = ask(
        "revision_history",
        cell_revisions=[*revisions, make_revision_row(7, ("a", None, 1990), 1.0, 0)],
    )
    assert [row[3:] for row in rows] == [
        (1, 9, 1, make_timestamp(0), make_timestamp(20)),
        (2, 4, None, make_timestamp(20), make_timestamp(40)),
        (3, 6, 1, make_timestamp(40), None),
    ]


def test_panel_to_observations(ask):
    panel = [
        make_panel_row("a", "x", [0.0, -1.0, None]),
        make_panel_row("a", "x", [0.0, -2.0]),
        make_panel_row(None, "x", [1.0]),
    ]
    assert ask("panel_to_observations", *panel) == [
        ("a", "x", 2013, 0, 2, False),
        ("a", "x", 2014, -1, 2, True),
    ]


def test_row_mean_variants(ask):
    panel = [
        make_panel_row(None, None, []),
        make_panel_row("a", "x", [1.0] * 10 + [12.0]),
        make_panel_row("b", "x", [1.0, None, 2.0]),
    ]
    assert ask("row_mean_variants", *panel, make_constant_panel_row("c", "x", 3)) == [
        (None, None, 0, 0, 0, None),
        ("a", "x", 10, 1, 2, 1),
        ("b", "x", 2, 0, 0, 1.5),
        ("c", "x", 10, 3, 0, 3),
    ]


def test_chart_downsample(ask):
    rows = ask(
        "chart_downsample",
        *(make_constant_panel_row(f"{n:03}", LIFE, n) for n in range(300)),
    )
    assert len(rows) == 6 * 200 and rows[0] == (
        measure_name(FEMALE),
        0,
        "000",
        2,
        None,
        None,
        None,
    )
    life_buckets = [row[1:] for row in rows if row[0] == measure_name(LIFE)]
    assert [*life_buckets[:2], life_buckets[-1]] == [
        (0, "000", 2, 0, 1, 0.5),
        (1, "002", 1, 2, 2, 2),
        (199, "299", 1, 299, 299, 299),
    ]


def test_measure_variation(ask):
    panel = [
        make_constant_panel_row("a", FEMALE, 5),
        make_constant_panel_row("b", FEMALE, 5),
        make_constant_panel_row("a", MALE, 5),
        make_panel_row("b", MALE, [5.0]),
    ]
    rows = ask("measure_variation", *panel)
    assert [row[1:] for row in rows] == [
        (2, 0, 1, False),
        (2, 1, 2, True),
        *[(0, 0, 0, False)] * 4,
    ]


def test_measure_json_response(ask):
    measure = measure_name(LIFE)
    assert ask(
        "measure_json_response",
        make_constant_panel_row('"\u00c5" ', LIFE, 70.5),
        make_constant_panel_row("b", MALE, 1),
    ) == [
        ('"\u00c5" ', measure, 70.5, f'{{"Country":"\\"\u00c5\\" ","{measure}":70.5}}'),
        ("b", measure, None, f'{{"Country":"b","{measure}":null}}'),
    ]
    for requested_name, expected_error in (
        ("", MeasureRequiredError),
        ("country", KeyNotAMeasureError),
        ("height", MeasureNotFound),
    ):
        with pytest.raises(expected_error):
            ask("measure_json_response", options={"name": requested_name})


def test_stream_revision_windows(ask):
    revision_specs = [
        (1, "x", 1.0, 0, 20),
        (2, "x", None, 19.9, 40),
        (2, "x", None, 19.9, 40),
        (3, "x", 1.0, 20, 9000),
    ]
    revisions = [
        make_revision_row(revision_id, ("a", code, 2015), *rest)
        for revision_id, code, *rest in revision_specs
    ]
    revisions.append(make_revision_row(4, (), 1.0, 5, 5))
    indicators = [{"indicator_code": "x", "topic": "Health"}]
    assert ask(
        "stream_revision_windows", cell_revisions=revisions, indicators=indicators
    ) == [
        (make_timestamp(0), "(unknown)", 1, 0, 0),
        (make_timestamp(0), "Health", 2, 1, 1),
        (make_timestamp(20), "Health", 1, 0, 1),
    ]


def test_stream_request_outcomes(ask):
    column_param = f"\t{measure_name(LIFE).upper()}\xa0"
    requests = [
        make_request_row(1, 0, column_param, 7),
        make_request_row(1, 0, column_param, 7),
        make_request_row(2, 1, column_param),
        make_request_row(9, 59.9, column_param, 7),
    ]
    requests += [
        make_request_row(3, 60, ""),
        make_request_row(4, 60, " ", 7),
        make_request_row(5, 60, "COUNTRY"),
        make_request_row(6, 0, route="/"),
    ]
    assert ask("stream_request_outcomes", measure_requests=requests) == [
        (make_timestamp(0), measure_name(LIFE), 3, 1),
        (make_timestamp(60), "key_column", 1, 0),
        (make_timestamp(60), "missing", 1, 0),
        (make_timestamp(60), "not_found", 1, 1),
    ]
