"""Tests for CSV parsing and header validation, checked against Python's csv module and hand-written cases."""

import csv
from collections.abc import Callable
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from panelmart.functions import csv as dialect
from panelmart.operators import panel_files
from panelmart.study import LIFE_TOTAL
from tests.support import (
    LABEL_COLUMNS,
    make_csv_text,
    make_file_row,
    frame,
    make_panel_csv,
    collect_sorted_rows,
)


def evaluate(spark, column_fn: Callable[[Column], Column], texts: list[str]) -> list:
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        value
        for _, value in sorted(df.select("place", column_fn(df["text"])).collect())
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text('a ,"\\\u00e9', min_size=1, max_size=12), min_size=200, max_size=200
    )
)
def test_split_fields_matches_python_csv_reader(spark, lines):
    expected = [[field or None for field in next(csv.reader([line]))] for line in lines]
    assert evaluate(spark, dialect.split_fields, lines) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_field_is_one_of_matches_regardless_of_quoting(spark, quoting):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"', repeat=length)
    ]
    allowed_values = texts[1::2]
    records = [
        [first, "x", third, *rest]
        for first in ("", 'a,"')
        for third in texts
        for rest in ([], ["a"])
    ]
    lines = make_csv_text(records, quoting=quoting).splitlines() + [
        "a",
        "a,a",
        *(f',,"{text}' for text in ("a", ",", " ")),
    ]
    expected = [
        [*next(csv.reader([line])), None, None][2] in allowed_values for line in lines
    ]
    assert (
        evaluate(
            spark, lambda line: dialect.field_is_one_of(line, 2, allowed_values), lines
        )
        == expected
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("a,\r\n\ufeff", max_size=8), min_size=200, max_size=200))
def test_header_is_first_non_empty_line(spark, texts):
    def parse_header(text: str) -> list | None:
        lines = text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        return next(
            ([field or None for field in line.split(",")] for line in lines if line),
            None,
        )

    assert evaluate(spark, dialect.header_fields, texts) == list(
        map(parse_header, texts)
    )


def test_finds_header_after_many_empty_lines(spark):
    assert evaluate(spark, dialect.header_fields, ["\r\n" * 200_000 + "a,b\r\nc"]) == [
        ["a", "b"]
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a"b,' * 200_000
    assert evaluate(
        spark, dialect.split_fields, [make_csv_text([[field, "end"]]).strip()]
    ) == [[field, "end"]]


def test_only_plain_decimals_parse_as_numbers(spark):
    valid_numbers = {"1": 1.0, "-2.50": -2.5, "1E-2": 0.01, "007": 7.0}
    invalid_numbers = [
        "..",
        "n/a",
        "1,204.5",
        " 1",
        "1 ",
        "+1",
        ".5",
        "1.",
        "1d",
        "NaN",
        "Infinity",
        "0x1",
        "1\r",
        "\u0661",
    ]
    fields = [*valid_numbers, *invalid_numbers]
    expected = [*valid_numbers.values()] + [None] * len(invalid_numbers)
    assert evaluate(spark, dialect.to_number, fields) == expected
    raw_fields = [
        template.format(field)
        for template in ("{}", '"{}"', '"{}', '{}"', '"{}"""')
        for field in fields
    ]
    assert evaluate(spark, dialect.raw_to_number, raw_fields) == expected * 3 + [
        None
    ] * 2 * len(fields)


def test_inferred_types_widen_at_32_and_64_bit_limits(spark):
    fields = [
        str(2**31 - 1),
        str(-(2**31)),
        str(2**31),
        str(2**63 - 1),
        str(2**63),
        "1.0",
        "1e3",
        "x",
    ]
    inferred_types = [
        dialect.FIELD_TYPES[rank] for rank in evaluate(spark, dialect.type_rank, fields)
    ]
    assert inferred_types == [
        "int",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
        "string",
    ]


def test_check_headers_reports_validation_status(spark):
    years = list(range(2013, 2025))
    text_by_expected_result = {
        ("unreadable", None, None): None,
        ("empty", 0, 0): "\ufeff\r\n\n",
        ("wrong_labels", 16, 0): make_csv_text([[*LABEL_COLUMNS[::-1], *years]]),
        ("too_few_columns", 15, 0): make_csv_text([[*LABEL_COLUMNS[:3], *years]]),
        ("not_years", 16, 0): make_csv_text([[*LABEL_COLUMNS, "", *years[1:]]]),
        ("year_gap", 16, 0): make_csv_text([[*LABEL_COLUMNS, 2012, *years[1:]]]),
        ("other_years", 17, 0): make_csv_text([[*LABEL_COLUMNS, *years, 2025]]),
        ("no_records", 16, 0): make_csv_text([[*LABEL_COLUMNS, *years], []]),
        ("ok", 16, 2): "\ufeff\n"
        + make_csv_text([[*LABEL_COLUMNS, *years[:-1], ""], [" "], [], ["x"]]),
    }
    file_rows = [
        make_file_row(file_id, "a/panel.csv", text)
        for file_id, text in enumerate(text_by_expected_result.values())
    ]
    result_df = panel_files.check_headers(frame(spark, "extracted_files", file_rows))
    assert [row[2:] for row in collect_sorted_rows(result_df)] == list(
        text_by_expected_result
    )


def test_clean_files_does_not_require_indicator_code_column(spark):
    csv_text = make_csv_text(
        [[*LABEL_COLUMNS[:3], *range(2013, 2025)], ["a", "A", LIFE_TOTAL, *range(12)]]
    )
    files_df = frame(
        spark, "extracted_files", [make_file_row(1, "a/panel.csv", csv_text)]
    )
    assert collect_sorted_rows(panel_files.clean_files(files_df, ["file_id"])) == [
        (1, "a", LIFE_TOTAL, *range(11))
    ]


@pytest.mark.parametrize(
    "n_records", [panel_files.LINES_PER_PIECE - 3, 8 * panel_files.LINES_PER_PIECE]
)
def test_large_file_preserves_line_numbers(spark, n_records):
    csv_text = "\n" + make_panel_csv(
        *((f"line {i + 3}", LIFE_TOTAL, 1) for i in range(n_records))
    )
    union_df = panel_files.union_by_year(
        frame(spark, "extracted_files", [make_file_row(1, "a/panel.csv", csv_text)])
    )
    actual = collect_sorted_rows(
        union_df.where("obs_year = 2013").select("line_no", "country_name")
    )
    assert actual == [
        (line_no, f"line {line_no}") for line_no in range(3, n_records + 3)
    ]


def test_large_file_is_parsed_across_multiple_partitions(spark):
    csv_text = make_panel_csv(
        *[("a", LIFE_TOTAL, 1)] * 20 * panel_files.LINES_PER_PIECE
    )
    records_df = panel_files.clean_files(
        frame(spark, "extracted_files", [make_file_row(1, "a/panel.csv", csv_text)]),
        ["file_id"],
    )
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 2
