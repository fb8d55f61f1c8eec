"""Column expressions for parsing the CSV dialect of source panel files.

A leading byte order mark is ignored. Lines end in LF or CRLF, empty lines are skipped and the first
non-empty line is the header. Fields may be double-quoted, with embedded quotes escaped by doubling;
an unclosed quote runs to the end of the line. Empty fields are null.

Spark's CSV reader applies one schema to all files and silently pads or truncates records. Here each
file has its own columns and the field count matters, so lines are split into arrays instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    exists,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from panelmart.study import COUNTRY_HEADER, INDICATOR_HEADER, TRUSTED_YEARS

# A record usually starts with four label fields. Cleaning needs only those up to the indicator name.
LABEL_FIELDS = 4
REQUIRED_LABEL_FIELDS = 3
COUNTRY_FIELD = 0
INDICATOR_FIELD = 2

# Ordered from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+)?+[^,]*+'
# Within a quoted field, matches an escaped quote, or the closing quote and any trailing text.
_INNER_QUOTE = r'(?s)"("|.*+)'
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"^-?[0-9]++\z"
_YEAR = r"^[0-9]{4}\z"
_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE = rf"^{_BYTE_ORDER_MARK}?(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def split_lines(text: Column) -> Column:
    """Split file contents into lines, removing line endings and keeping empty lines."""
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def header_fields(text: Column) -> Column:
    """Return a file's header fields, or null if it has no header, without splitting the other lines."""
    return split_fields(nullif(regexp_extract(text, _FIRST_LINE, 1), lit("")))


def split_raw_fields(line: Column) -> Column:
    """Split a line into an array of raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))


def unquoted(raw_field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    return (
        when(raw_field.isin("", '"', '""'), None)
        .when(~raw_field.startswith('"'), raw_field)
        # Fast path: nearly all fields have at most two quotes and need no regex.
        .when(
            substring_index(raw_field, '"', 3) == raw_field,
            replace(raw_field, lit('"')),
        )
        .otherwise(regexp_replace(substr(raw_field, lit(2)), _INNER_QUOTE, "$1"))
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields."""
    return transform(split_raw_fields(line), unquoted)


def field_is_one_of(line: Column, index: int, values: Iterable[str]) -> Column:
    """Check whether the field at `index` matches any of `values`: unquoted, quoted or with an unclosed quote."""
    variants = []
    for text in values:
        open_quoted = '"' + text.replace('"', '""')
        variants += (
            [open_quoted, open_quoted + '"']
            if text.startswith('"')
            else [text, open_quoted, open_quoted + '"']
        )
    return regexp_extract(line, f"^(?:{_FIELD},){{{index}}}({_FIELD})", 1).isin(
        variants
    )


def is_number(field: Column) -> Column:
    """Check whether the entire field is a plain decimal number with an optional exponent."""
    return field.rlike(rf"^{_NUMBER}\z")


def to_number(field: Column) -> Column:
    """Parse a field as a double. Non-numeric values such as `..` or `1,204.5` become null."""
    return when(is_number(field), field.try_cast("double"))


def raw_to_number(raw_field: Column) -> Column:
    """Parse a raw field like `to_number`. This is much cheaper than unquoting it first."""
    is_numeric = raw_field.rlike(rf'^(?:{_NUMBER}|"{_NUMBER}"?)\z')
    return when(is_numeric, replace(raw_field, lit('"')).try_cast("double"))


def to_year(field: Column) -> Column:
    """Parse a header field as a year, returning null unless it is exactly four digits."""
    return when(field.rlike(_YEAR), field.try_cast("int"))


def type_rank(field: Column) -> Column:
    """Return the `FIELD_TYPES` index of the narrowest type that fits the field, or null for a null field."""
    rank = FIELD_TYPES.index
    return (
        when(field.isNull(), None)
        .when(~is_number(field), rank("string"))
        .when(
            ~field.rlike(_INTEGER) | field.try_cast("bigint").isNull(), rank("double")
        )
        .when(field.try_cast("int").isNull(), rank("bigint"))
        .otherwise(rank("int"))
    )


def has_labels(header: Column) -> Column:
    """Check whether a header has the country name first and the indicator name third."""
    country = get(header, COUNTRY_FIELD)
    indicator = get(header, INDICATOR_FIELD)
    return country.eqNullSafe(COUNTRY_HEADER) & indicator.eqNullSafe(INDICATOR_HEADER)


def year_window_start(header: Column, n_years: int = len(TRUSTED_YEARS)) -> Column:
    """Return the start index of the `n_years` fields immediately before the header's last field."""
    return size(header) - (n_years + 1)


def validate_header(
    header: Column, years: range = TRUSTED_YEARS, n_labels: int = REQUIRED_LABEL_FIELDS
) -> Column:
    """Return 'ok' if both name columns and `years` are in the expected positions, else the first failure reason.

    At least `n_labels` fields must precede the year columns.
    """
    start = year_window_start(header, len(years))
    header_years = transform(F.slice(header, start + 1, len(years)), to_year)
    first_year = to_year(get(header, start))
    return (
        when(header.isNull(), "empty")
        .when(~has_labels(header), "wrong_labels")
        .when(start < n_labels, "too_few_columns")
        .when(exists(header_years, lambda year: year.isNull()), "not_years")
        .when(
            header_years != sequence(first_year, first_year + (len(years) - 1)),
            "year_gap",
        )
        .when(first_year != years[0], "other_years")
        .otherwise("ok")
    )
