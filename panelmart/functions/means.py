"""Row-wise means across a panel's year columns.

Values are summed left to right in double precision and the mean is then cast to a 32-bit float,
so every job computes the same mean for a given row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from panelmart.study import DECADE, year_columns


def complete_mean(years: range = DECADE) -> Column:
    """Return the mean of the year columns, or null if any is null."""
    return (expr(" + ".join(year_columns(years))) / len(years)).cast("float")


def zero_filled_mean(years: range = DECADE) -> Column:
    """Return the mean of the year columns, or 0 if any is null. This is the refined zone's default."""
    return coalesce(complete_mean(years), lit(0).cast("float"))


def count_present(years: range = DECADE) -> Column:
    """Count the non-null year values."""
    return expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in year_columns(years))
    )


def sum_present(years: range = DECADE) -> Column:
    """Sum the non-null year values."""
    return expr(" + ".join(f"coalesce({column}, 0D)" for column in year_columns(years)))


def present_mean(years: range = DECADE) -> Column:
    """Return the mean of the non-null year values, or null if all are null."""
    return try_divide(sum_present(years), count_present(years)).cast("float")
