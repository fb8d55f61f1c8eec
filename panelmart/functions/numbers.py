"""Numeric expressions for scalars and for short arrays that each hold one series."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    covar_pop,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    stddev_pop,
    transform,
    try_divide,
    when,
)


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    # Bind the array to a lambda argument so it is sorted once, however often `median_of_sorted` references it.
    return transform(array(sort_array(values)), median_of_sorted)[0]


def growth_rate(previous: Column, current: Column) -> Column:
    """Return the change relative to the absolute value of `previous`, or null if `previous` is 0."""
    return try_divide(current - previous, F.abs(previous))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return greatest(lit(float(low)), least(lit(float(high)), value))


def has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate that checks for more than one distinct value without a distinct count."""
    return coalesce(F.min(column) < F.max(column), lit(False))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation aggregate of two non-null columns, or null if either is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
