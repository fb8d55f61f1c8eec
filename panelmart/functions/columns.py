"""Helpers for quoting identifiers and building column expressions."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Return an `array<string>` literal that keeps its type even when empty."""
    return lit(list(values)).cast("array<string>")


def moment(time: datetime) -> Column:
    """Return a `timestamp_ntz` literal to match the tables. Plain `lit` would apply the local time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so downstream filters do not re-evaluate it. Use at most once per select.

    Predicate pushdown inlines a projected expression into the filter once per reference, which
    multiplies the cost of splitting a file or sorting an array. Spark cannot push a filter on a
    generator's output below the generator, so the expression is passed through `explode`.
    """
    return explode(array(expr))
