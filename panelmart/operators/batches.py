"""Split a stored log into batches that simulate incremental arrival."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelmart.functions.columns import moment


def split_into_batches(
    df: DataFrame, arrival: Column, n_batches: int = 3
) -> list[DataFrame]:
    """Split all rows into ordered batches over equal-width ranges of `arrival`, a non-null integer or timestamp."""
    cutoff_filters = [
        lit(False),
        *(
            arrival <= boundary
            for boundary in _batch_boundaries(df, arrival, n_batches)
        ),
        lit(True),
    ]
    return [
        df.where(current & ~previous) for previous, current in pairwise(cutoff_filters)
    ]


def batch_number(df: DataFrame, arrival: Column, n_batches: int = 3) -> Column:
    """Return each row's zero-based batch index, consistent with `split_into_batches`."""
    return sum(
        (
            (arrival > boundary).cast("int")
            for boundary in _batch_boundaries(df, arrival, n_batches)
        ),
        lit(0),
    )


def _batch_boundaries(df: DataFrame, arrival: Column, n_batches: int) -> list[Column]:
    start, end = df.agg(F.min(arrival), F.max(arrival)).first()
    if start is None:
        return []
    to_literal = moment if isinstance(start, datetime) else lit
    return [
        to_literal(start + (end - start) * batch // n_batches)
        for batch in range(1, n_batches)
    ]
