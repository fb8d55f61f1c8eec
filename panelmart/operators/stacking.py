"""Helpers for unpivoting wide DataFrames with arbitrary column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, get, posexplode

from panelmart.functions.columns import string_array


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    data_type: str,
) -> DataFrame:
    """Unpivot to long format: `id_columns` plus each value column's index (`place`), `name` and `value`.

    Unlike `unpivot`, the plan stays a single small projection for hundreds of columns. Columns are selected
    by position, so their names may contain any character and may differ only in case.
    """
    aliases = {name: f"_{index}" for index, name in enumerate(value_columns)}
    renamed = df.toDF(*(aliases.get(name, name) for name in df.columns))
    typed = renamed.selectExpr(
        *id_columns,
        *(f"cast({alias} AS {data_type}) AS {alias}" for alias in aliases.values()),
    )
    values = array(*aliases.values()).cast(f"array<{data_type}>")
    unpivoted = typed.select(*id_columns, posexplode(values).alias("place", "value"))
    return unpivoted.withColumn("name", get(string_array(value_columns), "place"))


def indexed_names(spark: SparkSession, names: Sequence[str], column: str) -> DataFrame:
    """Create a DataFrame of names, each with its zero-based index in `place`."""
    return spark.tvf.posexplode(string_array(names)).toDF("place", column)
