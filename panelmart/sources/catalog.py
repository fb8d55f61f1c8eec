"""Register and query the refined zone as an external SQL table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmart.errors import SchemaMismatchError, TableConflictError
from panelmart.functions.columns import quoted
from panelmart.sources.storage import Storage
from panelmart.sources.zones import read_refined
from panelmart.study import (
    LIFE_TOTAL,
    LOW_LIFE_EXPECTANCY,
    STUDY_INDICATORS,
    measure_name,
)

# Escape dollar signs to prevent ${variable} substitution in paths.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def publish_refined(
    spark: SparkSession,
    refined_path: str,
    database: str,
    table: str,
    indicators: Sequence[str] = STUDY_INDICATORS,
    database_location: str | None = None,
) -> str:
    """Register an external table over the refined zone and return its qualified name.

    No data is copied, and dropping the table leaves the zone's files intact. The schema is validated
    first because Parquet reads return nulls for an unknown column instead of raising an error.
    """
    expected_types = {"country": "string"} | {
        measure_name(indicator): "float" for indicator in sorted(indicators)
    }
    actual_types = dict(read_refined(spark, refined_path).dtypes)
    if _lowercase_keys(expected_types) != _lowercase_keys(actual_types):
        raise SchemaMismatchError(
            f"the table declares {expected_types}, but {refined_path} stores {actual_types}"
        )

    location_clause = (
        _location_clause(spark, database_location) if database_location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
    qualified_name = f"{quoted(database)}.{quoted(table)}"
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise TableConflictError(
                f"{qualified_name} exists and is not an external table"
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    columns_ddl = ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in expected_types.items()
    )
    spark.sql(
        f"CREATE EXTERNAL TABLE {qualified_name} ({columns_ddl}) USING PARQUET {_location_clause(spark, refined_path)}"
    )
    return qualified_name


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION '{Storage(spark, path).location.translate(_STRING_ESCAPES)}'"


def _lowercase_keys(column_types: dict[str, str]) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in column_types.items()}


def countries_below(
    spark: SparkSession,
    table: str,
    measure: str = measure_name(LIFE_TOTAL),
    threshold: float = LOW_LIFE_EXPECTANCY,
) -> DataFrame:
    """Return the countries in a published table whose `measure` column (case-insensitive) is below the threshold.

    Values are compared as 32-bit floats, so a mean of 70.1 is not below a threshold of 70.1.
    A mean that was zero-filled because of a missing year is also below any positive threshold.
    """
    spark.catalog.refreshTable(table)
    return spark.sql(
        "SELECT country, IDENTIFIER(:measure) FROM IDENTIFIER(:table) WHERE IDENTIFIER(:measure) < float(:limit)",
        args={"table": table, "measure": quoted(measure), "limit": float(threshold)},
    )
