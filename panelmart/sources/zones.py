"""Readers and writers for the trusted and refined zones: plain Parquet directories overwritten on each run."""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from panelmart.errors import (
    SchemaMismatchError,
    EmptyZoneError,
    MissingColumnError,
    ZoneMissing,
    UnreadableZoneError,
)
from panelmart.scratch import empty_dataframe, with_observation
from panelmart.session import settings
from panelmart.sources.storage import Storage
from panelmart.study import (
    NAME_KEYS,
    COUNTRY_HEADER,
    COUNTRY_KEY,
    INDICATOR_HEADER,
    year_columns,
)

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# By default a task sorts all its rows by partition before writing, and spills when they exceed its memory.
# Concurrent writers instead keep one file open per partition and buffer one small row group for each.
# Spark falls back to sorting the remaining rows when a task has more partitions than this limit.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": 32,
    "parquet.block.size": 8 << 20,
}


def write_zone(df: DataFrame, path: str) -> int:
    """Overwrite a Parquet directory and return the number of rows written."""
    df, observation = with_observation(df, n_rows=count("*"))
    _replace(df, path)
    return observation.get["n_rows"]


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet directory, including all existing partitions, and return the stored table."""
    _replace(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def append_new_keys(df: DataFrame, path: str, key: str) -> None:
    """Append one row for each `key` not already in a Parquet directory. This operation is idempotent."""
    existing_df = read_or_empty(df.sparkSession, path, df.select(key).schema.toDDL())
    df.dropDuplicates([key]).join(existing_df, key, "anti").select(
        df.columns
    ).write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if the directory does not exist yet."""
    if Storage(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, StructType.fromDDL(schema))


def case_sensitivity_for(
    spark: SparkSession, names: Sequence[str]
) -> AbstractContextManager:
    """Return a context manager that enables case sensitivity if any column names differ only in case."""
    has_case_collision = len({name.lower() for name in names}) < len(set(names))
    return settings(
        spark, {"spark.sql.caseSensitive": "true"} if has_case_collision else {}
    )


def _replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `path`. Existing data stays readable until all new files are staged and ready to move in."""

    def overwrite(output_df: DataFrame, target_path: str, **options: str) -> None:
        writer = output_df.write.options(partitionOverwriteMode="static", **options)
        with settings(
            output_df.sparkSession, _CONCURRENT_WRITER_CONF if partition_by else {}
        ):
            writer.parquet(target_path, "overwrite", list(partition_by) or None)

    storage = Storage(df.sparkSession, path)
    if not storage.exists() or not storage.has_data():
        overwrite(df, path)
        return
    with storage.parent.temporary_folder(".staged") as staging_dir:
        overwrite(df, staging_dir)
        overwrite(
            empty_dataframe(df.sparkSession, df.schema),
            path,
            **{_MARK_SUCCESS: "false"},
        )
        storage.take_from(staging_dir)


def read_zone(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    require_rows: bool = False,
) -> DataFrame:
    """Read a zone, raising a `ZoneLoadError` subclass if it is missing or invalid.

    A directory without data files always raises `EmptyZoneError`. Files with zero rows are a valid
    table unless `require_rows` is set.
    """
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        storage = Storage(spark, path)
        if not storage.exists():
            raise ZoneMissing(f"{path} does not exist") from error
        if not storage.has_data():
            raise EmptyZoneError(f"{path} holds no data files") from error
        raise UnreadableZoneError(f"{path} cannot be read as Parquet") from error
    missing_columns = [column for column in required if column not in df.columns]
    if missing_columns:
        raise MissingColumnError(f"{path} lacks the columns {missing_columns}")
    if require_rows and df.isEmpty():
        raise EmptyZoneError(f"{path} holds no rows")
    return df


def read_trusted(spark: SparkSession, path: str) -> DataFrame:
    """Read the trusted zone using the panel's column names."""
    return from_trusted_layout(
        read_zone(spark, path, [COUNTRY_HEADER, INDICATOR_HEADER])
    )


def read_refined(
    spark: SparkSession, path: str, require_rows: bool = False
) -> DataFrame:
    """Read the refined zone with its stored schema: 'Country' and the measure columns."""
    return read_zone(spark, path, [COUNTRY_KEY], require_rows)


def to_trusted_layout(trusted_df: DataFrame) -> DataFrame:
    """Rename the two labels and the years to 'Country Name', 'Indicator Name', '2013' and so on."""
    return trusted_df.toDF(
        COUNTRY_HEADER, INDICATOR_HEADER, *map(str, trusted_years(trusted_df))
    )


def from_trusted_layout(stored_df: DataFrame) -> DataFrame:
    """Reverse `to_trusted_layout` and cast year columns to double, including those inferred as int or string."""
    panel_df = stored_df.toDF(*NAME_KEYS, *year_columns(trusted_years(stored_df)))
    columns_to_cast = [
        year
        for year, data_type in panel_df.dtypes[len(NAME_KEYS) :]
        if data_type != "double"
    ]
    return panel_df.withColumns(
        {year: col(year).try_cast("double") for year in columns_to_cast}
    )


def trusted_years(trusted_df: DataFrame) -> range:
    """Return a trusted panel's year range in either column layout. Years must be consecutive and ascending."""
    labels = tuple(trusted_df.columns[:2])
    names = trusted_df.columns[2:]
    if labels not in (NAME_KEYS, (COUNTRY_HEADER, INDICATOR_HEADER)):
        raise SchemaMismatchError(
            f"expected the country and indicator names first, found {labels}"
        )
    if not names or not all(re.fullmatch(r"y?[0-9]{4}", name) for name in names):
        raise SchemaMismatchError(
            f"expected year columns after the two names, found {names}"
        )
    actual_years = [int(name[-4:]) for name in names]
    years = range(actual_years[0], actual_years[0] + len(actual_years))
    if actual_years != list(years):
        raise SchemaMismatchError(f"the years {actual_years} are not consecutive")
    return years
