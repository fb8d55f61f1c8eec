"""Schemas and readers for the six input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelmart.study import year_columns

SCHEMAS = {
    "raw_panel": "country_name string, country_code string, indicator_name string, indicator_code string, "
    + ", ".join(f"{column} double" for column in year_columns()),
    "extracted_files": "file_id bigint, download_id bigint, fetched_at timestamp_ntz, rel_path string, "
    "file_text string",
    "cell_revisions": "revision_id bigint, country_code string, indicator_code string, obs_year int, "
    "new_value double, published_at timestamp_ntz, received_at timestamp_ntz",
    "measure_requests": "request_id bigint, requested_at timestamp_ntz, caller_id bigint, route string, "
    "column_param string",
    "countries": "country_code string, country_name string, area_kind string, parent_code string, "
    "continent string, income_group string, special_notes string",
    "indicators": "indicator_code string, indicator_name string, topic string, unit_name string, "
    "long_definition string",
}


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet files with an input table's schema. An explicit schema avoids a Spark job to read the footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return read_with_table_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format panel: label columns followed by one column per year. It has no primary key."""
    return read_table(spark, data_dir, "raw_panel")
