"""Read and write CSV and JSON files for tools that do not support Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_wide_csv(
    spark: SparkSession, path: str, infer_types: bool = True, n_labels: int = 0
) -> DataFrame:
    """Read CSV files that share a header. Schema inference takes an extra pass; without it, all columns are strings.

    The first `n_labels` columns are read as strings even if they look numeric. Columns that Spark infers
    as decimal, such as those with values like 1.2345678E7, are read as double.
    """
    inferred_schema = spark.read.csv(
        path, inferSchema=infer_types, **_CSV_OPTIONS
    ).schema
    schema = StructType()
    for index, field in enumerate(inferred_schema):
        is_decimal = isinstance(field.dataType, DecimalType)
        schema.add(
            field.name,
            (
                "string"
                if index < n_labels
                else "double" if is_decimal else field.dataType
            ),
        )
    return spark.read.csv(path, schema, **_CSV_OPTIONS)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV export. `single_file` writes from one task, so use it only for small tables."""
    if single_file:
        df = df.repartition(1)
    df.write.csv(path, mode="overwrite", lineSep="\n", **_CSV_OPTIONS)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a `write_csv` export, preserving line breaks and surrounding whitespace. Empty strings become null."""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_json_records(records_df: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines export of `json_record`, partitioned by `requested_data_column`."""
    (
        records_df.select("json_record", "requested_data_column")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("requested_data_column")
        .text(path)
    )


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by `write_json_records`."""
    records_df = spark.read.schema("json_record string").text(path)
    # An empty export has no partition directories, so the partition column cannot be discovered.
    measure_expr = (
        "requested_data_column"
        if "requested_data_column" in records_df.columns
        else "NULL"
    )
    return records_df.selectExpr(
        "json_record", f"string({measure_expr}) AS requested_data_column"
    )
