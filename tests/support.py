"""Helpers for building small test tables and comparing results."""

import csv
import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelmart.sources.tables import SCHEMAS
from panelmart.study import DECADE, year_columns

BASE_TIMESTAMP = datetime(2025, 3, 1)
LABEL_COLUMNS = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def make_panel_row(
    country, indicator, values: Sequence, first_year: int = DECADE[0], **overrides
) -> dict:
    """Build a panel row. Country and indicator codes default to the corresponding names."""
    defaults = {
        "country_name": country,
        "country_code": country,
        "indicator_name": indicator,
        "indicator_code": indicator,
    }
    return (
        defaults
        | overrides
        | {f"y{first_year + offset}": value for offset, value in enumerate(values)}
    )


def make_file_row(
    file_id: int,
    rel_path: str,
    text: str | None,
    minute: float = 0,
    download_id: int = 0,
) -> dict:
    return {
        "file_id": file_id,
        "download_id": download_id,
        "fetched_at": make_timestamp(minute),
        "rel_path": rel_path,
        "file_text": text,
    }


def make_revision_row(
    revision_id: int,
    cell_key: tuple,
    value: float | None,
    published: float,
    received: float = 0,
) -> dict:
    return dict(zip(("country_code", "indicator_code", "obs_year"), cell_key)) | {
        "revision_id": revision_id,
        "new_value": value,
        "published_at": make_timestamp(published),
        "received_at": make_timestamp(received),
    }


def make_csv_text(records: Iterable[Sequence], **csv_options) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n"} | csv_options).writerows(records)
    return buffer.getvalue()


def make_panel_csv(
    *series: tuple[str, str, float], years: range = range(2013, 2025)
) -> str:
    """Build panel CSV text with one row per (country, indicator, value), repeating the value for every year."""
    records = [
        [country, "C", indicator, "I", *[value] * len(years)]
        for country, indicator, value in series
    ]
    return make_csv_text([[*LABEL_COLUMNS, *years], *records])


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_pandas(data_dir: str, table_name: str = "raw_panel") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_series(data_dir: str, country: str = "country_name") -> pd.DataFrame:
    """Return the maximum value per year, indexed by country and indicator name."""
    return (
        read_pandas(data_dir).groupby([country, "indicator_name"])[year_columns()].max()
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def capture_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Return the formatted query plan without printing it, so it can also be captured on a streaming thread."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only doubles allow for rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + double_cols])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in double_cols:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )
