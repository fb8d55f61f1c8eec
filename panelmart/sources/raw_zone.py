"""File I/O for the raw zone, which stores exact copies of delivered files under their relative paths.

Spark's writers generate their own file names, and its file listing skips empty and hidden files. This module
therefore distributes the paths across tasks, which list, copy, write and read the files directly.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from panelmart.errors import ZoneMissing
from panelmart.scratch import materialize_with_metrics
from panelmart.session import task_count
from panelmart.sources.storage import Storage
from panelmart.sources.task_files import (
    FIRST_LINE_TYPE,
    WRITE_RESULT_TYPE,
    DIGEST_TYPE,
    TaskFolder,
)

PIECE_BYTES = 16 << 20


def write_files(files_df: DataFrame, raw_path: str) -> DataFrame:
    """Write the binary `content` of each row to its `rel_path` under `raw_path`.

    Files are written lazily, when the result is evaluated. The result has the input rows with `content` replaced
    by the `WRITE_RESULT_TYPE` fields. Writes are idempotent, so lost or repeated tasks are safe.
    """
    zone = _create_task_folder(files_df.sparkSession, raw_path)
    results_df = _with_computed_column(
        files_df,
        "outcome",
        WRITE_RESULT_TYPE,
        lambda row: zone.store(row["rel_path"], row["content"]),
    )
    return results_df.select("*", "outcome.*").drop("outcome")


def copy_files(files_df: DataFrame, source_path: str, raw_path: str) -> DataFrame:
    """Like `write_files`, but copy files of any size from `source_path`, skipping those already in `raw_path`."""
    source = _get_task_folder(files_df.sparkSession, source_path)
    zone = _create_task_folder(files_df.sparkSession, raw_path)
    results_df = _with_computed_column(
        _repartition_by_path(files_df),
        "outcome",
        WRITE_RESULT_TYPE,
        lambda row: zone.copy_from(source, row["rel_path"]),
    )
    return results_df.select("*", "outcome.*").drop("outcome")


def inspect_files(files_df: DataFrame, raw_path: str) -> DataFrame:
    """Add a `found` struct with the `n_bytes` and `sha256` of each `rel_path` under `raw_path`, or null if missing."""
    zone = _create_task_folder(files_df.sparkSession, raw_path)
    return _with_computed_column(
        _repartition_by_path(files_df),
        "found",
        DIGEST_TYPE,
        lambda row: zone.receipt(row["rel_path"]),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `rel_path` of every file under a directory, using a distributed breadth-first listing."""
    root = _get_task_folder(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(root.entries, batch["rel_path"].to_pylist())

    def list_recursively(folders_df: DataFrame) -> DataFrame:
        listing_df = folders_df.mapInArrow(
            list_entries, "rel_path string, is_file boolean"
        )
        entries_df, metrics = materialize_with_metrics(
            listing_df, n_folders=count_if(~col("is_file"))
        )
        if not metrics["n_folders"]:
            return entries_df
        subfolders_df = entries_df.where("NOT is_file").repartition(
            min(metrics["n_folders"], task_count(spark)), "rel_path"
        )
        return entries_df.union(list_recursively(subfolders_df))

    return (
        list_recursively(spark.sql("SELECT '' AS rel_path"))
        .where("is_file")
        .drop("is_file")
    )


def read_first_lines(files_df: DataFrame, raw_path: str) -> DataFrame:
    """Return each file's `rel_path`, `n_bytes` and first non-empty `line`, without reading the rest.

    `line` is '' if the file has no non-empty line, and null if the file no longer exists.
    """
    zone = _get_task_folder(files_df.sparkSession, raw_path)
    paths_df = _repartition_by_path(files_df.select("rel_path"))
    first_lines_df = _with_computed_column(
        paths_df, "opening", FIRST_LINE_TYPE, lambda row: zone.opening(row["rel_path"])
    )
    return first_lines_df.select("rel_path", "opening.*")


def read_lines(files_df: DataFrame, raw_path: str) -> DataFrame:
    """Return one row per `line` of each file, passing through all input columns except `rel_path` and `n_bytes`.

    Only the listed files under `raw_path` are opened. Large files are divided into splits and read in parallel.
    """
    zone = _get_task_folder(files_df.sparkSession, raw_path)
    split_bytes = PIECE_BYTES
    passthrough_schema = files_df.drop("rel_path", "n_bytes").schema

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, split in enumerate(
                batch.select(["rel_path", "start"]).to_pylist()
            ):
                lines = zone.lines(
                    split["rel_path"], split["start"], split["start"] + split_bytes
                )
                buffer.append(
                    pa.record_batch(
                        {"row": pa.repeat(row_index, len(lines)), "line": lines}
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + lines.nbytes
                ) >= split_bytes or row_index + 1 == len(batch):
                    row_indices, lines = pa.concat_batches(buffer).columns
                    yield pa.record_batch(
                        {
                            name: batch[name].take(row_indices)
                            for name in passthrough_schema.names
                        }
                        | {"line": lines}
                    )
                    buffer, buffered_bytes = [], 0

    splits_df = files_df.withColumn(
        "start",
        expr(f"explode(sequence(0L, greatest(n_bytes - 1, 0), {split_bytes}L))"),
    )
    repartitioned_df = splits_df.repartition(
        task_count(files_df.sparkSession), "rel_path", "start"
    )
    lines_df = repartitioned_df.mapInArrow(
        read_splits, StructType([*passthrough_schema]).add("line", "binary")
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def _with_computed_column(
    files_df: DataFrame,
    name: str,
    data_type: pa.DataType,
    compute: Callable[[dict], object],
) -> DataFrame:
    """Add a column by applying `compute` to each row on the executors, and drop the `content` column."""
    passthrough_schema = files_df.drop("content").schema

    def append_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(passthrough_schema.names).append_column(
                name, pa.array(map(compute, batch.to_pylist()), data_type)
            )

    return files_df.mapInArrow(
        append_column,
        StructType(
            [*passthrough_schema, StructField(name, from_arrow_type(data_type))]
        ),
    )


def _repartition_by_path(files_df: DataFrame) -> DataFrame:
    return files_df.repartition(task_count(files_df.sparkSession), "rel_path")


def _create_task_folder(spark: SparkSession, folder: str) -> TaskFolder:
    Storage(spark, folder).create()
    return _get_task_folder(spark, folder)


def _get_task_folder(spark: SparkSession, folder: str) -> TaskFolder:
    storage = Storage(spark, folder)
    if not storage.exists():
        raise ZoneMissing(f"{folder} does not exist")
    return TaskFolder(storage.uri)
