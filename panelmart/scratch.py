"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelmart.errors import SharedFolderNotSetError
from panelmart.session import SMALL_ARROW_BATCHES, is_local, settings
from panelmart.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise SharedFolderNotSetError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = Storage(
            spark, Path(tempfile.gettempdir()).as_uri()
        ).new_session_folder("panelmart")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subdirectory of the shared directory. It is deleted when the application exits."""
    return Storage(spark, shared_folder(spark)).new_session_folder(purpose)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory for a job's intermediate results, and delete it when the block exits.

    Inside the block, Spark also deletes each step's shuffle files as soon as the step finishes, so peak
    shuffle disk usage is that of the largest step. The final result must be persisted with `save_result`.
    """
    with (
        Storage(spark, shared_folder(spark)).temporary_folder(purpose) as folder,
        settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"} | SMALL_ARROW_BATCHES),
    ):
        yield folder


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def with_observation(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to compute during the next action, and return the DataFrame and its Observation."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that all consumers see the same rows in the same partitions."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute named aggregates in the same pass."""
    rows, observation = with_observation(rows, **aggregates)
    return materialize(rows), observation.get


def save_step(rows: DataFrame, folder: str) -> DataFrame:
    """Write one iteration's result as a new Parquet table under `folder`, then read it back.

    A checkpoint inherits its plan's size estimate, which grows without bound across repeated
    self-joins. Writing a table resets the estimate to the actual size.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_step_with_metrics(
    rows: DataFrame, folder: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Save an intermediate result and compute named aggregates in the same pass."""
    rows, observation = with_observation(rows, **aggregates)
    return save_step(rows, folder), observation.get


def save_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a table retained until the application exits, then read it back."""
    return save_step(rows, scratch_folder(rows.sparkSession, purpose))
