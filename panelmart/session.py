"""Spark session creation and configuration."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs create checkpoints in every micro-batch. Clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each task holds several off-heap copies of every Arrow batch sent to Python. When rows contain entire
# documents, Spark's default batch size uses hundreds of megabytes per task.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 3 << 20}


def get_session(app_name: str = "panelmart") -> SparkSession:
    """Return the active session or create one. Master, memory and partition settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot determine it."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session settings, restoring them when the block exits."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
