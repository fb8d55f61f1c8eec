import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import get_executed_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session configured to expose bugs that would otherwise only appear on a cluster.

    Partition coalescing is disabled so that even small inputs span several tasks. The time zone observes
    daylight saving time. The session starts in an empty directory so that tasks cannot import this package.
    """
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plans of all Parquet writes and checkpoints, which the final result's plan omits."""
    plans = []

    def capture_plans(cls: type, method_name: str, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_executed_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
