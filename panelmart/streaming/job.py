"""Base class for streaming jobs: input declaration, checkpointing and run modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelmart.operators.batches import batch_number
from panelmart.session import settings, task_count
from panelmart.sources.storage import Storage
from panelmart.sources.tables import SCHEMAS

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Arrival-order expression for each table. The panel has no arrival order, so its rows are ordered by hash.
_ARRIVAL_COLUMNS = {
    "extracted_files": "file_id",
    "cell_revisions": "received_at",
    "measure_requests": "request_id",
    "raw_panel": "hash(country_name, indicator_name)",
}


class StreamJob(ABC):
    """A job that streams Parquet files from a directory and stores its tables and checkpoints under `folder`.

    Spark replays a batch if the job stopped before the batch was committed. Every job writes
    idempotently, so a replay neither loses nor duplicates data.
    """

    # Name of the table that defines the schema of the input files.
    input_table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> "StreamJob":
        """Create or reopen the job, loading any additional input tables it needs from `data_dir`."""
        return cls(spark, folder)

    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs from a batch or streaming DataFrame."""
        return df

    def side_writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return additional sinks by name. Each runs as a separate query with its own checkpoint."""
        return {}

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformation and return the writer for its main sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, input_dir: str, interval: str | None = None, max_files: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval` such as '20 minutes', or with `availableNow` if omitted."""
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream_df = self.relevant(reader.parquet(input_dir))
        writers = {
            f"{name}_progress": writer
            for name, writer in self.side_writers(stream_df).items()
        }
        writers["progress"] = self.writer(stream_df)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # RocksDB keeps state on disk. Spark pins the provider and the shuffle partition count on a query's first run.
        with settings(
            self.spark,
            _STATE_STORE_CONF
            | {"spark.sql.shuffle.partitions": task_count(self.spark)},
        ):
            return [
                writer.option("checkpointLocation", f"{self.folder}/{checkpoint_name}")
                .trigger(**trigger)
                .start()
                for checkpoint_name, writer in writers.items()
            ]

    def catch_up(
        self, input_dir: str, interval: str | None = None, max_files: int | None = None
    ) -> None:
        """Process the files added since the last run and stop, or keep running if `interval` is set.

        If one of the job's queries fails, the others are stopped and its error is raised.
        """
        active_queries = self.start(input_dir, interval, max_files)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def backfill(self, df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Replay a stored table through a new job in arrival order and return the result.

        The relevant rows are staged once, and each batch's files are then moved into the input directory.
        The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
        """
        input_storage = Storage(self.spark, f"{self.folder}/inbox")
        batch_expr = batch_number(
            df, expr(_ARRIVAL_COLUMNS[self.input_table]), n_batches
        )
        with Storage(self.spark, self.folder).temporary_folder(
            "backfill"
        ) as staging_dir:
            self.relevant(df).withColumn("batch", batch_expr).write.parquet(
                staging_dir, "append", "batch"
            )
            for batch_id in range(n_batches):
                input_storage.take_from(
                    f"{staging_dir}/batch={batch_id}", prefix=f"{batch_id}-"
                )
                self.catch_up(f"{self.folder}/inbox")
        return self.result()
