"""Streaming jobs for cell revisions. No watermarks are used, because late revisions must never be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from panelmart.operators.cells import filter_indicators, to_observations, to_series
from panelmart.operators.joins import filter_by_allowlist
from panelmart.operators.revisions import (
    REVISION_TYPE,
    has_valid_cell_key,
    effective_revisions,
    latest_revisions,
)
from panelmart.scratch import materialize
from panelmart.sources.keyed_table import DELETED, KeyedTable
from panelmart.sources.tables import read_panel, read_table
from panelmart.sources.zones import append_new_keys, read_or_empty
from panelmart.streaming.job import StreamJob
from panelmart.study import CODE_KEYS, CELL_KEYS, LIFE_TOTAL, LOW_LIFE_EXPECTANCY

_CELL_SCHEMA = "country_code string, indicator_code string, obs_year int"
_ALERT_SCHEMA = "revision_id bigint, country_code string, obs_year int, old_value double, new_value double, direction string"


class LatestCells(StreamJob):
    """Maintains the current value of each revised cell and quarantines revisions with an invalid cell key.

    The state holds the latest revision per cell, including withdrawals, so an older revision cannot restore
    a deleted value. Quarantined revisions never enter the state. They are deduplicated and stored with all
    their columns so that they can be repaired and replayed.
    """

    input_table = "cell_revisions"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_CELL_SCHEMA}, obs_value double, revision_id bigint, published_at timestamp_ntz"
        self.cells = KeyedTable(spark, f"{folder}/cells", schema, CELL_KEYS)
        self.quarantine = f"{folder}/quarantine"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_df = latest_revisions(stream_df.where(has_valid_cell_key(years=None)))
        return latest_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def side_writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = stream_df.where(~has_valid_cell_key(years=None)).writeStream
        return {
            "quarantine": writer.foreachBatch(
                lambda df, _: append_new_keys(df, self.quarantine, "revision_id")
            )
        }

    def result(self) -> DataFrame:
        return self.cells.read()

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        cells_df = updates_df.select(*CELL_KEYS, "winner.*").withColumnRenamed(
            "new_value", "obs_value"
        )
        self.cells.commit(batch_id, cells_df.withColumn(DELETED, isnull("obs_value")))


class ThresholdAlerts(StreamJob):
    """Appends an alert whenever a revision moves a monitored indicator's cell value across a threshold.

    Batches must arrive in `received_at` order. A stateful function would send all revisions of a cell
    to a single task, so each batch is ordered with a sliced window and cell state is stored in a table.
    """

    input_table = "cell_revisions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watched_df: DataFrame,
        threshold: float = LOW_LIFE_EXPECTANCY,
    ):
        """`watched_df` lists the indicators to monitor by `indicator_code`."""
        super().__init__(spark, folder)
        self.watched = watched_df.select("indicator_code")
        self.threshold = threshold
        self.cells = KeyedTable(
            spark,
            f"{folder}/cells",
            f"{_CELL_SCHEMA}, winner {REVISION_TYPE}",
            CELL_KEYS,
        )
        self.alerts = f"{folder}/alerts"

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> "ThresholdAlerts":
        """Create or reopen a job that monitors total life expectancy, seeded from the raw panel."""
        job = cls(
            spark,
            folder,
            filter_indicators(read_table(spark, data_dir, "indicators"), [LIFE_TOTAL]),
        )
        job.initialize(read_panel(spark, data_dir))
        return job

    def initialize(self, panel_df: DataFrame) -> None:
        """Seed the initial cell values from the panel, unless the job has been started before."""
        series_df = to_series(filter_by_allowlist(panel_df, self.watched), CODE_KEYS)
        initial_state = struct(lit(None), lit(None), "obs_value").cast(REVISION_TYPE)
        self.cells.initialize(
            to_observations(series_df, CODE_KEYS).select(
                *CELL_KEYS, initial_state.alias("winner")
            )
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return filter_by_allowlist(df.where(has_valid_cell_key()), self.watched)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.alerts, _ALERT_SCHEMA).drop("batch")

    def _apply(self, revisions_df: DataFrame, batch_id: int) -> None:
        if self.cells.has(batch_id):
            return
        cells_df = self.cells.read(matching=revisions_df.select(*CELL_KEYS))
        applied_df = materialize(effective_revisions(revisions_df, cells_df))
        was_below = col("old_value") < self.threshold
        is_below = col("new_value") < self.threshold
        direction = when(is_below, "fell_below").otherwise(
            f"reached_{self.threshold:g}"
        )
        alerts_df = applied_df.where(was_below != is_below).select(
            "revision_id",
            "country_code",
            "obs_year",
            "old_value",
            "new_value",
            direction.alias("direction"),
        )
        alerts_df.write.mode("overwrite").parquet(f"{self.alerts}/batch={batch_id}")
        self.cells.commit(batch_id, latest_revisions(applied_df))
