"""Exact windowed counts over streams with duplicate and arbitrarily late events."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, make_dt_interval, window
from pyspark.sql.streaming import DataStreamWriter

from panelmart.operators.joins import broadcast_if_small
from panelmart.operators.measures import with_request_outcomes
from panelmart.sources.keyed_table import KeyedTable
from panelmart.sources.tables import read_table
from panelmart.streaming.job import StreamJob
from panelmart.study import (
    COUNTRY_KEY,
    MEASURE_ROUTE,
    STUDY_INDICATORS,
    UNKNOWN,
    measure_name,
)

_GROUP_KEYS = ["window_start", "label"]
_GROUP_SCHEMA = "window_start timestamp_ntz, label string"
_DEDUP_KEYS = [*_GROUP_KEYS, "kind", "id"]
_DAY_BUCKET_EXPR = "unix_date(date(window_start))"


class DistinctCounter(StreamJob):
    """Counts distinct IDs per window and label.

    A watermark would drop late events, and without one the state store would grow without bound.
    The IDs are stored in a table instead, which like the counts table is partitioned by day and sorted
    by window. Each batch reads only the day partitions of its own events and adds its new IDs to their
    windows' counts, so a late event updates an earlier window. Work is distributed by ID rather than
    by window, so a skewed window is spread across all tasks.
    """

    counters: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_GROUP_SCHEMA}, " + ", ".join(
            f"{counter} bigint" for counter in self.counters
        )
        self.seen = KeyedTable(
            spark,
            f"{folder}/seen",
            f"{schema}, kind int, id bigint",
            _DEDUP_KEYS,
            bucket=_DAY_BUCKET_EXPR,
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, _GROUP_KEYS, bucket=_DAY_BUCKET_EXPR
        )

    @abstractmethod
    def events(self, df: DataFrame) -> DataFrame:
        """Return `window_start`, `label`, `kind` (the ID type), `id` and each counter's increment for a new ID."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.events(stream_df)
            .where("id IS NOT NULL")
            .writeStream.foreachBatch(self._apply)
        )

    def _apply(self, events_df: DataFrame, batch_id: int) -> None:
        if self.counts.has(batch_id):
            return
        # The stored IDs far outnumber those in a batch. Look up duplicates first to avoid shuffling the stored IDs.
        duplicates_df = self.seen.read(batch_id, events_df.select(_DEDUP_KEYS))
        self.seen.commit(
            batch_id,
            events_df.distinct().join(
                duplicates_df.select(_DEDUP_KEYS), _DEDUP_KEYS, "anti"
            ),
        )
        increments_df = self.seen.last_changes().select(*_GROUP_KEYS, *self.counters)
        df = increments_df.union(
            self.counts.read(matching=increments_df.select(_GROUP_KEYS))
        )
        self.counts.commit(
            batch_id,
            df.groupBy(_GROUP_KEYS).agg(
                *(F.sum(name).alias(name) for name in self.counters)
            ),
        )


class RevisionWindows(DistinctCounter):
    """Counts revisions, withdrawals and late arrivals per topic and refresh interval."""

    input_table = "cell_revisions"
    counters = ("n_revisions", "n_withdrawn", "n_late")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        indicators_df: DataFrame,
        minutes: int = 20,
    ):
        super().__init__(spark, folder)
        self.topics = broadcast_if_small(
            indicators_df.select("indicator_code", "topic")
        )
        self.minutes = minutes

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> "RevisionWindows":
        return cls(spark, folder, read_table(spark, data_dir, "indicators"))

    def events(self, df: DataFrame) -> DataFrame:
        is_late = col("received_at") > col("published_at") + make_dt_interval(
            mins=lit(self.minutes)
        )
        return df.join(self.topics, "indicator_code", "left").select(
            window("published_at", f"{self.minutes} minutes")["start"].alias(
                "window_start"
            ),
            coalesce("topic", lit(UNKNOWN)).alias("label"),
            lit(0).alias("kind"),
            col("revision_id").alias("id"),
            lit(1).alias("n_revisions"),
            isnull("new_value").cast("int").alias("n_withdrawn"),
            is_late.cast("int").alias("n_late"),
        )

    def result(self) -> DataFrame:
        return self.counts.read().withColumnRenamed("label", "topic")


class RequestOutcomes(DistinctCounter):
    """Counts requests and callers per hour by measure, or by outcome for requests that match no measure."""

    input_table = "measure_requests"
    counters = ("n_requests", "n_callers")

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(col("route") == MEASURE_ROUTE)

    def events(self, df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, 0, request_id, 1, 0, 1, caller_id, 0, 1) AS (kind, id, n_requests, n_callers)"
        outcomes_df = with_request_outcomes(
            df, [COUNTRY_KEY, *map(measure_name, STUDY_INDICATORS)]
        )
        hourly_df = outcomes_df.withColumn(
            "window_start", window("requested_at", "1 hour")["start"]
        )
        return hourly_df.selectExpr(
            "window_start", "coalesce(measure, outcome) AS label", unpivot_expr
        )

    def result(self) -> DataFrame:
        return self.counts.read().toDF("hour_start", "outcome", *self.counters)
