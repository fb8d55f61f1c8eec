"""Streaming job for panel rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelmart.operators.cells import filter_indicators
from panelmart.operators.refining import country_matrix, with_short_names
from panelmart.sources.keyed_table import KeyedTable
from panelmart.streaming.job import StreamJob
from panelmart.study import NAME_KEYS, DECADE, STUDY, year_columns

MEASURES = [f"avg_{short_name}" for short_name in STUDY]
MATRIX_SCHEMA = "country string, " + ", ".join(
    f"{measure} float" for measure in MEASURES
)


class LiveMatrix(StreamJob):
    """Aggregates a stream into the refined matrix, with one state row per country, and upserts changed rows."""

    input_table = "raw_panel"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matrix = KeyedTable(spark, f"{folder}/matrix", MATRIX_SCHEMA, ["country"])

    def relevant(self, df: DataFrame) -> DataFrame:
        return filter_indicators(df).select(*NAME_KEYS, *year_columns(DECADE))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        update_writer = with_short_names(
            country_matrix(stream_df)
        ).writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch_df, batch_id: self.matrix.commit(batch_id, batch_df)
        )

    def result(self) -> DataFrame:
        return self.matrix.read()
