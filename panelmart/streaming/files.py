"""Streaming jobs for downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from panelmart.functions.means import zero_filled_mean
from panelmart.operators.cells import max_per_indicator, filter_not_null
from panelmart.operators.deliveries import is_panel_file, version_struct
from panelmart.operators.joins import fetch_by_key
from panelmart.operators.panel_files import clean_files
from panelmart.sources.keyed_table import DELETED, KeyedTable
from panelmart.sources.zones import read_or_empty
from panelmart.streaming.job import StreamJob
from panelmart.streaming.panel import MATRIX_SCHEMA, MEASURES
from panelmart.study import NAME_KEYS, STUDY_INDICATORS, TRUSTED_YEARS, year_columns


class _PanelFileJob(StreamJob):
    input_table = "extracted_files"

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(is_panel_file() & isnotnull("file_text"))


class TrustedHistory(_PanelFileJob):
    """Cleans every version of each panel file and appends its records exactly once. Rejected files are skipped."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records_df = clean_files(stream_df, ["file_id"])
        return records_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/history"
        )

    def result(self) -> DataFrame:
        year_fields = ", ".join(
            f"{column} double" for column in year_columns(TRUSTED_YEARS)
        )
        schema = (
            f"file_id bigint, country_name string, indicator_name string, {year_fields}"
        )
        return read_or_empty(self.spark, f"{self.folder}/history", schema)


class LiveRefresh(_PanelFileJob):
    """Incrementally updates the refined matrix to match a full refresh as files are replaced.

    A max aggregate does not support retractions, so per-file means are stored too. Each batch parses
    only newer file versions, and recomputes only the countries in those or in the versions they replace.
    The matrix is committed last, and the upstream tables are read as of the start of the batch,
    so a batch that fails between commits is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path_ddl = "rel_path string"
        self.versions = KeyedTable(
            spark,
            f"{folder}/versions",
            f"{path_ddl}, fetched_at timestamp_ntz, file_id bigint",
            ["rel_path"],
        )
        # `mentions` looks up a file's countries by path; `file_means` looks up means across all files by country.
        keys = ["rel_path", "country"]
        self.mentions = KeyedTable(
            spark,
            f"{folder}/mentions",
            f"{path_ddl}, country string",
            keys,
            ["rel_path"],
        )
        self.file_means = KeyedTable(
            spark,
            f"{folder}/file_means",
            f"{path_ddl}, {MATRIX_SCHEMA}",
            keys,
            ["country"],
        )
        self.matrix = KeyedTable(spark, f"{folder}/matrix", MATRIX_SCHEMA, ["country"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.matrix.read()

    def _apply(self, df: DataFrame, batch_id: int) -> None:
        if self.matrix.has(batch_id):
            return
        stored_df = self.versions.read(batch_id, df.select("rel_path")).select(
            "rel_path", version_struct().alias("held")
        )
        latest_df = (
            df.groupBy("rel_path")
            .agg(F.max(version_struct()).alias("latest"))
            .join(stored_df, "rel_path", "left")
        )
        self.versions.commit(
            batch_id,
            latest_df.where("held IS NULL OR latest > held").select(
                "rel_path", "latest.*"
            ),
        )
        new_files_df = fetch_by_key(
            df, self.versions.last_changes().select("file_id"), "file_id"
        )
        self.file_means.commit(batch_id, self._replaced_means(new_files_df, batch_id))
        self.mentions.commit(batch_id, self.file_means.last_changes())
        self.matrix.commit(batch_id, self._recomputed_countries())

    def _replaced_means(self, new_files_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the new files' means by country, with a tombstone for each country removed from a file."""
        new_df = filter_not_null(
            clean_files(new_files_df, ["rel_path"]), NAME_KEYS
        ).select(
            "rel_path",
            col("country_name").alias("country"),
            "indicator_name",
            zero_filled_mean().alias("mean"),
        )
        previous_df = self.mentions.read(
            batch_id, self.versions.last_changes().select("rel_path")
        )
        combined_df = new_df.unionByName(previous_df, allowMissingColumns=True)
        mean_exprs = max_per_indicator(
            col("mean"), dict(zip(MEASURES, STUDY_INDICATORS))
        )
        return combined_df.groupBy("rel_path", "country").agg(
            *mean_exprs, (count("mean") == 0).alias(DELETED)
        )

    def _recomputed_countries(self) -> DataFrame:
        """Recompute the affected countries across all files, with a tombstone for each one no longer in any file."""
        affected_df = self.file_means.last_changes().select("country")
        file_means_df = self.file_means.read(matching=affected_df)
        by_country = file_means_df.unionByName(
            affected_df, allowMissingColumns=True
        ).groupBy("country")
        max_exprs = [F.max(measure).alias(measure) for measure in MEASURES]
        return by_country.agg(*max_exprs, (count("rel_path") == 0).alias(DELETED))
