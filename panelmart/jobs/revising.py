"""Tables updated incrementally from batches of revisions. Each batch rewrites only the series it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelmart.functions.means import zero_filled_mean
from panelmart.operators.cells import to_series
from panelmart.operators.revisions import (
    REVISION_TYPE,
    has_valid_cell_key,
    apply_updates,
    count_corrected,
    series_updates,
)
from panelmart.scratch import materialize
from panelmart.sources.keyed_table import KeyedTable
from panelmart.sources.zones import append_new_keys
from panelmart.study import CODE_KEYS, DECADE, PANEL_YEARS, year_columns

_APPLIED_TYPE = f"map<int, {REVISION_TYPE}>"


class RevisedPanel:
    """Wide panel table keyed by `CODE_KEYS`, with a quarantine for revisions that have an invalid cell key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = _open_series_table(spark, f"{folder}/panel", PANEL_YEARS)
        self.quarantine = f"{folder}/quarantine"

    def initialize(self, panel_df: DataFrame) -> None:
        """Load the raw panel into the table, unless it is already initialized."""
        self.table.initialize(_build_initial_series(panel_df, PANEL_YEARS))

    def merge(self, revisions_df: DataFrame) -> None:
        """Upsert a batch of corrections and withdrawals. Batches may arrive out of order or be replayed."""
        # Materialize once for the quarantine, lookup and updates: the batch may be filtered from a much larger log.
        revisions_df = materialize(revisions_df)
        append_new_keys(
            revisions_df.where(~has_valid_cell_key()), self.quarantine, "revision_id"
        )
        self.table.commit(
            self.table.next_batch(),
            _apply_series_revisions(self.table, revisions_df, PANEL_YEARS),
        )

    def read(self) -> DataFrame:
        """Return the current panel with the number of corrected years per series."""
        return self.table.read().select(
            *CODE_KEYS, *year_columns(), count_corrected("applied").alias("n_revised")
        )


class RevisedMeans:
    """Decade means keyed by `CODE_KEYS`, stored with the ten yearly values needed to recompute them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = _open_series_table(
            spark, folder, DECADE, "avg_value float", "old_avg float"
        )

    def initialize(self, panel_df: DataFrame) -> None:
        """Load the means of the raw panel into the table, unless it is already initialized."""
        mean_columns = {
            "avg_value": zero_filled_mean(),
            "old_avg": lit(None).cast("float"),
        }
        self.table.initialize(
            _build_initial_series(panel_df, DECADE).withColumns(mean_columns)
        )

    def apply(self, revisions_df: DataFrame) -> DataFrame:
        """Recompute the means affected by revisions within the decade, and return the new or changed ones."""
        mean_columns = {"old_avg": col("avg_value"), "avg_value": zero_filled_mean()}
        self.table.commit(
            self.table.next_batch(),
            _apply_series_revisions(self.table, revisions_df, DECADE).withColumns(
                mean_columns
            ),
        )
        changed_df = self.table.last_changes().where(
            "old_avg IS DISTINCT FROM avg_value"
        )
        return changed_df.select(
            *CODE_KEYS, "old_avg", col("avg_value").alias("new_avg")
        )

    def read(self) -> DataFrame:
        """Return the current mean of every series."""
        return self.table.read().select(*CODE_KEYS, "avg_value")


def _open_series_table(
    spark: SparkSession, path: str, years: range, *extra_columns: str
) -> KeyedTable:
    columns = [f"{code} string" for code in CODE_KEYS] + [
        f"{year} double" for year in year_columns(years)
    ]
    return KeyedTable(
        spark,
        path,
        ", ".join([*columns, f"applied {_APPLIED_TYPE}", *extra_columns]),
        CODE_KEYS,
    )


def _build_initial_series(panel_df: DataFrame, years: range) -> DataFrame:
    return to_series(panel_df, CODE_KEYS, years).withColumn(
        "applied", lit(None).cast(_APPLIED_TYPE)
    )


def _apply_series_revisions(
    table: KeyedTable, revisions_df: DataFrame, years: range
) -> DataFrame:
    affected_keys_df = revisions_df.where(has_valid_cell_key(years)).select(*CODE_KEYS)
    return apply_updates(
        table.read(matching=affected_keys_df),
        series_updates(revisions_df, years),
        years,
    )
