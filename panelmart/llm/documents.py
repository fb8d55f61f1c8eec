"""Helpers for document DataFrames, which have `doc_id`, `text` and any number of other columns."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from panelmart.operators.joins import broadcast_if_small, total_bytes, with_join_hint
from panelmart.operators.ordering import with_row_index
from panelmart.scratch import materialize, materialize_with_metrics
from panelmart.session import task_count


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return the document key: `doc_id`, or a hash of the text if `doc_id` is null."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64(col("text").cast("string")))


def text_column() -> Column:
    """Cast `text` to a string, substituting the Unicode replacement character for invalid UTF-8."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def text_length() -> Column:
    """Return the length of `text` in characters, or 0 if it is null."""
    return coalesce(length("text"), lit(0))


def file_position_columns(df: DataFrame) -> tuple[Column, Column]:
    """Return the `file` path and `row` index columns that give the write order of a Parquet table.

    Spark reads files by size, so partition order does not match write order. Any other DataFrame is treated
    as a single unnamed file, in partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return lit("").alias("file"), monotonically_increasing_id().alias("row")
    return metadata["file_path"].alias("file"), metadata["row_index"].alias("row")


def filter_by_id(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a "semi" or "anti" join against the single-column `ids_df`, preserving column order."""
    [id_col] = ids_df.columns
    lookup_df = broadcast_if_small(ids_df.select(col(id_col).alias("listed")))
    return df.join(lookup_df, df[id_col] == lookup_df["listed"], how)


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Deduplicate on `id_col`, keeping the row with the greatest `order_col`. Rows with null ids are dropped.

    Only the ids are shuffled to detect duplicates. Full rows are not shuffled unless duplicates exist.
    """
    df = df.where(col(id_col).isNotNull())
    if (
        duplicate_ids_df := _find_duplicate_values(df.select(col(id_col).alias("id")))
    ) is None:
        return df
    packed_df = df.select(
        col(id_col).alias("id"),
        struct(order_col).alias("content"),
        struct("*").alias("row"),
    )
    deduped_df = (
        packed_df.join(duplicate_ids_df, "id", "semi")
        .groupBy("id")
        .agg(max_by("row", "content").alias("row"))
    )
    return (
        packed_df.join(duplicate_ids_df, "id", "anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def hash_sample(df: DataFrame, key: Column, n_rows: int, sample_size: int) -> DataFrame:
    """Sample about `sample_size` of the `n_rows` rows, never more, selected and ordered by a hash of `key`."""
    hash_bucket = pmod(xxhash64(key), lit(max(n_rows, 1)))
    return (
        df.where(hash_bucket < sample_size).orderBy(hash_bucket, key).limit(sample_size)
    )


def rehash_duplicate_draws(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Salt and rehash duplicate `draw` values so that duplicate rows neither sort together nor skew one task.

    The salt is the row's index among its duplicates, ordered by `order_cols`. Only rows that also tie on
    those columns may swap positions if the input is partitioned differently. Only the `draw` column is
    shuffled to detect duplicates, and all other rows stay in their partitions.
    """
    if (duplicate_draws_df := _find_duplicate_values(df.select("draw"))) is None:
        return df
    duplicates_df = materialize(
        df.join(duplicate_draws_df, "draw", "semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    rehashed_df = with_row_index(
        duplicates_df, [*order_cols, "copy"], ["draw"]
    ).withColumn("draw", xxhash64("draw", "row_index"))
    return df.join(duplicate_draws_df, "draw", "anti").unionByName(
        rehashed_df.select(df.columns)
    )


def with_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Add `offset`, the cumulative `size` of the preceding rows in each group, ordered by `draw`.

    Requires the columns `size` and `draw`, a 64-bit hash. The hash's leading bits split every group, however
    skewed, into evenly sized buckets. The offsets do not depend on the bucket count. Equal hashes share a
    bucket, so apply `rehash_duplicate_draws` first if the input may contain duplicates.
    """
    bucket_bits = (4 * task_count(df.sparkSession)).bit_length()
    return with_ordered_offsets(
        df, group_col, shiftright("draw", 64 - bucket_bits), ["draw", "size"]
    )


def with_ordered_offsets(
    df: DataFrame, group_col: str, bucket: Column, order_cols: list[str]
) -> DataFrame:
    """Add `offset`, the cumulative `size` of the preceding rows in each group, ordered by `bucket`, then `order_cols`.

    A `cell` is one (group, bucket) pair. One window runs over the cell totals and another within each
    cell, so no window partition has to hold an entire group. Null group keys form their own group.
    """
    df = df.withColumn("cell", struct(group_col, bucket.alias("stretch")))

    def exclusive_prefix_sum(partition_col: str, *sort_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    cell_sizes_df = df.groupBy("cell").agg(F.sum("size").alias("size"))
    cell_offsets_df = cell_sizes_df.select(
        "cell",
        exclusive_prefix_sum(f"cell.{group_col}", "cell.stretch").alias("cell_offset"),
    )
    return (
        df.join(broadcast_if_small(cell_offsets_df), "cell")
        .withColumn(
            "offset", col("cell_offset") + exclusive_prefix_sum("cell", *order_cols)
        )
        .drop("cell", "cell_offset")
    )


def _find_duplicate_values(df: DataFrame) -> DataFrame | None:
    """Return the duplicate values of a single-column DataFrame with a size-based join hint, or None if all are unique."""
    duplicates_df = df.groupBy(df.columns).count().where("count > 1").drop("count")
    duplicates_df, metrics = materialize_with_metrics(
        duplicates_df, n_bytes=total_bytes(duplicates_df)
    )
    return (
        with_join_hint(duplicates_df, metrics["n_bytes"])
        if metrics["n_bytes"]
        else None
    )
