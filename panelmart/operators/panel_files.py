"""Validate, clean and combine panel files whose contents are stored in a `file_text` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from panelmart.functions import csv
from panelmart.functions.columns import pushdown_barrier, string_array
from panelmart.functions.means import zero_filled_mean
from panelmart.operators.cells import filter_not_null
from panelmart.operators.deliveries import version_struct
from panelmart.operators.joins import fetch_by_key
from panelmart.study import (
    NAME_KEYS,
    DECADE,
    STUDY_INDICATORS,
    TRUSTED_YEARS,
    year_columns,
)

LINES_PER_PIECE = 500
# A file up to this size is a small fraction of an input split, so it can be parsed without repartitioning.
SMALL_FILE_BYTES = 8 << 20


def parse_headers(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols`, `file_text` and the parsed `header` fields for each file."""
    return files.select(
        *keep_cols,
        "file_text",
        pushdown_barrier(csv.header_fields(col("file_text"))).alias("header"),
    )


def with_header_status(
    parsed_files: DataFrame,
    years: range = TRUSTED_YEARS,
    n_labels: int = csv.REQUIRED_LABEL_FIELDS,
) -> DataFrame:
    """Add the header validation status (`verdict`) and the field index of the first year (`window_start`)."""
    header = col("header")
    return parsed_files.select(
        "*",
        csv.year_window_start(header, len(years)).alias("window_start"),
        pushdown_barrier(csv.validate_header(header, years, n_labels)).alias("verdict"),
    )


def explode_lines(
    parsed_files: DataFrame, key_cols: Sequence[str], with_header: bool = False
) -> DataFrame:
    """Explode files into one row per record, replacing `file_text` with `line_no` and `line`.

    Files are split into chunks and repartitioned so that a large file is parsed in parallel.
    `key_cols` must uniquely identify a file. If `with_header` is set, the header adds a row with a null `line`.
    """
    lines = (
        _split_into_chunks(parsed_files)
        .repartition(*key_cols, "piece")
        .select("*", posexplode_outer("piece_lines").alias("place", "line"))
        .withColumn(
            "line_no", col("piece").cast("bigint") * LINES_PER_PIECE + col("place") + 1
        )
        .where("line != ''")
    )
    is_record = col("line_no") > col("header_no")
    records = (
        lines.withColumn("line", when(is_record, col("line")))
        if with_header
        else lines.where(is_record)
    )
    return records.drop("piece", "piece_lines", "place", "header_no")


def matches_indicators(line: Column, indicators: Sequence[str]) -> Column:
    """Check whether a line belongs to one of `indicators`. Filtering on this avoids splitting most lines."""
    return csv.field_is_one_of(line, csv.INDICATOR_FIELD, indicators)


def indicator_lines(
    parsed_files: DataFrame,
    key_cols: Sequence[str],
    indicators: Sequence[str],
    spread: bool = True,
) -> DataFrame:
    """Return one row per record matching `indicators`, replacing `file_text` with `line`.

    Records are filtered before any shuffle. If `spread` is set, matches are repartitioned in chunks for parsing.
    """
    lines = parsed_files.select(
        "*", posexplode_outer(csv.split_lines(col("file_text"))).alias("place", "line")
    )
    matching_lines = lines.drop("file_text").where(
        matches_indicators(col("line"), indicators)
    )
    if spread:
        matching_lines = matching_lines.repartition(
            *key_cols, expr(f"place div {LINES_PER_PIECE}")
        )
    return matching_lines.drop("place")


def parse_trusted_records(
    lines: DataFrame, keep_cols: Sequence[str], years: range = TRUSTED_YEARS
) -> DataFrame:
    """Parse each `line` into its country name, indicator name and year values starting at field `window_start`.

    Missing or non-numeric year values become null.
    """
    year_fields = F.slice("raw", col("window_start") + 1, len(years))
    records = lines.withColumn(
        "raw", pushdown_barrier(csv.split_raw_fields(col("line")))
    ).select(
        *keep_cols,
        csv.unquoted(get("raw", csv.COUNTRY_FIELD)).alias("country_name"),
        csv.unquoted(get("raw", csv.INDICATOR_FIELD)).alias("indicator_name"),
        pushdown_barrier(transform(year_fields, csv.raw_to_number)).alias("numbers"),
    )
    values = [
        get("numbers", index).alias(column)
        for index, column in enumerate(year_columns(years))
    ]
    return records.select(*keep_cols, *NAME_KEYS, *values)


def clean_files(
    files: DataFrame,
    key_cols: Sequence[str],
    indicators: Sequence[str] = STUDY_INDICATORS,
    years: range = TRUSTED_YEARS,
    spread: bool = True,
) -> DataFrame:
    """Return trusted records, with their file's `key_cols`, from files with a valid header. Supports streaming.

    `spread` repartitions lines to parse each file in parallel. It is only needed above `SMALL_FILE_BYTES`.
    """
    valid_files = with_header_status(parse_headers(files, key_cols), years).where(
        "verdict = 'ok'"
    )
    return parse_trusted_records(
        indicator_lines(valid_files, key_cols, indicators, spread), key_cols, years
    )


def check_headers(versions: DataFrame, years: range = TRUSTED_YEARS) -> DataFrame:
    """Validate each file version's layout and return its status, column count and record count.

    This is stricter than `clean_files`, which also accepts files with no records or no fourth label column.
    """
    is_readable = isnotnull("file_text")
    non_empty_lines = array_remove(csv.split_lines(col("file_text")), "")
    n_records = greatest(size(non_empty_lines) - 1, lit(0)).cast("bigint")
    status = (
        when(~is_readable, "unreadable")
        .when((col("verdict") == "ok") & (n_records == 0), "no_records")
        .otherwise(col("verdict"))
    )
    return with_header_status(
        parse_headers(versions, ["file_id", "rel_path"]), years, csv.LABEL_FIELDS
    ).select(
        "file_id",
        "rel_path",
        status.alias("verdict"),
        when(is_readable, coalesce(array_size("header"), lit(0))).alias("n_columns"),
        when(is_readable, n_records).alias("n_records"),
    )


def path_status(versions: DataFrame, years: range = TRUSTED_YEARS) -> DataFrame:
    """For each path, return the status of the current raw zone version and identify the latest accepted version.

    `dropped_out` is true if a rejected version has replaced an accepted one. The path's countries are
    then missing from the refined zone, because there is no fallback to an older version.
    """
    validated = with_header_status(
        parse_headers(versions, ["rel_path", "fetched_at", "file_id"]), years
    )
    is_readable = isnotnull("file_text")
    is_accepted = col("verdict") == "ok"
    version_statuses = validated.select(
        "rel_path",
        when(is_readable, version_struct("verdict")).alias("held"),
        when(is_accepted, version_struct()).alias("accepted"),
    )
    path_stats = version_statuses.groupBy("rel_path").agg(
        count("*").alias("n_versions"),
        count("accepted").alias("n_accepted"),
        F.max("held").alias("held"),
        F.max("accepted").alias("accepted"),
    )
    return path_stats.selectExpr(
        "rel_path",
        "n_versions",
        "n_accepted",
        "held.file_id AS file_id",
        "coalesce(held.verdict, 'unreadable') AS verdict",
        "accepted.file_id AS last_accepted_id",
        "accepted.fetched_at AS last_accepted_at",
        "coalesce(accepted.file_id != held.file_id, false) AS dropped_out",
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest data type and count the non-empty values for each column of each file."""
    records = _with_fields(
        explode_lines(
            parse_headers(files, ["rel_path"]), ["rel_path"], with_header=True
        )
    )
    cells = records.select(
        "rel_path", "fields", posexplode("header").alias("column_index", "column_name")
    )
    typed_cells = cells.withColumn(
        "type_rank", csv.type_rank(get("fields", "column_index"))
    )
    return typed_cells.groupBy("rel_path", "column_index", "column_name").agg(
        coalesce(
            get(string_array(csv.FIELD_TYPES), F.max("type_rank")), lit("string")
        ).alias("inferred_type"),
        count("type_rank").alias("n_filled"),
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Validate records in files with the expected label columns. `reason` is the failure, or null if valid.

    Each file also gets one row with a null `line`, so files with no records still appear in the output.
    """
    records = _with_fields(
        explode_lines(
            _parse_labelled_files(files, ["rel_path"]), ["rel_path"], with_header=True
        )
    )
    fields, header = col("fields"), col("header")
    year_fields = F.slice(fields, csv.LABEL_FIELDS + 1, size(fields))
    reason = (
        when(isnull("line"), None)
        .when(fields == header, "repeated_header")
        .when(size(fields) < size(header), "too_few_fields")
        .when(size(fields) > size(header), "too_many_fields")
        .when(isnull("country_name") | isnull("indicator_name"), "no_name")
        .when(exists(year_fields, lambda field: ~csv.is_number(field)), "not_a_number")
    )
    return records.select("rel_path", "line_no", reason.alias("reason"), "line")


def positional_means(
    files: DataFrame, indicators: Sequence[str] = STUDY_INDICATORS
) -> DataFrame:
    """Compute zero-filled means over each file's own year window, selected by column position."""
    usable_files = with_header_status(parse_headers(files, ["rel_path"])).where(
        "verdict IN ('ok', 'other_years')"
    )
    with_first_year = usable_files.withColumn(
        "first_year", csv.to_year(get("header", "window_start"))
    )
    lines = indicator_lines(with_first_year, ["rel_path"], indicators)
    # The year columns use the trusted zone's names but contain values from the file's own year window.
    records = filter_not_null(
        parse_trusted_records(lines, ["rel_path", "first_year"]), NAME_KEYS
    )
    last_year = (col("first_year") + (len(DECADE) - 1)).alias("last_year")
    by_series = records.groupBy("rel_path", *NAME_KEYS, "first_year", last_year)
    return by_series.agg(F.max(zero_filled_mean()).alias("avg_value"))


def union_by_year(files: DataFrame) -> DataFrame:
    """Union all files in long format, aligned by year column name, keeping the source path and line number."""
    return _unpivot_year_values(
        _parse_labelled_files(files, ["rel_path"]),
        ["rel_path"],
        first_of_each_year=True,
    )


def conflicts_between_files(files: DataFrame) -> DataFrame:
    """Find cells whose values conflict across files, with the minimum, maximum and their source paths.

    Duplicates within a file resolve to the maximum value. Ties between files go to the path that sorts first.
    """
    cell_keys = [*NAME_KEYS, "obs_year"]
    values = filter_not_null(union_by_year(files), NAME_KEYS)
    file_values = values.groupBy(*cell_keys, "rel_path").agg(
        F.max("obs_value").alias("value")
    )
    value = col("value")
    cell_stats = file_values.groupBy(*cell_keys).agg(
        count("*").alias("n_files"),
        F.min(value).alias("min_value"),
        F.min(struct(value, "rel_path"))["rel_path"].alias("min_path"),
        F.max(value).alias("max_value"),
        F.min(struct(-value, "rel_path"))["rel_path"].alias("max_path"),
    )
    return cell_stats.where("min_value < max_value")


def diff_last_versions(versions: DataFrame) -> DataFrame:
    """Return values added, removed or changed between each path's latest two versions with valid label columns."""
    latest_versions = parse_headers(
        fetch_by_key(versions, last_two_versions(versions), "file_id"),
        ["rel_path", "age"],
    )
    values = filter_not_null(
        _unpivot_year_values(
            latest_versions, ["rel_path", "age"], first_of_each_year=False
        ),
        NAME_KEYS,
    )
    cell_keys = ["rel_path", *NAME_KEYS, "obs_year"]
    new_value, old_value = (
        F.max(when(col("age") == rank, col("obs_value"))) for rank in (1, 2)
    )
    compared = values.groupBy(*cell_keys).agg(
        old_value.alias("old_value"), new_value.alias("new_value")
    )
    change_kind = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("changed")
    )
    changed = compared.where("old_value IS DISTINCT FROM new_value")
    return changed.select(
        *cell_keys, change_kind.alias("change_kind"), "old_value", "new_value"
    )


def last_two_versions(versions: DataFrame) -> DataFrame:
    """Return `file_id` and `age` (1 = latest) of each path's last two versions with valid labels, if it has two."""
    path_window = Window.partitionBy("rel_path")
    # Spark applies the rank limit in each task before the shuffle, limiting skew from paths with many versions.
    return (
        _parse_labelled_files(versions, ["rel_path", "fetched_at", "file_id"])
        .withColumn(
            "age",
            row_number().over(path_window.orderBy(desc("fetched_at"), desc("file_id"))),
        )
        .where("age <= 2")
        .withColumn("n_versions", count("*").over(path_window))
        .where("n_versions = 2")
        .select("file_id", "age")
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Replace `file_text` with numbered chunks (`piece`, `piece_lines`) and the header line number (`header_no`)."""
    lines = col("lines")
    first_non_empty_pos = array_position(lines, get(array_remove(lines, ""), 0))
    chunk_starts = sequence(lit(1), array_size(lines), lit(LINES_PER_PIECE))
    chunks = transform(
        chunk_starts, lambda start: F.slice(lines, start, LINES_PER_PIECE)
    )
    return (
        files.withColumn("lines", pushdown_barrier(csv.split_lines(col("file_text"))))
        .withColumn(
            "header_no", when(get(lines, 0) != "", 1).otherwise(first_non_empty_pos)
        )
        .select("*", posexplode(chunks).alias("piece", "piece_lines"))
        .drop("file_text", "lines")
    )


def _parse_labelled_files(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return parse_headers(files, keep_cols).where(csv.has_labels(col("header")))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into `fields` and extract the country and indicator names."""
    return lines.withColumn(
        "fields", pushdown_barrier(csv.split_fields(col("line")))
    ).withColumns(
        {
            "country_name": get("fields", csv.COUNTRY_FIELD),
            "indicator_name": get("fields", csv.INDICATOR_FIELD),
        }
    )


def _unpivot_year_values(
    parsed_files: DataFrame, key_cols: Sequence[str], first_of_each_year: bool
) -> DataFrame:
    """Unpivot year columns into one row per numeric value, skipping repeated header rows."""

    def parse_year(column_name: Column, index: Column) -> Column:
        is_first = array_position("header", column_name) == index + 1
        return (
            when(is_first, csv.to_year(column_name))
            if first_of_each_year
            else csv.to_year(column_name)
        )

    with_years = parsed_files.withColumn("years", transform("header", parse_year))
    return (
        _with_fields(explode_lines(with_years, key_cols))
        .where("fields != header")
        .select(
            *key_cols,
            "line_no",
            *NAME_KEYS,
            "fields",
            posexplode_outer("years").alias("place", "obs_year"),
        )
        .where("obs_year IS NOT NULL")
        .withColumn(
            "obs_value", pushdown_barrier(csv.to_number(get("fields", "place")))
        )
        .where("obs_value IS NOT NULL")
        .select(*key_cols, "line_no", "obs_year", *NAME_KEYS, "obs_value")
    )
