"""Data service queries on the refined matrix: list the measures and fetch a measure by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    to_json,
    try_element_at,
    when,
)

from panelmart.errors import KeyNotAMeasureError, MeasureNotFound, MeasureRequiredError
from panelmart.functions.columns import quoted, string_array
from panelmart.functions.text import fold_name, fold_name_column
from panelmart.operators.profiling import column_info
from panelmart.operators.stacking import indexed_names
from panelmart.study import COUNTRY_KEY, MEASURE_ROUTE

# HTTP status code for each request outcome.
STATUS_CODES = {
    "ok": 200,
    "missing": MeasureRequiredError.status,
    "key_column": KeyNotAMeasureError.status,
    "not_found": MeasureNotFound.status,
}


def measure_names(matrix: DataFrame) -> list[str]:
    """Return all column names except the key, in schema order."""
    return [name for name in matrix.columns if name != COUNTRY_KEY]


def list_measures(matrix: DataFrame) -> DataFrame:
    """Return one row per measure with its column index and data type. Only the schema is read."""
    names, types = zip(*matrix.dtypes)
    measures = indexed_names(matrix.sparkSession, names, "measure").where(
        col("measure") != COUNTRY_KEY
    )
    return measures.select(
        "measure",
        col("place").alias("column_index"),
        get(string_array(types), "place").alias("data_type"),
    )


def resolve_measure(matrix: DataFrame, typed: str | None) -> str:
    """Resolve the user-supplied name `typed` to a measure column, ignoring case and surrounding whitespace."""
    if not typed:
        raise MeasureRequiredError("a measure name is required")
    name = _index_by_normalized_name(matrix.columns).get(fold_name(typed))
    if name is None:
        raise MeasureNotFound(typed, measure_names(matrix))
    if name == COUNTRY_KEY:
        raise KeyNotAMeasureError(f"{COUNTRY_KEY!r} is the key, not a measure")
    return name


def select_measure(matrix: DataFrame, typed: str | None) -> DataFrame:
    """Select the key column and the requested measure for all countries."""
    return matrix.select(COUNTRY_KEY, quoted(resolve_measure(matrix, typed)))


def to_json_records(matrix: DataFrame) -> DataFrame:
    """Serialize to one JSON object per measure and country, with 'Country' and the measure name as keys."""
    records = [
        struct(
            lit(name).alias("requested_data_column"),
            to_json(
                struct(COUNTRY_KEY, quoted(name)), {"ignoreNullFields": "false"}
            ).alias("json_record"),
        )
        for name in measure_names(matrix)
    ]
    record_array = array(*records).cast(
        "array<struct<requested_data_column: string, json_record: string>>"
    )
    return matrix.select(inline(record_array))


def measure_records(matrix: DataFrame, typed: str | None) -> DataFrame:
    """Return the data service response: the JSON records for the requested measure."""
    return to_json_records(select_measure(matrix, typed))


def parse_json_records(records: DataFrame) -> DataFrame:
    """Parse the country and value from each JSON record, keeping the original JSON."""
    json_fields = col("members")
    return records.withColumn(
        "members", from_json("json_record", "map<string, string>")
    ).select(
        "requested_data_column",
        json_fields[COUNTRY_KEY].alias("country"),
        json_fields[col("requested_data_column")].cast("float").alias("avg_value"),
        "json_record",
    )


def with_request_outcomes(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to measure requests and resolve each against `columns`, using the same rules as `resolve_measure`.

    Adds `outcome`, a key of `STATUS_CODES`, and `measure`, the resolved column name when the outcome is 'ok'.
    """
    requested_name = col("column_param")
    resolved_name = _look_up(
        _index_by_normalized_name(columns), fold_name_column(requested_name)
    )
    measure_requests = requests.where(col("route") == MEASURE_ROUTE).withColumn(
        "measure", resolved_name
    )
    measure = col("measure")
    outcome = (
        when(requested_name.isNull() | (requested_name == ""), "missing")
        .when(measure.isNull(), "not_found")
        .when(measure == COUNTRY_KEY, "key_column")
        .otherwise("ok")
    )
    return measure_requests.withColumns(
        {"outcome": outcome, "measure": when(outcome == "ok", measure)}
    )


def resolve_requests(requests: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return each distinct request's outcome and status, with the response size or the `available` measures."""
    outcomes = (
        with_request_outcomes(requests, matrix.columns)
        .select("request_id", "outcome", "measure")
        .distinct()
    )
    # Safe to broadcast: there is only one row per matrix column.
    column_counts = column_info(matrix).selectExpr(
        "column_name AS measure", "n_rows AS n_records", "n_filled AS n_values"
    )
    return outcomes.join(broadcast(column_counts), "measure", "left").select(
        "request_id",
        "outcome",
        _look_up(STATUS_CODES, col("outcome")).alias("status"),
        "measure",
        "n_records",
        "n_values",
        when(col("outcome") == "not_found", string_array(measure_names(matrix))).alias(
            "available"
        ),
    )


def _index_by_normalized_name(columns: Sequence[str]) -> dict[str, str]:
    """Map normalized names to column names. On a collision, the first column takes precedence."""
    return {fold_name(name): name for name in reversed(columns)}


def _look_up(mapping: Mapping[str, str | int], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
