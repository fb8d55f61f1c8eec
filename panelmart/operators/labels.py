"""Repair panel labels using the country and indicator reference tables."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    nvl2,
    pandas_udf,
    struct,
    when,
)

from panelmart.functions.text import fold_name_column
from panelmart.operators.joins import join_sparse_lookup, join_lookup
from panelmart.study import year_columns

DIMENSIONS = ("country", "indicator")


def resolve_labels(
    panel: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Add `country` and `indicator` structs with the matching reference entry's `code` and `name`, or null.

    A code match takes precedence. Otherwise the name must match exactly one entry, ignoring case,
    surrounding whitespace and Unicode normalization form. Each distinct label is resolved once, and
    rows that already have canonical labels skip the shuffle join.
    """
    resolved = panel
    for dimension, reference_df in zip(DIMENSIONS, (countries, indicators)):
        label_mapping = _build_label_mapping(panel, reference_df, dimension).withColumn(
            "deviates", lit(True)
        )
        labelled = resolved.withColumn("label", _label_struct(dimension))
        resolved = join_sparse_lookup(labelled, label_mapping, ["label"], panel.columns)
        resolved = resolved.withColumn(
            dimension, nvl2("deviates", dimension, "label")
        ).drop("label", "deviates")
    return resolved


def repaired_series(resolved: DataFrame) -> DataFrame:
    """Aggregate to one row per resolved country and indicator.

    Returns the canonical labels, the maximum value for each year, `n_rows` and `n_repaired`.
    """
    is_canonical = (_label_struct("country") == col("country")) & (
        _label_struct("indicator") == col("indicator")
    )
    grouped = resolved.where("country IS NOT NULL AND indicator IS NOT NULL").groupBy(
        *DIMENSIONS
    )
    series = grouped.agg(
        *(F.max(year).alias(year) for year in year_columns()),
        count("*").alias("n_rows"),
        count_if(~is_canonical).alias("n_repaired"),
    )
    label_exprs = [
        f"{dimension}.{field} AS {dimension}_{field}"
        for field in ("code", "name")
        for dimension in DIMENSIONS
    ]
    return series.selectExpr(*label_exprs, *series.columns[len(DIMENSIONS) :])


def unresolved_rows(resolved: DataFrame) -> DataFrame:
    """Return the full rows with an unmatched country or indicator, adding a `reason` column."""
    reasons = [
        when(isnull(dimension), f"unknown_{dimension}") for dimension in DIMENSIONS
    ]
    unresolved = resolved.where("country IS NULL OR indicator IS NULL")
    return unresolved.withColumn("reason", concat_ws(",", *reasons)).drop(*DIMENSIONS)


def _label_struct(dimension: str) -> Column:
    """Combine a dimension's code and name into a struct, whose fields compare null-safely."""
    return struct(
        col(f"{dimension}_code").alias("code"), col(f"{dimension}_name").alias("name")
    )


def _build_label_mapping(
    panel: DataFrame, reference_df: DataFrame, dimension: str
) -> DataFrame:
    """Map each distinct non-canonical `label` to its reference entry, in a column named after the dimension."""
    entries = reference_df.select(_label_struct(dimension).alias("entry"))
    by_code = entries.select("entry.code", col("entry").alias("coded"))
    by_name = entries.select(
        _normalize_name("entry.name").alias("spelling"), "entry"
    ).groupBy("spelling")
    by_name = by_name.agg(F.max("entry").alias("named"), count("*").alias("n")).where(
        "n = 1 AND spelling != ''"
    )
    canonical = by_code.groupBy("code").agg(
        F.max("coded").alias("label"), count("*").alias("n")
    )
    canonical = canonical.where("n = 1 AND code IS NOT NULL")

    labels = panel.select(_label_struct(dimension).alias("label")).distinct()
    # Use a left join and filter: an anti join would be pushed below `distinct` and shuffle one label per input row.
    labels = labels.join(
        canonical.select("label", "n").hint("merge"), "label", "left"
    ).where("n IS NULL")
    labels = labels.select(
        "label", "label.code", _normalize_name("label.name").alias("spelling")
    )
    labels = join_lookup(labels, by_code, ["code"], ["label"], "left")
    labels = join_lookup(labels, by_name, ["spelling"], ["label"], "left")
    return labels.select("label", coalesce("coded", "named").alias(dimension))


def _normalize_name(column: str) -> Column:
    """Normalize a name to Unicode NFC, then trim and case-fold it. Spark has no built-in NFC function."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return fold_name_column(normalize_nfc(column))
