"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to va ju".split(),
    "bb": "sch ung ber ein keit ich zu ach tz \u00fc".split(),
    "cc": "eau oi ment ier \u00e9 ou que les on tre".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row size draw offset cell slot start end block bucket root n content host path best rule verdict score "
    "rank kept component_id n_links n_tokens page digest payload original changed findings document listed level"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate words of one to three syllables, sampling the syllables from a Zipf distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame with extra columns whose names collide with the operators' internal columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    }
    return (
        spark.createDataFrame(arrow_table, spark_schema)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of `doc_id`, `text` and optionally `lang`, `source` and `n_chars`."""
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
        n_partitions,
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
