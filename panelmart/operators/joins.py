"""Lookup joins for DataFrames whose join keys may be heavily skewed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from panelmart.functions.columns import quoted
from panelmart.scratch import materialize_with_metrics
from panelmart.session import task_count

BROADCAST_LIMIT_SETTING = "spark.panelmart.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20
_ROW_BYTES, _SLOT_BYTES = 16, 8
_SALT, _SALTS_PER_TASK = "_lookup_salt", 4
_BLOOM_FILTER_WORDS = 1 << 22
# Sized to fit the default broadcast limit. Used where one job builds several Bloom filters.
_SMALL_BLOOM_FILTER_WORDS = _DEFAULT_BROADCAST_LIMIT // (_ROW_BYTES + 2 * _SLOT_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join and add a join hint based on its size.

    Within the broadcast limit it is broadcast, so the left side is not shuffled and key skew does not
    matter. Above the limit both sides are shuffled. Adaptive query execution (AQE) then splits skewed
    partitions, which it cannot do while either side is an unmaterialized aggregate on the join keys.
    """
    df, metrics = materialize_with_metrics(df, n_bytes=total_bytes(df))
    return with_join_hint(df, metrics["n_bytes"])


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    row_bytes = lit(_ROW_BYTES).cast("bigint")
    for field in df.schema:
        row_bytes += _value_bytes(col(quoted(field.name)), field.dataType)
    return coalesce(F.sum(row_bytes), lit(0))


def with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if `n_bytes` is within the broadcast limit, otherwise a sort-merge hint."""
    return (
        broadcast(df)
        if n_bytes <= broadcast_limit(df.sparkSession)
        else df.hint("merge")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join on possibly skewed `keys` to a lookup table with few rows per key.

    The lookup table is materialized and measured. It is broadcast if it is within the broadcast limit;
    otherwise the join is salted. Neither strategy relies on Spark's own join settings.
    """
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, n_bytes=total_bytes(lookup_df)
    )
    if metrics["n_bytes"] <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), keys, how)
    return join_salted(df, lookup_df, keys, salt_columns, how)


def join_sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], salt_columns: list[str]
) -> DataFrame:
    """Left join like `join_lookup`, but avoid shuffling unmatched rows even when the lookup table is large.

    Above the broadcast limit, a Bloom filter of the lookup keys selects the rows that need the shuffle join.
    """
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, n_bytes=total_bytes(lookup_df)
    )
    if metrics["n_bytes"] <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), keys, "left")
    bloom_filter, may_match = _build_bloom_filter(
        lookup_df, keys, _SMALL_BLOOM_FILTER_WORDS
    )
    joined = join_salted(
        df.join(bloom_filter, may_match, "semi"), lookup_df, keys, salt_columns, "left"
    )
    return joined.unionByName(
        df.join(bloom_filter, may_match, "anti"), allowMissingColumns=True
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted shuffle join, spreading each key's rows across tasks by a hash of `salt_columns`.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys do not fan out.
    """
    salted = df.withColumn(
        _SALT,
        pmod(
            xxhash64(*salt_columns), lit(_SALTS_PER_TASK * task_count(df.sparkSession))
        ),
    )
    salted_lookup = (
        salted.select(*keys, _SALT).distinct().join(lookup_df.hint("merge"), keys)
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def fetch_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, n_bytes: int | None = None
) -> DataFrame:
    """Inner join a wide DataFrame to `keys_df` on its unique `key`, avoiding a shuffle of unmatched rows.

    `keys_df` is materialized and measured unless the caller has done so and passes `n_bytes`. If it is too
    large to broadcast, a fixed-size Bloom filter of its keys is broadcast instead to pre-filter `df`.
    """
    if n_bytes is None:
        keys_df, metrics = materialize_with_metrics(
            keys_df, n_bytes=total_bytes(keys_df)
        )
        n_bytes = metrics["n_bytes"]
    if n_bytes > broadcast_limit(df.sparkSession):
        df = df.join(*_build_bloom_filter(keys_df, [key], _BLOOM_FILTER_WORDS), "semi")
    return df.join(with_join_hint(keys_df, n_bytes), key)


def semi_join_keys(df: DataFrame, keys_df: DataFrame, n_bytes: int) -> DataFrame:
    """Semi join on all columns of `keys_df`, whose size is `n_bytes`. Very few unmatched rows are shuffled."""
    if n_bytes > broadcast_limit(df.sparkSession):
        df = df.join(
            *_build_bloom_filter(keys_df, keys_df.columns, _SMALL_BLOOM_FILTER_WORDS),
            "semi",
        )
    return df.join(with_join_hint(keys_df, n_bytes), keys_df.columns, "semi")


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, n_bytes: int | None = None
) -> DataFrame:
    """Anti join on all columns of the materialized `keys_df`. Very few retained rows are shuffled.

    Measuring `keys_df` takes an extra scan unless its size is passed as `n_bytes`.
    """
    if n_bytes is None:
        [n_bytes] = keys_df.agg(total_bytes(keys_df)).first()
    if n_bytes <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(keys_df), keys_df.columns, "anti")
    bloom_filter, may_match = _build_bloom_filter(
        keys_df, keys_df.columns, _SMALL_BLOOM_FILTER_WORDS
    )
    false_positives = df.join(bloom_filter, may_match, "semi").join(
        keys_df.hint("merge"), keys_df.columns, "anti"
    )
    return false_positives.unionByName(df.join(bloom_filter, may_match, "anti"))


def _build_bloom_filter(
    df: DataFrame, keys: list[str], n_words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of at most `n_words` rows and the join condition that probes it.

    The condition matches every key in `df`, plus a few false positives.
    """
    word_index = pmod(xxhash64(*keys), lit(n_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, {', '.join(keys)}) & 63)" for seed in range(2)
        )
    )
    bloom_filter = df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes: its fixed-width slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return _SLOT_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _SLOT_BYTES * (1 + coalesce(array_size(value), lit(0)))
    if isinstance(data_type, StructType):
        return _ROW_BYTES + sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, AtomicType):
        return _SLOT_BYTES
    raise TypeError(f"cannot measure values of the type {data_type.simpleString()}")


def filter_by_allowlist(
    df: DataFrame, allowlist: DataFrame, max_literals: int = 1000
) -> DataFrame:
    """Keep the rows whose value appears in the single-column `allowlist`. `df` may be a streaming DataFrame.

    A short allowlist becomes an `isin` filter, so predicate pushdown can skip row groups. A longer
    one is applied with a semi join.
    """
    [column] = allowlist.columns
    values = [value for (value,) in allowlist.take(max_literals + 1)]
    if len(values) <= max_literals:
        return df.where(col(column).isin(values))
    return df.join(broadcast_if_small(allowlist), column, "semi")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a skewed join on its grouping keys, without materializing it.

    The extra shuffle of the small side adds a stage boundary after the aggregate, which lets AQE
    split the other side's skewed partitions.
    """
    return aggregated.hint("rebalance")
