"""A merge-on-read Parquet table that supports upserts and deletes."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, expr, lag, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from panelmart.errors import SchemaMismatchError
from panelmart.operators.joins import anti_join_keys, semi_join_keys, total_bytes
from panelmart.scratch import (
    materialize_with_metrics,
    empty_dataframe,
    with_observation,
)
from panelmart.sources.storage import Storage, escape_glob

DELETED = "_deleted"
BUCKETS_SETTING = "spark.panelmart.tableBuckets"
_BUCKET, _SIDE = "_bucket", "_side"
_INITIAL_BATCH_ID = -1


@dataclass(frozen=True)
class _State:
    """Snapshot metadata describing the table's file layout after a batch.

    `base` pairs each bucket with its active side (copy 0 or 1). `pending` pairs the delta slot of each batch
    since the last compaction with the buckets it modified, oldest first. `key_bytes` is the total size of those
    batches' keys. Older commit markers omit it, in which case readers compute it until the next compaction.
    """

    n_buckets: int
    base: list = field(default_factory=list)
    pending: list = field(default_factory=list)
    key_bytes: int | None = None

    def with_batch(self, slot: int, buckets: list[int], key_bytes: int) -> "_State":
        """Return a copy of the state with a pending batch appended."""
        previous_key_bytes = self.key_bytes if self.pending else 0
        total_key_bytes = (
            None if previous_key_bytes is None else previous_key_bytes + key_bytes
        )
        return replace(
            self, pending=[*self.pending, (slot, buckets)], key_bytes=total_key_bytes
        )


class KeyedTable:
    """A table with one row per key, updated in numbered batches by a single writer. Keys must not be null.

    The table is partitioned into buckets by the integer SQL expression `bucket`, or else by a hash of
    `hash_columns` (all key columns by default). A lookup reads only the buckets of the requested keys.

    Each batch writes only its changed rows to a delta directory (slot), which a commit marker makes visible.
    Readers never see partial writes, and a retried batch overwrites only its own output. After `compact_every`
    batches, compaction rewrites only the modified buckets, each to its inactive copy (side). Slots and sides
    are reused in rotation, so old versions need no separate cleanup: storage holds at most two copies of each
    bucket and `2 * compact_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        hash_columns: Sequence[str] | None = None,
        bucket: str | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self._hashed = list(hash_columns or keys)
        self._bucket = bucket
        self._schema = StructType.fromDDL(f"{schema}, {DELETED} boolean, {_BUCKET} int")
        self._storage = Storage(spark, path)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table already has a commit."""
        if not self._marks():
            state = self._state()
            df = self._stored_form(df, state).hint("rebalance", _BUCKET)
            df, observation = with_observation(df, buckets=collect_set(_BUCKET))
            self._write_base(df, lit(0), "static")
            self._mark(
                "initial",
                _INITIAL_BATCH_ID,
                replace(
                    state, base=[(bucket, 0) for bucket in observation.get["buckets"]]
                ),
            )

    def has(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        return batch_id < self.next_batch()

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self._marks(), default=_INITIAL_BATCH_ID) + 1

    def commit(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert one row per key. A row whose optional `DELETED` column is true deletes its key."""
        state = self._state(before=batch_id)
        slot = (
            (state.pending[-1][0] + 1) % (2 * self.compact_every)
            if state.pending
            else 0
        )
        changes_df = self._stored_form(changes_df, state).sortWithinPartitions(
            _BUCKET, *self.keys
        )
        key_bytes = total_bytes(changes_df.select(self.keys))
        changes_df, observation = with_observation(
            changes_df, buckets=collect_set(_BUCKET), key_bytes=key_bytes
        )
        changes_df.write.mode("overwrite").parquet(f"{self.path}/slot_{slot}")
        if len(state.pending) >= self.compact_every:
            state = self._compacted(state)
        self._mark(f"slot_{slot}", batch_id, state.with_batch(slot, **observation.get))

    def last_changes(self) -> DataFrame:
        """Return the rows written by the last batch, including the `DELETED` column."""
        return self._scan_slot(self._state().pending[-1][0]).drop(_BUCKET)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot before one of the last `compact_every` batches.

        `matching` contains key values to look up and must include the columns that determine the bucket.
        Only matching rows are returned, and only their buckets are scanned.
        """
        state = self._state(before)
        buckets = None
        n_bytes = 0
        if not state.base and not state.pending:
            return empty_dataframe(self.spark, self._schema[:-2])
        if matching is not None:
            # Cast to the table's types: keys are also compared by hash, and hashes are type-dependent.
            matching = matching.select(
                [col(key).cast(self._schema[key].dataType) for key in matching.columns]
            )
            buckets_expr = collect_set(self._bucket_of(state))
            matching, metrics = materialize_with_metrics(
                matching.distinct(), n_bytes=total_bytes(matching), buckets=buckets_expr
            )
            buckets = set(metrics["buckets"])
            n_bytes = metrics["n_bytes"]
        return (
            self._newest(state, buckets, matching, n_bytes)
            .where(~col(DELETED))
            .select(self._schema.names[:-2])
        )

    def _newest(
        self,
        state: _State,
        buckets: set[int] | None,
        matching: DataFrame | None = None,
        n_bytes: int = 0,
    ) -> DataFrame:
        """Return the latest row per key in `buckets` (all if None), including tombstones since the last compaction."""

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if buckets is None else df.where(_bucket_filter(buckets))
            return df if matching is None else semi_join_keys(df, matching, n_bytes)

        base_partitions = [
            partition
            for partition in state.base
            if buckets is None or partition[0] in buckets
        ]
        slots = [
            slot
            for slot, modified_buckets in state.pending
            if buckets is None or buckets.intersection(modified_buckets)
        ]
        base_df = self._scan_base(base_partitions)
        if not slots:
            return apply_filters(base_df)
        layers = [self._scan_slot(slot) for slot in reversed(slots)]
        if matching is not None and base_partitions:
            layers.append(base_df)
        layers_with_age = [
            layer.withColumn("_age", lit(age)) for age, layer in enumerate(layers)
        ]
        versions_df = latest_df = apply_filters(
            reduce(DataFrame.unionByName, layers_with_age)
        )
        if len(layers) > 1:
            # Deduplicate with lag: a rank filter adds a pre-shuffle sort, which is wasted as keys are unique per layer.
            newer_version_age = lag("_age").over(
                Window.partitionBy(self.keys).orderBy("_age")
            )
            latest_df = versions_df.withColumn("_newer", newer_version_age).where(
                "_newer IS NULL"
            )
        latest_df = latest_df.select(self._schema.names)
        if matching is not None:
            return latest_df
        # Without `matching`, the base is most of the table, so anti-join it to avoid shuffling its unchanged rows.
        return latest_df.unionByName(
            anti_join_keys(
                apply_filters(base_df), versions_df.select(self.keys), state.key_bytes
            )
        )

    def _compacted(self, state: _State) -> _State:
        """Compact pending batches into their buckets. Tombstones are retained for one cycle so no bucket is empty."""
        modified_buckets, side_by_bucket = {
            bucket for _, buckets in state.pending for bucket in buckets
        }, dict(state.base)
        side_by_bucket |= {
            bucket: 1 - side_by_bucket.get(bucket, 1) for bucket in modified_buckets
        }
        latest_df = self._newest(state, modified_buckets).hint("rebalance", _BUCKET)
        self._write_base(
            latest_df,
            _bucket_filter(
                [bucket for bucket in modified_buckets if side_by_bucket[bucket]]
            ).cast("int"),
            "dynamic",
        )
        return replace(
            state, base=sorted(side_by_bucket.items()), pending=[], key_bytes=0
        )

    def _bucket_of(self, state: _State) -> Column:
        return (
            expr(self._bucket)
            if self._bucket
            else pmod(xxhash64(*self._hashed), state.n_buckets).cast("int")
        )

    def _stored_form(self, df: DataFrame, state: _State) -> DataFrame:
        """Conform the DataFrame to the storage schema, including the tombstone flag and bucket column."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        return df.to(self._schema[:-1]).withColumn(_BUCKET, self._bucket_of(state))

    def _write_base(self, df: DataFrame, side: Column, overwrite_mode: str) -> None:
        df = df.withColumn(_SIDE, side).sortWithinPartitions(_BUCKET, _SIDE, *self.keys)
        writer = df.write.partitionBy(_BUCKET, _SIDE).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").parquet(f"{self.path}/base")

    def _scan_base(self, partitions: list) -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, self._schema)
        base_path = f"{self._storage.location}/base"
        partition_paths = [
            f"{escape_glob(base_path)}/{_BUCKET}={bucket}/{_SIDE}={side}"
            for bucket, side in partitions
        ]
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )
        return df.where(~col(DELETED)).drop(_SIDE)

    def _scan_slot(self, slot: int) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            f"{escape_glob(self.path)}/slot_{slot}"
        )

    def _mark(self, folder: str, batch_id: int, state: _State) -> None:
        self._storage.create_json(f"{folder}/_batch_{batch_id}", asdict(state))

    def _marks(self) -> dict[int, str]:
        return {
            int(path.rpartition("_")[2]): path
            for path in self._storage.glob("{initial,slot_*}/_batch_*")
        }

    def _state(self, before: int | None = None) -> _State:
        markers = sorted(self._marks().items())
        earlier_markers = [
            path for batch_id, path in markers if before is None or batch_id < before
        ]
        if len(markers) - len(earlier_markers) > self.compact_every:
            raise ValueError(
                f"{self.path} no longer holds its rows from before batch {before}"
            )
        if not markers and self._storage.glob("{changes,snapshot}_*"):
            raise SchemaMismatchError(
                f"{self.path} holds a table from before buckets; rebuild it in a new folder"
            )
        if not earlier_markers:
            return _State(int(self.spark.conf.get(BUCKETS_SETTING, "16")))
        return _State(**self._storage.read_json(earlier_markers[-1]))


def _bucket_filter(buckets: Collection[int]) -> Column:
    return expr(
        f"{_BUCKET} IN ({', '.join(map(str, sorted(buckets)))})" if buckets else "false"
    )
