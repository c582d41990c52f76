"""Merge-on-read state tables: each batch appends a delta instead of rewriting the table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.session import get_fixed_partition_count
from playtally.sources.store import TableStore

_REVISION, _BUCKET = "revision", "key_bucket"


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table in a ``TableStore``, whose rows are combined by ``merge``.

    Once ``max_deltas`` deltas have accumulated, the next write compacts them with the new delta.
    If ``partition_by`` names a string column, each partition is compacted independently. Deltas
    that are already ``clustered`` by that column are appended without a shuffle.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None
    max_deltas: int = 16
    clustered: bool = False

    def add(self, store: TableStore, delta: DataFrame) -> None:
        """Write ``delta``, compacting if needed. The caller must commit."""
        delta_counts = store.folder_counts(self.name)
        to_compact = [
            partition
            for partition, count in delta_counts.items()
            if count >= self.max_deltas
        ]
        if to_compact:
            delta = self.merge(store.read(self.name, to_compact).unionByName(delta))
        if self.partition_by:
            if to_compact or not self.clustered:
                delta = delta.hint("rebalance", self.partition_by)
            store.append_partitions(
                self.name, delta, self.partition_by, replacing=to_compact
            )
        elif to_compact:
            store.write({self.name: delta})
        else:
            store.append(self.name, delta)

    def read(
        self, store: TableStore, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the merged table, optionally limited to ``partitions``."""
        return self.merge(store.read(self.name, partitions)).drop(_REVISION)

    def lookup(
        self,
        store: TableStore,
        keys: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the merged rows that match ``keys``. Other rows are scanned but not merged."""
        matched_df = store.read(self.name, partitions).join(
            keys, keys.columns, "left_semi"
        )
        return self.merge(matched_df).drop(_REVISION)


@dataclass(frozen=True)
class BucketedTable:
    """A ``DeltaTable`` hash-partitioned by ``key``, so lookups scan only the relevant buckets.

    As with streaming state, the bucket count is fixed at the store's initial shuffle partition
    count.
    """

    name: str
    key: str
    merge: Callable[[DataFrame], DataFrame]

    def _bucketed(self, store: TableStore, df: DataFrame) -> DataFrame:
        num_buckets = store.notes.setdefault(
            "buckets", get_fixed_partition_count(store.spark)
        )
        return df.withColumn(
            _BUCKET, F.pmod(F.xxhash64(self.key), F.lit(num_buckets)).cast("string")
        )

    def _deltas(self, store: TableStore) -> DeltaTable:
        def merge(df: DataFrame) -> DataFrame:
            return self._bucketed(store, self.merge(df.drop(_BUCKET)))

        return DeltaTable(self.name, merge, _BUCKET)

    def add(self, store: TableStore, delta: DataFrame) -> None:
        """Write ``delta``, compacting if needed. The caller must commit."""
        self._deltas(store).add(store, self._bucketed(store, delta))

    def read(self, store: TableStore) -> DataFrame:
        """Read the merged table."""
        return self._deltas(store).read(store).drop(_BUCKET)

    def lookup(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Return the merged rows whose ``key`` is in ``keys``. Evaluates ``keys`` twice."""
        (bucket_ids,) = self._bucketed(store, keys).agg(F.collect_set(_BUCKET)).first()
        return (
            self._deltas(store)
            .lookup(store, keys.select(self.key), bucket_ids)
            .drop(_BUCKET)
        )


def with_revision(df: DataFrame, store: TableStore) -> DataFrame:
    """Add a revision newer than any in ``store``, for tables merged with ``latest_revision``."""
    return df.withColumn(_REVISION, F.lit(store.version).cast("long"))


def latest_revision(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that deduplicates on ``key_cols``, keeping the latest revision."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in key_cols)
        return df.groupBy(*key_cols).agg(
            *(F.max_by(name, _REVISION).alias(name) for name in value_cols)
        )

    return merge
