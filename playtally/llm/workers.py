"""Helpers for running this package's NumPy and Arrow kernels in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from playtally.shipping import ship_package

Columns = dict[str, object]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]

# Kernels use a few dozen bytes per byte of text, so small batches limit Python worker memory.
_MAX_BATCH_BYTES = 2 << 20


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` to the executors and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits ``_MAX_BATCH_BYTES`` or is a single row."""
    if batch.num_rows <= 1 or batch.nbytes <= _MAX_BATCH_BYTES:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``kernel``, which maps Arrow arrays to one value per row."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch(list(columns), names=[""] * len(columns)))
        return pa.concat_arrays(
            [pa.array(kernel(*chunk.columns), arrow_type) for chunk in chunks]
        )

    return F.arrow_udf(apply, return_type)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's batches. It yields column dicts matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        for columns in kernel(
            chain.from_iterable(map(_split_batch, non_empty_batches))
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Like ``map_partitions``, but apply ``kernel`` to one batch at a time."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(kernel, batches)), schema
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by ``key_col`` so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            pending and pending[-1][key_col][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_groups(df: DataFrame, key_col: str, kernel: Kernel, schema: str) -> DataFrame:
    """Like ``map_batches``, but each batch holds complete groups, sorted by integer ``key_col``.

    Multiple small groups can share a batch. The caller must bound the group size.
    """
    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col),
        lambda batches: chain.from_iterable(
            map(kernel, _rebatch_by_key(batches, key_col))
        ),
        schema,
    )
