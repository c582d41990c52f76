"""Skew-resistant joins, window aggregates and range expansion.

A cloned test image can send a third of the log under one device ID. Grouped sums handle this
through partial aggregation, but a window or join would send all those rows to one task. Adaptive
query execution splits neither a window nor a join whose other side is an aggregate on the join key,
so these helpers split hot keys explicitly. Results are exact: nothing is capped or sampled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.days import MINUTE
from playtally.session import get_fixed_partition_count

SALTS = 1024

# Time slice width for partitioning per-device windows. A year has about 52,000 slices.
TIME_SLICE = 10 * MINUTE

_RANGE_CHUNK = 100_000


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to parallelize costly work when there are fewer files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if len(df.inputFiles()) >= parallelism else df.repartition(parallelism, key)
    )


def _add_salt(df: DataFrame, salt_cols: Sequence[str], salts: int) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to ``lookup``, salting the join key with a hash of ``salt_cols``.

    Each lookup row is replicated only for the salts that occur with its key, so ordinary keys need
    one copy and only hot keys fan out.
    """
    salted = _add_salt(df, salt_cols, SALTS)
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    aggs: Mapping[str, tuple[Callable[..., Column], Column | str]],
    salts: int = SALTS,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, as a salted alternative to a window.

    ``aggs`` maps each new column to ``(function, input)``. The function must be able to merge its
    own partial results, like ``F.sum``, ``F.min`` or ``F.max``. Rows with a null key get nulls.
    If ``df`` is known to be small, pass ``salts=1`` to use a plain window.
    """
    key_window = Window.partitionBy(key)
    if salts == 1:
        return df.withColumns(
            {
                name: F.when(F.isnotnull(key), agg_fn(input_col).over(key_window))
                for name, (agg_fn, input_col) in aggs.items()
            }
        )
    salted = _add_salt(df, salt_cols, salts)
    totals = (
        salted.groupBy(key, "_salt")
        .agg(
            *(
                agg_fn(input_col).alias(name)
                for name, (agg_fn, input_col) in aggs.items()
            )
        )
        .withColumns(
            {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    return salted.join(totals, [key, "_salt"], "left").drop("_salt")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slices: Sequence[Column],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates ordered by ``order`` without sorting all of a key's rows in one task.

    Every column in ``sums`` and ``maxes`` gets a ``<name>_before`` over the key's preceding rows: 0
    for an empty sum, null for an empty maximum. Sums also get the key's ``<name>_total``.

    ``slices`` are integer expressions that split each key into contiguous ranges. They must be
    non-decreasing along ``order``, with nulls last. Each slice is sorted independently, and only
    one summary row per slice enters the per-key window. Aggregate duplicate rows into a count first
    so they cannot skew a slice; both consumers of ``df`` then reuse that shuffle. Keys must not
    be null.
    """
    null_sentinel = F.lit(2**63 - 1)
    slice_cols = {
        f"_slice_{i}": F.coalesce(expr, null_sentinel) for i, expr in enumerate(slices)
    }
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxes, F.max)}
    preceding = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(*keys)
    prior_slices_window = key_window.orderBy(*slice_cols).rowsBetween(*preceding)
    slice_window = (
        Window.partitionBy(*keys, *slice_cols).orderBy(*order).rowsBetween(*preceding)
    )

    sliced = df.withColumns(slice_cols)
    slice_aggregates = (
        sliced.groupBy(*keys, *slice_cols)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *keys,
            *slice_cols,
            *(
                agg_fn(name).over(prior_slices_window).alias(f"_carried_{name}")
                for name, agg_fn in agg_fns.items()
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in sums),
        )
    )

    def aggregate_preceding(name: str) -> Column:
        prior_slices = f"_carried_{name}"
        within_slice = agg_fns[name](name).over(slice_window)
        if name in sums:
            return F.zeroifnull(prior_slices) + F.zeroifnull(within_slice)
        return F.greatest(prior_slices, within_slice)

    return sliced.join(slice_aggregates, [*keys, *slice_cols]).select(
        *df.columns,
        *(aggregate_preceding(name).alias(f"{name}_before") for name in agg_fns),
        *(f"{name}_total" for name in sums),
    )


def expand_ranges(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row's inclusive integer range from ``first`` to ``last`` into ``output_col``.

    Long ranges are split into chunks and distributed across tasks. An empty range yields no rows.
    """
    chunks = (
        df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
        .filter("_first <= _last")
        .withColumn(
            "_first", F.expr(f"explode(sequence(_first, _last, {_RANGE_CHUNK}L))")
        )
    )
    chunk_end = f"_first + least(_last - _first, {_RANGE_CHUNK - 1})"
    return (
        chunks.repartition(get_fixed_partition_count(df.sparkSession), *chunks.columns)
        .withColumn(output_col, F.expr(f"explode(sequence(_first, {chunk_end}))"))
        .drop("_first", "_last")
    )
