"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.days import parse_compact_date
from playtally.functions.once import with_computed


def parse_event_date(df: DataFrame) -> DataFrame:
    """Replace the ``event_date`` string with the date ``d``, dropping rows without a valid date.

    Parsing a date for every event costs more than the rest of a daily count. Each date has only one
    valid string form, so operators group by the string first and parse after aggregating.
    """
    other_cols = (name for name in df.columns if name != "event_date")
    parsed = with_computed(df, d=parse_compact_date("event_date")).filter(
        "d IS NOT NULL"
    )
    return parsed.select("d", *other_cols)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Union ``dfs`` and sum ``measures`` by ``keys``, treating missing measures as 0.

    This acts as a null-safe full outer join of any number of tables in a single shuffle.
    """
    sum_exprs = (F.expr(f"zeroifnull(sum({name})) AS {name}") for name in measures)
    return union_by_name(dfs).groupBy(*keys).agg(*sum_exprs)


def densify(
    daily: DataFrame, key: str, measures: Sequence[str], always: Sequence[str] = ()
) -> DataFrame:
    """Expand a daily series to every combination of its dates and keys, plus keys in ``always``.

    Missing values are filled with 0. A row with a null key contributes only its date. The input is
    already aggregated and no larger than the output, so keys are collected with a global window.
    """
    observed_keys = F.collect_set(key).over(Window.partitionBy())
    all_keys = F.array_union(observed_keys, F.lit(list(always)).cast("array<string>"))
    map_entry = F.when(F.isnotnull(key), F.struct(key, F.struct(*measures)))
    return (
        daily.withColumn("_keys", all_keys)
        .groupBy("d", "_keys")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("_cells"))
        .withColumn(key, F.explode("_keys"))
        .selectExpr(
            "d",
            key,
            *(f"zeroifnull(_cells[{key}].{name}) AS {name}" for name in measures),
        )
    )


def rank_top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based ``rank`` as the first column.

    Each task keeps only its local top ``k``, so only those rows reach the final ranking.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")
