"""Flatten and profile the event log's schemaless key-value arrays (bags)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import bags


def _union_bag_entries(get_entries: Callable[[str], DataFrame]) -> DataFrame:
    """Union the entries of both bags. Each branch scans only one bag, so each bag is read once."""
    return get_entries(bags.PARAMS).unionByName(get_entries(bags.PROPERTIES))


def _explode_bag(events: DataFrame, bag: str, *columns: str) -> DataFrame:
    """Explode a bag into one row per entry; ``is_first`` flags a key's first entry in an event."""
    is_first = (
        "if(entry.key IS NOT NULL, array_position(keys, entry.key) = position + 1, "
        "size(array_except(array(entry.key), slice(keys, 1, position))) = 1)"
    )
    return events.selectExpr(
        *columns, f"{bag}.key AS keys", f"posexplode({bag}) AS (position, entry)"
    ).selectExpr(
        *columns,
        f"'{bag}' AS bag",
        "entry.key AS entry_key",
        "entry.value AS value",
        f"{is_first} AS is_first",
    )


def typed_bag_values(events: DataFrame) -> DataFrame:
    """Return a long-format table with one row per event, bag and key, and four typed values."""
    columns = ("user_pseudo_id", "event_timestamp", "event_name")
    entries = _union_bag_entries(lambda bag: _explode_bag(events, bag, *columns))
    return (
        entries.filter("entry_key IS NOT NULL AND is_first")
        .select(*columns, "bag", "entry_key", *bags.typed_value_columns("value"))
        .withColumnRenamed("user_pseudo_id", "user_id")
    )


def bag_key_catalog(events: DataFrame) -> DataFrame:
    """Profile bag keys by event name: populated value fields, frequency and shard range."""
    all_null_sql = " AND ".join(f"value.{field} IS NULL" for field in bags.VALUE_FIELDS)
    count_exprs = {
        "entries": "count(*)",
        "events": "count_if(is_first)",
        **{f"{field}s": f"count(value.{field})" for field in bags.VALUE_FIELDS},
        "empty_values": f"count_if({all_null_sql})",
    }
    group_keys = ("event_name", "bag", "entry_key")
    # Group by shard first so the full scan uses hash aggregation; min(string) would force a sort.
    catalog = (
        _union_bag_entries(lambda bag: _explode_bag(events, bag, "event_name", "shard"))
        .groupBy(*group_keys, "shard")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .groupBy(*group_keys)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_exprs),
            F.expr("min(shard) AS first_shard"),
            F.expr("max(shard) AS last_shard"),
        )
    )
    totals = events.groupBy(F.col("event_name").alias("name")).agg(
        F.count("*").alias("total")
    )
    return catalog.join(totals, F.expr("event_name <=> name")).selectExpr(
        *group_keys,
        *count_exprs,
        "100D * events / total AS coverage_pct",
        "first_shard",
        "last_shard",
    )
