"""Update tables incrementally as shards arrive, without rereading earlier shards.

Each run commits its tables together with metadata on what has been processed, so an interrupted
run is safe to retry. The state contains device IDs and must not be published.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions.days import parse_compact_date
from playtally.operators import devices
from playtally.operators.activity import merge_user_days, user_days
from playtally.operators.engagement import daily_kpis
from playtally.operators.window import ExportWindow
from playtally.sources.deltas import DeltaTable
from playtally.sources.store import TableStore

DAILY_TABLE = "daily"
USER_DAYS_TABLE = "user_days"
DEVICES = DeltaTable("devices", devices.merge_device_states)
PENDING = DeltaTable("pending", lambda events: events)


def _days_by_shard(batch_df: DataFrame) -> dict[str, list[str]]:
    """Collect each shard's ISO event dates. Shards are daily, so the date range bounds the size."""
    shard_dates = batch_df.select("shard", "event_date").distinct()
    days = F.sort_array(F.collect_list(parse_compact_date("event_date").cast("string")))
    return dict(shard_dates.groupBy("shard").agg(days).collect())


def update_daily_kpis(batch_df: DataFrame, state: str) -> DataFrame:
    """Update the stored daily KPIs from a batch of complete shards and return them.

    Each shard is stored as a user-day summary that overwrites any previous version. Only the days
    in the new or overwritten versions are recomputed, from the summaries that contain them.
    ``last_shard`` is the maximum shard name with a row for that day.
    """
    store = TableStore(batch_df.sparkSession, state)
    stored_shards = store.notes.get("shards", {})
    batch_shards = _days_by_shard(batch_df)
    affected_days = {
        day
        for shard, days in batch_shards.items()
        for day in (*days, *stored_shards.get(shard, ()))
    }
    all_shards = {**stored_shards, **batch_shards}

    summary = user_days(batch_df, by=["shard"]).hint("rebalance", "shard")
    store.replace_partitions(
        {USER_DAYS_TABLE: summary.sortWithinPartitions("shard", "d")}, "shard"
    )

    is_affected = F.col("d").isin(sorted(affected_days))
    shards_to_read = [
        shard for shard, days in all_shards.items() if affected_days.intersection(days)
    ]
    affected_df = store.read(USER_DAYS_TABLE).filter(
        F.col("shard").isin(shards_to_read) & is_affected
    )
    last_shards = affected_df.groupBy("d").agg(F.max("shard").alias("last_shard"))
    daily_df = daily_kpis(merge_user_days(affected_df)).join(last_shards, "d")
    if DAILY_TABLE in store:
        daily_df = store.read(DAILY_TABLE).filter(~is_affected).unionByName(daily_df)
    store.write({DAILY_TABLE: daily_df.hint("rebalance")})
    store.commit(shards=all_shards)
    return store.read(DAILY_TABLE)


def update_device_rollup(
    batch_df: DataFrame, window: ExportWindow, state: str
) -> DataFrame:
    """Merge a batch of complete shards into the stored device table and return its rollup.

    Only the devices in the batch are written. Shards may arrive in any order. Previously merged
    shards are skipped, so submit a shard only once it is complete.

    ``window`` bounds the valid timestamps. It may grow between runs but must not shrink. Shards
    outside it are left for a later batch. Events with out-of-range timestamps are buffered in
    ``PENDING`` and merged by the first run whose window includes them. The next compaction then
    removes them from ``PENDING``.
    """
    store = TableStore(batch_df.sparkSession, state)
    previous_window = ExportWindow.from_label(store.notes.get("event_window"))
    if not window.covers(previous_window):
        raise PlaytallyError(
            f"{state} holds events of {previous_window.label}; the window must cover that."
        )
    merged_shards = store.notes.get("shards", [])
    new_events = batch_df.filter(
        window.holds_shard() & ~F.col("shard").isin(merged_shards)
    )
    new_shards = [row.shard for row in new_events.select("shard").distinct().collect()]
    if new_shards or window != previous_window or DEVICES.name not in store:
        events = new_events
        if previous_window and window != previous_window:
            events = new_events.unionByName(
                PENDING.read(store).filter(~previous_window.holds_clock())
            )
        DEVICES.add(
            store, devices.device_states(devices.flatten_events(events, window))
        )
        pending_table = replace(
            PENDING, merge=lambda df: df.filter(~window.holds_clock())
        )
        pending_table.add(store, pending_table.merge(new_events))
        store.commit(
            shards=sorted([*merged_shards, *new_shards]), event_window=window.label
        )
    return devices.device_rollup(DEVICES.read(store))


@dataclass(frozen=True)
class StoredDevices:
    """The device states and latest export window stored by ``update_device_rollup``."""

    states: DataFrame
    window: ExportWindow


def read_stored_devices(spark: SparkSession, state: str) -> StoredDevices:
    """Read the current device states and export window from ``state``."""
    store = TableStore(spark, state)
    return StoredDevices(
        DEVICES.read(store), ExportWindow.from_label(store.notes["event_window"])
    )
