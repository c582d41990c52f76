"""Streaming jobs that track each device's inactivity status and install attribution.

The state can be merged in any order, so it is kept entirely in stored tables. Each batch appends
its partial aggregates and recomputes results only for the affected devices. It reads only those
devices' buckets and the deadline partitions for the days that its event time advances through.

Like their batch counterparts, both jobs ignore events outside the export window and installs
outside the install period. Each file is read only once, so resuming with different bounds is
rejected. Set both ranges to cover the expected lifetime of the stream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import events as ev
from playtally.functions.days import DAY, HOUR, time_bucket
from playtally.functions.text import trim_to_null
from playtally.operators import devices
from playtally.operators.installs import InstallPeriod, install_claims, winning_claims
from playtally.operators.shapes import union_by_name
from playtally.operators.skew import salted_join
from playtally.operators.window import ExportWindow
from playtally.sources.deltas import (
    BucketedTable,
    DeltaTable,
    with_revision,
    latest_revision,
)
from playtally.sources.installs import parse_pulls
from playtally.sources.store import TableStore
from playtally.streaming.runner import held, start_batch_sink


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("user_id", "period").agg(
        F.min("first_beat").alias("first_beat"),
        F.max("last_beat").alias("last_beat"),
        F.max("last_event").alias("last_event"),
    )


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("user_id").agg(F.max("latest_id").alias("latest_id"))


STATUS = BucketedTable("status", "user_id", latest_revision("user_id"))
ATTRIBUTION = BucketedTable("attribution", "user_id", latest_revision("user_id"))

_PERIODS = BucketedTable("periods", "user_id", _merge_periods)
_DEADLINES = DeltaTable("deadlines", lambda df: df.distinct(), partition_by="due_day")
_SIGHTINGS = BucketedTable("sightings", "user_id", _merge_sightings)
_DEVICES_BY_AF_ID = BucketedTable("holders", "af_id", lambda df: df.distinct())
_CLAIMS = BucketedTable("claims", "af_id", winning_claims)

# A stream cannot resume from state that was stored without bucketing.
_LAYOUT = {"layout": "buckets"}


def _device_status(periods: DataFrame, max_event_ts: Column, hours: int) -> DataFrame:
    device_window = Window.partitionBy("user_id").orderBy("period")
    previous_heartbeat = F.max("last_beat").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_activity = F.coalesce(F.max("last_beat"), F.max("last_event"))
    return (
        periods.withColumn("gap", F.col("first_beat") - previous_heartbeat)
        .groupBy("user_id")
        .agg(
            last_activity.alias("last_activity_ts"),
            devices.is_inactive(last_activity, max_event_ts, hours).alias("inactive"),
            F.count_if(F.col("gap") > hours * HOUR).alias("comebacks"),
        )
    )


def _get_due_devices(store: TableStore, start_ts: int, end_ts: int) -> DataFrame:
    """Return the devices with an inactivity deadline in ``[start_ts, end_ts)``."""
    partitions = store.folder_counts(_DEADLINES.name)
    days = [day for day in partitions if start_ts // DAY <= int(day) <= end_ts // DAY]
    deadlines = store.read(_DEADLINES.name, days)
    return deadlines.filter(F.col("due").between(start_ts, end_ts - 1)).select(
        "user_id"
    )


def stream_device_inactivity(
    events: DataFrame,
    window: ExportWindow,
    output: str,
    every: str | None = None,
    hours: int = devices.INACTIVITY_HOURS,
) -> StreamingQuery:
    """Maintain ``STATUS`` with each device's last activity, inactive flag and reactivation count.

    A reactivation (counted in ``comebacks``) is a gap of more than ``hours`` between consecutive
    heartbeats. Such a gap cannot fit within a period of that length, so the state needs only the
    first and last heartbeat per device and period, and a late heartbeat can still close a gap.
    Each batch recomputes its own devices, plus any whose deadline its latest event has passed.
    """
    activity = devices.flatten_events(events, window).select(
        "user_id",
        time_bucket("event_timestamp", hours * HOUR).alias("period"),
        devices.heartbeat_time().alias("first_beat"),
        devices.heartbeat_time().alias("last_beat"),
        F.col("event_timestamp").alias("last_event"),
    )

    deadline_sql = f"last_activity_ts + {hours * HOUR}L"
    deadline_cols = F.expr(f"{deadline_sql} AS due"), time_bucket(
        deadline_sql, DAY
    ).cast("string").alias("due_day")

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        with held(_merge_periods(batch)) as periods:
            previous_max_ts = store.notes.get("latest_event")
            max_event_ts = periods.agg(
                F.greatest(F.max("last_event"), F.lit(previous_max_ts))
            ).first()[0]
            _PERIODS.add(store, periods)
            device_ids = periods.select("user_id")
            if previous_max_ts not in (None, max_event_ts):
                device_ids = device_ids.union(
                    _get_due_devices(store, previous_max_ts, max_event_ts)
                )
            with held(device_ids.distinct()) as affected_devices:
                status = _device_status(
                    _PERIODS.lookup(store, affected_devices), F.lit(max_event_ts), hours
                )
                with held(status):
                    STATUS.add(store, with_revision(status, store))
                    _DEADLINES.add(
                        store,
                        status.filter("NOT inactive").select("user_id", *deadline_cols),
                    )
            store.notes["latest_event"] = max_event_ts

    settings = {"inactivity_hours": hours, "event_window": window.label}
    return start_batch_sink(
        activity, "append", process_batch, output, every, **settings, **_LAYOUT
    )


def _get_latest_per_id(batch: DataFrame) -> DataFrame:
    """Return a batch's install claims and the latest event per device and attribution ID.

    A numeric max can use hash aggregation, whereas a struct max would sort every event.
    """
    grouped = batch.groupBy(
        "user_id", F.col("latest_id.value").alias("sighted"), "af_id", "claim"
    )
    return grouped.agg(F.max("latest_id.at").alias("event_timestamp")).select(
        "user_id", ev.with_event_time("sighted").alias("latest_id"), "af_id", "claim"
    )


def _update_attribution(
    store: TableStore, device_updates: DataFrame, new_claims: DataFrame
) -> None:
    """Recompute attribution for ``device_updates`` and all devices linked to ``new_claims``."""
    af_id = trim_to_null("latest_id.value").alias("af_id")
    _DEVICES_BY_AF_ID.add(
        store, device_updates.select(af_id, "user_id").filter("af_id IS NOT NULL")
    )
    linked_devices = _DEVICES_BY_AF_ID.lookup(store, new_claims).select("user_id")
    with (
        held(
            linked_devices.union(device_updates.select("user_id")).distinct()
        ) as affected_devices,
        held(
            _SIGHTINGS.lookup(store, affected_devices).select("user_id", af_id)
        ) as device_af_ids,
    ):
        installs = _CLAIMS.lookup(store, device_af_ids.select("af_id").distinct())
        attribution = salted_join(
            device_af_ids, installs, "af_id", ["user_id"], "left"
        ).select("user_id", "af_id", "claim.install_date", "claim.campaign")
        ATTRIBUTION.add(store, with_revision(attribution, store))


def stream_late_attribution(
    events: DataFrame,
    pulls: DataFrame,
    stored_records: DataFrame,
    window: ExportWindow,
    period: InstallPeriod,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``ATTRIBUTION`` with each device's latest attribution ID, install date and campaign.

    ``events`` and ``pulls`` are streams. ``stored_records`` holds the install reports that
    bootstrap the state and is read only by the first batch. A stream-stream join cannot retract a
    match when an install is restated or a device changes its ID. Instead, the job stores the latest
    ID per device and the highest-priority record per install, and joins them after each batch from
    either stream.
    """
    device_events = (
        devices.flatten_events(events, window)
        .filter("user_id IS NOT NULL")
        .select("user_id", ev.with_event_time("af_id").alias("latest_id"))
    )
    combined_stream = union_by_name(
        [device_events, install_claims(parse_pulls(pulls), period)]
    )

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        # Group by a struct: with two plain keys, Spark 4.1 fails to cache if one stream is empty.
        latest_records = (
            _get_latest_per_id(batch)
            .groupBy(F.struct("user_id", "af_id").alias("device_or_install"))
            .agg(F.max("latest_id").alias("latest_id"), F.max("claim").alias("claim"))
            .select("device_or_install.*", "latest_id", "claim")
        )
        with held(latest_records):
            device_updates = latest_records.filter("user_id IS NOT NULL").select(
                "user_id", "latest_id"
            )
            claims = new_claims = latest_records.filter("user_id IS NULL").select(
                "af_id", "claim"
            )
            if _CLAIMS.name not in store:
                claims = winning_claims(
                    new_claims.unionByName(install_claims(stored_records, period))
                )
            _SIGHTINGS.add(store, device_updates)
            _CLAIMS.add(store, claims)
            _update_attribution(store, device_updates, new_claims)

    settings = {"event_window": window.label, "install_period": period.label}
    return start_batch_sink(
        combined_stream, "append", process_batch, output, every, **settings, **_LAYOUT
    )
