"""Hourly ad fill rates, for quickly detecting when an ad type stops filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.numbers import percent
from playtally.operators.ads import FUNNEL_STEPS, funnel_counts, funnel_events
from playtally.sources.store import TableStore
from playtally.streaming.runner import held, start_batch_sink
from playtally.streaming.verdicts import MAX_DELAY_DAYS, QUARANTINE_TABLE, is_on_time

HOURLY_TABLE = "hourly"

LOW_FILL_PCT = 2.0


def _aggregate_hourly_fill(
    on_time_events: DataFrame, in_shard_order: bool
) -> DataFrame:
    on_time_events = on_time_events.withColumn(
        "time", F.timestamp_micros("event_timestamp")
    )
    if in_shard_order:
        on_time_events = on_time_events.withWatermark(
            "time", f"{MAX_DELAY_DAYS + 1} days"
        )
    return (
        on_time_events.groupBy(F.window("time", "1 hour"), "ad_type")
        .agg(*funnel_counts())
        .select(
            F.unix_micros("window.start").alias("hour_ts"), "ad_type", *FUNNEL_STEPS
        )
        .withColumn("fill_pct", percent("fills", "requests"))
        .withColumn(
            "low_fill", F.coalesce(F.col("fill_pct") < LOW_FILL_PCT, F.lit(False))
        )
    )


def _upsert_hours(revised: DataFrame, store: TableStore) -> None:
    with held(revised) as hourly_fill:
        if HOURLY_TABLE in store:
            unchanged = store.read(HOURLY_TABLE).join(
                revised, ["hour_ts", "ad_type"], "left_anti"
            )
            hourly_fill = unchanged.unionByName(revised)
        store.write({HOURLY_TABLE: hourly_fill})


def _quarantine_events(untimely: DataFrame, store: TableStore) -> None:
    store.append(QUARANTINE_TABLE, untimely)


def stream_hourly_ad_fill(
    events: DataFrame,
    output: str,
    every: str | None = None,
    in_shard_order: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain ``HOURLY_TABLE`` with funnel counts of on-time events per UTC hour and ad type.

    Incomplete hours are included and updated later. Set ``in_shard_order`` if shards are known to
    arrive in order; a watermark then evicts state for hours that can no longer receive on-time
    events. Clock-skewed events are filtered out first so they cannot advance the watermark. A
    second query appends events that are not on time, with all their columns, to
    ``QUARANTINE_TABLE`` in a subdirectory of the same name.
    """
    ad_events = funnel_events(events)
    hourly_fill = _aggregate_hourly_fill(ad_events.filter(is_on_time()), in_shard_order)
    quarantined_events = ad_events.filter(~is_on_time()).select(events.columns)
    return (
        start_batch_sink(hourly_fill, "update", _upsert_hours, output, every),
        start_batch_sink(
            quarantined_events,
            "append",
            _quarantine_events,
            f"{output}/{QUARANTINE_TABLE}",
            every,
        ),
    )
