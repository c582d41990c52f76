"""Aggregate events to one row per device: attribution ID, last activity, playtime and progress."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.days import HOUR
from playtally.functions.numbers import round_to_long
from playtally.operators.window import ExportWindow

INACTIVITY_HOURS = 72
MAIN_QUEST = "main_quest"


def flatten_events(
    events: DataFrame, window: ExportWindow, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop events with invalid timestamps and extract churn fields from the key-value bags.

    ``quest_position`` and ``tutorial_step`` are populated only for their respective event types.
    Columns in ``keep`` are passed through. ``events`` may be a streaming DataFrame.
    """
    return events.filter(window.trusts_time()).select(
        F.col("user_pseudo_id").alias("user_id"),
        "event_name",
        "event_timestamp",
        ev.attribution_id().alias("af_id"),
        ev.online_time().alias("online_time"),
        bags.as_loose("engagement_time_msec").alias("engagement_ms"),
        bags.as_loose("level").alias("level"),
        F.when(ev.named(ev.EARN), bags.as_text("position")).alias("quest_position"),
        ev.is_custom().alias("is_custom"),
        F.when(ev.named(ev.TUTORIAL_STEP), bags.as_integer("step")).alias(
            "tutorial_step"
        ),
        *keep,
    )


def heartbeat_time() -> Column:
    """Return a flattened event's timestamp if it indicates active play, otherwise null."""
    is_heartbeat = F.isnotnull("online_time") | ev.named(ev.ENGAGEMENT)
    return F.when(is_heartbeat, F.col("event_timestamp"))


def engaged_ms() -> Column:
    """Return a flattened event's engagement time, or null if it is not an engagement event."""
    return F.when(ev.named(ev.ENGAGEMENT), F.col("engagement_ms"))


def is_quest_claim() -> Column:
    """Check whether a flattened event is a reward claim for a main-quest step."""
    return F.col("quest_position").eqNullSafe(MAIN_QUEST)


def is_inactive(
    last_activity_ts: Column, max_event_ts: Column, hours: int = INACTIVITY_HOURS
) -> Column:
    """Check whether the last activity is more than ``hours`` before the log's latest event."""
    return max_event_ts - last_activity_ts > hours * HOUR


_SUMMED_STATE = ("events", "engagement_ms", "main_quest_claims")


def state_aggregates(columns: Iterable[str]) -> dict[str, Column]:
    """Map each given ``device_states`` column to the aggregate used to merge it."""
    return {
        name: F.sum(name) if name in _SUMMED_STATE else F.max(name) for name in columns
    }


def merge_device_states(states: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial states per device and ``by`` columns. Shards can be merged in any order."""
    aggregates = state_aggregates(states.drop("user_id", *by).columns)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return states.groupBy("user_id", *by).agg(*agg_exprs)


def device_states(flat_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate flattened events into per-device state made up of mergeable sums and maxima.

    Events without a device ID are grouped into one row with a null ``user_id``.
    """
    return merge_device_states(
        flat_events.select(
            "user_id",
            *by,
            ev.with_event_time("af_id").alias("af_id"),
            ev.with_event_time(F.expr("if(is_custom, event_name, NULL)")).alias(
                "custom_event"
            ),
            F.expr("event_timestamp AS last_event_ts"),
            heartbeat_time().alias("last_heartbeat_ts"),
            F.expr("online_time AS max_online_time"),
            F.when(ev.named(ev.LEVEL_START), F.col("level")).alias("max_level"),
            "tutorial_step",
            ev.named(ev.TUTORIAL_STEP).alias("in_tutorial"),
            F.expr("1L AS events"),
            engaged_ms().alias("engagement_ms"),
            is_quest_claim().cast("long").alias("main_quest_claims"),
        ),
        by,
    )


def device_rollup(states: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``device_states`` to reporting columns, using the latest raw attribution ID."""
    return states.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "af_id.value AS af_id",
        "last_event_ts",
        "last_heartbeat_ts",
        "max_online_time",
        "zeroifnull(engagement_ms) / 1000 AS engagement_seconds",
        "max_level",
        "main_quest_claims",
        "custom_event.value AS last_custom_event",
        "events",
        "tutorial_step",
        *keep,
    )


def device_summaries(
    rollup: DataFrame,
    max_event_ts: Column,
    hours: int = INACTIVITY_HOURS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute churn metrics for each device in ``device_rollup`` that has an attribution ID.

    Last activity is the last heartbeat, falling back to the last event. It is compared with
    ``max_event_ts``, the latest timestamp in the log, never with wall-clock time. Playtime comes
    from the device's own counter, falling back to total engagement time if the counter is null
    or 0.
    """
    last_activity_ts = F.coalesce("last_heartbeat_ts", "last_event_ts")
    playtime = F.expr("coalesce(nullif(max_online_time, 0), engagement_seconds)")
    return rollup.filter("af_id IS NOT NULL").select(
        "user_id",
        "af_id",
        is_inactive(last_activity_ts, max_event_ts, hours).alias("inactive"),
        round_to_long(playtime).alias("playtime_seconds"),
        round_to_long(F.col("max_level")).alias("max_level"),
        "main_quest_claims",
        "last_custom_event",
        last_activity_ts.alias("last_activity_ts"),
        "tutorial_step",
        *keep,
    )
