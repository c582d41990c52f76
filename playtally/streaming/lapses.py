"""Emit one immutable alert each time a device's heartbeats stop, for win-back messaging.

Each device's state holds its alert count, the timestamp covered by its latest alert, and its open
heartbeat sessions. Sessions are separated by more than the inactivity limit and are finalized as
the watermark advances, so only a few are open at a time. An event-time timeout triggers processing
for devices that send no further events.

A stateful Python call costs milliseconds, far more than processing a single device. Devices are
therefore hashed into buckets that share state and a timeout, so each batch makes at most one call
per bucket.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playtally.functions import events as ev
from playtally.functions.days import HOUR, time_bucket
from playtally.operators.devices import INACTIVITY_HOURS
from playtally.shipping import ship_package
from playtally.streaming import verdicts

ALERTS_TABLE = "alerts"
NUM_BUCKETS = 1024

_ALERT_SCHEMA = "user_id string, heartbeat_ts long, due_ts long, lapse_no int"
_STATE_SCHEMA = "devices string"
_INITIAL_DEVICE_STATE = (0, -(2**63), ())


def _merge_heartbeat_spans(spans: Iterable[list[int]], limit: int) -> list[list[int]]:
    """Merge heartbeat spans that are at most ``limit`` apart into sessions."""
    sessions = []
    for start_ts, end_ts in sorted(spans):
        if sessions and start_ts - sessions[-1][1] <= limit:
            sessions[-1][1] = max(sessions[-1][1], end_ts)
        else:
            sessions.append([start_ts, end_ts])
    return sessions


def _update_device_states(
    limit: int, bucket: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    device_states = json.loads(*state.getOption or ["{}"])
    new_spans = defaultdict(list)
    for pdf in arrivals:
        for user_id, *span in zip(
            *(pdf[name].tolist() for name in ("user_id", "first", "last"))
        ):
            new_spans[user_id].append(span)

    watermark_ts = state.getCurrentWatermarkMs() * 1000 - verdicts.TIME_SHIFT
    alerts = []
    pending_heartbeats = []
    for user_id in new_spans.keys() | (
        user_id for user_id, (_, _, sessions) in device_states.items() if sessions
    ):
        lapse_count, last_due_ts, sessions = device_states.get(
            user_id, _INITIAL_DEVICE_STATE
        )
        sessions = _merge_heartbeat_spans(
            (
                span
                for span in (*sessions, *new_spans[user_id])
                if span[1] > last_due_ts
            ),
            limit,
        )
        while sessions and sessions[0][1] + limit < watermark_ts:
            _, heartbeat_ts = sessions.pop(0)
            lapse_count, last_due_ts = lapse_count + 1, heartbeat_ts + limit
            alerts.append((user_id, heartbeat_ts, last_due_ts, lapse_count))
        device_states[user_id] = lapse_count, last_due_ts, sessions
        if sessions:
            pending_heartbeats.append(sessions[0][1])

    state.update((json.dumps(device_states, separators=(",", ":")),))
    if pending_heartbeats:
        state.setTimeoutTimestamp(
            (min(pending_heartbeats) + limit + verdicts.TIME_SHIFT) // 1000
        )
    if alerts:
        yield pd.DataFrame(
            alerts, columns=["user_id", "heartbeat_ts", "due_ts", "lapse_no"]
        )


def stream_lapse_alerts(
    events: DataFrame,
    output: str,
    every: str | None = None,
    hours: int = INACTIVITY_HOURS,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Append each on-time heartbeat not followed by another within ``hours`` to ``ALERTS_TABLE``.

    ``due_ts`` is the end of that interval, and ``lapse_no`` numbers the device's lapses from 1. An
    alert is written once no on-time event can invalidate it, and is never updated. Shards must
    arrive in order; ``verdicts.run_to_end`` flushes lapses that are due but still pending.

    A bucket's state is read and written in full, so choose ``buckets`` to keep each well under
    100,000 devices. The bucket count cannot change after the stream first starts.
    """
    ship_package(events.sparkSession)
    limit = hours * HOUR
    is_heartbeat = ev.named(ev.ENGAGEMENT) | ev.online_time().isNotNull()
    heartbeats = events.where(
        verdicts.is_on_time() & F.isnotnull("user_pseudo_id") & is_heartbeat
    )

    # A lapse cannot fit within one period, so only each period's first and last heartbeat matter.
    periods = heartbeats.select(
        F.col("user_pseudo_id").alias("user_id"),
        time_bucket("event_timestamp", limit).alias("period"),
        F.col("event_timestamp").alias("ts"),
    )
    spans = verdicts.preaggregate_spans(periods, ["user_id", "period"]).select(
        "user_id", "first", "last"
    )

    # Pass a null event time so late heartbeats still count, unless an alert already covers them.
    alerts = (
        verdicts.with_event_time(spans, "time", F.lit(None).cast("long"))
        .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            partial(_update_device_states, limit),
            _ALERT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    quarantined_events = events.where(~verdicts.is_on_time())
    settings = {"inactivity_hours": hours, "buckets": buckets}
    return verdicts.append_verdicts(
        events,
        alerts,
        quarantined_events,
        ALERTS_TABLE,
        output,
        every,
        due="due_ts",
        **settings
    )
