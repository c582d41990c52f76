"""Metrics that depend on the order of a device's events.

All operators partition by time slice, so a skewed device is still distributed across tasks.
``flat_events`` is the output of ``devices.flatten_events``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.days import SECOND, time_bucket
from playtally.functions.numbers import magnitude_bucket
from playtally.operators.devices import engaged_ms, is_quest_claim
from playtally.operators.skew import TIME_SLICE, expand_ranges, with_running_aggregates


def play_sessions(flat_events: DataFrame) -> DataFrame:
    """Sessionize events, aggregating each device's activity from one session start to the next.

    There is no inactivity timeout, and events before a device's first session start are dropped.

    Events are first sessionized within each time slice. Only the events before a slice's first
    start and the session still open at its end can cross a slice boundary, so only those two rows
    per slice enter the device-wide window.
    """
    per_timestamp = (
        flat_events.filter("user_id IS NOT NULL")
        .groupBy("user_id", F.col("event_timestamp").alias("end_ts"))
        .agg(
            F.bool_or(ev.named(ev.SESSION_START)).alias("opens"),
            F.count("*").alias("events"),
            ev.count_events_by_name(ev.LEVEL_START).alias("levels_started"),
            ev.count_events_by_name(ev.IMPRESSION).alias("impressions"),
            ev.count_events_by_name(ev.PURCHASE).alias("purchases"),
            F.sum(engaged_ms()).alias("engagement_ms"),
        )
    )
    count_cols = ("events", "levels_started", "impressions", "purchases")
    agg_exprs = [
        F.expr("max(end_ts) AS end_ts"),
        *(F.expr(f"sum({name}) AS {name}") for name in (*count_cols, "engagement_ms")),
    ]
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    slice_window = Window.partitionBy("user_id", "slice").orderBy("end_ts")
    latest_start = F.expr("max(if(opens, end_ts, NULL))").over(
        slice_window.rowsBetween(*running_frame)
    )
    partial_sessions = (
        per_timestamp.withColumn("slice", time_bucket("end_ts", TIME_SLICE))
        .withColumn("start_ts", latest_start)
        .groupBy("user_id", "slice", "start_ts")
        .agg(*agg_exprs)
    )

    is_closed = (
        F.isnotnull("start_ts") & F.lead("start_ts").over(slice_window).isNotNull()
    )
    merge_window = (
        Window.partitionBy("user_id", "lane")
        .orderBy("end_ts")
        .rowsBetween(*running_frame)
    )
    return (
        partial_sessions.withColumn("lane", F.when(is_closed, F.col("slice")))
        .withColumn("start_ts", F.max("start_ts").over(merge_window))
        .filter("start_ts IS NOT NULL")
        .groupBy("user_id", "lane", "start_ts")
        .agg(*agg_exprs)
        .selectExpr(
            "user_id",
            "start_ts",
            "end_ts",
            *count_cols,
            "zeroifnull(engagement_ms) / 1000 AS engagement_seconds",
        )
    )


def session_steps(flat_events: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct events matching ``condition``, with their session's ``start_ts``.

    Output columns are ``user_id``, ``start_ts``, ``ts`` and ``event_name``. Each session start is
    included as a row with a null event name, so sessions without matching events are preserved.
    """
    is_start = ev.named(ev.SESSION_START)
    steps = (
        flat_events.filter(
            F.isnotnull("user_id") & (is_start | condition) & F.isnotnull("event_name")
        )
        .select(
            "user_id",
            F.col("event_timestamp").alias("ts"),
            F.when(~is_start, F.col("event_name")).alias("event_name"),
        )
        .distinct()
        .withColumn("opening", F.expr("if(event_name IS NULL, ts, NULL)"))
    )
    slices = [time_bucket("ts", TIME_SLICE)]
    sessionized = with_running_aggregates(
        steps, ["user_id"], slices, ["ts", "event_name"], maxes=["opening"]
    )
    return sessionized.selectExpr(
        "user_id", "coalesce(opening, opening_before) AS start_ts", "ts", "event_name"
    ).filter("start_ts IS NOT NULL")


def quest_claim_gaps(flat_events: DataFrame) -> DataFrame:
    """Return each main-quest claim with its per-device sequence number ``quest`` and its ``gap``.

    The gap is the microseconds since the previous claim, or since the device's first event.
    """
    # A device's non-claim events form one group, whose earliest timestamp anchors the first gap.
    claim_counts = (
        flat_events.filter("user_id IS NOT NULL")
        .groupBy(
            "user_id",
            F.when(is_quest_claim(), F.col("event_timestamp")).alias("claimed_at"),
        )
        .agg(
            F.min("event_timestamp").alias("ts"),
            F.count_if(is_quest_claim()).alias("claims"),
        )
    )
    running_counts = with_running_aggregates(
        claim_counts,
        keys=["user_id"],
        slices=[time_bucket("ts", TIME_SLICE)],
        order=["ts", "claims"],
        sums=["claims"],
        maxes=["claimed_at", "ts"],
    )
    first = F.expr("claims_before + 1")
    last = F.expr("claims_before + claims")
    previous_ts = (
        "if(quest > claims_before + 1, ts, coalesce(claimed_at_before, ts_before, ts))"
    )
    claims = expand_ranges(running_counts, first, last, "quest")
    return claims.selectExpr("user_id", "quest", f"ts - {previous_ts} AS gap")


def quest_claim_pacing(flat_events: DataFrame) -> DataFrame:
    """Compute the device count, mean gap and exact median gap per claim number.

    Spark's ``median`` would collect every device's gaps in one task, so the median is derived from
    running counts instead.
    """
    histogram = (
        quest_claim_gaps(flat_events)
        .groupBy("quest", "gap")
        .agg(F.count("*").alias("devices"))
    )
    ranked = with_running_aggregates(
        histogram, ["quest"], [magnitude_bucket("gap")], ["gap"], sums=["devices"]
    )
    median_low = "max(gap) FILTER (WHERE devices_before <= (devices_total - 1) DIV 2)"
    median_high = "max(gap) FILTER (WHERE devices_before <= devices_total DIV 2)"
    return ranked.groupBy("quest").agg(
        F.expr("sum(devices) AS devices"),
        F.expr(
            f"sum(double(gap) * devices) / sum(devices) / {SECOND} AS avg_gap_seconds"
        ),
        F.expr(f"({median_low} + {median_high}) / {2 * SECOND} AS median_gap_seconds"),
    )


def event_transitions(flat_events: DataFrame, until: str = ev.PURCHASE) -> DataFrame:
    """Count transitions between consecutive game events, up to each device's first ``until`` event.

    Returns one row per ``source`` and ``target`` event name with the count in ``moves``. A null
    source marks the start of a device's sequence. Timestamp ties are broken by event name, and
    duplicate rows count as self-transitions.
    """
    is_terminal = F.col("event_name") == until
    event_counts = (
        flat_events.filter("user_id IS NOT NULL AND is_custom")
        .groupBy("user_id", "event_timestamp", "event_name")
        .agg(F.count("*").alias("copies"))
        .withColumn("finals", F.when(is_terminal, F.col("copies")))
        .withColumn("step", F.struct("event_timestamp", "event_name"))
    )
    steps = with_running_aggregates(
        event_counts,
        keys=["user_id"],
        slices=[time_bucket("event_timestamp", TIME_SLICE)],
        order=["event_timestamp", "event_name"],
        sums=["finals"],
        maxes=["step"],
    ).filter("finals_before = 0")
    transitions = F.expr(
        "inline(array(struct(step_before.event_name AS source, 1L AS moves), "
        "struct(event_name AS source, if(finals IS NULL, copies - 1, 0) AS moves)))"
    )
    return (
        steps.select(F.col("event_name").alias("target"), transitions)
        .filter("moves > 0")
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"))
    )
