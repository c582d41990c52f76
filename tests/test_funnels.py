"""Tests that ordered funnels match a brute-force scan from each entry for any time bucket width."""

from random import Random

import pytest
from pyspark.sql import functions as F

from playtally.functions.days import DAY
from playtally.functions.events import named
from playtally.operators import funnels
from playtally.operators.devices import flatten_events
from playtally.operators.window import ExportWindow
from tests.builders import day, event, frame
from tests.support import assert_rows_equal, temporary_setting

FLAT_EVENTS_SCHEMA = "user_id string, event_timestamp long, event_name string"


def reference_funnel_entries(rows, step_names, conversion_window):
    for user, start in {
        (user, ts) for user, ts, name in rows if user and name == step_names[0]
    }:
        times = [start]
        for step_name in step_names[1:]:
            candidates = (
                ts
                for event_user, ts, name in rows
                if (event_user, name) == (user, step_name)
            )
            if not (
                in_window := [
                    ts
                    for ts in candidates
                    if times[-1] <= ts <= start + conversion_window
                ]
            ):
                break
            times.append(min(in_window))
        yield user, times


@pytest.mark.parametrize(
    ("names", "width"),
    [("abcde", 1), ("abcde", 7), ("abcde", 1000), ("abab", 5), ("a", 5)],
)
def test_funnel_entries_match_reference(spark, names, width):
    rng = Random(width)
    users = ["flood"] * 6 + ["u1", "u1", "u2", "u3", None]
    rows = [
        (rng.choice(users), rng.randrange(-60, 90), rng.choice([*"aabbccdex", None]))
        for _ in range(400)
    ]
    events_df = spark.createDataFrame(rows + rows[:50], FLAT_EVENTS_SCHEMA)
    expected = list(reference_funnel_entries(rows, names, 25))
    assert {len(times) for _, times in expected} == set(range(1, len(names) + 1))
    assert_rows_equal(
        funnels.funnel_entries(events_df, list(map(named, names)), 25, width), expected
    )


def test_conversion_window_is_inclusive_and_entries_can_share_events(spark):
    rows = [
        event("session_start", seconds=0),
        event("session_start", seconds=100),
        event("level_win", seconds=150),
        event("level_start", seconds=200),
        event("level_win", seconds=200),
        event("earn", seconds=300, params={"position": "Main_quest"}),
        event("earn", on=1, seconds=100, params={"position": "main_quest"}),
        event("in_app_purchase", on=1, seconds=100.000001),
    ]
    events_df = flatten_events(frame(spark, rows), ExportWindow(day(0), day(1)))
    assert_rows_equal(
        funnels.ordered_funnel(events_df, funnels.purchase_steps()),
        [
            (day(0), 1, 2, 1, None, 0.0),
            (day(0), 2, 2, 1, 1.0, 150.0),
            (day(0), 3, 2, 1, 1.0, 150.0),
            (day(0), 4, 1, 1, 0.5, 86400.0),
            (day(0), 5, 0, 0, 0.0, None),
        ],
    )


def test_skewed_device_is_split_across_partitions(spark):
    events_df = spark.range(30_000).selectExpr(
        "'clone' user_id",
        f"id * {DAY // 3000} event_timestamp",
        "string(id % 3) event_name",
    )
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        entries = funnels.funnel_entries(events_df, list(map(named, "012")))
        partition_sizes = (
            entries.groupBy(F.spark_partition_id())
            .agg(F.sum(F.size("times")))
            .collect()
        )
    assert (
        sum(steps for _, steps in partition_sizes) == 30_000
        and max(steps for _, steps in partition_sizes) < 6000
    )


def test_classifies_dropoff_reasons_at_boundaries(spark):
    logs = {
        "through": [(0, "a"), (4, "b"), (10, "c")],
        "late": [(0, "a"), (4, "b"), (11, "c")],
        "stayed": [(0, "a"), (11, None)],
        "left": [(0, "a"), (0, "a"), (10, "c")],
        "just over": [(89, "a")],
        "pending": [(90, "a"), (100, "b")],
        None: [(0, "a"), (500, "b")],
    }
    events_df = spark.createDataFrame(
        [(user, *row) for user in logs for row in logs[user]], FLAT_EVENTS_SCHEMA
    )
    assert_rows_equal(
        funnels.stopped_entries(events_df, list(map(named, "abc")), 10),
        [
            ("late", 0, 3, "late"),
            ("stayed", 0, 2, "stayed"),
            ("left", 0, 2, "left"),
            ("just over", 89, 2, "left"),
            ("pending", 90, 3, "pending"),
        ],
    )


def test_dropoffs_reconcile_with_funnel_step_counts(spark):
    rng, steps = Random(3), list(map(named, "abcd"))
    rows = [
        (f"u{rng.randrange(40)}", rng.randrange(5 * DAY), rng.choice("aabbcdx"))
        for _ in range(600)
    ]
    events_df = spark.createDataFrame(rows, FLAT_EVENTS_SCHEMA)
    step_counts = {
        row[:2]: row.entries
        for row in funnels.ordered_funnel(events_df, steps).collect()
    }
    expected = [
        (d, n, step_counts[d, n - 1] - entries)
        for (d, n), entries in step_counts.items()
        if n > 1
    ]
    dropoffs = (
        funnels.funnel_dropoffs(events_df, steps)
        .groupBy("d", "step")
        .sum("entries", "share")
    )
    assert_rows_equal(dropoffs, [(*dropoff, 1.0) for dropoff in expected if dropoff[2]])
