"""Tests that bucketed lapse state still produces per-device alerts."""

from functools import partial

from playtally.streaming.lapses import ALERTS_TABLE, NUM_BUCKETS, stream_lapse_alerts
from playtally.streaming.runner import await_all
from tests.builders import micros_at, event
from tests.support import StreamHarness, assert_rows_equal


def test_state_rows_are_bounded_and_devices_lapse_independently(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    start_query = partial(stream_lapse_alerts, harness.events, harness.output)
    last_active_days = {f"u{i}": i % 2 for i in range(3 * NUM_BUCKETS)}
    heartbeats = (
        event("user_engagement", user, day_offset)
        for user, day_offset in last_active_days.items()
    )
    harness.deliver(*heartbeats, event("x", on=7))
    await_all(query := start_query())
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= NUM_BUCKETS
    expected = [
        (user, micros_at(day_offset), micros_at(day_offset + 3), 1)
        for user, day_offset in last_active_days.items()
    ]
    assert_rows_equal(harness.stored(ALERTS_TABLE), expected[::2])

    harness.deliver(event("x", on=8))
    await_all(start_query())
    assert_rows_equal(harness.stored(ALERTS_TABLE), expected)
