"""Test that streaming state for pending ad requests is stored per time bucket, not per request."""

from functools import partial

from playtally.streaming.runner import await_all
from playtally.streaming.unanswered import UNANSWERED_TABLE, stream_unanswered_requests
from tests.builders import micros_at, event, shard
from tests.support import StreamHarness, assert_rows_equal


def test_requests_in_same_minute_share_one_state_row(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    make_ad_event = partial(event, params={"ad_type": "inter"})
    start_query = partial(stream_unanswered_requests, harness.events, harness.output)
    harness.deliver(
        *(make_ad_event("ad_request", seconds=second) for second in range(60))
    )
    await_all(query := start_query())
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [1]

    responses = (
        make_ad_event("ad_request_status", seconds=second) for second in (9, 100)
    )
    harness.deliver(*responses, event("x", on=5))
    await_all(start_query())
    expected = [
        ("u", "inter", micros_at(0, second), shard(0)) for second in range(10, 40)
    ]
    assert_rows_equal(harness.stored(UNANSWERED_TABLE), expected)
