"""Lapse alerts and unanswered requests are emitted exactly once, on time, with bounded state."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from playtally.functions.days import DAY
from playtally.sources.store import TableStore
from playtally.streaming.lapses import ALERTS_TABLE, stream_lapse_alerts
from playtally.streaming.runner import await_all
from playtally.streaming.unanswered import UNANSWERED_TABLE, stream_unanswered_requests
from playtally.streaming.verdicts import (
    FILE_CHECKSUM_CONF,
    LATE_SHARDS_TABLE,
    QUARANTINE_TABLE,
    preaggregate_spans,
    run_to_end,
)
from tests.builders import micros_at, event, shard
from tests.support import (
    StreamHarness,
    assert_rows_equal,
    stopped_before_commit,
    temporary_setting,
)

TICK = 1e-6


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_heartbeat_event(user, on, seconds=0, arrives=None):
    row = event("user_engagement", user, on, seconds)
    return row if arrives is None else row | {"shard": shard(arrives)}


def ad(name, user, on, seconds, arrives=None, ad_type="inter"):
    row = event(name, user, on, seconds, {"ad_type": ad_type})
    return row if arrives is None else row | {"shard": shard(arrives)}


request = partial(ad, "ad_request")
response = partial(ad, "ad_request_status")


def count_state_rows(query):
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def count_checkpoint_threads(spark):
    return (
        spark._jvm.Thread.getAllStackTraces()
        .keySet()
        .toString()
        .count("CheckpointFileManager")
    )


def test_emits_one_final_alert_per_lapse_across_failures(spark, inbox):
    start_stream = partial(stream_lapse_alerts, inbox.events, inbox.output)
    inbox.deliver(
        *[make_heartbeat_event("silent", 0, 5)] * 2,
        make_heartbeat_event("rescued", 0),
        event("level_start", "twice", online_time=7),
        event("level_start", "no heartbeat"),
        make_heartbeat_event("wrong clock", 400, arrives=0),
    )
    inbox.deliver(make_heartbeat_event("twice", 3, TICK, arrives=4))
    await_all(start_stream())
    assert inbox.stored(ALERTS_TABLE).isEmpty()

    inbox.deliver(
        make_heartbeat_event("rescued", 3, arrives=6),
        make_heartbeat_event("silent", 2, arrives=6),
        make_heartbeat_event(None, 7),
    )
    with stopped_before_commit():
        await_all(start_stream())
    await_all(start_stream())
    expected_alerts = [
        ("silent", micros_at(0, 5), micros_at(3, 5), 1),
        ("twice", micros_at(0), micros_at(3), 1),
    ]
    assert_rows_equal(inbox.stored(ALERTS_TABLE), expected_alerts)

    original_commit = TableStore.commit

    def commit_then_fail(store, **metadata):
        original_commit(store, **metadata)
        raise OSError("lost")

    inbox.deliver(
        make_heartbeat_event("silent", 1), make_heartbeat_event("not due", 4, arrives=7)
    )
    with patch.object(TableStore, "commit", commit_then_fail), pytest.raises(
        Exception, match="lost"
    ):
        await_all(start_stream())
    run_to_end(spark, inbox.output, start_stream)
    expected_alerts += [
        ("rescued", micros_at(3), micros_at(6), 1),
        ("twice", micros_at(3, TICK), micros_at(6, TICK), 2),
    ]
    assert_rows_equal(inbox.stored(ALERTS_TABLE), expected_alerts)
    assert_rows_equal(
        inbox.stored(QUARANTINE_TABLE).select("user_pseudo_id"),
        [("wrong clock",), ("silent",)],
    )
    assert_rows_equal(inbox.stored(LATE_SHARDS_TABLE), [(shard(1), 1)])


def test_finalizes_requests_and_evicts_state_as_watermark_advances(spark, inbox):
    start_stream = partial(stream_unanswered_requests, inbox.events, inbox.output)
    inbox.deliver(
        request("before 1970", 0, 0) | {"shard": "19691231", "event_timestamp": -DAY},
        *[request("ignored", 0, 10)] * 2,
        response("ignored", 0, 10 - TICK),
        response("ignored", 0, 70 + TICK),
        response("ignored", 0, 11, ad_type="Inter"),
        request("in time", 0, 10),
        request("in time", 0, 70),
        *[response("in time", 0, 70)] * 2,
        request("slow delivery", 0, 86_390),
        request("too slow", 0, 0),
        response("answer first", 0, 30),
        request(None, 0, 0),
        request("no type", 0, 0, ad_type=None),
    )
    await_all(query := start_stream())
    assert count_state_rows(query) > 10

    inbox.deliver(request("answer first", 0, 20, arrives=3))
    inbox.deliver(
        response("slow delivery", 1, 5, arrives=4),
        response("too slow", 0, 1, arrives=4),
        request("at the end", 4, 0),
        event("session_start", on=5),
    )
    with stopped_before_commit():
        await_all(start_stream())
    await_all(query := start_stream())
    expected = [("ignored", "inter", micros_at(0, 10), shard(0))] * 2
    expected += [
        ("too slow", "inter", micros_at(0), shard(0)),
        ("before 1970", "inter", -DAY, "19691231"),
    ]
    assert_rows_equal(inbox.stored(UNANSWERED_TABLE), expected)
    assert count_state_rows(query) == 1

    run_to_end(spark, inbox.output, start_stream)
    assert_rows_equal(
        inbox.stored(UNANSWERED_TABLE),
        [*expected, ("at the end", "inter", micros_at(4), shard(4))],
    )
    assert_rows_equal(
        inbox.stored(QUARANTINE_TABLE).select("user_pseudo_id"), [("too slow",)]
    )
    assert inbox.stored(LATE_SHARDS_TABLE).isEmpty()


def test_checkpoint_threads_do_not_leak_unless_file_checksums_are_enabled(spark, inbox):
    initial_thread_count = count_checkpoint_threads(spark)
    inbox.deliver(make_heartbeat_event("a", 0))
    await_all(stream_lapse_alerts(inbox.events, f"{inbox.output}/plain"))
    assert count_checkpoint_threads(spark) <= initial_thread_count and not any(
        Path(inbox.output).rglob("[0-9]*.crc")
    )

    with temporary_setting(spark, FILE_CHECKSUM_CONF, "true"):
        await_all(stream_lapse_alerts(inbox.events, f"{inbox.output}/checked"))
    assert any(Path(inbox.output).rglob("[0-9]*.crc"))


def test_preaggregates_hot_key_to_one_span_per_partition(spark):
    skewed_df = spark.range(90_000, numPartitions=3).selectExpr(
        "'clone' AS user_id", "id AS ts"
    )
    expected = [
        ("clone", start_ts, start_ts + 29_999, 30_000)
        for start_ts in (0, 30_000, 60_000)
    ]
    assert_rows_equal(preaggregate_spans(skewed_df, ["user_id"]), expected)
