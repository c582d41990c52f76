"""Test that repeated fingerprints (`mark`) select duplicate candidates and digests confirm them."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtally.streaming import dedup
from playtally.streaming.runner import await_all
from tests.builders import event, shard
from tests.support import StreamHarness, assert_rows_equal


def test_unique_events_are_not_shuffled(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    candidate_counts = []
    original_first_copies = dedup._first_copies

    def first_copies_spy(df):
        candidate_counts.append(df.count())
        return original_first_copies(df)

    signed_zero_events = event("zero", usd=0.0), event("zero", usd=-0.0, shard=shard(1))
    harness.deliver(
        *(event("x", seconds=second) for second in range(100)), *signed_zero_events
    )
    harness.deliver(*(event("x", seconds=second) for second in range(99, 200)))
    with patch.object(dedup, "_first_copies", first_copies_spy):
        await_all(dedup.stream_event_dedup(harness.events, harness.output))
    assert candidate_counts == [2, 1]
    assert harness.stored(dedup.DEDUPLICATED_TABLE).count() == 201


@pytest.mark.parametrize("broadcast", [0, 10], ids=["shuffled", "broadcast"])
def test_keeps_distinct_events_on_fingerprint_collision(spark, tmp_path, broadcast):
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(event("a"), event("a"), event("b"))
    harness.deliver(event("b"), event("c"), event("other"))
    with (
        patch.object(
            dedup, "_mark", lambda _: F.length("event_name").cast("long").alias("mark")
        ),
        patch.object(dedup, "_BROADCAST_MARKS", broadcast),
    ):
        await_all(dedup.stream_event_dedup(harness.events, harness.output))
    assert_rows_equal(
        harness.stored(dedup.DEDUPLICATED_TABLE).select("event_name"),
        [("a",), ("b",), ("c",), ("other",)],
    )
