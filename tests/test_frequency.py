"""Tests for bitmap-based active-day counts against a set-based reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from playtally.operators.audiences import build_user_bitmaps
from playtally.operators.frequency import SlicedCounters, play_frequency
from tests.builders import day
from tests.support import assert_rows_equal


@pytest.mark.parametrize("window", [1, 2, 7, 8, 28])
def test_bit_sliced_counters_match_reference(window):
    active = np.random.default_rng(window).random((70, 128)) < np.linspace(0, 1, 128)
    bitmaps = np.packbits(active, axis=1).view(np.uint64)
    counters = SlicedCounters(window, words=2)
    for day_offset, bitmap in enumerate(bitmaps):
        if day_offset >= window:
            counters.subtract(bitmaps[day_offset - window])
        counters.add(bitmap)
        expected = active[max(0, day_offset + 1 - window) : day_offset + 1].sum(axis=0)
        assert (
            np.trim_zeros(counters.histogram(), "b").tolist()
            == np.bincount(expected).tolist()
        )


@pytest.mark.parametrize("window", [1, 4])
def test_frequencies_match_reference_across_blocks_and_date_gaps(spark, window):
    rng = Random(window)
    day_offsets = [-30_000, 0, 1, 2, 3, 4, 6, 7, 20]
    user_ids = [*range(32_760, 32_775), 2**40]
    visits = [
        (offset, rng.choice(user_ids), rng.choice("ab"))
        for offset in day_offsets
        for _ in range(12)
    ]
    visits.append((0, 2**50, None))
    visits_df = spark.createDataFrame(
        [(day(offset), *rest) for offset, *rest in visits] + [(None, 5, "a")],
        "d date, number long, campaign string",
    )
    expected = []
    for end in day_offsets:
        user_days = {
            (offset, user_id)
            for offset, user_id, _ in visits
            if 0 <= end - offset < window
        }
        histogram = Counter(Counter(user_id for _, user_id in user_days).values())
        expected += [
            (day(end), *bucket, bucket[1] / histogram.total())
            for bucket in histogram.items()
        ]
    bitmaps_df = build_user_bitmaps(visits_df, ["d", "campaign"])
    assert_rows_equal(play_frequency(bitmaps_df.union(bitmaps_df), window), expected)


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError):
        play_frequency(spark.range(0), 0)
