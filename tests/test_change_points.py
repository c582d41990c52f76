"""Tests for change point detection against a brute-force search of all segmentations."""

from itertools import combinations, pairwise
from math import log
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.models.change_points import GRAINS, segment_ends
from playtally.queries import dashboard
from tests.builders import day, event, write_folder
from tests.support import assert_rows_equal


def brute_force_segment_ends(values):
    size = len(values)
    if len(set(values)) == 1:
        return [size]
    penalty = log(size) * fmean((b - a) ** 2 for a, b in pairwise(values))

    def compute_cost(ends):
        segments = [values[start:end] for start, end in pairwise([0, *ends])]
        return sum(
            penalty + sum((x - fmean(segment)) ** 2 for x in segment)
            for segment in segments
        )

    segmentations = [
        [*splits, size]
        for count in range(size)
        for splits in combinations(range(1, size), count)
    ]
    min_cost = min(map(compute_cost, segmentations))
    return next(
        ends for ends in segmentations if compute_cost(ends) <= min_cost * (1 + 1e-9)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 3, 10, 10, 11.5, -4]), min_size=1, max_size=9)
)
def test_segment_ends_match_brute_force(values):
    assert segment_ends(np.array(values, float)) == brute_force_segment_ends(values)


def test_ties_resolve_to_earliest_change_point_regardless_of_scale_or_offset():
    values = np.array([0, 0, 0, 1, 2, 2, 2], float)
    for transformed in (values, values * 1e300, values * 1e-300, values + 1e6):
        assert segment_ends(transformed, penalty_factor=2) == [3, 7]


def test_rounding_error_and_overflow_produce_no_change_points():
    assert segment_ends(np.array([0.3] * 5 + [0.1 + 0.2] * 5)) == [10]
    assert (
        segment_ends(np.array([1, 1, np.inf, 5, 5])) == segment_ends(np.zeros(5)) == [5]
    )


def test_detects_injected_level_shifts_in_long_noisy_series():
    values = np.repeat([100, 130, 90], [400, 30, 670]) + np.random.default_rng(
        1
    ).normal(0, 3, 1100)
    assert segment_ends(values) == [400, 430, 1100]


def test_series_are_zero_filled_and_exclude_partial_last_day(spark, tmp_path):
    days = [0, 1, 2, 5, 6, 7, 8]
    events = [
        event("session_start", on=day_offset, country=None, version=None)
        for day_offset in days
    ]
    events += [
        event("in_app_purchase", "payer", day_offset, usd=2.0, version=None)
        for day_offset in days[3:-1]
    ]
    segments = dashboard.kpi_change_points(
        spark, write_folder(tmp_path, app_events=events)
    )
    assert_rows_equal(
        segments.filter("grain = 'd,country'").drop("grain", "v"),
        [
            (None, "users", day(0), day(7), 6, 1.0),
            (None, "revenue", day(0), day(7), 6, 0.0),
            ("Chile", "users", day(0), day(2), 3, 0.0),
            ("Chile", "users", day(5), day(7), 3, 1.0),
            ("Chile", "revenue", day(0), day(2), 3, 0.0),
            ("Chile", "revenue", day(5), day(7), 3, 2.0),
        ],
    )


@pytest.mark.parametrize("events", [[], [event("session_start")]])
def test_returns_no_segments_without_a_complete_day(spark, tmp_path, events):
    assert dashboard.kpi_change_points(
        spark, write_folder(tmp_path, app_events=events)
    ).isEmpty()


def test_segment_totals_reconcile_with_kpi_cube(spark, messy_dir):
    cube = [
        row
        for row in dashboard.kpi_cube(spark, messy_dir).collect()
        if row.grain in GRAINS
    ]
    days = sorted({row.d for row in cube})[:-1]
    segments = dashboard.kpi_change_points(spark, messy_dir).collect()
    series_keys = {(row.grain, row.country, row.v) for row in cube}
    assert sum(segment.days for segment in segments) == 2 * len(series_keys) * len(days)
    for segment in segments:
        rows = (row for row in cube if (row.grain, row.country, row.v) == segment[:3])
        total = sum(
            row[segment.metric]
            for row in rows
            if segment.first_day <= row.d <= segment.last_day
        )
        assert segment.mean_value * segment.days == pytest.approx(total)
