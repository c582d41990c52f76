"""Tests for attributing level shifts to countries and builds, and identifying injected root causes."""

from itertools import pairwise
from math import log2

import pytest

from playtally.models.change_drivers import change_drivers
from playtally.queries import dashboard
from tests.builders import day, event, write_folder
from tests.support import assert_rows_equal


def reference_drivers(means):
    """Yield the expected driver statistics for each label, given its means before and after a change."""
    total_change = sum(after - before for before, after in means.values())
    abs_totals = [
        sum(map(abs, segment_means)) or 1 for segment_means in zip(*means.values())
    ]
    shares, surprises = {}, {}
    for label, (before, after) in means.items():
        shares[label] = (after - before) / total_change if total_change else None
        proportions = abs(before) / abs_totals[0], abs(after) / abs_totals[1]
        surprises[label] = (
            sum(p * log2(2 * p / sum(proportions)) for p in proportions if p) / 2
        )
    total_abs_share = sum(abs(share or 0) for share in shares.values()) or 1
    drivers = []
    contributions = {
        label: (share or 0) / total_abs_share for label, share in shares.items()
    }
    for label in sorted(
        means, key=lambda name: (-round(surprises[name], 10), name is not None, name)
    ):
        if (
            round(contributions[label], 10) >= 0.1
            and sum(map(contributions.get, drivers)) < 0.67
        ):
            drivers.append(label)
    meets_threshold = sum(map(contributions.get, drivers)) >= 0.67
    for label, label_means in means.items():
        yield label, *map(float, label_means), shares[label], surprises[
            label
        ], meets_threshold and label in drivers


def test_drivers_rank_by_surprise_and_exclude_uniform_growth_and_releases(spark):
    dimensions = {
        "small part": {"large": (1000, 1020), "small": (10, 90)},
        "diffuse": {str(label): (10, 15) for label in range(20)},
        "tied": {**dict.fromkeys([None, "a", "b", "c"], (0, 45)), "refunds": (0, -20)},
        "release": {"old": (100, 10), "new": (0, 110)},
        "cancelled": {"old": (8, 0), "new": (0, 8)},
    }
    breakdowns = spark.createDataFrame(
        [
            ("m", dimension, label, day(day_offset), float(value))
            for dimension, means in dimensions.items()
            for label, (before, after) in means.items()
            for day_offset, value in {0: before, 2: before, 3: after, 9: 777}.items()
            if value
        ],
        "metric string, dimension string, label string, d date, value double",
    )
    segments = spark.createDataFrame(
        [("m", day(0), day(2), 2), ("m", day(3), day(3), 1)],
        "metric string, first_day date, last_day date, days int",
    )
    expected = [
        ("m", day(3), dimension, *row)
        for dimension, means in dimensions.items()
        for row in reference_drivers(means)
    ]
    drivers = {row[2:4] for row in expected if row[-1]}
    assert drivers == {
        ("small part", "small"),
        ("tied", None),
        ("tied", "a"),
        ("tied", "b"),
    }
    assert_rows_equal(
        change_drivers(breakdowns, segments, ["metric"], [day(0), day(2), day(3)]),
        expected,
    )


def test_identifies_launch_country_as_driver(spark, tmp_path):
    events = [
        event("session_start", f"old{n}", day_offset)
        for n in range(30)
        for day_offset in range(9)
    ]
    for day_offset in range(4, 9):
        events += [
            event("session_start", f"new{n}", day_offset, country="Peru")
            for n in range(6)
        ]
    actual = dashboard.kpi_change_drivers(
        spark, write_folder(tmp_path, app_events=events)
    ).collect()
    top_driver = max(actual, key=lambda row: row.surprise)
    assert (
        top_driver[:7] == ("users", day(4), "country", "Peru", 0, 6, 1)
        and top_driver.is_driver
    )
    assert [row.surprise for row in actual if row.dimension == "build"] == [0]


def test_empty_event_log_returns_no_drivers(spark, empty_dir):
    assert dashboard.kpi_change_drivers(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir"])
def test_drivers_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cube = dashboard.kpi_cube(spark, data_dir).collect()
    overall_segments = (
        dashboard.kpi_change_points(spark, data_dir).filter("grain = 'd'").collect()
    )
    expected = []
    for segment_pair in pairwise(
        sorted(overall_segments, key=lambda row: (row.metric, row.first_day))
    ):
        if (metric := segment_pair[0].metric) != segment_pair[1].metric:
            continue
        for dimension, column in {"country": "country", "build": "v"}.items():
            means = {}
            for row in (row for row in cube if row.grain == f"d,{column}"):
                label = None if row[column] is None else str(row[column])
                for i, segment in enumerate(segment_pair):
                    if segment.first_day <= row.d <= segment.last_day:
                        means.setdefault(label, [0, 0])[i] += row[metric] / segment.days
            change_key = metric, segment_pair[1].first_day, dimension
            expected += [(*change_key, *row) for row in reference_drivers(means)]
    assert expected
    assert_rows_equal(dashboard.kpi_change_drivers(spark, data_dir), expected)
