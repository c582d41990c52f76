"""Test dashboard and churn tables against hand-computed results for small synthetic inputs."""

import pytest

from playtally.functions.events import IMPRESSION, PURCHASE
from playtally.queries import churn, dashboard
from tests.builders import day, event, install, make_churn_filter, write_folder
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *events: query(
        spark, write_folder(tmp_path, app_events=events)
    )


def make_rewarded_impression(value, placement="shop", **kwargs):
    params = {"value": value, "ad_format": "REWARDED", "ad_placement": placement}
    return event(IMPRESSION, params=params, **kwargs)


def test_metrics_include_very_large_amounts(run):
    events = [event(PURCHASE, usd=usd) for usd in (6e19, 6e19, 9e14, 9e14)]
    events += [make_rewarded_impression(1e21), make_rewarded_impression(0.25, on=1)]
    events += [
        event("level_win", params={"level": 1, "time_play": t})
        for t in (3e30, 1.0, None)
    ]
    iap_rev, total_rev = 1.200018e20, 1.1200018e21
    expected = {
        dashboard.daily_kpis: {"iap_rev": [iap_rev, 0.0], "iaa_rev": [1e21, 0.25]},
        dashboard.daily_arpdau: {
            "revenue": [total_rev, 0.25],
            "arpdau": [total_rev, 0.25],
        },
        dashboard.kpi_headline: {
            "total_rev": [total_rev],
            "last_full_arpdau": [total_rev],
        },
        dashboard.top_countries: {"rev": [total_rev]},
        dashboard.iap_by_product: {"rev": [iap_rev]},
        dashboard.top_placements: {"rev": [1e21]},
        dashboard.level_stats: {"avg_win_time": [1.5e30]},
        dashboard.kpi_refresh: {
            "revenue": [total_rev, total_rev, iap_rev, 1e21, 1e21, *[0.0] * 5]
        },
    }
    for query, columns in expected.items():
        assert_rows_equal(run(query, *events).select(*columns), zip(*columns.values()))


def test_kpi_cube_counts_multi_country_user_once_in_rollups(run):
    cube_df = run(
        dashboard.kpi_cube,
        event("first_open"),
        event(PURCHASE, usd=2.0, country=None, version="1.2"),
        *[event("session_start", None)] * 2,
        event("x", "undated", event_date="x"),
    )
    chile_kpis = (1, 1, 0, 2, 0.0)
    null_country_kpis = (1, 0, 1, 0, 2.0)
    total_kpis = (1, 1, 1, 2, 2.0)
    assert cube_df.count() == 14
    assert_rows_equal(
        cube_df.filter("grain IN ('total', 'd', 'v', 'd,country,v')"),
        [
            ("total", None, None, None, *total_kpis),
            ("d", day(0), None, None, *total_kpis),
            ("v", None, None, 17, *chile_kpis),
            ("v", None, None, None, *null_country_kpis),
            ("d,country,v", day(0), "Chile", 17, *chile_kpis),
            ("d,country,v", day(0), None, None, *null_country_kpis),
        ],
    )


def test_user_drops_out_of_wau_on_day_7_and_mau_on_day_28(run):
    events = [event("x"), event("x"), event("x", "v", 1), event("x", None, 29)]
    metrics_by_date = {
        row.d: row[1:] for row in run(dashboard.rolling_active_users, *events).collect()
    }
    assert len(metrics_by_date) == 30
    assert [metrics_by_date[day(offset)] for offset in (0, 1, 6, 7, 27, 28, 29)] == [
        (1, 1, 1, 1.0),
        (1, 2, 2, 0.5),
        (0, 2, 2, 0.0),
        (0, 1, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
    ]


def test_retention_by_build_uses_lowest_build_on_cohort_day(run):
    retention_df = run(
        dashboard.retention_by_build,
        *(event("first_open", version=version) for version in ("18", "017", "x")),
        event("first_open", on=1, version="3"),
        event("first_open", "young", 2),
        event("x", "young", 3),
        event("first_open", "no build", version=None),
    )
    assert_rows_equal(
        retention_df.filter("dd < 7").drop("lo", "hi"),
        [
            (17, 1, 2, 1, 1, 100.0),
            (17, 3, 2, 0, 0, None),
            (None, 1, 1, 1, 0, 0.0),
            (None, 3, 1, 0, 0, None),
        ],
    )


def test_top_countries_breaks_ties_by_code_point_with_nulls_last(run):
    events = [event("x", country=country) for country in (None, "aruba", "Peru")]
    events += [
        event(PURCHASE, usd=1.005),
        event("x", "v"),
        make_rewarded_impression(3, user=None, country="Fiji"),
    ]
    assert_rows_equal(
        run(dashboard.top_countries, *events),
        [
            (1, "Chile", 2, 1.01, 505.0),
            (2, "Peru", 1, 0.0, 0.0),
            (3, "aruba", 1, 0.0, 0.0),
            (4, None, 1, 0.0, 0.0),
            (5, "Fiji", 0, 3.0, None),
        ],
    )


def test_top_placements_ranks_by_rounded_revenue(run):
    events = [
        make_rewarded_impression(0.50004, "b"),
        make_rewarded_impression(0.49995, "a"),
        make_rewarded_impression(None, "a"),
    ]
    events += [
        make_rewarded_impression(None, "unpaid"),
        make_rewarded_impression(-1, None),
    ]
    assert_rows_equal(
        run(dashboard.top_placements, *events),
        [
            (1, "a", 2, 0.5, 250.0),
            (2, "b", 1, 0.5, 500.0),
            (3, "(none)", 1, -1.0, -1000.0),
            (4, "unpaid", 1, None, None),
        ],
    )


@pytest.fixture(scope="module")
def players(tmp_path_factory):
    """Players a, b and c are inactive. Player d played exactly 72 hours before the log ends."""
    events = [
        event("tutorial_step", "a", params={"step": 4}, af_id="a"),
        event("tutorial_step", "a", seconds=1, params={"step": 2}),
        event("level_start", "a", seconds=2, params={"level": 2}),
        event("level_lose", "a", seconds=3, params={"level": 2}),
        event("tutorial_step", "b", params={"step": "9"}, af_id="b"),
        event("level_start", "b", seconds=1, params={"level": "2"}),
        event("session_start", "c", af_id="c"),
        event("tutorial_step", "d", params={"step": 1}, af_id="d"),
        event("level_win", "d", params={"level": 2}),
        event("level_start", "d", 1, params={"level": 70}),
        event("level_lose", None, 4, params={"level": 3}),
    ]
    return write_folder(
        tmp_path_factory.mktemp("players"),
        app_events=events,
        paid_installs=list(map(install, "abcd")),
        churn_filters=[make_churn_filter(1, last=0), make_churn_filter(2, first=1)],
    )


def test_last_events_of_inactive_players(spark, players):
    ranked_events = enumerate(["(no custom event)", "level_lose", "level_start"], 1)
    expected = [(1, name, 1, 33.3, rank, True) for rank, name in ranked_events]
    assert_rows_equal(churn.last_event_distribution(spark, players), expected)


def test_tutorial_exits_denominator_includes_players_without_steps(spark, players):
    assert_rows_equal(churn.tutorial_exits(spark, players), [(1, 4, 1, 33.3)])


def test_level_exit_walls(spark, players):
    expected = [(2, 2, 50.0, 3, 2, 1, 200 / 3), (3, 1, 100.0, 1, 0, 0, 0.0)]
    assert_rows_equal(churn.level_exit_walls(spark, players), expected)
