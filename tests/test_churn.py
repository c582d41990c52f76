"""Test device summaries, players and churn tables against hand-calculated results."""

import pytest

from playtally.operators import churn, sequences
from playtally.operators.players import anonymize_players
from playtally.queries.folder import load_game_data
from tests.builders import (
    micros_at,
    day,
    event,
    frame,
    install,
    make_churn_filter,
    write_folder,
)
from tests.support import assert_rows_equal

CLAIM = {"position": "main_quest"}


@pytest.fixture
def game(spark, tmp_path):
    def load(events, installs=()):
        return load_game_data(
            spark, write_folder(tmp_path, app_events=events, paid_installs=installs)
        )

    return load


@pytest.fixture
def everyone(spark):
    return frame(spark, [make_churn_filter(1)], "churn_filters")


def make_players(spark, column, values):
    rows = [("spring", day(0), True, value) for value in values]
    schema = f"campaign string, install_date date, inactive boolean, {column} long"
    return spark.createDataFrame(rows, schema)


def test_keeps_timestamps_within_one_day_of_export_window(game):
    timestamps = [
        micros_at(-1) - 1,
        micros_at(-1),
        micros_at(2),
        micros_at(2) + 1,
        None,
    ]
    flat_df = game([event("x", event_timestamp=ts) for ts in timestamps]).flat
    assert_rows_equal(
        flat_df.select("event_timestamp"), [(micros_at(-1),), (micros_at(2),)]
    )


def test_device_is_inactive_after_more_than_72_hours_without_heartbeat(game):
    events = [
        event("x", None, on=5),
        event("user_engagement", "on the line", on=2, af_id="a"),
        event("user_engagement", "just over", on=2, seconds=-1e-6, af_id="a"),
        event("x", "stale heartbeat", on=0, af_id="a", online_time="5"),
        event("x", "stale heartbeat", on=4),
        event("x", "no heartbeat", on=4, af_id=""),
        event("x", "unattributed", on=0),
    ]
    assert dict(game(events).summaries.select("user_id", "inactive").collect()) == {
        "on the line": False,
        "just over": True,
        "stale heartbeat": True,
        "no heartbeat": False,
    }


def test_playtime_falls_back_to_engagement_only_when_zero_or_null(game):
    def make_engagement_event(user, online_time):
        params = {"engagement_time_msec": 2500}
        return event(
            "user_engagement", user, params=params, af_id="a", online_time=online_time
        )

    online_times = {
        "zero": 0,
        "none": None,
        "negative": -5,
        "text": "90.5",
        "absurd": 1e30,
    }
    summaries_df = game(
        [make_engagement_event(user, value) for user, value in online_times.items()]
    ).summaries
    actual = dict(summaries_df.select("user_id", "playtime_seconds").collect())
    assert actual == {"zero": 3, "none": 3, "negative": -5, "text": 91, "absurd": 0}


def test_merges_devices_of_same_install_into_one_player(game):
    events = [
        event("level_start", "old", params={"level": 4}, af_id="a", online_time=90),
        *[event("earn", "old", seconds=5, params=CLAIM)] * 2,
        event("earn", "middle", on=1, params=CLAIM, af_id="elsewhere"),
        event(
            "level_start",
            "middle",
            on=1,
            seconds=1,
            params={"level": "6"},
            af_id=" a\t",
        ),
        event("session_start", "new", on=9, af_id="a", online_time=30),
        event("x", "stranger", af_id="A"),
    ]
    players_df = game(events, [install("a"), install("never played")]).players
    assert_rows_equal(
        anonymize_players(players_df),
        [(day(0), "spring", False, 90, 6, 3, "level_start")],
    )


def test_playtime_bins(spark, everyone):
    players_df = make_players(spark, "playtime_seconds", [-5, 9, 10, 599, 600])
    assert_rows_equal(
        churn.playtime_histogram(players_df, everyone).drop("filter_id"),
        [
            (0, "0–9s", 2, 40.0),
            (10, "10–19s", 1, 20.0),
            (590, "590–599s", 1, 20.0),
            (600, "600s+", 1, 20.0),
        ],
    )


def test_level_survival_has_no_gaps_or_level_cap(spark, everyone):
    survival_df = churn.level_survival(
        make_players(spark, "max_level", [-1, 1, 3, 250_000]), everyone
    )
    assert survival_df.count() == 250_000
    assert_rows_equal(
        survival_df.filter("level <= 4").drop("filter_id"),
        [(1, 3, 75.0), (2, 2, 50.0), (3, 2, 50.0), (4, 1, 25.0)],
    )
    assert churn.level_survival(
        make_players(spark, "max_level", [0, 0]), everyone
    ).isEmpty()


def test_quest_funnel(spark, everyone):
    funnel_df = churn.quest_funnel(
        make_players(spark, "main_quest_claims", [0, 1, 1, 3]), everyone
    )
    assert_rows_equal(
        funnel_df.drop("filter_id"),
        [(1, 3, 100.0, 100.0), (2, 1, 33.3, 33.3), (3, 1, 33.3, 100.0)],
    )


def test_churn_filters_with_null_or_reversed_dates(spark):
    filters = [
        make_churn_filter(1, first=None),
        make_churn_filter(2, last=None),
        make_churn_filter(3, first=5, last=-5),
    ]
    filters += [make_churn_filter(4, "Spring"), make_churn_filter(5, "spring", 0, 0)]
    players_df = make_players(spark, "max_level", [1, 1])
    tiles_df = churn.churn_tiles(players_df, frame(spark, filters, "churn_filters"))
    assert_rows_equal(
        tiles_df.select("filter_id", "matched", "inactive_pct"),
        [(1, 2, 100.0), (2, 0, None), (3, 0, None), (4, 0, None), (5, 2, 100.0)],
    )


def test_sessions_split_on_session_start_without_timeout(game):
    events = [event("before any start"), event("level_start", seconds=5)]
    events += [event("session_start", seconds=seconds) for seconds in (5, 5, 20, 30)]
    events += [
        event("x", on=2),
        event("x", on=4),
        event("session_start", on=4, seconds=1),
    ]
    sessions_df = sequences.play_sessions(game(events).flat)
    assert_rows_equal(
        sessions_df.select("start_ts", "end_ts", "events", "levels_started"),
        [
            (micros_at(0, 5), micros_at(0, 5), 3, 1),
            (micros_at(0, 20), micros_at(0, 20), 1, 0),
            (micros_at(0, 30), micros_at(4), 3, 0),
            (micros_at(4, 1), micros_at(4, 1), 1, 0),
        ],
    )


def test_claim_gaps_ignore_other_events_after_first_claim(game):
    events = [
        event("earn", seconds=seconds, params=CLAIM) for seconds in (0, 5000, 5000)
    ]
    events += [
        event("x", seconds=700),
        event("x", "v"),
        event("earn", "v", 0, 8, CLAIM),
    ]
    assert_rows_equal(
        sequences.quest_claim_pacing(game(events).flat),
        [(1, 2, 4.0, 4.0), (2, 1, 5000.0, 5000.0), (3, 1, 0.0, 0.0)],
    )
