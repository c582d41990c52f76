"""Tests that backfilled history matches the churn reports past runs would have published."""

from collections import defaultdict
from dataclasses import replace
from unittest.mock import patch

import pytest

from playtally.operators.history import dated_states, device_changes, historical_windows
from playtally.operators.installs import InstallPeriod
from playtally.plans.history import HISTORY_TABLE, backfill_churn_history
from playtally.plans.inputs import GameData
from playtally.queries.folder import load_game_data
from playtally.sources.store import TableStore
from tests.builders import day, event, frame, install, shard, write_file, write_folder
from tests.support import assert_rows_equal


def load_game_data_as_of(spark, folder, run_day, **locations):
    locations = replace(load_game_data(spark, folder).locations, **locations)
    return GameData(spark, locations, InstallPeriod(day(0), day(run_day)))


def compute_run_metrics(data):
    players_by_campaign = defaultdict(list)
    for player in data.players.collect():
        players_by_campaign[player.campaign].append(player)
    for campaign, installs in data.installs.groupBy("campaign").count().collect():
        churned_playtimes = [
            player.playtime_seconds
            for player in players_by_campaign[campaign]
            if player.inactive
        ]
        max_claims = max(
            (player.main_quest_claims for player in players_by_campaign[campaign]),
            default=0,
        )
        metrics = (
            installs,
            len(players_by_campaign[campaign]),
            len(churned_playtimes),
            churned_playtimes.count(0),
            max_claims,
        )
        yield data.period.run_date, campaign, *metrics


def test_backfill_uses_only_shards_and_installs_as_of_each_run_date(
    spark, messy, messy_dir, tmp_path
):
    history = backfill_churn_history(
        load_game_data_as_of(spark, messy_dir, 30), day(1), str(tmp_path / "out")
    )
    for run_day in (1, 2, 6, 13, 25, 30):
        landed_rows = [
            row for row in messy["app_events"] if row["shard"] <= shard(run_day)
        ]
        events_path = write_file(tmp_path / f"{run_day}.parquet", landed_rows)
        expected = list(
            compute_run_metrics(
                load_game_data_as_of(spark, messy_dir, run_day, events=events_path)
            )
        )
        assert expected
        assert_rows_equal(history.filter(history.run_date == day(run_day)), expected)


def test_future_dated_events_and_restated_installs_apply_from_effective_date(
    spark, tmp_path
):
    def build_claim_event(seconds):
        return event("earn", seconds=seconds, params={"position": "main_quest"})

    events = [event("x", on=day_offset, af_id="a") for day_offset in range(5)]
    events += [build_claim_event(4 * 86_400), build_claim_event(4 * 86_400 + 1)]
    paid = [install("a"), install("a", 2, "restated")]
    folder = write_folder(tmp_path, app_events=events, paid_installs=paid)
    history = backfill_churn_history(
        load_game_data_as_of(spark, folder, 3), day(0), str(tmp_path / "out")
    )
    assert_rows_equal(
        history.select("run_date", "campaign", "max_claims"),
        [(day(1), "spring", 0), (day(2), "spring", 1), (day(3), "restated", 2)],
    )


def test_inactive_device_row_count_does_not_grow_with_run_dates(spark):
    events = frame(
        spark,
        [
            event("x", af_id="a"),
            *(event("x", None, day_offset) for day_offset in range(60)),
        ],
    )
    for num_runs in (6, 60):
        windows = historical_windows(events, list(map(day, range(num_runs))))
        changes = device_changes(
            dated_states(events, windows[day(num_runs - 1)]), windows
        )
        assert_rows_equal(
            changes.select("run", "devices", "active"), [(0, 1, 1), (4, 0, -1)]
        )


def test_interrupted_backfill_resumes_and_rerun_overwrites_only_its_dates(
    spark, tmp_path
):
    folder = write_folder(tmp_path, paid_installs=[install("a")])
    output = str(tmp_path / "out")
    original_commit = TableStore.commit

    def commit_then_fail(store, **metadata):
        original_commit(store, **metadata)
        raise OSError("lost")

    with patch.object(TableStore, "commit", commit_then_fail), pytest.raises(
        OSError, match="lost"
    ):
        backfill_churn_history(
            load_game_data_as_of(spark, folder, 3), day(1), output, dates_per_commit=2
        )
    committed_paths = TableStore(spark, output).locations(HISTORY_TABLE)
    history = backfill_churn_history(
        load_game_data_as_of(spark, folder, 3), day(1), output, dates_per_commit=2
    )
    assert TableStore(spark, output).locations(HISTORY_TABLE)[:2] == committed_paths
    assert_rows_equal(
        history, [(day(run_day), "spring", 1, 0, 0, 0, 0) for run_day in (1, 2, 3)]
    )

    empty_data = load_game_data_as_of(spark, write_folder(tmp_path / "emptied"), 2)
    history = backfill_churn_history(empty_data, day(2), output)
    assert_rows_equal(history.select("run_date"), [(day(1),), (day(3),)])
