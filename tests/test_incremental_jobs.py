"""Tests for shard landing and incremental table updates, including reruns and interruptions."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError, SchemaMismatchError
from playtally.operators.window import ExportWindow
from playtally.plans import incremental, landing
from playtally.plans.churn import refresh_churn
from playtally.plans.inputs import GameData, InputLocations
from playtally.plans.installs import load_installs
from playtally.queries import dashboard
from playtally.queries.folder import load_game_data, table_location
from playtally.sources.events import read_events
from playtally.sources.store import TableStore
from tests.builders import day, event, frame, shard, write_file
from tests.support import assert_rows_equal, read_last_commit, stopped_before_commit


def test_landing_preserves_all_rows(spark, messy_dir, tmp_path):
    source = table_location(messy_dir, "app_events")
    store = landing.land_shards(spark, source, str(tmp_path))
    landed_df = read_events(spark, str(tmp_path)).union(
        store.read(landing.QUARANTINE_TABLE).drop("reason")
    )
    row_json = F.to_json(F.struct("*")).alias("row")
    assert_rows_equal(
        landed_df.select(row_json), read_events(spark, source).select(row_json)
    )


def test_reload_overwrites_only_that_shard_and_its_quarantined_rows(spark, tmp_path):
    target = str(tmp_path / "landed")
    initial_rows = [
        event("a"),
        event(None),
        event("b", on=1),
        event("", on=1, event_date="junk"),
    ]
    landing.land_shards(
        spark, write_file(tmp_path / "first.parquet", initial_rows), target
    )
    reload_path = write_file(
        tmp_path / "again.parquet", [event("c", on=1), event("c", on=1)]
    )
    with stopped_before_commit():
        landing.land_shards(spark, reload_path, target)
    assert_rows_equal(read_events(spark, target).select("event_name"), [("a",), ("b",)])

    counts = landing.landed_counts(landing.land_shards(spark, reload_path, target))
    assert_rows_equal(
        counts, [(shard(0), 1, 0, 1, 0, 0, 0), (shard(1), 2, 0, 0, 0, 0, 0)]
    )
    assert_rows_equal(
        read_events(spark, target, shard(1)).select("event_name"), [("c",), ("c",)]
    )


@pytest.mark.parametrize(
    ("column", "replacement", "complaint"),
    [
        ("event_timestamp", "'noon'", "event_timestamp is string"),
        ("geo", "named_struct('city', 'x')", "geo.country is missing"),
    ],
)
def test_landing_rejects_schema_mismatch(
    spark, tmp_path, column, replacement, complaint
):
    source = str(tmp_path / "in")
    target = tmp_path / "out"
    frame(spark, [event("x")]).withColumn(column, F.expr(replacement)).write.parquet(
        source
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        landing.land_shards(spark, source, str(target))
    assert not target.exists()


def test_read_prunes_shards_outside_range(spark, tmp_path):
    location = str(tmp_path / "log")
    events = frame(spark, [event("x", on=day_offset) for day_offset in (0, 1, 3, 4)])
    events.write.partitionBy("shard").parquet(location)
    for excluded_day in (0, 4):
        # Add a deliberately corrupt file so that any read of this shard fails.
        (tmp_path / "log" / f"shard={shard(excluded_day)}" / "bad.parquet").write_text(
            "not Parquet"
        )
    in_range_df = read_events(spark, location, shard(1), shard(3))
    assert_rows_equal(
        in_range_df.select("shard", "event_name"), [(shard(1), "x"), (shard(3), "x")]
    )


def split_into_batches(events):
    in_range = f"shard BETWEEN '{shard(1)}' AND '{shard(9)}'"
    return [
        events.filter(predicate)
        for predicate in (in_range, f"NOT {in_range}", f"shard = '{shard(2)}'")
    ]


def test_daily_kpis_handle_out_of_order_batches(spark, messy_dir, tmp_path):
    first, second, replayed = split_into_batches(
        load_game_data(spark, messy_dir).events
    )
    incremental.update_daily_kpis(first, str(tmp_path))
    with stopped_before_commit():
        incremental.update_daily_kpis(second, str(tmp_path))
    for batch in (second, replayed):
        kpis_df = incremental.update_daily_kpis(batch, str(tmp_path))
    assert_rows_equal(
        kpis_df.drop("last_shard"), dashboard.daily_kpis(spark, messy_dir)
    )


def test_redelivered_shard_retracts_removed_events(spark, tmp_path):
    def process_batch(*events):
        kpis_df = incremental.update_daily_kpis(frame(spark, events), str(tmp_path))
        return kpis_df.select("d", "dau", "last_shard")

    late_events = [
        event("x", user, day_offset, shard=shard(5))
        for user, day_offset in (("u", 0), ("v", 0), ("v", 2))
    ]
    assert_rows_equal(
        process_batch(event("x"), *late_events),
        [(day(0), 2, shard(5)), (day(2), 1, shard(5))],
    )
    assert_rows_equal(
        process_batch(event("x", on=5, event_date=None)), [(day(0), 1, shard(0))]
    )
    assert set(TableStore(spark, str(tmp_path)).notes["shards"]) == {shard(0), shard(5)}


def test_device_rollup_counts_each_shard_once(spark, messy_dir, tmp_path):
    data = load_game_data(spark, messy_dir)
    first, second, replayed = split_into_batches(data.events)
    incremental.update_device_rollup(first, data.window, str(tmp_path))
    with stopped_before_commit():
        incremental.update_device_rollup(second, data.window, str(tmp_path))
    for batch in (second.union(replayed), replayed):
        rollup = incremental.update_device_rollup(batch, data.window, str(tmp_path))
    assert_rows_equal(rollup, data.rollup)


def test_shard_after_window_is_deferred_to_later_run(spark, tmp_path):
    batch = frame(spark, [event("x"), event("x", on=1)])
    for last_day in (0, 1):
        window = ExportWindow(day(0), day(last_day))
        rollup = incremental.update_device_rollup(batch, window, str(tmp_path))
        assert rollup.first().events == last_day + 1


def test_future_dated_events_are_deferred_until_within_window(spark, tmp_path):
    def update_and_count_events(last_day):
        window = ExportWindow(day(0), day(last_day))
        return (
            incremental.update_device_rollup(batch, window, str(tmp_path))
            .first()
            .events
        )

    batch = frame(spark, [event("x", seconds=days * 86_400) for days in (0, 4, 9, 900)])
    assert [update_and_count_events(last_day) for last_day in (0, 1, 2, 2, 3, 7)] == [
        1,
        1,
        2,
        2,
        2,
        3,
    ]
    with pytest.raises(PlaytallyError, match="must cover"):
        update_and_count_events(6)


def test_small_batch_writes_only_affected_devices(spark, tmp_path):
    window = ExportWindow(day(0), day(1))
    state_dir = str(tmp_path)
    for events in ([event("x", f"u{n}") for n in range(200)], [event("x", "u7", 1)]):
        rollup = incremental.update_device_rollup(
            frame(spark, events), window, state_dir
        )
    assert_rows_equal(
        read_last_commit(spark, state_dir, incremental.DEVICES.name).select("user_id"),
        [("u7",)],
    )
    assert_rows_equal(rollup.groupBy("events").count(), [(1, 199), (2, 1)])


def test_churn_report_from_stored_tables_matches_report_from_event_log(
    spark, messy_dir, tmp_path
):
    data = load_game_data(spark, messy_dir)
    locations = InputLocations(
        install_table=str(tmp_path / "i"), device_table=str(tmp_path / "d")
    )
    load_installs(data.install_records, data.period, locations.install_table)
    for batch in split_into_batches(data.events):
        incremental.update_device_rollup(batch, data.window, locations.device_table)
    from_tables = refresh_churn(
        GameData(spark, locations, data.period), str(tmp_path / "a")
    )
    from_log = refresh_churn(data, str(tmp_path / "b"))
    for table in from_log.names:
        assert_rows_equal(from_tables.read(table), from_log.read(table))


def test_compaction_drops_merged_pending_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        incremental, "PENDING", replace(incremental.PENDING, max_deltas=1)
    )
    future_events = frame(
        spark, [event("x", "a", seconds=5 * 86_400), event("x", "b", seconds=1e7)]
    )
    for last_day in (1, 9):
        window = ExportWindow(day(0), day(last_day))
        rollup = incremental.update_device_rollup(future_events, window, str(tmp_path))
    assert_rows_equal(rollup.select("user_id", "events"), [("a", 1)])
    pending = incremental.PENDING.read(TableStore(spark, str(tmp_path)))
    assert_rows_equal(pending.select("user_pseudo_id"), [("b",)])
