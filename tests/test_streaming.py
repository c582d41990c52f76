"""Streaming results match batch results regardless of arrival order or failures."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from playtally.errors import PlaytallyError
from playtally.functions.events import IMPRESSION
from playtally.operators.window import ExportWindow
from playtally.queries import dashboard
from playtally.queries.folder import PERIOD, load_game_data
from playtally.sources.store import TableStore
from playtally.streaming import ad_fill, dedup, devices, kpis, revenue
from playtally.streaming.runner import read_event_stream, await_all
from tests.builders import (
    micros_at,
    day,
    event,
    install,
    make_pull,
    shard,
    write_folder,
)
from tests.support import (
    StreamHarness,
    assert_rows_equal,
    read_last_commit,
    stopped_before_commit,
)

WINDOW = ExportWindow(day(0), day(20))


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def replay_with_failures(inbox, start_stream, rows):
    """Deliver three batches, failing the job before the first commit and right after the second."""
    original_commit = TableStore.commit

    def commit_then_fail(store, **metadata):
        original_commit(store, **metadata)
        if metadata["batch"] == 1:
            raise OSError("lost")

    inbox.deliver(*rows[0::3])
    with stopped_before_commit():
        await_all(start_stream(inbox.events, inbox.output))
    inbox.deliver(*rows[1::3])
    with patch.object(TableStore, "commit", commit_then_fail):
        with pytest.raises(StreamingQueryException, match="lost"):
            await_all(start_stream(inbox.events, inbox.output))
    inbox.deliver(*rows[2::3])
    await_all(start_stream(inbox.events, inbox.output))


def test_daily_kpis(spark, inbox, messy, messy_dir):
    replay_with_failures(inbox, kpis.stream_daily_kpis, messy["app_events"])
    assert_rows_equal(
        inbox.stored(kpis.DAILY_TABLE), dashboard.daily_kpis(spark, messy_dir)
    )


def test_cohort_retention_matches_batch_after_compaction(
    spark, inbox, messy, messy_dir, monkeypatch
):
    monkeypatch.setattr(kpis, "USERS", replace(kpis.USERS, max_deltas=2))
    replay_with_failures(inbox, kpis.stream_cohort_retention, messy["app_events"])
    assert_rows_equal(
        inbox.stored(kpis.RETENTION_TABLE), dashboard.cohort_retention(spark, messy_dir)
    )
    assert (
        max(TableStore(spark, inbox.output).folder_counts(kpis.USERS.name).values())
        <= 2
    )


def test_late_first_open_moves_user_to_earlier_cohort(inbox):
    inbox.deliver(event("x", on=3), event("first_open", on=2), event("x", "no cohort"))
    await_all(kpis.stream_cohort_retention(inbox.events, inbox.output))
    assert_rows_equal(
        inbox.stored(kpis.RETENTION_TABLE), [(day(2), 1, 100.0, 0.0, 0.0, 0.0)]
    )
    inbox.deliver(
        event("first_open", on=0), event("first_open", "undated", event_date="x")
    )
    await_all(kpis.stream_cohort_retention(inbox.events, inbox.output))
    assert_rows_equal(
        inbox.stored(kpis.RETENTION_TABLE), [(day(0), 1, 0.0, 100.0, 0.0, 0.0)]
    )


@pytest.mark.parametrize("in_shard_order", [False, True])
def test_hourly_fill_updates_past_hours_and_quarantines_invalid_timestamps(
    spark, inbox, in_shard_order
):
    def make_ad_event(name, timestamp):
        params = {"ad_type": "inter", "status": "success"}
        return event(name, params=params, event_timestamp=timestamp, shard=shard(3))

    invalid_timestamps = [micros_at(0) - 1, micros_at(4), micros_at(900), None]
    inbox.deliver(
        make_ad_event("ad_request", micros_at(0, 1)),
        make_ad_event("ad_request", micros_at(4) - 1),
    )
    inbox.deliver(*(make_ad_event("ad_show", ts) for ts in invalid_timestamps))
    inbox.deliver(
        make_ad_event("ad_request_status", micros_at(0)),
        make_ad_event("ad_show", micros_at(2, 3600)),
    )
    await_all(
        *ad_fill.stream_hourly_ad_fill(inbox.events, inbox.output, None, in_shard_order)
    )
    assert_rows_equal(
        inbox.stored(ad_fill.HOURLY_TABLE).drop("ad_type"),
        [
            (micros_at(0), 1, 1, 0, 100.0, False),
            (micros_at(2, 3600), 0, 0, 1, None, False),
            (micros_at(4, -3600), 1, 0, 0, 0.0, True),
        ],
    )
    quarantined_df = TableStore(
        spark, f"{inbox.output}/{ad_fill.QUARANTINE_TABLE}"
    ).read(ad_fill.QUARANTINE_TABLE)
    assert_rows_equal(
        quarantined_df.select("event_timestamp"), [(ts,) for ts in invalid_timestamps]
    )


def test_device_becomes_inactive_without_heartbeats_and_late_heartbeat_closes_gap(
    inbox,
):
    def get_status_after(*events):
        inbox.deliver(*events)
        await_all(devices.stream_device_inactivity(inbox.events, WINDOW, inbox.output))
        return inbox.stored(devices.STATUS)

    initial_events = [
        event("user_engagement", on=0),
        event("x", on=3),
        event("x", on=6, online_time=1),
    ]
    assert_rows_equal(
        get_status_after(*initial_events), [("u", micros_at(6), False, 1)]
    )
    assert_rows_equal(
        get_status_after(event("x", None, 9, 1)), [("u", micros_at(6), True, 1)]
    )
    assert_rows_equal(
        get_status_after(event("user_engagement", on=3)), [("u", micros_at(6), True, 0)]
    )


def test_campaign_revenue_counts_each_batch_exactly_once(spark, inbox):
    installs_df = spark.sql("SELECT 'a' AS af_id, 'spring' AS campaign")
    events = [
        *[event("in_app_purchase", usd=2.0, af_id=" a")] * 3,
        event(IMPRESSION, params={"value": 0.5}, af_id="a"),
        event("in_app_purchase", af_id="A"),
        event(IMPRESSION, params={"value": 0.25}),
        event("in_app_purchase", usd=9.0, af_id="a", event_date=None),
    ]

    def start_stream(stream, output):
        return revenue.stream_campaign_revenue(stream, installs_df, output)

    replay_with_failures(inbox, start_stream, events)
    assert_rows_equal(
        inbox.stored(revenue.REVENUE_TABLE),
        [(day(0), "spring", 3, 1, 6.0, 0.5), (day(0), None, 1, 1, 0.0, 0.25)],
    )


def test_attribution_updates_on_late_installs_restatements_and_new_ids(
    spark, inbox, tmp_path
):
    game_data = load_game_data(
        spark, write_folder(tmp_path / "in", paid_installs=[install("a")])
    )

    def run_attribution():
        await_all(
            devices.stream_late_attribution(
                inbox.events,
                inbox.pulls,
                game_data.install_records,
                WINDOW,
                PERIOD,
                inbox.output,
            )
        )
        return dict(
            inbox.stored(devices.ATTRIBUTION).select("user_id", "campaign").collect()
        )

    inbox.deliver(
        event("x", "a", af_id="a "), event("x", "v", af_id="b"), event("x", "w")
    )
    assert run_attribution() == {"a": "spring", "v": None, "w": None}
    report = "appsflyer_id,install_time,media_source\na,2026-07-01,restated\nb,2026-07-01,late"
    inbox.deliver(make_pull(1, report), table="install_pulls")
    assert run_attribution() == {"a": "restated", "v": "late", "w": None}
    inbox.deliver(event("x", "a", 1, af_id="b"), event("x", "v", 0, -5, af_id="a"))
    assert run_attribution() == {"a": "late", "v": "late", "w": None}


def test_deduplicates_across_batches_and_restarts(spark, inbox, messy, messy_dir):
    replay_with_failures(inbox, dedup.stream_event_dedup, messy["app_events"])
    expected_df = load_game_data(spark, messy_dir).events.drop("shard").distinct()
    deduplicated_df = inbox.stored(dedup.DEDUPLICATED_TABLE).select(expected_df.columns)
    assert (
        deduplicated_df.count()
        == deduplicated_df.intersect(expected_df).count()
        == expected_df.count()
    )
    totals_df = inbox.stored(dedup.INFLATION_TABLE).groupBy().sum("delivered", "kept")
    assert_rows_equal(totals_df, [(len(messy["app_events"]), expected_df.count())])


def test_stream_rejects_incompatible_state_on_resume(spark, inbox, tmp_path):
    inbox.deliver(event("x"))
    await_all(devices.stream_device_inactivity(inbox.events, WINDOW, inbox.output))
    with pytest.raises(PlaytallyError, match="'inactivity_hours': 72"):
        devices.stream_device_inactivity(inbox.events, WINDOW, inbox.output, hours=96)
    with pytest.raises(PlaytallyError, match=WINDOW.label):
        devices.stream_device_inactivity(
            inbox.events, ExportWindow(day(0), day(21)), inbox.output
        )

    store_without_checkpoint = TableStore(spark, str(tmp_path / "other"))
    store_without_checkpoint.commit(batch=0)
    with pytest.raises(PlaytallyError, match="no checkpoint"):
        kpis.stream_daily_kpis(inbox.events, store_without_checkpoint.root)
    with pytest.raises(PlaytallyError, match="raw deliveries"):
        read_event_stream(spark, store_without_checkpoint.root)


def test_processes_file_with_epoch_modification_time(inbox):
    inbox.deliver(event("x", "u"))
    await_all(kpis.stream_daily_kpis(inbox.events, inbox.output))
    os.utime(inbox.deliver(event("x", "v")), (0, 0))
    await_all(kpis.stream_daily_kpis(inbox.events, inbox.output))
    assert inbox.stored(kpis.DAILY_TABLE).first().dau == 2


@pytest.mark.parametrize("job", ["daily", "retention", "inactivity", "attribution"])
def test_single_row_after_large_batch_writes_one_row(spark, inbox, tmp_path, job):
    users = [f"u{i}" for i in range(300)]
    folder = write_folder(tmp_path / "in", paid_installs=list(map(install, users)))
    sources = inbox.events, inbox.pulls, load_game_data(spark, folder).install_records
    start_stream = {
        "daily": lambda output: kpis.stream_daily_kpis(inbox.events, output),
        "retention": lambda output: kpis.stream_cohort_retention(inbox.events, output),
        "inactivity": lambda output: devices.stream_device_inactivity(
            inbox.events, WINDOW, output
        ),
        "attribution": lambda output: devices.stream_late_attribution(
            *sources, WINDOW, PERIOD, output
        ),
    }[job]
    inbox.deliver(*(event("first_open", user, af_id=user) for user in users))
    await_all(start_stream(inbox.output))
    inbox.deliver(event("x", "u7", seconds=60))
    await_all(start_stream(inbox.output))
    tables = TableStore(spark, inbox.output).names
    assert (
        max(read_last_commit(spark, inbox.output, table).count() for table in tables)
        == 1
    )


@pytest.mark.parametrize(
    "table", [devices.STATUS, devices.ATTRIBUTION], ids=lambda table: table.name
)
def test_single_row_batch_reads_only_matching_bucket(spark, inbox, tmp_path, table):
    users = [f"u{i}" for i in range(100)]
    game_data = load_game_data(
        spark, write_folder(tmp_path / "in", paid_installs=map(install, users))
    )

    def run_stream():
        if table is devices.STATUS:
            await_all(
                devices.stream_device_inactivity(inbox.events, WINDOW, inbox.output)
            )
        else:
            sources = inbox.events, inbox.pulls, game_data.install_records
            await_all(
                devices.stream_late_attribution(*sources, WINDOW, PERIOD, inbox.output)
            )

    inbox.deliver(*(event("x", user, af_id=user) for user in users))
    run_stream()
    target_row = (
        TableStore(spark, inbox.output)
        .read(table.name)
        .filter("user_id = 'u7'")
        .first()
    )
    for partition_dir in Path(inbox.output).glob("v*/*/*=*"):
        if partition_dir.name != f"key_bucket={target_row.key_bucket}":
            # Add a corrupt file so that any read of this partition fails.
            (partition_dir / "bad.parquet").write_text("not Parquet")
    inbox.deliver(event("x", "u7", on=1))
    run_stream()
    assert_rows_equal(
        read_last_commit(spark, inbox.output, table.name).select("user_id"), [("u7",)]
    )


def test_dedup_reads_only_day_partitions_in_batch(inbox):
    inbox.deliver(event("x"), event("x", on=1))
    await_all(dedup.stream_event_dedup(inbox.events, inbox.output))
    (other_partition_dir,) = Path(inbox.output).glob(
        f"v*/{dedup.SEEN.name}/day_key={shard(0)}"
    )
    # Add a corrupt file so that any read of this partition fails.
    (other_partition_dir / "bad.parquet").write_text("not Parquet")
    inbox.deliver(event("x", on=1), event("y", on=1))
    await_all(dedup.stream_event_dedup(inbox.events, inbox.output))
    assert inbox.stored(dedup.DEDUPLICATED_TABLE).count() == 3


def test_latest_per_id_aggregates_without_sort(spark, capsys):
    batch_df = spark.range(1000).selectExpr(
        "'u' AS user_id",
        "if(id % 3 = 2, NULL, named_struct('at', id, 'value', string(id % 3))) AS latest_id",
        "string(NULL) AS af_id",
        "CAST(NULL AS STRUCT<campaign: STRING>) AS claim",
    )
    latest_df = devices._get_latest_per_id(batch_df)
    latest_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(
        latest_df.select("latest_id.*"), [(999, "0"), (997, "1"), (None, None)]
    )
