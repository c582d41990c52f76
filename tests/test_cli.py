"""Test that the CLI runs every job and reports failures through its exit status."""

import json
import shutil

import pytest

from playtally import cli
from playtally.queries.folder import TABLES, table_location
from playtally.sources.store import TableStore
from tests.builders import (
    event,
    install,
    make_pull,
    make_churn_filter,
    write_file,
    write_folder,
)

EVENTS = [event("first_open", af_id="a"), event("in_app_purchase", on=2, usd=1.5)]
PERIOD_ARGS = "--start 2026-06-29 --run-date 2026-08-02"
INSTALL_ARGS = f"--paid {{paid_installs}} --organic {{organic_installs}} {PERIOD_ARGS}"
WINDOW_ARGS = "--first-day 2026-06-29 --last-day 2026-08-02"
REPORT_ARGS = f"--events {{events}} {INSTALL_ARGS} --output {{out}}"
STATE_ARGS = "--events {events} --state {out}"


@pytest.fixture
def run(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in",
        app_events=EVENTS,
        paid_installs=[install("a")],
        churn_filters=[make_churn_filter(1)],
        churn_payloads=[{"payload_id": 7, "body": None}],
    )
    write_file(tmp_path / "events" / "1.parquet", EVENTS)
    write_file(tmp_path / "pulls" / "1.parquet", [make_pull(1, "")], "install_pulls")
    paths = {name: table_location(folder, name) for name in TABLES}
    paths |= {name: tmp_path / name for name in ("in", "events", "pulls", "out")}
    return lambda line, *extra_args: cli.main(
        [*(arg.format(**paths) for arg in line.split()), *extra_args]
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("kpi --events {events} --output {out}", "geo"),
        (f"churn {REPORT_ARGS} --allow-no-claims --inactivity-hours 24", "churn_meta"),
        (f"churn-csv {REPORT_ARGS} --filters {{churn_filters}}", "exports"),
        (f"campaigns {REPORT_ARGS} --days 0 1", "campaign_report"),
        (f"churn-history {REPORT_ARGS} --first-run-date 2026-08-01", "churn_history"),
        (f"roas {REPORT_ARGS} --spend {{campaign_spend}}", "campaign_roas"),
        (f"retention {REPORT_ARGS}", "retention_pooled"),
        (f"iap {REPORT_ARGS}", "purchase_ladder"),
        (f"purchases {REPORT_ARGS}", "purchase_extract"),
        (f"economy {STATE_ARGS} --output {{out}}/report", "balances"),
        (
            "exit-sequences --events {events} --min-share 0.5 --output {out}",
            "exit_sequences",
        ),
        (f"survival {REPORT_ARGS} --horizon 7", "campaign_lifetimes"),
        (f"hazards {REPORT_ARGS}", "churn_hazards"),
        (
            "funnel --events {events} --steps first_open spend --output {out}",
            "ordered_funnel",
        ),
        (
            "funnel-dropoffs --events {events} --within-hours 1 --output {out}",
            "funnel_dropoffs",
        ),
        (
            "change-points --events {events} --penalty-factor 2 --output {out}",
            "kpi_change_drivers",
        ),
        (
            f"infer-attribution {STATE_ARGS} {INSTALL_ARGS} --min-score 0.9",
            "inferred_links",
        ),
        (f"recover-campaigns {STATE_ARGS} {INSTALL_ARGS}", "recovered_devices"),
        (f"match-installs {STATE_ARGS} {INSTALL_ARGS}", "matched_installs"),
        (f"land-shards {STATE_ARGS}", "quarantine"),
        (f"update-daily {STATE_ARGS} --first-shard 20260701", "daily"),
        (f"update-devices {STATE_ARGS} {WINDOW_ARGS}", "devices"),
        (f"stream-daily {STATE_ARGS}", "daily"),
        (f"stream-retention {STATE_ARGS}", "retention"),
        (f"stream-ad-fill {STATE_ARGS} --in-shard-order", "hourly"),
        (f"stream-inactivity {STATE_ARGS} {WINDOW_ARGS}", "status"),
        (f"stream-revenue {STATE_ARGS} {INSTALL_ARGS}", "revenue"),
        (
            f"stream-attribution {STATE_ARGS} {WINDOW_ARGS} {INSTALL_ARGS} --pulls {{pulls}}",
            "attribution",
        ),
        (f"stream-dedup {STATE_ARGS} --files-per-batch 1", "kept"),
        (f"stream-lapses {STATE_ARGS} --end", "alerts"),
        (f"stream-unanswered {STATE_ARGS} --wait-seconds 30", "unanswered"),
        (
            f"query --name daily_kpis --data-dir {{in}} {PERIOD_ARGS} --save-to {{out}}",
            "result",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_job_writes_expected_table(spark, run, tmp_path, line, table):
    assert run(line) == 0
    assert table in TableStore(spark, str(tmp_path / "out"))


def test_merge_pulls_requires_loaded_install_table(run, capsys):
    merge_cmd = f"merge-pulls --pulls {{pulls}} {PERIOD_ARGS} --state {{out}}"
    assert run(merge_cmd) == 1
    load_cmd = f"load-installs {INSTALL_ARGS} --state {{out}}"
    assert [run(load_cmd), run(load_cmd), run(merge_cmd)] == [0, 0, 0]
    assert run("superseded --output {out}") == 0
    assert "/v00000001-" in capsys.readouterr().out


def test_publishes_audience_overlap_from_stored_audiences(spark, run, tmp_path):
    overlap_cmd = "audience-overlap --state {out} --output {out}/report"
    assert [
        run(overlap_cmd),
        run(f"update-audiences {STATE_ARGS} {INSTALL_ARGS}"),
        run(overlap_cmd),
    ] == [1, 0, 0]
    assert (
        TableStore(spark, str(tmp_path / "out/report")).read("audience_overlap").count()
        == 3
    )


def test_publishes_play_frequency_from_stored_audiences(spark, run, tmp_path):
    assert run(f"update-audiences {STATE_ARGS} {INSTALL_ARGS}") == 0
    assert (
        run("play-frequency --state {out} --window-days 3 --output {out}/report") == 0
    )
    frequency_df = TableStore(spark, str(tmp_path / "out/report")).read(
        "play_frequency"
    )
    assert [row.days_active for row in sorted(frequency_df.collect())] == [1, 2]


def test_erase_fails_until_listed_folders_are_deleted(run, capsys, tmp_path):
    assert run("land-shards --events {events} --state {out}/log") == 0
    for name in ("paid", "organic"):
        land_cmd = f"land-report --source {{{name}_installs}} --report {name} --state {{out}}/{name}"
        assert run(land_cmd) == 0
    erase_cmd = "erase --events {out}/log --paid {out}/paid --organic {out}/organic"
    erase_cmd += " --requests {events} --output {out}/receipt"
    assert run(erase_cmd) == 1
    for folder in capsys.readouterr().out.splitlines():
        assert folder.startswith(f"{tmp_path}/out/")
        shutil.rmtree(folder)
    assert run(erase_cmd) == 0


@pytest.mark.parametrize(
    ("start", "outcome"), [("2026-06-29", "kept"), ("2026-06-30", "out_of_range")]
)
def test_query_uses_given_period(run, capsys, start, outcome):
    assert (
        run(
            f"query --name install_row_audit --data-dir {{in}} {PERIOD_ARGS} --start {start}"
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["outcome"] == outcome


def test_sql_prints_json_lines(run, capsys):
    statement = "SELECT event_name, event_value_in_usd AS usd FROM app_events"
    assert (
        run("sql --events {events} --last-shard 20260630 --statement", statement) == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "event_name": "first_open",
        "usd": None,
    }
    assert (
        run(f"cached-sql {STATE_ARGS} --name all --persist --statement", statement) == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == 2


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (f"all-reports {REPORT_ARGS}", "some_claims"),
        (f"figures {REPORT_ARGS} --filters {{churn_filters}}", "some_claims"),
        (f"churn {INSTALL_ARGS} --output {{out}}", "location of the events"),
        ("kpi --events {paid_installs} --output {out}", "not an event log"),
        ("validate-payloads --payloads {churn_payloads}", "failed: 1"),
        (f"query --name nonsense --data-dir {{in}} {PERIOD_ARGS}", "daily_kpis"),
    ],
)
def test_failures_exit_with_nonzero_status(run, capsys, line, complaint):
    assert run(line) == 1
    assert complaint in capsys.readouterr().err
