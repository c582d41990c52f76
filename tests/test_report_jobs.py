"""End-to-end tests for the report jobs, from input files to published files."""

import csv
import json
from pathlib import Path

import pytest

from playtally.errors import UnfitToPublish
from playtally.operators import campaigns
from playtally.plans import figures, kpi
from playtally.plans.all_reports import refresh_reports
from playtally.plans.churn import META_TABLE, PLAYERS_TABLE, refresh_churn
from playtally.plans.churn_export import EXPORTS_TABLE, export_churn_csv
from playtally.queries import dashboard, sql
from playtally.queries.folder import load_game_data, read_table
from playtally.sources.store import TableStore
from tests.builders import day, event, install, make_churn_filter, shard, write_folder
from tests.messy import DAYS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    stopped_before_commit,
)

KPI_DEFINITIONS = {
    "daily": "daily_kpis",
    "dau_version": "dau_by_version",
    "retention": "cohort_retention",
    "ret_curve": "retention_curve",
    "iaa_by_format": "ad_revenue_by_format",
    "iaa_by_placement": "ad_revenue_by_placement",
    "iap_by_product": "iap_by_product",
    "ad_funnel": "ad_funnel",
    "levels": "level_stats",
    "geo": "top_countries",
}
QUEST_CLAIM_EVENT = event("earn", params={"position": "main_quest"}, af_id="a")


def read_published_records(store, table):
    part_files = sorted(Path(store.locations(table)[0]).glob("part-*"))
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]


def test_kpi_tables_include_only_shards_in_window(spark, messy, messy_dir, tmp_path):
    store = kpi.refresh_kpi(load_game_data(spark, messy_dir), str(tmp_path / "out"))
    window_events = [
        row
        for row in messy["app_events"]
        if shard(0) <= row["shard"] <= shard(DAYS - 1)
    ]
    assert len(window_events) < len(messy["app_events"])
    connection = connect_duckdb(
        write_folder(tmp_path / "inside", app_events=window_events)
    )
    for table, definition in KPI_DEFINITIONS.items():
        assert_matches_sql(
            store.read(table), connection, sql.build_table_sql(definition)
        )
    days = [record["d"] for record in read_published_records(store, "daily")]
    assert days == sorted(days)


def test_kpi_control_totals_cover_empty_tables_and_full_window(spark, tmp_path):
    events = [
        event("first_open"),
        event("in_app_purchase", usd=2.0),
        event("ad_impression_MAX", "v", 1, params={"value": 0.5}),
        event("in_app_purchase", on=3, usd=9.0, shard=shard(4)),
    ]
    totals_df = dashboard.kpi_refresh(spark, write_folder(tmp_path, app_events=events))
    assert_rows_equal(
        totals_df.select("first_day", "last_day").distinct(), [(day(0), day(3))]
    )
    assert {row[0]: row[1:4] for row in totals_df.collect()} == {
        "daily": (2, 2, 2.5),
        "dau_version": (2, 2, 0),
        "retention": (1, 1, 0),
        "ret_curve": (21, 1, 0),
        "iaa_by_format": (1, 1, 0.5),
        "iaa_by_placement": (0, 0, 0),
        "iap_by_product": (1, 1, 2.0),
        "ad_funnel": (0, 0, 0),
        "levels": (0, 0, 0),
        "geo": (1, 2, 2.5),
    }


def test_failed_churn_refresh_preserves_previous_report(spark, tmp_path):
    def create_game_data(name, *events):
        input_dir = write_folder(
            tmp_path / name, app_events=events, paid_installs=[install("a")]
        )
        return load_game_data(spark, input_dir)

    def read_claims():
        return (
            TableStore(spark, output_dir)
            .read(PLAYERS_TABLE)
            .select("main_quest_claims")
        )

    output_dir = str(tmp_path / "out")
    refresh_churn(create_game_data("first", QUEST_CLAIM_EVENT), output_dir)
    with pytest.raises(UnfitToPublish, match="some_claims"):
        refresh_churn(create_game_data("silent", event("x", af_id="a")), output_dir)
    updated_data = create_game_data("second", QUEST_CLAIM_EVENT, QUEST_CLAIM_EVENT)
    with stopped_before_commit():
        refresh_churn(updated_data, output_dir)
    assert_rows_equal(read_claims(), [(1,)])
    refresh_churn(updated_data, output_dir)
    assert_rows_equal(read_claims(), [(2,)])


def test_each_csv_export_is_single_file_with_header(spark, messy, messy_dir, tmp_path):
    filters_df = read_table(spark, messy_dir, "churn_filters")
    records = export_churn_csv(
        load_game_data(spark, messy_dir), filters_df, str(tmp_path)
    )
    records = records.sort("record_no").collect()
    (export_dir,) = TableStore(spark, str(tmp_path)).locations(EXPORTS_TABLE)
    export_files = list(Path(export_dir).glob("*/*/*/part-*"))
    assert len({file.parents[1] for file in export_files}) == len(export_files)
    assert len(export_files) == 5 * len(messy["churn_filters"])
    for file in export_files:
        header, _, body = file.read_bytes().decode().partition("\n")
        expected_records = [
            row.record
            for row in records
            if file.parts[-4:-2]
            == (f"filter_id={row.filter_id}", f"export={row.export_name}.csv")
        ]
        assert body == "".join(f"{record}\n" for record in expected_records)
        with file.open(newline="", encoding="utf-8") as csv_file:
            column_counts = [len(row) for row in csv.reader(csv_file)]
        assert column_counts == [header.count(",") + 1] * (len(expected_records) + 1)
    (empty_export,) = Path(export_dir).glob(
        "filter_id=2/export=churn_hist_2026-06-29_.csv/*/part-*"
    )
    assert empty_export.read_text() == "time_bin,users,percent_of_inactive\n"


def test_campaign_report_uses_custom_day_offsets_and_only_complete_days(
    spark, tmp_path
):
    events = [
        event("in_app_purchase", on=offset, usd=1.0, af_id="a")
        for offset in (0, 1, 3, 3, 6)
    ]
    input_dir = write_folder(
        tmp_path, app_events=events, paid_installs=[install("a", 1)]
    )
    data = load_game_data(spark, input_dir)
    report_df = campaigns.campaign_report(data.install_days, data.window, [5, 2, 4, 2])
    assert_rows_equal(
        report_df.select("dd", "eligible", "retained", "ltv"),
        [(2, 1, 1, 3.0), (4, 1, 0, 3.0), (5, 0, 0, None)],
    )


def test_refresh_restarts_from_first_report_when_inputs_or_settings_change(
    spark, tmp_path
):
    def refresh_first_report(**options):
        return next(
            refresh_reports(
                load_game_data(spark, input_dir), str(tmp_path / "out"), **options
            )
        )

    input_dir = write_folder(tmp_path / "in")
    assert refresh_first_report() == "kpi"
    write_folder(tmp_path / "in", app_events=[event("x", event_date=None)])
    assert refresh_first_report() == "kpi"
    assert refresh_first_report(require_claims=False) == "kpi"


def test_churn_validation_failure_writes_no_files(spark, tmp_path):
    events = [event("x", af_id="a")]
    input_dir = write_folder(
        tmp_path / "in", app_events=events, paid_installs=[install("a")]
    )
    with pytest.raises(UnfitToPublish, match="some_claims"):
        refresh_churn(load_game_data(spark, input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_large_export_is_written_by_multiple_tasks_and_read_back(spark, tmp_path):
    input_dir = write_folder(
        tmp_path / "in",
        app_events=[event("level_start", params={"level": 5_000_000}, af_id="a")],
        paid_installs=[install("a")],
        churn_filters=[make_churn_filter(1)],
    )
    filters_df = read_table(spark, input_dir, "churn_filters")
    records_df = export_churn_csv(
        load_game_data(spark, input_dir), filters_df, str(tmp_path / "out")
    )
    part_files = sorted(
        (tmp_path / "out").glob("*/exports/*/export=churn_levels*/*/part-*")
    )
    assert len({part.name.split("-")[1] for part in part_files}) > 4
    assert part_files[0].read_text().startswith("level,users_remaining")
    assert part_files[-1].read_text() == '"5000000","1","100.0%"\n'
    assert {Path(file).name for file in records_df.inputFiles()} >= {
        part.name for part in part_files
    }
    matches_record_no = """record = format_string('"%d","1","100.0%%"', record_no)"""
    assert_rows_equal(
        records_df.selectExpr("count(*)", f"count_if({matches_record_no})"),
        [(5_000_000,) * 2],
    )


def test_derived_tables_are_published_with_their_reports(spark, messy, tmp_path):
    window_events = [
        row
        for row in messy["app_events"]
        if shard(0) <= row["shard"] <= shard(DAYS - 1)
    ]
    input_dir = write_folder(tmp_path / "in", **{**messy, "app_events": window_events})
    filters_df = read_table(spark, input_dir, "churn_filters")
    output_dir = str(tmp_path / "out")
    figures.refresh_with_figures(
        load_game_data(spark, input_dir), filters_df, output_dir
    )

    connection = connect_duckdb(input_dir)
    totals = figures.compute_figure_totals(spark, output_dir).collect()
    assert len(totals) == 14 and all(row.tracked for row in totals)
    for row in totals:
        store = TableStore(spark, f"{output_dir}/{row.report}")
        assert store.version == 1
        assert row.row_count == len(read_published_records(store, row.table_name))
        assert_matches_sql(
            store.read(row.table_name), connection, sql.build_table_sql(row.table_name)
        )

    base_report = refresh_churn(load_game_data(spark, input_dir), f"{output_dir}/churn")
    assert base_report.names == [META_TABLE, PLAYERS_TABLE]


@pytest.mark.parametrize(
    ("step", "tracked"),
    [
        (event("tutorial_step", None), True),
        (event("tutorial_step", event_timestamp=0), False),
    ],
)
def test_churn_report_records_tutorial_availability(spark, tmp_path, step, tracked):
    input_dir = write_folder(
        tmp_path / "in",
        app_events=[QUEST_CLAIM_EVENT, step],
        paid_installs=[install("a")],
    )
    report = refresh_churn(load_game_data(spark, input_dir), str(tmp_path / "out"))
    assert report.notes["tutorial_available"] is tracked


def test_figure_totals_list_every_table_for_empty_input(spark, empty_dir):
    totals_df = dashboard.derived_figures_refresh(spark, empty_dir)
    assert_rows_equal(
        totals_df.groupBy("row_count", "control_total", "tracked").count(),
        [(0, 0.0, True, 11), (0, 0.0, False, 1), (1, 0.0, True, 1), (4, 0.0, True, 1)],
    )
