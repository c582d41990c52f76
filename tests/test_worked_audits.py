"""Test data quality checks against hand-computed results for small synthetic inputs."""

import pytest

from playtally.functions.events import IMPRESSION, PURCHASE
from playtally.operators.quality import shard_stats
from playtally.queries import attribution, event_log
from tests.builders import (
    micros_at,
    day,
    entry,
    event,
    frame,
    install,
    shard,
    write_folder,
)
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *events, **tables):
        return query(spark, write_folder(tmp_path, app_events=events, **tables))

    return run_query


def test_shard_stats(spark):
    events = [
        event("x", params={"a": 1, "b": 2}),
        event("x", None, seconds=9, event_params=None),
    ]
    events.append(event(None, on=1, event_timestamp=None))
    assert_rows_equal(
        shard_stats(frame(spark, events)),
        [
            (shard(0), "x", 2, 1, 2, micros_at(0), micros_at(0, 9)),
            (shard(1), None, 1, 1, 0, None, None),
        ],
    )


def test_event_redelivered_in_later_shard_counts_as_late_and_duplicate(run):
    timestamps = (
        micros_at(-1),
        micros_at(-1) - 1,
        micros_at(3),
        micros_at(3) + 1,
        None,
    )
    events = [
        event("x"),
        event("x"),
        event("x", shard=shard(1)),
        event("x", None, event_date="0"),
    ]
    events += [event("x", on=1, event_timestamp=ts) for ts in timestamps]
    assert_rows_equal(
        run(event_log.event_quality_audit, *events),
        [(shard(0), 3, 1, 0, 0, 1, 1), (shard(1), 6, 0, 1, 3, 0, 1)],
    )


def test_telemetry_coverage(run):
    events = [
        event("tutorial_step", af_id=" ", online_time="0"),
        event(PURCHASE, "v", usd=0.0, af_id="", online_time="soon", version="017"),
        event(PURCHASE, None, usd=float("inf"), af_id="a"),
        event("x", version="1.2", user_properties=[entry("player_id", "p")]),
    ]
    assert_rows_equal(
        run(event_log.telemetry_coverage_by_build, *events),
        [(17, 2, 1, 0, 1, 1, 2, 1), (None, 1, 0, 1, 0, 0, 0, 0)],
    )


def test_reconciles_impression_logs_against_canonical_log(run):
    events = [event(IMPRESSION, user, params={"value": 2}) for user in ("u", None)]
    events += [event("ad_impression", user, params={"value": 1}) for user in "uvv"]
    events += [event("ad_impression_rocket", on=1)]
    assert_rows_equal(
        run(event_log.impression_log_reconciliation, *events),
        [
            (day(0), IMPRESSION, 2, 1, 4.0, 0, 1.0, 1.0),
            (day(0), "ad_impression", 3, 2, 3.0, 1, 1.5, 0.75),
            (day(0), "ad_impression_rocket", 0, 0, 0.0, 0, 0.0, 0.0),
            (day(1), IMPRESSION, 0, 0, 0.0, 0, None, None),
            (day(1), "ad_impression", 0, 0, 0.0, 0, None, None),
            (day(1), "ad_impression_rocket", 1, 1, 0.0, 1, None, None),
        ],
    )


def test_reconciles_three_install_count_definitions(run):
    events = [
        event("first_open", af_id="a"),
        *[event("first_open", on=1)] * 2,
        event("x", on=2),
    ]
    reports = {
        "paid_installs": [install("a"), install("b", 5)],
        "organic_installs": [install("c")],
    }
    assert_rows_equal(
        run(attribution.install_count_reconciliation, *events, **reports),
        [
            (day(0), 1, 1, 0, 2, 1, 1, 1),
            (day(1), 1, 0, 1, 0, 0, 0, 0),
            (day(2), 0, 0, 0, 0, 0, 0, 0),
            (day(5), 0, 0, 0, 1, 0, 0, 1),
        ],
    )


def test_late_event_restates_kpis_for_its_event_date(run):
    late_event = event(PURCHASE, "v", usd=2.0, shard=shard(2))
    events = [event(PURCHASE), event("x", on=1), event("x", on=2), late_event]
    restatement_df = run(event_log.kpi_restatement, *events)
    assert_rows_equal(
        restatement_df.groupBy("d", "was_partial").count(),
        [(day(0), False, 9), (day(1), True, 9)],
    )
    assert_rows_equal(
        restatement_df.filter("changed").select("measure", "old_value", "new_value"),
        [
            ("dau", 1.0, 2.0),
            ("iap_events", 1.0, 2.0),
            ("payers", 1.0, 2.0),
            ("iap_rev", None, 2.0),
        ],
    )


def test_bag_key_catalog_counts_entries_and_events_separately(run):
    duplicate_key_params = [
        entry("k", {"int_value": 1, "double_value": 1.0}),
        entry("k", None),
        None,
    ]
    events = [
        event("x", event_params=duplicate_key_params),
        event("x", on=2, params={"k": "text"}),
    ]
    events += [event("x", event_params=None)] * 2 + [event(None, af_id="a")]
    assert_rows_equal(
        run(event_log.bag_key_catalog, *events),
        [
            ("x", "event_params", "k", 3, 2, 1, 1, 0, 1, 1, 50.0, shard(0), shard(2)),
            ("x", "event_params", None, 1, 1, 0, 0, 0, 0, 1, 25.0, shard(0), shard(0)),
            (
                None,
                "user_properties",
                "appsflyer_id",
                1,
                1,
                1,
                0,
                0,
                0,
                0,
                100.0,
                *[shard(0)] * 2,
            ),
        ],
    )


def test_install_row_audit_reports_outcome_per_row(run):
    paid_installs = [
        install("a"),
        install("a", 1),
        install(" a"),
        install("a", 34),
        install("b", 33),
    ]
    paid_installs += [install(" ", 40), install("c", install_time="2026-02-30")]
    reports = {"paid_installs": paid_installs, "organic_installs": [install("b", 33)]}
    assert_rows_equal(
        run(attribution.install_row_audit, **reports),
        [
            ("paid", 1, "a", "replaced", False),
            ("paid", 2, "a", "replaced", True),
            ("paid", 3, "a", "kept", False),
            ("paid", 4, "a", "out_of_range", False),
            ("paid", 5, "b", "replaced", True),
            ("paid", 6, None, "no_id", False),
            ("paid", 7, "c", "bad_date", False),
            ("organic", 1, "b", "kept", False),
        ],
    )
