"""Test dashboard metrics against small, hand-calculated examples."""

from playtally.functions.events import IMPRESSION, IMPRESSION_EVENTS
from playtally.operators import ads, engagement, levels, purchases, retention
from playtally.operators.activity import user_days
from playtally.operators.window import ExportWindow, detect_window
from tests.builders import day, event, frame
from tests.support import assert_rows_equal


def make_user_events(name, num_users, day_offset, prefix="u", **fields):
    return [event(name, f"{prefix}{i}", day_offset, **fields) for i in range(num_users)]


def compute_daily_kpis(spark, events):
    return engagement.daily_kpis(user_days(frame(spark, events)))


def test_ad_revenue_counts_only_one_impression_event_type(spark):
    events = [
        event(name, params={"value": 0.01}, usd=0.01) for name in IMPRESSION_EVENTS
    ]
    assert_rows_equal(
        compute_daily_kpis(spark, events).select("iaa_rev", "impressions", "iap_rev"),
        [(0.01, 1, 0.0)],
    )


def test_daily_revenue_is_null_only_when_all_summed_values_are_null(spark):
    events = [event(IMPRESSION, on=0), event(IMPRESSION, on=1), event("x", on=1)]
    events += [event("in_app_purchase", None, 2, usd=1.005)]
    assert_rows_equal(
        compute_daily_kpis(spark, events).select(
            "d", "dau", "iaa_rev", "iap_rev", "payers"
        ),
        [
            (day(0), 1, None, 0.0, 0),
            (day(1), 1, 0.0, 0.0, 0),
            (day(2), 0, 0.0, 1.01, 0),
        ],
    )


def test_reinstall_counts_as_two_installs_but_one_cohort_member(spark):
    events = [event("first_open", on=1), event("first_open", on=3)]
    assert (
        engagement.kpi_headline(compute_daily_kpis(spark, events)).first().installs == 2
    )
    cohorts_df = retention.cohort_retention(
        retention.cohort_activity(user_days(frame(spark, events)))
    )
    assert_rows_equal(cohorts_df.select("cohort", "size"), [(day(1), 1)])


def test_peak_day_is_earliest_tie_and_last_full_day_is_second_latest(spark):
    events = (
        make_user_events("x", 9, 1)
        + make_user_events("x", 9, 2)
        + make_user_events("x", 4, 5)
    )
    headline = engagement.kpi_headline(compute_daily_kpis(spark, events)).first()
    assert (headline.peak_day, headline.peak_dau, headline.last_full_day) == (
        day(1),
        9,
        day(2),
    )
    assert (
        engagement.kpi_headline(compute_daily_kpis(spark, make_user_events("x", 2, 0)))
        .first()
        .last_full_day
        is None
    )


def test_partial_day_is_included_in_retention_curve_but_not_mature_cohorts(spark):
    events_df = frame(
        spark, make_user_events("first_open", 50, 0) + make_user_events(None, 10, 1)
    )
    window = detect_window(events_df)
    activity_df = retention.cohort_activity(user_days(events_df))
    cohorts_df = retention.cohort_retention(activity_df)
    mature_df = retention.mature_cohort_table(cohorts_df, window)
    assert cohorts_df.first().d1 == 20.0
    assert_rows_equal(
        retention.retention_curve(activity_df, window).filter("dd = 1"),
        [(1, 10, 50, 20.0)],
    )
    assert mature_df.first().d1 is None
    assert_rows_equal(
        retention.weighted_retention(mature_df).filter("dd = 1"), [(1, 0, 0, 0.0)]
    )


def test_weighted_retention_weights_by_size_and_excludes_small_cohorts(spark):
    rows = [(day(0), 50, 20.0), (day(1), 150, 40.0), (day(2), 49, 100.0)]
    cohorts_df = spark.createDataFrame(rows, "cohort date, size long, d1 double")
    mature_df = retention.mature_cohort_table(
        cohorts_df, ExportWindow(day(0), day(9)), days=[1]
    )
    assert_rows_equal(
        retention.weighted_retention(mature_df, days=[1]), [(1, 2, 200, 35.0)]
    )


def test_version_is_reported_separately_only_above_volume_threshold(spark):
    events = make_user_events("x", 500, 0, version="7") + make_user_events(
        "x", 501, 0, version="08"
    )
    events += [event("x", on=3, version="1.2.3")]
    assert_rows_equal(
        engagement.dau_by_major_version(user_days(frame(spark, events), by=["v"])),
        [
            (day(0), "older", 500),
            (day(0), "v8", 501),
            (day(3), "older", 0),
            (day(3), "v8", 0),
        ],
    )


def test_users_lapse_after_three_days_and_can_return(spark):
    events_df = frame(spark, [event("x", on=day_offset) for day_offset in (0, 3, 7)])
    flows = sorted(
        engagement.daily_user_flows(
            user_days(events_df), detect_window(events_df)
        ).collect()
    )
    assert [row.live for row in flows] == [1, 1, 1, 1, 1, 1, 0, 1]
    assert [row.lapsed for row in flows] == [0, 0, 0, 0, 0, 0, 1, 0]
    assert [row.returned for row in flows] == [0, 0, 0, 0, 0, 0, 0, 1]


def test_fill_rate_includes_every_funnel_date(spark):
    success_event = event(
        "ad_request_status", params={"ad_type": "inter", "status": "success"}
    )
    events = [
        event("ad_request", params={"ad_type": "inter"}),
        success_event,
        success_event,
    ]
    events += [
        event("ad_show", on=4, params={"ad_type": ad_type})
        for ad_type in ("banner", "Inter")
    ]
    assert_rows_equal(
        ads.ad_fill_rate(ads.ad_funnel(frame(spark, events))),
        [
            (day(0), "inter", 1, 2, 0, 200.0),
            (day(0), "rewarded", 0, 0, 0, None),
            (day(4), "inter", 0, 0, 0, None),
            (day(4), "rewarded", 0, 0, 0, None),
        ],
    )


def test_ad_response_matches_request_within_one_minute_across_midnight(spark):
    def make_ad_event(name, seconds, status=None):
        return event(
            name, on=1, seconds=seconds, params={"ad_type": "inter", "status": status}
        )

    events = [
        make_ad_event("ad_request", -30),
        make_ad_event("ad_request", -20),
        make_ad_event("ad_request_status", -20, "now"),
    ]
    events += [
        make_ad_event("ad_request_status", 40, "just"),
        make_ad_event("ad_request_status", 40.000001, "late"),
    ]
    assert_rows_equal(
        ads.ad_response_latency(frame(spark, events), ExportWindow(day(0), day(1))),
        [
            (day(0), "inter", "now", 1, 1, 0.0, 0.0),
            (day(1), "inter", "just", 1, 1, 60000.0, 60000.0),
            (day(1), "inter", "late", 1, 0, None, None),
        ],
    )


def test_level_is_read_only_from_integer_params(spark):
    events = [
        event("level_start", params={"level": level}) for level in (1, 2, "3", 4.0, 61)
    ]
    events += [
        event("level_win", params={"level": 5, "time_play": duration})
        for duration in (0.1, 0.2)
    ]
    assert_rows_equal(
        levels.level_difficulty(levels.level_stats(frame(spark, events))),
        [(2, 1, 0, 0, 0.0, None), (5, 0, 2, 0, 0.0, 0.2)],
    )


def test_product_label_removes_first_occurrence_of_prefix(spark):
    product_ids = [
        "com.example.a",
        "x.com.example.com.example.b",
        "comXexample.c",
        None,
    ]
    events_df = frame(
        spark, [event("in_app_purchase", params={"product_id": p}) for p in product_ids]
    )
    assert_rows_equal(
        purchases.iap_by_product(events_df).select("label"),
        [("a",), ("x.com.example.b",), ("comXexample.c",), (None,)],
    )
