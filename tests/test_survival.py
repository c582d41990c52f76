"""Test survival curves and the log-rank test against hand-computed cases and a published trial."""

from math import sqrt

import pytest

from playtally.models import survival
from playtally.queries import journeys
from tests.builders import event, install, write_folder
from tests.support import assert_rows_equal

SUBJECTS_SCHEMA = "arm string, duration int, churned boolean"

# Weeks of remission in the trial of Freireich et al., Blood 21 (1963). A plus marks censoring.
TRIAL_DURATIONS = {
    "drug": "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    "placebo": "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
}


def compute_survival_curves(spark, rows):
    return survival.survival_curves(spark.createDataFrame(rows, SUBJECTS_SCHEMA), "arm")


def test_matches_published_freireich_trial_results(spark):
    rows = [
        (arm, int(n.rstrip("+")), "+" not in n)
        for arm in TRIAL_DURATIONS
        for n in TRIAL_DURATIONS[arm].split()
    ]
    curves_df = compute_survival_curves(spark, rows)
    drug_by_week = {row.dd: row for row in curves_df.filter("arm = 'drug'").collect()}
    assert [round(drug_by_week[n].survival, 3) for n in (6, 7, 10, 23)] == [
        0.857,
        0.807,
        0.753,
        0.448,
    ]
    assert (drug_by_week[23].hi - drug_by_week[23].lo) / (2 * 1.96) == pytest.approx(
        0.1346, abs=1e-4
    )
    assert drug_by_week[6].logrank_z == pytest.approx(-sqrt(16.79), abs=1e-3)
    summary_rows = survival.summarize_lifetimes(curves_df, "arm", horizon=35).collect()
    actual = {
        row.arm: (row.median_days, round(row.mean_days, 2)) for row in summary_rows
    }
    assert actual == {"drug": (23, 23.29), "placebo": (8, 8.67)}


def test_handles_ties_censoring_and_days_with_churn_only_in_other_groups(spark):
    rows = [
        ("a", 0, True),
        ("a", 0, False),
        ("a", 3, True),
        (None, 1, True),
        (None, 5, False),
    ]
    # Days 0, 1 and 3 have one churn each, with 3 of 5, 1 of 3 and 1 of 2 at risk in arm a.
    z = (2 - 3 / 5 - 1 / 3 - 1 / 2) / sqrt(6 / 25 + 2 / 9 + 1 / 4)
    curves_df = compute_survival_curves(spark, rows)
    assert_rows_equal(
        curves_df,
        [
            ("a", 0, 3, 1, 1, 2 / 3, 2 / 3 * (1 - 1.96 * sqrt(1 / 6)), 1.0, z),
            ("a", 3, 1, 1, 0, 0.0, None, None, z),
            (None, 1, 2, 1, 0, 0.5, 0.0, 1.0, -z),
            (None, 5, 1, 0, 1, 0.5, 0.0, 1.0, -z),
        ],
    )
    summary_df = survival.summarize_lifetimes(curves_df, "arm", horizon=7)
    assert_rows_equal(summary_df, [("a", 3, 2, 3, 2.0, z), (None, 2, 1, 1, None, -z)])


def test_logrank_statistic_is_null_for_single_group(spark):
    curves_df = compute_survival_curves(
        spark, [("a", n % 7, n % 3 > 0) for n in range(50)]
    )
    assert {row.logrank_z for row in curves_df.collect()} == {None}


def test_time_to_churn_uses_latest_activity_across_devices(spark, tmp_path):
    events = [
        event("user_engagement", "old", on=1, af_id="both"),
        event("user_engagement", "new", on=9, af_id=" both "),
        event("user_engagement", "early", on=0, af_id="before"),
    ]
    installs = [install("both"), install("before", on=2), install("unseen")]
    folder = write_folder(tmp_path, app_events=events, paid_installs=installs)
    counts_df = journeys.time_to_churn(spark, folder).select(
        "dd", "at_risk", "churned", "censored"
    )
    assert_rows_equal(counts_df, [(0, 2, 1, 0), (9, 1, 0, 1)])
