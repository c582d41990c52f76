"""Test campaign and purchase reports against hand-computed results for a small synthetic game.

The event log ends on day 4. Install a has two devices, b and c have one each, and z has none.
"""

import pytest

from playtally.functions.events import IMPRESSION, PURCHASE
from playtally.queries import attribution, campaigns, dashboard, estimates
from tests.builders import make_charge, day, event, install, write_folder
from tests.support import assert_rows_equal

NAN = float("nan")

# Wilson interval bounds in percent. With 0 of n retained, the upper bound is z^2 / (n + z^2).
# With half retained, the bounds are 0.5 +/- z / (2 * sqrt(n + z^2)).
NONE_OF_1 = 100 * 3.8416 / 4.8416
NONE_OF_2 = 100 * 3.8416 / 5.8416
WILSON_INTERVAL_1_OF_2 = 50 - 98 / 5.8416**0.5, 50 + 98 / 5.8416**0.5


@pytest.fixture(scope="module")
def game(tmp_path_factory):
    events = [
        event("x", "a1", af_id=" a", country="Peru"),
        event("x", "a2", af_id="a"),
        event(PURCHASE, "a1", usd=8.0, event_timestamp=None, country="Aruba"),
        event(PURCHASE, "a1", seconds=5, usd=NAN),
        *[event(PURCHASE, "a2", seconds=5, usd=2.0)] * 2,
        event(PURCHASE, "a2", usd=100.0, event_date=None),
        event(IMPRESSION, "a1", 1, params={"value": 0.5}),
        event("x", "b1", af_id="b", country=None),
        event("x", "b1", 4, country=None),
        event(PURCHASE, "c1", usd=4.0, af_id="a"),
        event(IMPRESSION, "c1", 2, params={"value": 1}, af_id="c"),
        event(PURCHASE, "stranger", usd=50.0, af_id="A"),
    ]
    installs = [install("a"), install("b"), install("c", 1, "summer"), install("z")]
    spend = [
        make_charge(13),
        make_charge(1, campaign=" spring\t"),
        make_charge(-1.5),
        make_charge(20, 3),
        make_charge(None),
    ]
    spend += [
        make_charge(9, 34),
        make_charge(9, None),
        make_charge(2, campaign=" "),
        make_charge(-1, 1, "summer"),
    ]
    folder = tmp_path_factory.mktemp("game")
    return write_folder(
        folder, app_events=events, paid_installs=installs, campaign_spend=spend
    )


def select_overall_totals(df):
    return df.filter("campaign IS NULL AND country IS NULL").drop("campaign", "country")


def test_matched_installs(spark, game):
    assert_rows_equal(
        attribution.matched_installs(spark, game),
        [
            ("a", day(0), "spring", "Chile", 2, 7, 12.0, 0.5),
            ("b", day(0), "spring", "(unknown)", 1, 2, 0.0, 0.0),
            ("c", day(1), "summer", "Chile", 1, 2, 4.0, 1.0),
        ],
    )


def test_purchases_are_numbered_with_nulls_last(spark, game):
    amounts = enumerate([2.0, 2.0, None, 8.0], 1)
    assert_rows_equal(
        campaigns.purchase_extract(spark, game),
        [
            *(
                (day(0), "spring", "Chile", 0, purchase_number, amount)
                for purchase_number, amount in amounts
            ),
            (day(1), "summer", "Chile", -1, 1, 4.0),
        ],
    )


def test_purchase_ladder(spark, game):
    ladder_df = campaigns.purchase_ladder(spark, game)
    assert_rows_equal(
        select_overall_totals(ladder_df),
        [(1, 2, 3.0, None), (2, 1, 2.0, 50.0), (3, 1, None, 100.0)],
    )
    assert_rows_equal(
        ladder_df.filter("campaign = 'summer' AND country = 'Chile'").drop(
            "campaign", "country"
        ),
        [(1, 1, 4.0, None), (2, 0, None, 0.0), (3, 0, None, None)],
    )


def test_iap_report(spark, game):
    no_payer_metrics = (1, 0, 0, 0.0, 0.0, None, 0.0, None)
    summer_metrics = (1, 1, 1, 4.0, 4.0, 4.0, 100.0, 0.0)
    assert_rows_equal(
        campaigns.iap_report(spark, game),
        [
            (None, None, 3, 5, 2, 16.0, 16 / 3, 8.0, 200 / 3, 50.0),
            (None, "Chile", 2, 5, 2, 16.0, 8.0, 8.0, 100.0, 50.0),
            (None, "(unknown)", *no_payer_metrics),
            ("spring", None, 2, 4, 1, 12.0, 6.0, 12.0, 50.0, 100.0),
            ("spring", "Chile", 1, 4, 1, 12.0, 12.0, 12.0, 100.0, 100.0),
            ("spring", "(unknown)", *no_payer_metrics),
            ("summer", None, *summer_metrics),
            ("summer", "Chile", *summer_metrics),
        ],
    )


def test_retention_cell_on_last_day_is_not_mature(spark, game):
    null_metrics = (None,) * 4
    assert_rows_equal(
        select_overall_totals(campaigns.retention_report(spark, game)),
        [
            (day(0), 1, 2, 1, 50.0, *WILSON_INTERVAL_1_OF_2),
            (day(0), 3, 2, 0, 0.0, 0.0, NONE_OF_2),
            *((day(0), offset, 2, *null_metrics) for offset in (7, 14)),
            (day(1), 1, 1, 1, 100.0, 100 - NONE_OF_1, 100.0),
            *((day(1), offset, 1, *null_metrics) for offset in (3, 7, 14)),
        ],
    )


def test_pooled_retention_sums_mature_cells(spark, game):
    pooled_df = campaigns.retention_pooled(spark, game)
    assert_rows_equal(
        pooled_df.filter("campaign IS NULL AND country = 'Chile'").drop(
            "campaign", "country"
        ),
        [
            (1, 2, 2, 2, 100.0, 100 - NONE_OF_2, 100.0),
            (3, 1, 1, 0, 0.0, 0.0, NONE_OF_1),
            *((offset, 0, 0, 0, None, None, None) for offset in (7, 14)),
        ],
    )


def test_cohort_ltv_excludes_pre_install_revenue(spark, game):
    assert_rows_equal(
        campaigns.campaign_cohort_ltv(spark, game),
        [
            ("spring", day(0), 0, 2, 12.0, 0.0, 6.0),
            *(("spring", day(0), offset, 2, 12.0, 0.5, 6.25) for offset in (1, 2, 3)),
            ("summer", day(1), 0, 1, 0.0, 0.0, 0.0),
            *(("summer", day(1), offset, 1, 0.0, 1.0, 1.0) for offset in (1, 2)),
        ],
    )


def test_revenue_concentration_rounds_install_count_up(spark, game):
    assert_rows_equal(
        campaigns.revenue_concentration(spark, game),
        [
            *((top_pct, 1, 12.5, 12.5, 1250 / 17.5) for top_pct in (1, 5, 10, 25)),
            (50, 2, 17.5, 5.0, 100.0),
            (100, 3, 17.5, 0.0, 100.0),
        ],
    )


def test_campaign_reaches_payback_on_day_roas_equals_one(spark, game):
    assert_rows_equal(
        campaigns.campaign_roas(spark, game),
        [
            ("spring", 32.5, 3, 12.5, 32.5 / 3, 12.5 / 32.5, 1.0, 1.0, None, None, 1),
            ("summer", -1.0, 1, 1.0, -1.0, *[None] * 6),
            (None, 2.0, 0, 0.0, None, 0.0, 0.0, 0.0, None, None, None),
        ],
    )


def test_attribution_coverage(spark, game):
    assert_rows_equal(
        attribution.attribution_coverage(spark, game),
        [
            ("matched", "spring", 2, 3, 9),
            ("matched", "summer", 1, 1, 2),
            ("install_only", "spring", 1, 0, 0),
            ("unknown_id", None, 0, 1, 1),
        ],
    )


def test_retention_curve_fit_recovers_power_law_decay(spark, tmp_path):
    active_days = {
        "a": (1, 2, 4),
        "b": (1, 2, 2),
        "c": (1,),
        "d": (1, 5),
        "few": (1, 2),
    }
    events = [
        event("x", user, offset, af_id=user)
        for user, offsets in active_days.items()
        for offset in offsets
    ]
    installs = [*map(install, "abcd"), install("few", campaign="summer")]
    folder = write_folder(tmp_path, app_events=events, paid_installs=installs)
    expected_lifetime_days = 1 + sum(1 / offset for offset in range(1, 31))
    assert_rows_equal(
        estimates.retention_curve_fit(spark, folder),
        [
            ("spring", 4, 3, 100.0, 100 / 30, expected_lifetime_days),
            ("summer", 1, 2, None, None, None),
        ],
    )


def test_imputes_missing_amounts_with_product_median(spark, tmp_path):
    def make_purchase(product, usd, on=0, **columns):
        return event(
            PURCHASE, None, on, params={"product_id": product}, usd=usd, **columns
        )

    events = [make_purchase("gems", usd) for usd in (0.0, 1.0, 9.0)] + [
        make_purchase("gems", 2.0, event_date="")
    ]
    events += [make_purchase("gems", usd, 1) for usd in (None, NAN)]
    events += [
        make_purchase(None, 7.0, 1),
        make_purchase(None, None, 1),
        make_purchase("Gems", None, 1),
    ]
    assert_rows_equal(
        dashboard.unreported_iap_estimate(
            spark, write_folder(tmp_path, app_events=events)
        ),
        [(day(0), 3, 0, 0, 10.0, 0.0), (day(1), 5, 4, 2, 7.0, 3.0)],
    )
