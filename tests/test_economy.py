"""Test the in-game currency report against hand-calculated results."""

from playtally.plans.economy import (
    BALANCES_TABLE,
    DAILY_TABLE,
    POSITIONS_TABLE,
    refresh_economy,
)
from playtally.sources.store import TableStore
from tests.builders import day, event, frame
from tests.support import assert_rows_equal


def make_currency_event(name, user, day_offset, value, position="shop"):
    return event(name, user, day_offset, params={"value": value, "position": position})


def test_economy_tables_are_consistent_and_overwritten_on_rerun(spark, tmp_path):
    state_path = str(tmp_path / "state")
    output_path = str(tmp_path / "report")
    refresh_economy(
        frame(spark, [make_currency_event("earn", "earlier run", 5, 1)]),
        state_path,
        output_path,
    )
    events = [
        *[make_currency_event("earn", "saver", 0, 50, "quest")] * 2,
        make_currency_event("earn", "even", 0, 0.3),
        make_currency_event("spend", "even", 2, 0.1),
        make_currency_event("spend", "even", 2, 0.2),
        make_currency_event("earn", "debtor", 2, -4, None),
        make_currency_event("spend", "debtor", 2, "text is no amount", "forge"),
        event("session_start", "saver", 3),
        event("session_start", "debtor", 3),
        make_currency_event("earn", "whale", 4, 1e18),
        make_currency_event("Earn", "whale", 4, 7),
        make_currency_event("earn", None, 4, 7),
    ]
    report = refresh_economy(frame(spark, events), state_path, output_path)
    assert_rows_equal(
        report.read(DAILY_TABLE),
        [
            (day(0), 2, 100.3, 0.0, 100.3, 50.15, 0),
            (day(2), 2, -4.0, 0.3, 96.0, -2.0, 1),
            (day(3), 2, 0.0, 0.0, 96.0, 48.0, 1),
            (day(4), 1, 1e18, 0.0, 1e18, 1e18, 0),
        ],
    )
    assert_rows_equal(
        report.read(POSITIONS_TABLE),
        [
            (day(0), "quest", 100.0, 0.0),
            (day(0), "shop", 0.3, 0.0),
            (day(2), "shop", 0.0, 0.3),
            (day(2), None, -4.0, 0.0),
            (day(2), "forge", 0.0, 0.0),
            (day(4), "shop", 1e18, 0.0),
        ],
    )
    balances_df = (
        TableStore(spark, state_path)
        .read(BALANCES_TABLE)
        .filter("user_id IN ('saver', 'even')")
    )
    expected = [(day(0), 100.0), (day(3), 100.0), (day(0), 0.3), (day(2), 0.0)]
    assert_rows_equal(balances_df.select("d", "balance"), expected)
