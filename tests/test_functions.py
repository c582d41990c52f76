"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from playtally.functions import bags, days, numbers, text
from playtally.functions import events as ev
from playtally.operators.quality import event_fingerprint
from tests.builders import entry, event, frame
from tests.messy import INF, NAN
from tests.support import temporary_setting


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def texts(spark, items):
    return spark.range(1).select(F.explode(F.lit(list(items))).alias("x"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_each_accessor_reads_expected_value_fields(spark, ansi):
    cases = [
        ({"int_value": 3, "double_value": 2.5}, (None, 3, 2.5, 3.0)),
        ({"float_value": 1.5, "int_value": 4}, (None, 4, 1.5, 4.0)),
        ({"float_value": 1.5}, (None, None, 1.5, None)),
        ({"double_value": NAN, "string_value": "6"}, ("6", None, None, None)),
        (-INF, (None, None, None, None)),
        (1.7e308, (None, None, 1.7e308, 1.7e308)),
        (" -7.5e1 ", (" -7.5e1 ", None, None, -75.0)),
        *(
            (invalid, (invalid, None, None, None))
            for invalid in ("12,5", "3f", "NaN", "1e999", "4\n", "")
        ),
        (None, (None, None, None, None)),
    ]
    df = frame(spark, [event("x", params={"k": value}) for value, _ in cases])
    accessors = (bags.as_text, bags.as_integer, bags.as_number, bags.as_loose)
    with temporary_setting(spark, "spark.sql.ansi.enabled", ansi):
        actual = df.select(*(accessor("k") for accessor in accessors)).collect()
    assert actual == [expected for _, expected in cases]


def test_key_lookup_returns_first_match_even_if_null(spark):
    key = "it's a \\ {key}"
    param_arrays = [
        [None, entry(None, 0), entry(key, 1), entry(key, 2)],
        [entry(key, None), entry(key, 2)],
        [entry(key.upper(), 3)],
        [],
        None,
    ]
    df = frame(spark, [event("x", event_params=params) for params in param_arrays])
    assert values(df, bags.as_integer(key)) == [1, None, None, None, None]


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    valid = {"20240229": date(2024, 2, 29), "99991231": date(9999, 12, 31)}
    invalid = [
        "20260229",
        "00000101",
        "2026071",
        "2026071T",
        " 20260701",
        "20260701\n",
        "2026-07-01",
    ]
    actual = values(texts(spark, [*valid, *invalid]), days.parse_compact_date("x"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_utc_dates_and_time_buckets_floor_pre_epoch_timestamps(spark):
    df = texts(spark, [-days.DAY - 1, -days.DAY, -1, 0, days.DAY - 1])
    assert values(df, days.time_bucket("x", days.DAY)) == [-2, -1, -1, 0, 0]
    assert values(df, days.to_utc_date("x"))[2:4] == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_build_number_parses_only_integers(spark):
    versions = ["017", " +17 ", "-4", "17.0", "1.2.3", "", "17\t", "9" * 20]
    assert values(texts(spark, versions), ev.build_number("x")) == [
        17,
        17,
        -4,
        *[None] * 5,
    ]


def test_is_custom_excludes_automatic_sdk_events(spark):
    custom = ["in_app_purchase", "ad_impression_MAX", "Screen_View", "firebaseSync", ""]
    automatic = ["screen_view", "firebase_campaign", None]
    df = frame(spark, [event(name) for name in custom + automatic])
    assert values(df, ev.is_custom()) == [True] * len(custom) + [False] * len(automatic)


def test_trim_to_null_handles_unicode_whitespace(spark):
    actual = values(
        texts(spark, ["\t a b\xa0\u3000", " \n", "\u200ba"]), text.trim_to_null("x")
    )
    assert actual == ["a b", None, "\u200ba"]


def test_rounded_percent_rounds_half_up(spark):
    pairs = spark.sql("VALUES (1L, 16L), (23L, 80L), (2L, 3L), (0L, 0L)")
    assert values(pairs, numbers.rounded_percent("col1", "col2")) == [
        6.3,
        28.8,
        66.7,
        None,
    ]


def test_round_to_long_rounds_half_away_from_zero_and_returns_zero_on_overflow(spark):
    df = texts(
        spark, [2.5, -2.5, 0.49999999999999994, 2.0**63, -(2.0**63), INF, NAN, None]
    )
    assert values(df, numbers.round_to_long(F.col("x"))) == [
        3,
        -3,
        0,
        0,
        -(2**63),
        0,
        0,
        0,
    ]


def test_wilson_intervals(spark):
    counts = spark.sql(
        "VALUES (81, 263), (0, 20), (29, 29), (0, 0), (NULL, 5) AS t(k, n)"
    )
    rows = (
        counts.withColumns(numbers.wilson_interval("k", "n"))
        .select("lo", "hi")
        .collect()
    )
    # The first three are worked examples in Newcombe, Statistics in Medicine 17 (1998).
    assert tuple(rows[0]) == pytest.approx((25.53, 36.62), abs=0.005)
    assert rows[1].lo == 0 and rows[1].hi == pytest.approx(16.11, abs=0.005)
    assert rows[2].hi == 100 and rows[2].lo == pytest.approx(88.30, abs=0.005)
    assert rows[3:] == [(None, None)] * 2


def test_event_fingerprints_match_only_for_duplicates(spark):
    distinct_params = [
        None,
        [],
        [None],
        [entry(None, None)],
        [entry(None, {})],
        [entry("a", None)],
        [entry(None, "a")],
        [entry("a", 1.0)],
        [entry("a", {"float_value": 1.0})],
        [entry("a", '":0.0,')],
        [entry("a", '":-0.0,')],
        [entry("a", 1), entry("b", 2)],
        [entry("b", 2), entry("a", 1)],
    ]
    df = frame(spark, [event("x", event_params=params) for params in distinct_params])
    assert df.select(event_fingerprint(df)).distinct().count() == len(distinct_params)

    duplicates_df = frame(
        spark,
        [
            event("x", params={"a": 0.0, "b": NAN}, usd=-0.0),
            event("x", params={"a": -0.0, "b": NAN}, usd=0.0, shard="later"),
        ],
    )
    assert (
        duplicates_df.select(event_fingerprint(duplicates_df)).distinct().count() == 1
    )
