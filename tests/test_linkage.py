"""Tests for inferred attribution: exact probabilities, holdout split, and matching accuracy."""

from bisect import bisect_left
from collections import Counter
from itertools import combinations
from math import prod
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions.days import SECOND, parse_epoch_seconds
from playtally.models.attribution import LinkageInputs, load_link_model
from playtally.models.time_linkage import LinkModel, Timeline, match_probabilities
from playtally.operators.installs import timed_installs
from playtally.plans.attribution import (
    PROBABILITIES_TABLE,
    LINKS_TABLE,
    QUALITY_TABLE,
    RECOVERED_TABLE,
    infer_attribution,
    recover_campaigns,
)
from playtally.queries.folder import load_game_data
from tests.builders import micros_at, day, event, install, write_folder
from tests.support import assert_rows_equal

RECORDS_SCHEMA = "id string, second long"


def find_unique_nearest_neighbors(records, candidates):
    ordered = sorted(
        (time, record_id) for record_id, time in candidates if time is not None
    )
    for record_id, time in records:
        if time is not None:
            index = bisect_left(ordered, (time,))
            nearest = sorted(
                (abs(t - time), n) for t, n in ordered[max(index - 2, 0) : index + 2]
            )
            if (
                nearest
                and nearest[0][0] <= 600
                and (len(nearest) == 1 or nearest[0][0] < nearest[1][0])
            ):
                yield record_id, nearest[0][1]


def find_mutual_nearest_neighbors(left, right):
    return set(find_unique_nearest_neighbors(left, right)) & {
        (a, b) for b, a in find_unique_nearest_neighbors(right, left)
    }


def f1(links, ground_truth):
    evaluated_links = {link for link in links if link[0] in ground_truth}
    return (
        2
        * len(evaluated_links & set(ground_truth.items()))
        / (len(evaluated_links) + len(ground_truth))
    )


def test_match_probabilities_are_exact_on_acyclic_graph():
    edges = [
        (0, 0, 9.0),
        (1, 0, 4.0),
        (1, 1, 0.5),
        (1, 2, 30.0),
        (2, 2, 2.0),
        (3, 3, 3.0),
    ]
    subsets = (subset for size in range(5) for subset in combinations(edges, size))
    matchings = [
        s for s in subsets if all(len({e[n] for e in s}) == len(s) for n in (0, 1))
    ]
    weights = [prod(edge[2] for edge in matching) for matching in matchings]
    expected = [
        sum(w for m, w in zip(matchings, weights) if e in m) / sum(weights)
        for e in edges
    ]
    ones = np.ones(len(edges))
    actual = match_probabilities(*map(np.array, zip(*edges)), ones, ones)
    assert actual == pytest.approx(expected, rel=1e-3)


def test_identical_records_split_match_probability():
    zero, one = np.zeros(1, int), np.ones(1)
    assert match_probabilities(zero, zero, 5 * one, 3 * one, one) == pytest.approx(
        [5 / 16]
    )
    assert match_probabilities(zero, zero, 5 * one, one, 3 * one) == pytest.approx(
        [5 / 16]
    )


@pytest.mark.parametrize(("seconds_apart", "labelled"), [(400, False), (15, True)])
def test_links_outperform_nearest_neighbor_baseline_with_calibrated_scores(
    spark, seconds_apart, labelled
):
    rng = Random(seconds_apart)

    def sample_timestamp():
        return rng.randrange(3000 * seconds_apart)

    def sample_delay():
        return 2 + int(rng.expovariate(1 / 30))

    right = [(f"r{n}", sample_timestamp()) for n in range(3000)]
    left = [
        (f"l{n}", right[n][1] + sample_delay() if n < 1200 else sample_timestamp())
        for n in range(1500)
    ]
    timeline = Timeline(
        *(spark.createDataFrame(side, RECORDS_SCHEMA) for side in (left, right))
    )
    known_gaps_df = spark.createDataFrame(
        [(sample_delay(),) for _ in range(500 * labelled)], "gap long"
    )
    links = timeline.links(timeline.fit(known_gaps_df)).collect()

    ground_truth = {f"l{n}": f"r{n}" for n in range(1500)}
    pairs = {link[:2] for link in links}
    assert f1(pairs, ground_truth) > f1(
        find_mutual_nearest_neighbors(left, right), ground_truth
    )
    assert max(Counter(record_id for pair in pairs for record_id in pair).values()) == 1
    precision = len(pairs & set(ground_truth.items())) / len(pairs)
    assert np.mean([link.score for link in links]) == pytest.approx(precision, abs=0.06)


def test_links_cross_block_boundaries_and_skip_hot_timestamps(spark):
    skewed_df = spark.range(100_000).selectExpr("string(id) AS id", "20000L AS second")
    left_df = skewed_df.union(
        spark.createDataFrame([("a", 3605), ("b", -3598), ("c", None)], RECORDS_SCHEMA)
    )
    right_df = skewed_df.union(
        spark.createDataFrame([("x", 3595), ("y", -3603), ("z", None)], RECORDS_SCHEMA)
    )
    links_df = Timeline(left_df, right_df).links(LinkModel([1 / 21] * 21))
    assert_rows_equal(links_df.drop("score"), [("a", "x"), ("b", "y")])


def test_label_probability_sums_over_records_in_same_second(spark):
    left_df = spark.createDataFrame([("a", 3601), ("alone", 90_000)], RECORDS_SCHEMA)
    labelled = [("w", 3598, "x"), ("x", 3598, "x"), ("y", 3598, None), ("z", None, "z")]
    right_df = spark.createDataFrame(labelled, f"{RECORDS_SCHEMA}, label string")
    timeline = Timeline(left_df, right_df)
    model = LinkModel([1 / 21] * 21)
    assert timeline.links(model).isEmpty()
    actual = {
        row[:2]: row.chance for row in timeline.label_chances(model, right_df).collect()
    }
    assert actual == pytest.approx({(3601, "x"): 2 / 3, (3601, None): 1 / 3}, abs=1e-3)


def test_recovers_campaign_totals_when_installs_are_too_dense_to_link(spark):
    # Ten installs per second. Two campaigns alternate in bursts and a third runs continuously.
    campaign_expr = "if(id % 10 < 2, 'steady', if(id div 2000 % 3 = 0, 'rare', 'common')) AS campaign"
    installs_df = spark.range(12_000).selectExpr(
        "id", campaign_expr, "3000 + id div 10 AS second"
    )
    opened_df = installs_df.filter("pmod(xxhash64(id), 2) = 0").withColumn(
        "gap", F.expr("id % 7")
    )
    true_id_expr = "if(pmod(hash(id), 2) = 0, string(id), NULL) AS true_id"
    inputs = LinkageInputs(
        opened_df.selectExpr(
            "string(id) user_id", f"(second + gap) * {SECOND} open_ts", true_id_expr
        ),
        installs_df.selectExpr("string(id) AS af_id", "campaign", "second"),
        opened_df.select("gap"),
    )
    timeline = inputs.timeline(reach=20)
    model = timeline.fit(inputs.known_gaps)
    assert timeline.links(model).isEmpty()
    totals = inputs.campaign_totals(inputs.campaign_chances(timeline, model)).collect()
    device_counts = dict(opened_df.groupBy("campaign").count().collect())
    assert (
        len(totals) == 3
        and sum(row.unclaimed + row.held_out for row in totals) == 12_000
    )
    for row in totals:
        assert row.held_out_expected == pytest.approx(row.held_out, rel=0.15)
        assert row.recovered == pytest.approx(
            device_counts[row.campaign] - row.held_out, rel=0.15
        )


def test_parses_timestamps_to_epoch_seconds(spark):
    expected_by_suffix = {" 01:02:03": 3723, "T01:02:03.999Z": 3723, " 01:02": 3720}
    expected_by_suffix |= dict.fromkeys(
        ["", "T1", " 24:00:00", " 01:02:60", "  01:02:03"]
    )
    df = spark.createDataFrame(
        [(f"1970-01-01{suffix}",) for suffix in expected_by_suffix], "text string"
    )
    assert [row[0] for row in df.select(parse_epoch_seconds("text")).collect()] == [
        *expected_by_suffix.values()
    ]


def test_split_selects_holdout_devices_and_candidate_installs(spark, tmp_path):
    events = [
        event("first_open", "hidden", seconds=36_005.9, af_id=" h "),
        event("first_open", "hidden", seconds=36_006),
        event("first_open", "known", seconds=36_007, af_id="k"),
        event("first_open", "twin", seconds=5, af_id="t"),
        event("session_start", "other twin", af_id="t"),
        event("first_open", "blank", seconds=10, af_id=" "),
        event("first_open", "stranger", af_id="in no report"),
        event("session_start", "never opened"),
    ]
    installs = [*map(install, "hktu"), install("u", install_time=str(day(1)))]
    data = load_game_data(
        spark, write_folder(tmp_path, app_events=events, paid_installs=installs)
    )
    inputs = LinkageInputs.split(
        data.flat, timed_installs(data.install_records, data.period)
    )
    assert_rows_equal(
        inputs.devices,
        [("hidden", micros_at(0, 36_005.9), "h"), ("blank", micros_at(0, 10), None)],
    )
    assert_rows_equal(
        inputs.candidates,
        [("h", "spring", micros_at(0, 36_000) // SECOND), ("u", "spring", None)],
    )
    assert_rows_equal(inputs.known_gaps.dropna(), [(7,)])


def test_attribution_job_matches_holdout_installs_and_is_deterministic(
    spark, medium_dir, tmp_path
):
    data = load_game_data(spark, medium_dir)
    state_dir = str(tmp_path)
    with pytest.raises(PlaytallyError):
        load_link_model(spark, f"{state_dir}/model")
    store = infer_attribution(data, state_dir)
    rows = store.read(LINKS_TABLE).collect()
    model = load_link_model(spark, f"{state_dir}/model")
    links = {(row.user_id, row.af_id) for row in rows if row.af_id}
    assert len({af_id for _, af_id in links}) == len(links)

    inputs = LinkageInputs.split(
        data.flat, timed_installs(data.install_records, data.period)
    )
    devices = inputs.devices.collect()
    candidates = inputs.candidates.drop("campaign").collect()
    ground_truth = {
        device.user_id: device.true_id for device in devices if device.true_id
    }
    baseline = find_mutual_nearest_neighbors(
        [(d.user_id, d.open_ts / SECOND) for d in devices], candidates
    )
    quality = store.read(QUALITY_TABLE).first()
    assert quality.held_out == len(ground_truth) >= 150
    assert (
        quality.f1 == pytest.approx(f1(links, ground_truth))
        and quality.f1 >= f1(baseline, ground_truth) - 0.01
    )

    assert_rows_equal(infer_attribution(data, state_dir).read(LINKS_TABLE), rows)
    assert load_link_model(spark, f"{state_dir}/model") == model
    strict_quality = (
        infer_attribution(data, state_dir, train=False, min_score=0.95)
        .read(QUALITY_TABLE)
        .first()
    )
    assert (
        strict_quality.linked < quality.linked
        and strict_quality.precision >= quality.precision
    )

    totals = (
        recover_campaigns(data, state_dir, train=False).read(RECOVERED_TABLE).collect()
    )
    assert sum(row.held_out for row in totals) == len(ground_truth)
    assert sum(row.held_out_expected for row in totals) == pytest.approx(
        len(ground_truth), rel=0.1
    )
    assert sum(
        abs(row.held_out_expected - row.held_out) for row in totals
    ) < 0.25 * len(ground_truth)


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_attribution_job_handles_dirty_and_empty_input(
    spark, request, folder, tmp_path
):
    data = load_game_data(spark, request.getfixturevalue(folder))
    store = infer_attribution(data, str(tmp_path))
    rows = store.read(LINKS_TABLE).collect()
    assert len({row.user_id for row in rows}) == len(rows)
    assert all(
        (row.af_id is None) == (row.score is None) == (row.campaign is None)
        for row in rows
    )
    assert store.read(QUALITY_TABLE).first().held_out == sum(
        row.held_out for row in rows
    )
    store = recover_campaigns(data, str(tmp_path), train=False)
    probability_sums = (
        store.read(PROBABILITIES_TABLE).groupBy("second").sum("chance").collect()
    )
    assert all(0 < total < 1 for _, total in probability_sums)
    totals = store.read(RECOVERED_TABLE).collect()
    assert sum(row.held_out for row in totals) == sum(row.held_out for row in rows)
