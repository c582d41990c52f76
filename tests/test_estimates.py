"""Test sketches and models against exact counts, brute-force solutions and held-out data."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.models import (
    bootstrap,
    early_churn,
    level_skill,
    purchase_paths,
    segments,
)
from playtally.models.ltv_forecast import long_range_ltv_forecast
from playtally.operators.identity import identity_clusters
from playtally.operators.window import ExportWindow
from playtally.queries import estimates, sql
from playtally.queries.catalog import discover_queries
from playtally.queries.folder import load_game_data
from tests.builders import day, event, frame, install, write_folder
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module", params=["medium_dir", "messy_dir"])
def data(request):
    folder = request.getfixturevalue(request.param)
    connection = connect_duckdb(folder)
    for name, statement in sql.resolve_dependencies(["flatten_events"]).items():
        connection.execute(f"CREATE TABLE {name} AS {statement}")
    return folder, connection


def area_under_curve(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("name", discover_queries([estimates]))
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert getattr(estimates, name)(spark, empty_dir).collect() == []


def test_active_user_sketches(spark, data):
    folder, connection = data
    exact_counts = connection.sql("""
        WITH seen AS (FROM typed_events WHERE user_id IS NOT NULL AND d IS NOT NULL)
        SELECT cell.d, cell.country, count(*) FILTER (seen.d = cell.d),
            count(DISTINCT user_id) FILTER (seen.d = cell.d), count(DISTINCT user_id)
        FROM (SELECT DISTINCT d, country FROM seen) cell
        JOIN seen ON seen.country IS NOT DISTINCT FROM cell.country
            AND seen.d BETWEEN cell.d - 6 AND cell.d
        GROUP BY ALL""").fetchall()
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_active_users(spark, folder).collect()
    }
    assert actual == {row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact_counts}


def test_win_time_quantiles(spark, data):
    folder, connection = data
    win_times = connection.sql("""
        SELECT lvl, list(time_play) FROM typed_events
        WHERE event_name = 'level_win' AND lvl BETWEEN 1 AND 60 AND time_play IS NOT NULL
        GROUP BY lvl""").fetchall()
    actual = {
        row.lvl: row
        for row in estimates.approx_win_time_quantiles(spark, folder).collect()
    }
    assert {lvl: row.wins for lvl, row in actual.items()} == {
        lvl: len(t) for lvl, t in win_times
    }
    for lvl, seconds in win_times:
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[lvl][2:]):
            assert np.mean(np.less(seconds, estimate)) <= quantile + 0.005
            assert np.mean(np.less_equal(seconds, estimate)) >= quantile - 0.005


def test_detects_heavy_hitters_when_device_count_exceeds_sketch_capacity(
    spark, tmp_path
):
    event_counts = {"flood": 10_000, "": 300, "just below half": 149, None: 5000}
    users = [user for user, count in event_counts.items() for _ in range(count)]
    users += [f"u{i}" for i in range(30_000 - 10_449)]
    Random(1).shuffle(users)
    events = [{"shard": "s", "user_pseudo_id": user} for user in users]
    actual_df = estimates.approx_heavy_devices(
        spark, write_folder(tmp_path, app_events=events)
    )
    assert {
        row.user_id: (row.shard_events, row.events) for row in actual_df.collect()
    } == {
        user: (30_000, pytest.approx(event_counts[user], abs=150))
        for user in ("flood", "")
    }


@pytest.mark.parametrize("rows_per_salt", [50, 10_000])
def test_identity_clusters_resolve_long_transitive_chains(spark, rows_per_salt):
    chain = [f"d{i:02d}" for i in Random(2).sample(range(70), 70)]
    events = [
        event("x", user, af_id=f"a{n + k}")
        for n, user in enumerate(chain)
        for k in (0, 1)
    ]
    events += [event("x", f"clone{i}", af_id=" image") for i in range(90)]
    events += [event("x", "clone0", af_id="image"), event("x", "a1", af_id=" ")]
    clusters_df = identity_clusters(frame(spark, events), rows_per_salt)
    assert_rows_equal(
        clusters_df.groupBy("cluster_id", "devices", "attribution_ids").count(),
        [("d00", 70, 71, 70), ("clone0", 90, 1, 90), ("a1", 1, 0, 1)],
    )


def test_level_skill_model_matches_reference_joint_optimization(spark, data):
    folder, connection = data
    attempts_pdf = connection.sql("""
        SELECT user_id, lvl, event_name = 'level_win' AS won FROM typed_events
        WHERE event_name IN ('level_win', 'level_lose') AND user_id IS NOT NULL
            AND lvl BETWEEN 1 AND 60""").df()
    device_idx = pd.factorize(attempts_pdf.user_id)[0]
    won = attempts_pdf.won.to_numpy()
    level_idx, levels = pd.factorize(attempts_pdf.lvl)
    skill = np.zeros(device_idx.max() + 1)
    difficulty = np.zeros(len(levels))
    for _ in range(5000):
        residuals = won - 1 / (1 + np.exp(difficulty[level_idx] - skill[device_idx]))
        skill += (np.bincount(device_idx, residuals) - skill) / (
            np.bincount(device_idx) / 2 + 1
        )
        difficulty -= (np.bincount(level_idx, residuals) + difficulty) / (
            np.bincount(level_idx) / 2 + 1
        )
    win_probs = 1 / (1 + np.exp(difficulty))
    expected = zip(
        levels, np.bincount(level_idx), np.bincount(level_idx, won), win_probs
    )
    actual = sorted(map(tuple, estimates.level_skill_model(spark, folder).collect()))
    assert actual == [pytest.approx(row, abs=1e-8) for row in sorted(expected)]


def test_level_difficulty_is_finite_under_perfect_separation(spark):
    events = [event("level_win", params={"level": 1})] * 3000
    events += [event("level_lose", params={"level": 2})] * 3000
    levels_df = level_skill.level_skill_model(frame(spark, events))
    p_easy, p_hard = (row.win_chance for row in sorted(levels_df.collect()))
    assert 3000 * (1 - p_easy) == pytest.approx(np.log(p_easy / (1 - p_easy)))
    assert p_hard == pytest.approx(1 - p_easy)


def reference_absorption_probabilities(sequences):
    transitions = {}
    for names in sequences:
        for name, next_name in zip(names, [*names[1:], None]):
            if name == "in_app_purchase":
                break
            transitions.setdefault(name, []).append(next_name)
    states = [*transitions, "in_app_purchase"]
    transition_matrix = [
        [targets.count(state) / len(targets) for state in states]
        for targets in transitions.values()
    ]
    absorption_probs = np.linalg.matrix_power(
        np.vstack([transition_matrix, np.eye(len(states))[-1]]), 2**20
    )[:, -1]
    state_results = zip(transitions.items(), absorption_probs)
    return [
        (name, len(targets), targets.count(None), p)
        for (name, targets), p in state_results
    ]


def test_purchase_paths(spark, data):
    folder, connection = data
    sequences = connection.sql("""
        SELECT list(event_name ORDER BY event_timestamp, event_name) FROM flatten_events
        WHERE is_custom AND user_id IS NOT NULL GROUP BY user_id""").fetchall()
    expected = reference_absorption_probabilities(names for (names,) in sequences)
    assert_rows_equal(estimates.purchase_path_probability(spark, folder), expected)


@pytest.mark.parametrize("block_states", [1, 100])
def test_markov_chain_solution_is_independent_of_block_size(
    spark, tmp_path, block_states
):
    sequences = ["a b in_app_purchase z", "a b", "a c", "a a", *["a"] * 25]
    events = [
        event(name, f"u{user}", seconds=400 * step)
        for user, sequence in enumerate(sequences)
        for step, name in enumerate(sequence.split())
    ]
    flat_df = load_game_data(spark, write_folder(tmp_path, app_events=events)).flat
    probabilities_df = purchase_paths.purchase_path_probability(flat_df, block_states)
    assert_rows_equal(
        probabilities_df, [("a", 30, 26, 1 / 29), ("b", 2, 1, 0.5), ("c", 1, 1, 0.0)]
    )
    assert probabilities_df.where("p_purchase = 0").count() == 1


def test_markov_chain_solution_is_exact_for_long_sequences_and_many_states(
    spark, tmp_path
):
    rng = Random(6)
    sequences = [
        [*rng.choices("abcd", k=400), "in_app_purchase"],
        rng.choices("efgh", k=400),
    ]
    sequences += [rng.choices("abcd", k=400), *([f"once{i}"] for i in range(500))]
    sequences += [[*(f"step{i}" for i in range(300)), "a"]]
    events = [
        event(name, f"u{user}", seconds=step)
        for user, sequence in enumerate(sequences)
        for step, name in enumerate(sequence)
    ]
    actual_df = estimates.purchase_path_probability(
        spark, write_folder(tmp_path, app_events=events)
    )
    assert_rows_equal(actual_df, reference_absorption_probabilities(sequences))
    assert actual_df.where("p_purchase = 0").count() == 504


def test_bootstrap_weights_are_poisson_for_blocks_of_any_size(spark):
    sizes_df = spark.createDataFrame([(1,), (49,), (50,), (10**9,)], "installs long")
    for size, weights in sizes_df.select(
        "*", bootstrap.poisson_quantiles("installs")
    ).collect():
        assert np.mean(weights) == pytest.approx(size, rel=0.002)
        assert np.var(weights) == pytest.approx(size, rel=0.01)
        if size < 100:
            assert np.mean((np.array(weights) - size) ** 3) == pytest.approx(
                size, rel=0.1
            )


def test_bootstrap_matches_naive_resampling(spark):
    rng = np.random.default_rng(3)
    amounts = np.r_[np.zeros(900), np.full(60, 0.99), rng.lognormal(1.5, 1, 40), -4.99]
    rows = [("big", float(amount)) for amount in amounts] + [
        ("alone", 0.1),
        *[("none", 0.0)] * 3,
    ]
    matched_df = spark.createDataFrame(rows, "campaign string, iap_revenue double")
    result_df = bootstrap.campaign_arpu_bootstrap(matched_df)
    actual = {row.campaign: row for row in result_df.collect()}

    std_error = amounts.std() / np.sqrt(len(amounts))
    ci_bounds = np.quantile(
        rng.choice(amounts, (5000, len(amounts))).mean(axis=1), [0.025, 0.975]
    )
    assert actual["big"][1:4] == (1001, 101, pytest.approx(amounts.mean()))
    assert actual["big"].std_error == pytest.approx(std_error, rel=0.1)
    assert actual["big"][5:] == pytest.approx(ci_bounds, abs=0.4 * std_error)
    assert actual["alone"][1:] == (1, 1, 0.1, 0.0, 0.1, 0.1)
    assert actual["none"][1:] == (3, 0, 0.0, 0.0, 0.0, 0.0)
    assert_rows_equal(
        bootstrap.campaign_arpu_bootstrap(matched_df.repartition(3)), result_df
    )


def test_churn_model_generalizes_to_later_cohorts(spark, medium_dir):
    labels_pdf = connect_duckdb(medium_dir).sql(sql.inline_dependencies("""
-- uses: cohort_activity, typed_events, export_window
        SELECT u AS user_id, NOT bool_or(dd BETWEEN 1 AND 3) AS stayed_away,
            (SELECT last_day FROM export_window) - cohort AS age,
            (SELECT count(*) FROM typed_events e WHERE e.user_id = u AND d = cohort) AS events
        FROM cohort_activity GROUP BY u, cohort""")).df().query("age > 3")
    scored_pdf = (
        estimates.early_churn_model(spark, medium_dir)
        .toPandas()
        .merge(labels_pdf, how="outer")
    )
    assert (scored_pdf.churned == scored_pdf.stayed_away).all()
    assert (scored_pdf.split == np.where(scored_pdf.age > 14, "train", "test")).all()
    assert scored_pdf.score.between(0, 1, inclusive="neither").all()

    test_pdf = scored_pdf.query("split == 'test'")
    baseline_auc = area_under_curve(-test_pdf.events, test_pdf.churned)
    assert area_under_curve(test_pdf.score, test_pdf.churned) > baseline_auc - 0.05
    base_rate = scored_pdf.query("split == 'train'").churned.mean()
    log_likelihood = np.log(
        np.where(test_pdf.churned, test_pdf.score, 1 - test_pdf.score)
    ).mean()
    assert (
        log_likelihood
        > np.log(np.where(test_pdf.churned, base_rate, 1 - base_rate)).mean()
    )


def test_churn_model_has_no_test_label_leakage(spark, small_dir, tmp_path):
    game_data = load_game_data(spark, small_dir)
    examples_df = early_churn.churn_examples(game_data.events, game_data.window).cache()
    flipped_df = examples_df.withColumn(
        "churned", F.expr("if(split = 'train', churned, NOT churned)")
    )
    scores = []
    for training_df in (examples_df, flipped_df):
        early_churn.train_churn_model(training_df, str(tmp_path))
        scores.append(early_churn.score_churn(examples_df, str(tmp_path)))
    assert_rows_equal(*scores)


def test_ltv_model_is_calibrated_and_ranks_later_installs(spark, medium_dir):
    expected = connect_duckdb(medium_dir).sql(sql.inline_dependencies("""
-- uses: install_ages
        SELECT af_id, max(iap_revenue + ad_revenue) FILTER (dd = 2),
            max(iap_revenue + ad_revenue) FILTER (dd = 14)
        FROM install_ages WHERE mature AND dd IN (2, 14) GROUP BY af_id""")).fetchall()
    result_df = estimates.early_ltv_model(spark, medium_dir)
    assert_rows_equal(
        result_df.select("af_id", "early_revenue", "revenue_14"), expected
    )

    scored_pdf = result_df.withColumn(
        "later", F.expr("revenue_14 - early_revenue")
    ).toPandas()
    train_pdf = scored_pdf.query("split == 'train'")
    test_pdf = scored_pdf.query("split == 'test'")
    assert scored_pdf.predicted_later.between(0, 1e6).all()
    assert train_pdf.predicted_later.sum() == pytest.approx(
        train_pdf.later.sum(), rel=0.01
    )
    baseline_auc = area_under_curve(test_pdf.early_revenue, test_pdf.later > 0)
    assert (
        area_under_curve(test_pdf.predicted_later, test_pdf.later > 0)
        > baseline_auc - 0.05
    )


@pytest.mark.parametrize(
    "name", ["early_churn_model", "early_ltv_model", "long_range_ltv_forecast"]
)
def test_models_return_finite_values_on_messy_data(spark, messy_dir, name):
    estimate = getattr(estimates, name)(spark, messy_dir).toPandas().iloc[:, -1]
    assert len(estimate) and np.isfinite(estimate).all()


def compute_inertia_and_assignments(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), np.unique(labels, return_inverse=True)[1]
    ]
    return assigned_sq_distances.sum(), sq_distances.argmin(axis=1)


def test_segments_converge_with_inertia_comparable_to_random_restarts(
    spark, medium_dir
):
    behaviour_df = segments.user_behaviour(load_game_data(spark, medium_dir).events)
    users_pdf = segments.player_segments(behaviour_df).toPandas()
    log_features = np.log1p(users_pdf[list(segments.FEATURES)].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    inertia, assignments = compute_inertia_and_assignments(
        points, users_pdf.segment.to_numpy()
    )
    assert np.mean(assignments + 1 == users_pdf.segment) > 0.99
    sizes = users_pdf.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing

    rng = np.random.default_rng(4)
    for _ in range(20):
        labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            reference_inertia, labels = compute_inertia_and_assignments(points, labels)
        assert inertia < 1.2 * reference_inertia


def test_segmentation_raises_on_non_convergence(spark):
    behaviour_df = segments.user_behaviour(frame(spark, [event("x")]))
    with pytest.raises(PlaytallyError, match="did not settle"):
        segments.player_segments(behaviour_df, max_passes=0)


def test_fewer_distinct_users_than_segments(spark):
    events = [event("x", user) for user in "abc"] + [event("level_win", "d")]
    actual_df = segments.player_segments(segments.user_behaviour(frame(spark, events)))
    expected = [("a", 0, 1), ("b", 0, 1), ("c", 0, 1), ("d", 1, 2)]
    assert_rows_equal(actual_df.select("user_id", "wins", "segment"), expected)


def test_long_range_forecast_predicts_held_out_revenue(spark):
    rng = np.random.default_rng(5)
    ages = np.arange(181)
    rows, true_ltv = [], {}
    for campaign, revenue_scale in {"rich": 3.0, "poor": 1.0}.items():
        is_active = rng.random((1500, len(ages))) < 0.5 * np.maximum(ages, 1) ** -0.7
        revenue = is_active * rng.exponential(revenue_scale, is_active.shape)
        true_ltv[campaign] = revenue.sum(axis=1).mean()
        for install_day, daily_revenue in zip(
            rng.integers(0, 30, len(revenue)).tolist(), revenue
        ):
            install_fields = (f"af{len(rows)}", campaign, day(install_day))
            observed_ages = {
                0,
                *np.flatnonzero(daily_revenue[: 31 - install_day]).tolist(),
            }
            rows += [
                (*install_fields, int(age == 0), age, float(daily_revenue[age]), 0.0)
                for age in observed_ages
            ]
    schema = (
        "af_id string, campaign string, install_date date, installs long, age int, "
        "iap_revenue double, ad_revenue double"
    )
    install_days_df = spark.createDataFrame(rows, schema)
    window = ExportWindow(day(0), day(30))
    forecasts = long_range_ltv_forecast(install_days_df, window).collect()
    assert len(forecasts) == 2
    for row in forecasts:
        assert (
            row.observed_ltv
            < row.ltv_lo
            < true_ltv[row.campaign]
            < row.ltv_hi
            < 1.6 * row.ltv_lo
        )
        assert row.ltv_forecast == pytest.approx(true_ltv[row.campaign], rel=0.1)
        assert (row.decay_basis, row.hi_bounded) == ("fitted", False)


@pytest.mark.parametrize(
    ("amounts", "basis", "bounded"),
    [
        ([1, 1], "guessed", False),
        ([1, 2, 3, 4], "held flat", False),
        ([1, 9, 0.01, 5], "fitted", True),
    ],
)
def test_forecast_reports_decay_basis_and_capped_upper_bound(
    spark, tmp_path, amounts, basis, bounded
):
    events = [event("in_app_purchase", on=n, usd=usd) for n, usd in enumerate(amounts)]
    events.append(event("x", on=len(amounts), af_id="a"))
    folder = write_folder(tmp_path, app_events=events, paid_installs=[install("a")])
    (row,) = estimates.long_range_ltv_forecast(spark, folder).collect()
    assert (row.decay_basis, row.hi_bounded) == (basis, bounded)
    assert (
        row.observed_ltv <= row.ltv_lo <= row.ltv_forecast < row.ltv_hi < float("inf")
    )
