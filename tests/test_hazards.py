"""Tests for hazard ratios against a closed form, a player-day regression and simulated effects."""

from math import exp, log, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from playtally.models.hazards import COVARIATES, hazard_ratios, install_day_subjects
from playtally.queries import journeys
from playtally.queries.folder import load_game_data
from tests.builders import event, install, write_folder
from tests.support import assert_rows_equal

DAYS = 4


def collect_hazard_ratios(subjects, covariates, **kwargs):
    return {
        row.trait: row
        for row in hazard_ratios(subjects, covariates, **kwargs).collect()
    }


@pytest.fixture(scope="module")
def simulated(spark):
    """Simulate players whose churn depends only on skill, which correlates with paid acquisition."""
    rng, size = np.random.default_rng(5), 6000
    skill = rng.normal(size=size)
    paid = skill + rng.normal(size=size) > 0
    churn_day = np.floor(2 * rng.exponential(size=size) / np.exp(-0.7 * skill)).astype(
        int
    )
    censor_day = rng.integers(DAYS, size=size)
    columns = {
        "duration": np.minimum(churn_day, censor_day),
        "churned": churn_day <= censor_day,
    }
    return spark.createDataFrame(
        pa.table(columns | {"paid": paid, "skill": skill})
    ).coalesce(2)


def test_two_groups_on_single_day_match_closed_form(spark):
    subjects = spark.range(300, numPartitions=2).selectExpr(
        "0 AS duration", "id < 40 OR id >= 250 AS churned", "id >= 200 AS paid"
    )
    groups = [(200, 0.2), (100, 0.5)]
    ratio = log(1 - 0.5) / log(1 - 0.2)
    std_error = sqrt(sum(p / (n * (1 - p) * log(1 - p) ** 2) for n, p in groups))
    expected = [
        ratio,
        ratio * exp(-1.96 * std_error),
        ratio * exp(1.96 * std_error),
        log(ratio) / std_error,
    ]
    assert collect_hazard_ratios(subjects, ["paid"], penalty=1e-9)["paid"][
        1:
    ] == pytest.approx(expected, 1e-4)


def test_fit_matches_player_day_regression_and_adjusts_for_confounder(simulated):
    ratios = collect_hazard_ratios(simulated, ["paid", "skill"], penalty=1e-9)
    assert ratios["paid"].lo < 1 < ratios["paid"].hi
    assert ratios["skill"].lo < exp(-0.7) < ratios["skill"].hi

    day_indicators = {f"day_{n}": F.col("day") == n for n in range(DAYS)}
    player_days = simulated.withColumn(
        "day", F.expr("explode(sequence(0, duration))")
    ).withColumns(
        day_indicators | {"label": F.expr("double(churned AND day = duration)")}
    )
    assembler = VectorAssembler(
        inputCols=[*ratios, *day_indicators], outputCol="features"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", link="cloglog", fitIntercept=False
    )
    model = regression.fit(assembler.transform(player_days))
    for row, coefficient, z in zip(
        ratios.values(), model.coefficients, model.summary.tValues
    ):
        assert row.hazard_ratio == pytest.approx(exp(coefficient), 1e-4)
        # MLlib's standard errors use expected Fisher information; ours use observed information.
        assert row.z == pytest.approx(z, 0.02)


def test_estimates_are_finite_for_constant_invalid_and_perfectly_separating_covariates(
    spark,
):
    subjects = spark.range(60, numPartitions=1).selectExpr(
        "if(id = 0, NULL, 0) AS duration",
        "id < 30 AS churned",
        "id < 30 AS decisive",
        "7 AS constant",
        "elt(int(id % 3 + 1), 'NaN', 'inf', NULL) AS `odd one`",
    )
    ratios = collect_hazard_ratios(subjects, ["decisive", "constant", "odd one"])
    assert 100 < ratios["decisive"].hazard_ratio < 1e9
    for name in ("constant", "odd one"):
        assert ratios[name].hazard_ratio == pytest.approx(1) and ratios[name].hi > 1e6
    with pytest.raises(ValueError, match="penalty"):
        hazard_ratios(subjects, ["constant"], penalty=0)


def test_covariates_use_only_install_day_data(spark, tmp_path):
    events = [
        *[event("session_start", "a", af_id="monday")] * 2,
        event("in_app_purchase", "a", usd=1.0, af_id="monday"),
        event("session_start", "a", on=2, af_id="monday"),
        event("in_app_purchase", "b", on=9, usd=1.0, af_id="saturday"),
    ]
    reports = {"paid_installs": [install("monday"), install("saturday", on=5)]}
    data = load_game_data(spark, write_folder(tmp_path, app_events=events, **reports))
    assert_rows_equal(
        install_day_subjects(data.players, data.install_days),
        [
            (2, True, True, False, True, 2.0, log(3, 2), 0.0),
            (4, False, True, True, False, 0.0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_churn_hazards_handles_dirty_and_empty_input(spark, request, folder):
    rows = journeys.churn_hazards(spark, request.getfixturevalue(folder)).collect()
    assert tuple(row.trait for row in rows) == COVARIATES
    assert all(0 < row.lo < row.hazard_ratio < row.hi < float("inf") for row in rows)
