"""Proportional hazards model of churn, estimating each covariate adjusted for the others.

Survival curves compare campaigns without adjusting for player mix. Here each day has a baseline
hazard, which each covariate multiplies. Most players churn on the same few days, so this uses the
exact grouped-time model rather than an approximation for ties (Prentice and Gloeckler,
"Regression analysis of grouped survival data", Biometrics 1978).

Each Newton step scans the subjects once. Tasks aggregate locally, so only one small matrix per day
is shuffled and collected. See ``survival`` for the ``subjects`` schema.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions.numbers import Z_95, finite_sql
from playtally.models.linear import log_scale
from playtally.models.survival import life_table, player_durations
from playtally.operators.installs import ORGANIC_LABEL
from playtally.scratch import checkpointed
from playtally.shipping import ship_package

COVARIATES = ("paid", "weekend", "bought", "events", "sessions", "impressions")

_MAX_SCANS = 60

# Convergence tolerance on the length of the next Newton step, in standard errors.
_TOLERANCE = 1e-3

# Clip log rates to avoid overflow. Beyond this bound, rates are effectively 0 or infinite.
_LOG_RATE_BOUND = 50

_EFFECTS_SCHEMA = "trait string, coefficient double, error double"


def install_day_subjects(players: DataFrame, install_days: DataFrame) -> DataFrame:
    """Build one subject per player, with the ``COVARIATES`` known by the end of the install day.

    The three counts are transformed to log2(1 + count), so their hazard ratios are per doubling of
    1 + count. All three are 0 for a player with no events that day.
    """
    count_cols = ("events", "sessions", "impressions")
    first_days = install_days.filter("age = 0").select(
        "af_id", "purchases", *count_cols
    )
    subjects = player_durations(players).join(first_days, "af_id", "left")
    return subjects.select(
        "duration",
        "churned",
        (F.col("campaign") != ORGANIC_LABEL).alias("paid"),
        F.expr("weekday(install_date) >= 5 AS weekend"),
        F.expr("zeroifnull(purchases) > 0 AS bought"),
        *((log_scale(name) / F.ln(F.lit(2))).alias(name) for name in count_cols),
    )


def _daily_likelihood_terms(
    batch: pa.RecordBatch, days: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, gradient and negative Hessian for each day's risk set.

    ``params`` holds each day's baseline log rate, followed by the coefficients. Each day's
    derivatives are with respect to its own log rate and the coefficients.
    """
    duration, churned, *covariates = (
        col.to_numpy(zero_copy_only=False) for col in batch.columns
    )
    x = np.column_stack([np.ones(len(batch)), *covariates])
    effect = x[:, 1:] @ params[len(days) :]
    sums = np.zeros((len(days), 1 + x.shape[1] + x.shape[1] ** 2))
    for day_sums, day, log_rate in zip(sums, days, params):
        at_risk = duration >= day
        duration, churned, x, effect = (
            arr[at_risk] for arr in (duration, churned, x, effect)
        )
        rate = np.exp(np.clip(log_rate + effect, -_LOG_RATE_BOUND, _LOG_RATE_BOUND))
        churned_on_day = churned & (duration == day)
        churn_prob = -np.expm1(-rate)
        slope = np.where(churned_on_day, rate * np.exp(-rate) / churn_prob, -rate)
        curvature = np.where(churned_on_day, slope * (slope + rate - 1), rate)
        log_likelihood = np.where(churned_on_day, np.log(churn_prob), -rate).sum()
        day_sums[:] = [log_likelihood, *(slope @ x), *((x.T * curvature) @ x).ravel()]
    return sums


class _NewtonState(NamedTuple):
    """Parameters (``point``), their penalised log-likelihood (``fit``) and the next ``step``."""

    point: np.ndarray
    fit: float
    step: np.ndarray
    step_in_errors: float
    information: np.ndarray


def _compute_newton_step(
    subjects: DataFrame, days: np.ndarray, params: np.ndarray, penalty: float
) -> _NewtonState:
    """Compute a Newton step in one scan, eliminating the diagonal rate block (Schur complement)."""
    weights = params[len(days) :]
    width = 1 + len(weights)
    shape = (len(days), 1 + width + width**2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (_daily_likelihood_terms(batch, days, params) for batch in batches),
            np.zeros(shape),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "value": totals[totals != 0]}
        )

    sums = np.zeros(shape)
    cells = subjects.mapInArrow(sum_partition, "cell long, value double")
    for cell, value in cells.groupBy("cell").sum("value").collect():
        sums.flat[cell] = value

    rate_grad = sums[:, 1]
    weight_grad = sums[:, 2 : 1 + width].sum(0) - penalty * weights
    neg_hessian = sums[:, 1 + width :].reshape(len(days), width, width)
    rate_diag = neg_hessian[:, 0, 0]
    cross_terms = neg_hessian[:, 0, 1:]
    information = (
        neg_hessian[:, 1:, 1:].sum(0) - (cross_terms.T / rate_diag) @ cross_terms
    )
    information += penalty * np.eye(len(weights))
    weight_step = np.linalg.solve(
        information, weight_grad - cross_terms.T @ (rate_grad / rate_diag)
    )
    rate_step = (rate_grad - cross_terms @ weight_step) / rate_diag
    return _NewtonState(
        params,
        sums[:, 0].sum() - penalty * weights @ weights / 2,
        np.append(rate_step, weight_step),
        np.sqrt(abs(rate_grad @ rate_step + weight_grad @ weight_step)),
        information,
    )


def _fit_hazard_model(
    subjects: DataFrame, num_covariates: int, penalty: float
) -> _NewtonState:
    """Fit by Newton's method with step halving, initialised from the life table rates."""
    table = life_table(subjects.withColumn("everyone", F.lit(True)), "everyone")
    # Days on which none or all of the risk set churns carry no information about the coefficients.
    informative_days = table.filter("churned > 0 AND churned < at_risk")
    initial_rates = informative_days.selectExpr(
        "dd", "ln(-log1p(-churned / at_risk))"
    ).collect()
    days, log_rates = np.array(sorted(initial_rates), float).reshape(-1, 2).T

    best = _compute_newton_step(
        subjects, days, np.append(log_rates, np.zeros(num_covariates)), penalty
    )
    step_size = 1.0
    for _ in range(_MAX_SCANS):
        if best.step_in_errors < _TOLERANCE:
            return best
        candidate = _compute_newton_step(
            subjects, days, best.point + step_size * best.step, penalty
        )
        # On large inputs, rounding error can mask the log-likelihood gain of a small final step.
        if candidate.fit >= best.fit or candidate.step_in_errors < min(
            best.step_in_errors, 1
        ):
            best, step_size = candidate, 1.0
        else:
            step_size /= 2
    raise PlaytallyError(
        "The hazards did not settle. Rescale the traits or raise the penalty."
    )


def hazard_ratios(
    subjects: DataFrame, covariates: Sequence[str], penalty: float = 0.01
) -> DataFrame:
    """Estimate the churn ``hazard_ratio`` for a one-unit increase in each covariate (``trait``).

    ``lo`` and ``hi`` bound the 95% confidence interval, and ``z`` is the Wald statistic against a
    ratio of 1. These are associations, not causal effects.

    Covariates are boolean or numeric columns; null and non-finite values are treated as 0. Subjects
    with a missing duration or outcome are dropped. ``penalty`` is the precision of a normal prior
    on each coefficient. It keeps estimates finite under perfect separation, and gives an
    uninformative covariate a ratio of 1 with a very wide interval.
    """
    if not covariates or penalty <= 0:
        raise ValueError("The model needs a trait and a positive penalty")
    ship_package(subjects.sparkSession)
    exprs = (finite_sql(f"double(`{name}`)") for name in covariates)
    valid_subjects = subjects.dropna(subset=["duration", "churned"]).selectExpr(
        "duration",
        "churned",
        *(f"zeroifnull({x}) AS trait_{n}" for n, x in enumerate(exprs)),
    )
    best = _fit_hazard_model(checkpointed(valid_subjects), len(covariates), penalty)

    coefficients = (best.point + best.step)[-len(covariates) :].tolist()
    std_errors = np.sqrt(np.linalg.inv(best.information).diagonal()).tolist()
    effects = subjects.sparkSession.createDataFrame(
        zip(covariates, coefficients, std_errors), _EFFECTS_SCHEMA
    )
    return effects.selectExpr(
        "trait",
        "exp(coefficient) AS hazard_ratio",
        f"exp(coefficient - {Z_95} * error) AS lo",
        f"exp(coefficient + {Z_95} * error) AS hi",
        "coefficient / error AS z",
    )
