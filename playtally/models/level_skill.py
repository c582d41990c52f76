"""Level difficulty adjusted for player skill: a Rasch model with unit ridge penalties.

Only strong players attempt late levels, so raw loss rates understate their difficulty. A device
with skill ``s`` wins a level of difficulty ``b`` with probability ``1 / (1 + exp(b - s))``.

Given the difficulties, each device's optimal skill depends only on its own attempts. Tasks
therefore solve for skills locally and return only the derivatives with respect to the difficulties,
and a few Newton steps on those reach the joint minimum. Skills are never stored or shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.operators.levels import LAST_LEVEL, level_events
from playtally.scratch import checkpointed

_MAX_STEPS = 100


def _aggregate_histories(events: DataFrame) -> DataFrame:
    """Count the ``devices`` with each distinct history of attempts and wins per level."""
    return (
        level_events(events, ev.LEVEL_WIN, ev.LEVEL_LOSE)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "lvl")
        .agg(
            F.count("*").alias("attempts"),
            ev.count_events_by_name(ev.LEVEL_WIN).alias("wins"),
        )
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(lvl, attempts, wins))) AS history"))
        .groupBy("history")
        .agg(F.count("*").alias("devices"))
    )


def _evaluate_objective(
    histories: DataFrame, difficulty: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective, gradient and Hessian at the optimal skills for ``difficulty``."""
    num_levels = len(difficulty)

    def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
        history = batch["history"]
        weight = batch["devices"].to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), history.value_lengths().to_numpy())
        level, attempts, wins = (
            field.to_numpy() for field in history.flatten().flatten()
        )
        skill = np.zeros(len(batch))
        for _ in range(_MAX_STEPS):
            margin = skill[row_idx] - difficulty[level]
            win_prob = (1 + np.tanh(margin / 2)) / 2
            residual = wins - attempts * win_prob
            variance = attempts * win_prob * (1 - win_prob)
            curvature = np.bincount(row_idx, variance) + 1
            step = (np.bincount(row_idx, residual) - skill) / curvature
            if np.abs(step).max() < 1e-9:
                break
            # For a logistic loss, a log-damped Newton step never overshoots.
            skill += np.sign(step) * np.log1p(np.abs(step))
        entry_weight = weight[row_idx]
        loss = (
            entry_weight @ (attempts * np.logaddexp(0, margin) - wins * margin)
            + weight @ skill**2 / 2
        )
        cross_terms = np.zeros((len(batch), num_levels))
        cross_terms[row_idx, level] = variance
        hessian = (
            np.diag(weight @ cross_terms)
            - (cross_terms.T * (weight / curvature)) @ cross_terms
        )
        gradient = np.bincount(level, entry_weight * residual, num_levels)
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (evaluate_batch(batch) for batch in batches if len(batch)), np.zeros(1)
        )
        yield pa.record_batch({"position": np.arange(len(totals)), "value": totals})

    grouped = histories.mapInArrow(
        sum_partition, "position long, value double"
    ).groupBy("position")
    totals = np.zeros(1 + num_levels + num_levels**2)
    for position, value in grouped.sum("value").collect():
        totals[position] = value
    return (
        totals[0] + difficulty @ difficulty / 2,
        totals[1 : num_levels + 1] + difficulty,
        totals[num_levels + 1 :].reshape(num_levels, num_levels) + np.eye(num_levels),
    )


def _minimise(
    histories: DataFrame, difficulty: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise the objective by Newton's method, halving any step that increases it."""
    best_loss = np.inf
    step = np.zeros_like(difficulty)
    for _ in range(_MAX_STEPS):
        loss, gradient, hessian = _evaluate_objective(histories, difficulty + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        best_loss, difficulty = loss, difficulty + step
        step = -np.linalg.solve(hessian, gradient)
        # Convergence is quadratic near the minimum, so the remaining error is about step squared.
        if np.abs(step).max() ** 2 < tolerance:
            return difficulty + step
    raise ArithmeticError(
        f"The level difficulties did not settle in {_MAX_STEPS} steps."
    )


def level_skill_model(events: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return each level's attempts, wins and fitted ``win_chance`` for an average-skill player."""
    histories = checkpointed(_aggregate_histories(events))
    levels = (
        histories.select("devices", F.inline("history"))
        .groupBy("lvl")
        .agg(
            F.expr("sum(devices * attempts) AS attempts"),
            F.expr("sum(devices * wins) AS wins"),
        )
    )
    raw_difficulty = np.zeros(LAST_LEVEL + 1)
    for lvl, attempts, wins in levels.collect():
        raw_difficulty[lvl] = np.log((attempts - wins + 1) / (wins + 1))
    win_probs = 1 / (1 + np.exp(_minimise(histories, raw_difficulty, tolerance)))
    return levels.withColumn(
        "win_chance", F.get(F.lit(win_probs), F.col("lvl").cast("int"))
    )
