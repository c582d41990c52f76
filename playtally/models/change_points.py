"""Change point detection for level shifts in daily metrics.

Each series is segmented to minimise the squared deviations from the segment means plus a
per-segment penalty. The search is exact (Auger and Lawrence, "Algorithms for the optimal
identification of segment neighborhoods", 1989). A series has one value per day, so it stays small
regardless of event volume, and the series are distributed across tasks.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.days import day_literal
from playtally.scratch import checkpointed
from playtally.shipping import ship_package

GRAINS = ("d", "d,country", "d,v")
METRICS = ("users", "revenue")
_KEYS = ("grain", "country", "v")

# Relative tolerances for ties in total cost and for floating-point noise from summation order.
_TIE, _NOISE = 1e-9, 1e-13


def _segment_costs(values: np.ndarray) -> np.ndarray:
    """Return the squared error of ``values[start:end]`` at ``[start, end]``; infinite if empty."""
    costs = np.full((len(values) + 1,) * 2, np.inf)
    for start, offset in enumerate(values):
        shifted = values[start:] - offset
        lengths = np.arange(1, len(shifted) + 1)
        costs[start, start + 1 :] = (
            shifted**2
        ).cumsum() - shifted.cumsum() ** 2 / lengths
    return costs


def segment_ends(values: np.ndarray, penalty_factor: float = 1.0) -> list[int]:
    """Return the exclusive end indices of the optimal segmentation of a non-empty series.

    The penalty is ``penalty_factor`` times ln(n) times the mean squared first difference, so the
    result is scale-invariant. Ties are broken by fewest segments, then earliest change points.
    A series that is constant or has any non-finite value yields a single segment.
    """
    scale = np.abs(values).max()
    if not 0 < scale < np.inf or np.ptp(values := values / scale) <= _NOISE:
        return [len(values)]
    penalty = penalty_factor * np.log(len(values)) * np.mean(np.diff(values) ** 2)
    costs = _segment_costs(values) + penalty

    # min_costs[k][start] is the minimum cost of splitting values[start:] into exactly k segments.
    min_costs, cost_bound = [np.append(np.full(len(values), np.inf), 0.0)], np.inf
    while len(min_costs) <= len(values) and len(min_costs) * penalty <= cost_bound:
        min_costs.append((costs + min_costs[-1]).min(axis=1))
        cost_bound = min(cost_bound, min_costs[-1][0] * (1 + _TIE))

    ends = [0]
    for suffix_costs in reversed(
        min_costs[: np.argmax([row[0] <= cost_bound for row in min_costs])]
    ):
        ends.append(int(np.argmax(costs[ends[-1]] + suffix_costs <= cost_bound)))
        cost_bound -= costs[ends[-2], ends[-1]]
    return ends[1:]


def level_segments(
    daily: DataFrame,
    keys: Sequence[str],
    days: Sequence[date],
    penalty_factor: float = 1.0,
) -> DataFrame:
    """Segment each series in ``daily``, which has one ``value`` per ``keys`` and day ``d``.

    Each series is aligned to ``days`` (ascending): missing values are 0 and other days are ignored.
    Returns each segment's ``first_day``, ``last_day``, number of ``days`` and ``mean_value``.
    """
    if penalty_factor <= 0:
        raise ValueError("penalty_factor must be positive")
    ship_package(daily.sparkSession)

    @F.arrow_udf("array<int>")
    def segment_ends_udf(batch: pa.Array) -> pa.Array:
        ends = [segment_ends(row.values.to_numpy(), penalty_factor) for row in batch]
        return pa.array(ends, pa.list_(pa.int32()))

    calendar = F.array(*map(day_literal, days)).cast("array<date>")
    series = (
        daily.filter(F.lit(bool(days)))
        .groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(d, double(value)))) AS known")
        )
        .withColumn(
            "series",
            F.transform(calendar, lambda day: F.zeroifnull(F.col("known")[day])),
        )
        .withColumn("ends", segment_ends_udf("series"))
    )
    start = F.expr("zeroifnull(get(ends, nth - 1))")
    end = F.col("end")
    total = F.aggregate(
        F.slice("series", start + 1, end - start), F.lit(0.0), lambda a, b: a + b
    )
    return series.select("*", F.posexplode("ends").alias("nth", "end")).select(
        *keys,
        calendar[start].alias("first_day"),
        calendar[end - 1].alias("last_day"),
        (end - start).alias("days"),
        (total / (end - start)).alias("mean_value"),
    )


def kpi_series(cube: DataFrame) -> tuple[DataFrame, list[date]]:
    """Unpivot the daily rows of ``engagement.kpi_cube`` into ``metric`` and ``value`` columns.

    Also returns the sorted days, excluding the last, which is partial and would look like a drop.
    """
    metric_cols = (F.col(metric).cast("double") for metric in METRICS)
    daily = checkpointed(
        cube.filter(F.col("grain").isin(*GRAINS)).select(*_KEYS, "d", *metric_cols)
    )
    days = sorted(row.d for row in daily.filter("grain = 'd'").select("d").collect())
    return daily.unpivot([*_KEYS, "d"], list(METRICS), "metric", "value"), days[:-1]


def kpi_change_points(cube: DataFrame, penalty_factor: float = 1.0) -> DataFrame:
    """Return the ``level_segments`` of the ``kpi_series``: overall, per country and per build."""
    series, days = kpi_series(cube)
    return level_segments(series, [*_KEYS, "metric"], days, penalty_factor)
