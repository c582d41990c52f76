"""Behavioural user segmentation with k-means.

Users with identical feature counts are collapsed into one weighted point, which shrinks the input
of every pass by orders of magnitude. MLlib's k-means ignores weights when initialising centroids,
and rare payers are such extreme outliers that a single start often reaches a poor local optimum.
Several weighted k-means++ starts therefore share each pass, and the best is run to convergence.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions import events as ev
from playtally.functions.numbers import hash_uniform
from playtally.operators.activity import active_days, user_days
from playtally.scratch import checkpointed

FEATURES = ("active_days", "sessions", "wins", "impressions", "purchases")

_SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)
_NUM_STARTS = 12
_TRIAL_PASSES = 6
_CONVERGENCE_TOLERANCE = 1e-3


def user_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate each user's dated events into the ``FEATURES`` counts."""
    activity = active_days(
        user_days(events, wins=ev.count_events_by_name(ev.LEVEL_WIN))
    )
    totals = (F.sum(name).alias(name) for name in FEATURES)
    return activity.withColumn("active_days", F.lit(1)).groupBy("user_id").agg(*totals)


def _standardise_features(users: DataFrame) -> tuple[int, dict[str, Column]]:
    """Return the user count and the z-score of ``ln(1 + count)`` for each feature."""
    stat_exprs = (
        F.expr(f"struct(avg(log1p({x})), stddev_pop(log1p({x})), min({x}) < max({x}))")
        for x in FEATURES
    )
    num_users, *stats = users.agg(F.count("*"), *stat_exprs).first()
    return num_users, {
        scaled_name: F.expr(
            f"(log1p({name}) - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        )
        for scaled_name, name, (mean, stddev, has_variance) in zip(
            _SCALED_FEATURES, FEATURES, stats
        )
    }


def _assign_clusters(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> DataFrame:
    """Return the 1-based ``nearest`` centroid and squared ``distance`` per point and ``start``.

    The centroids are passed as a single literal so that every pass reuses the same generated code.
    """
    centroids_json = F.lit(
        json.dumps([centroids.tolist() for centroids in centroid_sets])
    )
    distance_exprs = (
        " + ".join(
            f"pow({feature} - get(centres, {cluster})[{i}], 2)"
            for i, feature in enumerate(_SCALED_FEATURES)
        )
        for cluster in range(max(1, *map(len, centroid_sets)))
    )
    exploded_sets = F.posexplode(
        F.from_json(centroids_json, "array<array<array<double>>>")
    )
    return (
        points.select("*", exploded_sets.alias("start", "centres"))
        .withColumn("distances", F.expr(f"array({', '.join(distance_exprs)})"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("nearest", F.expr("int(array_position(distances, distance))"))
    )


def _init_centroids(points: DataFrame, k: int) -> list[np.ndarray]:
    """Sample up to ``k`` centroids per start by weight times squared distance (k-means++)."""
    centroid_sets = [np.empty((0, len(_SCALED_FEATURES)))] * _NUM_STARTS
    for i in range(k):
        weight = F.col("users") * F.coalesce("distance", F.lit(1.0))
        sampling_key = F.try_divide(
            -F.log(hash_uniform(F.lit(i), "start", *FEATURES)), weight
        )
        sampled = F.min_by(F.array(*_SCALED_FEATURES), sampling_key).alias("centre")
        for start, centroid in (
            _assign_clusters(points, centroid_sets)
            .groupBy("start")
            .agg(sampled)
            .dropna()
            .collect()
        ):
            centroid_sets[start] = np.vstack([centroid_sets[start], centroid])
    return centroid_sets


def _run_lloyd_iteration(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> list[list[Row]]:
    """Assign points and return each start's cluster statistics, sorted by descending size."""
    means = ", ".join(
        f"sum(users * {feature}) / sum(users)" for feature in _SCALED_FEATURES
    )
    clusters = (
        _assign_clusters(points, centroid_sets)
        .groupBy("start", "nearest")
        .agg(
            F.expr("sum(users) AS users"),
            F.expr("sum(users * distance) AS cost"),
            F.expr(f"array({means}) AS mean"),
            F.expr(
                f"max(struct(distance, array({', '.join(_SCALED_FEATURES)}) AS point)) AS farthest"
            ),
        )
        .collect()
    )
    clusters.sort(key=lambda cluster: (-cluster.users, cluster.nearest))
    return [
        [row for row in clusters if row.start == start]
        for start in range(len(centroid_sets))
    ]


def _update_centroids(clusters: list[Row], k: int) -> np.ndarray:
    """Return the cluster means, reseeding an empty cluster with the farthest point."""
    reseeded = (
        [max(cluster.farthest for cluster in clusters).point]
        if len(clusters) < k
        else []
    )
    return np.array([cluster.mean for cluster in clusters] + reseeded)


def _fit_centroids(points: DataFrame, k: int, max_passes: int) -> np.ndarray:
    """Return the converged centroids of the lowest-cost start, by descending cluster size."""
    centroid_sets = _init_centroids(points, k)
    k = len(centroid_sets[0])
    for _ in range(_TRIAL_PASSES):
        cluster_sets = _run_lloyd_iteration(points, centroid_sets)
        centroid_sets = [_update_centroids(clusters, k) for clusters in cluster_sets]
    # Treat costs that differ only by floating-point summation order as tied; pick the first start.
    costs = np.array(
        [sum(cluster.cost for cluster in clusters) for clusters in cluster_sets]
    )
    centroids = centroid_sets[np.isclose(costs, costs.min(), rtol=1e-9).argmax()]
    for _ in range(max_passes):
        (clusters,) = _run_lloyd_iteration(points, [centroids])
        previous = centroids[[row.nearest - 1 for row in clusters]]
        centroids = _update_centroids(clusters, k)
        if (
            len(previous) == k
            and np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE
        ):
            return previous
    raise PlaytallyError(f"The segments did not settle in {max_passes} passes.")


def player_segments(
    behaviour: DataFrame, k: int = 5, max_passes: int = 1000
) -> DataFrame:
    """Add a ``segment`` from 1 to ``k`` to ``user_behaviour``, numbered by descending size."""
    users = checkpointed(behaviour)
    num_users, scaled_features = _standardise_features(users)
    if not num_users:
        return users.withColumn("segment", F.lit(1))
    points = users.groupBy(*FEATURES).agg(F.count("*").alias("users"))
    centroids = _fit_centroids(
        checkpointed(points.withColumns(scaled_features)), k, max_passes
    )
    assigned = _assign_clusters(users.withColumns(scaled_features), [centroids])
    return assigned.selectExpr(*users.columns, "nearest AS segment")
