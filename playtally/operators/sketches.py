"""Approximate metrics from bounded-size sketches, for when shuffling every user is too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.operators.engagement import WEEK
from playtally.operators.levels import level_events
from playtally.operators.shapes import parse_event_date

WIN_TIME_PERCENTILES = (50, 90, 99)


def daily_user_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Count ``events`` and build a HyperLogLog ``sketch`` of users per day and country.

    At the default precision a sketch takes at most 16 KB and has a relative error of about 0.8%.
    """
    # Hash the ID first because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_pseudo_id"), precision)
    return parse_event_date(
        events.filter("user_pseudo_id IS NOT NULL")
        .groupBy("event_date", "geo.country")
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU and WAU per day and country using only ``daily_user_sketches``."""
    return (
        sketches.withColumn("later", F.expr(f"explode(sequence(0, {WEEK - 1}))"))
        .groupBy(F.date_add("d", "later").alias("d"), "country")
        .agg(
            F.expr("sum(events) FILTER (WHERE later = 0) AS events"),
            F.expr("max(hll_sketch_estimate(sketch)) FILTER (WHERE later = 0) AS dau"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS wau"),
        )
        .filter("events IS NOT NULL")
        .withColumn("wau", F.greatest("wau", "dau"))
    )


def approx_win_time_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate win time percentiles per level in seconds, with rank error ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in WIN_TIME_PERCENTILES]
    return (
        level_events(events, ev.LEVEL_WIN)
        .groupBy("lvl")
        .agg(
            F.count("time_play").alias("wins"),
            F.percentile_approx("time_play", quantiles, accuracy).alias("times"),
        )
        .filter("wins > 0")
        .selectExpr(
            "lvl",
            "wins",
            *(f"times[{i}] AS p{p}" for i, p in enumerate(WIN_TIME_PERCENTILES)),
        )
    )


def approx_heavy_devices(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find devices with roughly ``min_share`` or more of a shard's rows and estimate their counts.

    Each task shuffles one frequent-items sketch per shard instead of its device IDs. The sketch
    error is below ``min_share / 8``, so a threshold of ``0.75 * min_share`` finds every heavy
    hitter and reports no device below ``min_share / 2``.
    """
    num_candidates = round(2 / min_share)
    top_k = F.expr(
        f"approx_top_k(user_pseudo_id, {num_candidates}, {20 * num_candidates}) AS top"
    )
    return (
        events.filter("user_pseudo_id IS NOT NULL")
        .groupBy("shard")
        .agg(F.count("*").alias("shard_events"), top_k)
        .selectExpr("shard", "shard_events", "inline(top) AS (user_id, events)")
        .filter(F.col("events") >= F.col("shard_events") * (0.75 * min_share))
        .select("shard", "user_id", "shard_events", "events")
    )
