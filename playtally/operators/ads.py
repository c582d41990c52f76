"""Ad revenue metrics and the request, fill and show funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.days import SECOND, time_bucket, to_utc_date
from playtally.functions.numbers import exact_sums, percent, merge_partial_sums
from playtally.functions.once import with_computed
from playtally.operators.shapes import parse_event_date, densify, rank_top_k
from playtally.operators.skew import TIME_SLICE
from playtally.operators.window import ExportWindow

REWARDED = "REWARDED"
NO_PLACEMENT = "(none)"
FILLED = "success"
CHARTED_AD_TYPES = ("inter", "rewarded")
FUNNEL_STEPS = ("requests", "fills", "shows")


def ad_slots(events: DataFrame) -> DataFrame:
    """Aggregate impressions and exact revenue by ad format ``fmt`` and placement ``pl``."""
    placement = F.coalesce(bags.as_text("ad_placement"), F.lit(NO_PLACEMENT))
    return (
        events.filter(ev.named(ev.IMPRESSION))
        .groupBy(bags.as_text("ad_format").alias("fmt"), placement.alias("pl"))
        .agg(F.count("*").alias("imps"), *exact_sums(bags.as_number("value"), "rev"))
    )


def _revenue_by(slots: DataFrame, group_key: str) -> DataFrame:
    revenue = merge_partial_sums("rev", places=4)
    return slots.groupBy(group_key).agg(
        F.sum("imps").alias("imps"), revenue.alias("rev")
    )


def ad_revenue_by_format(slots: DataFrame) -> DataFrame:
    """Roll up ``ad_slots`` by format. Revenue is null if no impression has an amount."""
    return _revenue_by(slots, "fmt")


def ad_revenue_by_placement(slots: DataFrame, ad_format: str = REWARDED) -> DataFrame:
    """Roll up ``ad_slots`` by placement for the given ad format."""
    return _revenue_by(slots.filter(F.col("fmt") == ad_format), "pl")


def top_placements(placements: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` placements by revenue and add eCPM (revenue per 1,000 impressions)."""
    ranked = rank_top_k(placements, k, F.desc_nulls_last("rev"), F.asc("pl"))
    return ranked.withColumn("ecpm", F.expr("try_divide(1000 * rev, imps)"))


def funnel_events(events: DataFrame) -> DataFrame:
    """Select ad requests, responses and shows with a non-null ``ad_type``, adding ``status``."""
    steps = events.filter(ev.named(ev.AD_REQUEST, ev.AD_RESPONSE, ev.AD_SHOW))
    steps = steps.withColumn(
        "status", F.when(ev.named(ev.AD_RESPONSE), bags.as_text("status"))
    )
    return with_computed(steps, ad_type=bags.as_text("ad_type")).filter(
        "ad_type IS NOT NULL"
    )


def funnel_counts() -> list[Column]:
    """Return step counts for ``funnel_events``. Steps are unpaired, so fills can exceed requests."""
    return [
        ev.count_events_by_name(ev.AD_REQUEST).alias("requests"),
        F.count_if(F.col("status") == FILLED).alias("fills"),
        ev.count_events_by_name(ev.AD_SHOW).alias("shows"),
    ]


def ad_funnel(events: DataFrame) -> DataFrame:
    """Count requests, fills and shows by day and ad type."""
    return parse_event_date(
        funnel_events(events).groupBy("event_date", "ad_type").agg(*funnel_counts())
    )


def ad_fill_rate(
    funnel: DataFrame, ad_types: Sequence[str] = CHARTED_AD_TYPES
) -> DataFrame:
    """Densify ``ad_funnel`` across its dates and ``ad_types``, and add the fill percentage."""
    charted_type = F.when(F.col("ad_type").isin(*ad_types), F.col("ad_type"))
    grid = densify(
        funnel.withColumn("ad_type", charted_type),
        "ad_type",
        FUNNEL_STEPS,
        always=ad_types,
    )
    return grid.withColumn("fill_pct", percent("fills", "requests"))


def ad_response_latency(
    events: DataFrame, window: ExportWindow, max_wait_seconds: int = 60
) -> DataFrame:
    """Compute ad response latency by UTC date, ad type and status.

    Each response is matched to the latest request for the same device and ad type within the
    preceding ``max_wait_seconds``. Matching is partitioned by time bucket, and requests near the
    end of a bucket are replicated into the next, so no task needs all of a device's events.
    """
    max_wait = max_wait_seconds * SECOND
    bucket_width = max(TIME_SLICE, max_wait)
    event_counts = (
        funnel_events(events.filter(window.trusts_time()))
        .filter(ev.named(ev.AD_REQUEST, ev.AD_RESPONSE) & F.isnotnull("user_pseudo_id"))
        .groupBy(
            "user_pseudo_id",
            "ad_type",
            F.col("event_timestamp").alias("ts"),
            ev.named(ev.AD_REQUEST).alias("is_request"),
            "status",
        )
        .agg(F.count("*").alias("copies"))
    )
    last_bucket = time_bucket(f"ts + if(is_request, {max_wait}L, 0)", bucket_width)
    running_window = (
        Window.partitionBy("user_pseudo_id", "ad_type", "slice")
        .orderBy("ts", F.desc("is_request"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    responses = (
        event_counts.withColumn(
            "slice", F.explode(F.sequence(time_bucket("ts", bucket_width), last_bucket))
        )
        .withColumn(
            "wait",
            F.col("ts") - F.expr("max(if(is_request, ts, NULL))").over(running_window),
        )
        .filter("NOT is_request")
        .withColumn("wait", F.expr(f"if(wait <= {max_wait}L, double(wait), NULL)"))
    )
    paired_count_sql = "sum(if(wait IS NULL, 0, copies))"
    return responses.groupBy(to_utc_date("ts").alias("d"), "ad_type", "status").agg(
        F.expr("sum(copies) AS responses"),
        F.expr(f"{paired_count_sql} AS paired"),
        F.expr(
            f"try_divide(sum(wait * copies), {paired_count_sql}) / 1000 AS avg_wait_ms"
        ),
        F.expr("max(wait) / 1000 AS max_wait_ms"),
    )
