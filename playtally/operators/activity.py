"""User-day aggregates that serve as the base for all engagement and retention metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.days import parse_compact_date
from playtally.functions.numbers import exact_sums
from playtally.functions.once import with_computed

MEASURES = (
    "events",
    "first_opens",
    "sessions",
    "impressions",
    "purchases",
    "iaa_rev",
    "iaa_rev_excess",
    "iap_rev",
    "iap_rev_excess",
    "revenue",
)

_DIMENSIONS = {"shard": "shard", "country": "geo.country", "v": "app_info.version"}


def user_days(
    events: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate batch or streaming ``events`` by ``user_id`` and date ``d``.

    Each event contributes to exactly one row. Events without a device ID get a null ``user_id``,
    and events without a valid date get a null ``d``. ``iaa_rev`` and ``iap_rev`` use
    ``exact_sums``, ``revenue`` is their total as a double, and ``extra_aggs`` adds custom
    aggregates. Catalyst prunes unused measures along with their source columns.

    The grain is one row per valid date and user, unless ``by`` adds ``shard``, ``country`` or
    build ``v``; ``merge_user_days`` rolls these dimensions back up. Partial aggregation limits
    skew by reducing a high-volume device to one row per task and day before the shuffle.
    """
    group_keys = ["event_date", "user_pseudo_id", *(_DIMENSIONS[name] for name in by)]
    ad_revenue = ev.ad_revenue()
    iap_revenue = ev.iap_revenue()
    aggregated = events.groupBy(*group_keys).agg(
        F.count("*").alias("events"),
        ev.count_events_by_name(ev.FIRST_OPEN).alias("first_opens"),
        ev.count_events_by_name(ev.SESSION_START).alias("sessions"),
        ev.count_events_by_name(ev.IMPRESSION).alias("impressions"),
        ev.count_events_by_name(ev.PURCHASE).alias("purchases"),
        *exact_sums(ad_revenue, "iaa_rev"),
        *exact_sums(iap_revenue, "iap_rev"),
        F.zeroifnull(F.sum(ad_revenue + iap_revenue)).alias("revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    build_cols = {"v": ev.build_number("version")} if "v" in by else {}
    return with_computed(
        aggregated, d=parse_compact_date("event_date"), **build_cols
    ).selectExpr("d", "user_pseudo_id AS user_id", *by, *MEASURES, *extra_aggs)


def merge_user_days(split: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up a finer-grained summary to one row per day, user and ``by`` columns."""
    sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in MEASURES)
    return split.groupBy("d", "user_id", *by).agg(*sum_exprs)


def active_days(activity: DataFrame) -> DataFrame:
    """Filter to user-days with a non-null user and date. Any event counts as activity."""
    return activity.filter("user_id IS NOT NULL AND d IS NOT NULL")
