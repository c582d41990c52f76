"""Attribute devices and their events to installs.

A device and all its dated events are attributed to the install of its latest attribution ID,
regardless of the ID on each event. The log is aggregated to device-days in one pass and IDs are
resolved at that grain, which avoids an event-level join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.days import parse_compact_date
from playtally.functions.once import with_computed
from playtally.functions.text import trim_to_null
from playtally.operators.window import ExportWindow

UNKNOWN_COUNTRY = "(unknown)"

_DAY_MEASURES = (
    "events",
    "sessions",
    "impressions",
    "purchases",
    "iap_revenue",
    "ad_revenue",
)


def attributed_days(events: DataFrame, window: ExportWindow) -> DataFrame:
    """Return the device-days of all devices with an attribution ID, with the trimmed ``af_id``.

    ``place`` is the day's earliest event with a country, and ``devices`` is 1 on exactly one row
    per device. Undated events are used only to resolve the ID, so their measures are null.
    """
    location = F.expr(
        "if(geo.country IS NULL, NULL, "
        "struct(event_timestamp IS NULL AS untimed, event_timestamp, geo.country AS country))"
    )
    # max() over structs forces a sort-based aggregate, so drop the key-value arrays first.
    facts = events.filter("user_pseudo_id IS NOT NULL").select(
        F.expr("user_pseudo_id AS user_id"),
        "event_date",
        "event_name",
        F.when(window.trusts_time(), ev.attribution_id()).alias("af_id"),
        "event_timestamp",
        location.alias("place"),
        ev.iap_revenue().alias("iap_revenue"),
        ev.ad_revenue().alias("ad_revenue"),
    )
    daily_totals = facts.groupBy("user_id", "event_date").agg(
        F.max(ev.with_event_time("af_id")).alias("latest_id"),
        F.expr("min(place) AS place"),
        F.expr("count(*) AS events"),
        ev.count_events_by_name(ev.SESSION_START).alias("sessions"),
        ev.count_events_by_name(ev.IMPRESSION).alias("impressions"),
        ev.count_events_by_name(ev.PURCHASE).alias("purchases"),
        F.expr("sum(iap_revenue) AS iap_revenue"),
        F.expr("sum(ad_revenue) AS ad_revenue"),
    )
    device_days = with_computed(daily_totals, d=parse_compact_date("event_date"))
    device_window = Window.partitionBy("user_id")
    return device_days.select(
        "user_id",
        trim_to_null(F.max("latest_id").over(device_window)["value"]).alias("af_id"),
        "d",
        (F.row_number().over(device_window.orderBy("d")) == 1)
        .cast("long")
        .alias("devices"),
        F.expr("if(d IS NULL OR place IS NULL, NULL, struct(d, place.*)) AS place"),
        *(F.expr(f"if(d IS NULL, NULL, {name}) AS {name}") for name in _DAY_MEASURES),
    ).filter("af_id IS NOT NULL")


def _total_aggregates() -> list[Column]:
    sums = (
        F.expr(f"zeroifnull(sum({name})) AS {name}")
        for name in ("devices", *_DAY_MEASURES)
    )
    return [F.expr("min(place) AS place"), *sums]


def _country_or_unknown(location: Column) -> Column:
    return F.coalesce(location["country"], F.lit(UNKNOWN_COUNTRY)).alias("country")


def matched_installs(device_days: DataFrame, installs: DataFrame) -> DataFrame:
    """Return the first country, lifetime counts and revenue of each install with a device."""
    return (
        device_days.groupBy("af_id")
        .agg(*_total_aggregates())
        .join(installs, "af_id")
        .select(
            *installs.columns,
            _country_or_unknown(F.col("place")),
            "devices",
            *_DAY_MEASURES,
        )
    )


def install_days(device_days: DataFrame, installs: DataFrame) -> DataFrame:
    """Return the ``matched_installs`` measures by ``age``, in days since the install date.

    ``installs`` is 1 on exactly one row per install, so its sum is the install count. Undated
    events produce a row with a null age and no measures. Devices are aggregated per day first, so
    an install has at most one row per date.
    """
    install_window = Window.partitionBy("af_id")
    return (
        device_days.groupBy("af_id", "d")
        .agg(*_total_aggregates())
        .join(installs, "af_id")
        .select(
            *installs.columns,
            _country_or_unknown(F.min("place").over(install_window)),
            (F.row_number().over(install_window.orderBy("d")) == 1)
            .cast("long")
            .alias("installs"),
            F.expr("datediff(d, install_date) AS age"),
            *_DAY_MEASURES,
        )
    )
