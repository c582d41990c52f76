"""Event name constants and column expressions for the event log."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions.numbers import finite_sql
from playtally.functions.text import sql_literal

FIRST_OPEN = "first_open"
SESSION_START = "session_start"
ENGAGEMENT = "user_engagement"
APP_REMOVE = "app_remove"
PURCHASE = "in_app_purchase"
EARN = "earn"
SPEND = "spend"
TUTORIAL_STEP = "tutorial_step"
LEVEL_START = "level_start"
LEVEL_WIN = "level_win"
LEVEL_LOSE = "level_lose"
AD_REQUEST = "ad_request"
AD_RESPONSE = "ad_request_status"
AD_SHOW = "ad_show"

# Each impression is logged under three names. Only the first is used for counts and revenue.
IMPRESSION = "ad_impression_MAX"
IMPRESSION_EVENTS = (IMPRESSION, "ad_impression", "ad_impression_rocket")

# Names and name prefix of the events that the analytics SDK collects automatically.
AUTOMATIC_PREFIX = "firebase_"
AUTOMATIC_EVENTS = (
    "app_clear_data",
    "app_exception",
    "app_remove",
    "app_store_refund",
    "app_store_subscription_cancel",
    "app_store_subscription_convert",
    "app_store_subscription_renew",
    "app_update",
    "dynamic_link_app_open",
    "dynamic_link_first_open",
    "error",
    "first_open",
    "first_visit",
    "notification_dismiss",
    "notification_foreground",
    "notification_open",
    "notification_receive",
    "os_update",
    "screen_view",
    "session_start",
    "user_engagement",
)


def named(*names: str) -> Column:
    """Return whether ``event_name`` exactly matches one of ``names``, or null if it is null."""
    return F.expr(f"event_name IN ({', '.join(map(sql_literal, names))})")


def count_events_by_name(*names: str) -> Column:
    """Return an aggregate that counts the events whose name is in ``names``."""
    return F.count_if(named(*names))


def is_custom(
    automatic_events: Sequence[str] = AUTOMATIC_EVENTS, prefix: str = AUTOMATIC_PREFIX
) -> Column:
    """Return whether the event is game-defined. Purchases and impressions count as custom."""
    is_automatic = named(*automatic_events) | F.startswith("event_name", F.lit(prefix))
    return F.coalesce(~is_automatic, F.lit(False))


def attribution_id() -> Column:
    """Return the device's raw AppsFlyer ID, the join key to the install reports."""
    return bags.as_text("appsflyer_id", bags.PROPERTIES)


def online_time() -> Column:
    """Return the cumulative playtime in seconds, as reported by the device."""
    return bags.as_loose("online_time", bags.PROPERTIES)


def build_number(version_col: str = "app_info.version") -> Column:
    """Parse the app version as an integer, returning null for values like ``1.2.3`` or ``17.0``."""
    return F.expr(
        rf"CASE WHEN {version_col} RLIKE r'\A *+[+-]?[0-9]++ *+\z' "
        f"THEN try_cast({version_col} AS BIGINT) END"
    )


def purchase_amount() -> Column:
    """Return the event's amount in USD, or null if it is missing or non-finite."""
    return F.expr(finite_sql("event_value_in_usd"))


def iap_revenue() -> Column:
    """Return the amount for purchase events (null if missing), and 0 for all other events."""
    return F.when(named(PURCHASE), purchase_amount()).otherwise(0.0)


def ad_revenue() -> Column:
    """Return the value for impression events (null if missing), and 0 for all other events."""
    return F.when(named(IMPRESSION), bags.as_number("value")).otherwise(0.0)


def revenue() -> Column:
    """Return the event's purchase or ad revenue, with nulls coalesced to 0."""
    return F.coalesce(iap_revenue() + ad_revenue(), F.lit(0.0))


def with_event_time(value: Column | str) -> Column:
    """Return a struct of the event timestamp and ``value``, or null if ``value`` is null.

    Aggregating with ``max`` gives the latest non-null value, with ties broken by the largest value.
    Partial aggregates can be merged with another ``max``; the result is in the ``value`` field.
    """
    timestamped_value = F.named_struct(
        F.lit("at"), "event_timestamp", F.lit("value"), value
    )
    return F.when(F.isnotnull(value), timestamped_value)


def fingerprint(columns: list[str]) -> Column:
    """Return a SHA-256 row hash that matches exactly when two rows are equal in ``columns``.

    Comparing hashes shuffles 32 bytes per row instead of both key/value arrays. Rows are
    serialized to JSON first because Spark's built-in hashes skip nulls, so a number in the float
    field would collide with the same number in the double field.
    """
    row_json = F.to_json(F.struct(*columns))
    # Normalize -0.0 to 0.0, since they compare equal but serialize differently.
    normalized_json = F.regexp_replace(
        row_json, r'":-0\.0(?<!\\":-0\.0)(?=[,}])', '":0.0'
    )
    canonical_json = F.when(row_json.contains(":-0.0"), normalized_json).otherwise(
        row_json
    )
    return F.unhex(F.sha2(canonical_json, 256))
