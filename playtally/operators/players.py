"""Build player records: one per install seen in the event log, aggregated across its devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.days import day_literal
from playtally.functions.text import trim_to_null
from playtally.operators.devices import INACTIVITY_HOURS
from playtally.operators.installs import InstallPeriod
from playtally.operators.window import ExportWindow

# Field names that identify a device or an install. None may appear in published output.
ID_FIELDS = ("af_id", "appsflyer_id", "user_id", "user_pseudo_id")

# Allowlist of player columns that may be published.
PUBLIC_COLUMNS = (
    "install_date",
    "campaign",
    "inactive",
    "playtime_seconds",
    "max_level",
    "main_quest_claims",
    "last_custom_event",
)


def merge_identities(summaries: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``device_summaries`` to one row per trimmed attribution ID and ``by`` columns.

    A player is inactive only if all their devices are. Claims are summed, progress is the maximum
    across devices, and the last event comes from the most recently active device that has one.
    """
    last_event = "if(last_custom_event IS NULL, NULL, struct(last_activity_ts, last_custom_event))"
    return summaries.groupBy(*by, trim_to_null("af_id").alias("af_id")).agg(
        F.expr("bool_and(inactive) AS inactive"),
        F.expr("max(playtime_seconds) AS playtime_seconds"),
        F.expr("max(max_level) AS max_level"),
        F.expr("sum(main_quest_claims) AS main_quest_claims"),
        F.expr(f"max({last_event}).last_custom_event AS last_custom_event"),
        F.expr("max(tutorial_step) AS tutorial_step"),
        F.expr("max(last_activity_ts) AS last_activity_ts"),
    )


def attribute_players(summaries: DataFrame, installs: DataFrame) -> DataFrame:
    """Return one row per install with a device. Devices are merged first, so the join is 1:1."""
    return merge_identities(summaries).join(installs, "af_id")


def anonymize_players(players: DataFrame) -> DataFrame:
    """Select the public columns of each player, sorted by install date and campaign.

    The other columns break ties, so the sort can split even a large cohort across tasks. The ID is
    the last sort key and only orders otherwise identical rows, so row order leaks nothing about it.
    """
    return players.orderBy(*PUBLIC_COLUMNS, "af_id").select(*PUBLIC_COLUMNS)


def churn_meta(
    players: DataFrame,
    installs: DataFrame,
    window: ExportWindow,
    period: InstallPeriod,
    inactivity_hours: int = INACTIVITY_HOURS,
) -> DataFrame:
    """Build churn report metadata: install dates, match coverage, campaigns and run settings."""
    return players.agg(
        F.min("install_date").alias("min_date"),
        F.max("install_date").alias("max_date"),
        F.count("*").alias("matched_players"),
        F.sort_array(F.collect_set("campaign")).alias("campaigns"),
    ).select(
        F.coalesce("min_date", day_literal(period.start)).alias("min_date"),
        F.coalesce("max_date", day_literal(period.end)).alias("max_date"),
        installs.agg(F.count("*")).scalar().alias("af_installs"),
        "matched_players",
        "campaigns",
        F.lit(window.label).cast("string").alias("event_window"),
        F.lit(inactivity_hours).alias("inactivity_hours"),
        F.lit(period.lag_days).alias("lag_days"),
    )
