"""Data quality checks and metric reconciliation reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.days import parse_compact_date
from playtally.functions.text import trim_to_null
from playtally.operators.activity import merge_user_days
from playtally.operators.engagement import DAILY_MEASURES, daily_kpis
from playtally.operators.installs import ORGANIC_LABEL
from playtally.operators.retention import with_cohorts
from playtally.operators.shapes import sum_by_keys, parse_event_date
from playtally.operators.window import ExportWindow


def event_fingerprint(events: DataFrame) -> Column:
    """Hash every column except ``shard`` to identify duplicate deliveries of an event."""
    return ev.fingerprint([name for name in events.columns if name != "shard"])


def shard_stats(events: DataFrame) -> DataFrame:
    """Compute row, user and parameter counts and raw timestamp range per shard and event name."""
    return events.groupBy("shard", "event_name").agg(
        F.expr("count(*) AS events"),
        F.expr("count(DISTINCT user_pseudo_id) AS users"),
        F.expr("zeroifnull(sum(array_size(event_params.key))) AS param_entries"),
        F.expr("min(event_timestamp) AS min_ts"),
        F.expr("max(event_timestamp) AS max_ts"),
    )


def event_quality_audit(events: DataFrame, window: ExportWindow) -> DataFrame:
    """Count invalid dates, late arrivals, bad timestamps, null device IDs and duplicates per shard.

    A row can fail several checks. Among duplicates, one row in the earliest shard is the original.
    """
    issue_counts = (
        events.groupBy("shard", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(window.holds_clock()).alias("good_clock"),
            F.count_if(F.isnull("user_pseudo_id")).alias("no_device"),
        )
        .withColumn("d", parse_compact_date("event_date"))
        .selectExpr(
            "shard",
            "events",
            "if(d IS NULL, events, 0) AS undated",
            "if(d IS NOT NULL AND event_date < shard, events, 0) AS late",
            "events - good_clock AS bad_clock",
            "no_device",
        )
    )
    deduped = (
        events.select(event_fingerprint(events).alias("identity"), "shard")
        .groupBy("identity")
        .agg(F.min("shard").alias("shard"))
        .selectExpr("shard", "1L AS originals")
    )
    count_cols = issue_counts.columns[1:]
    return sum_by_keys(
        [issue_counts, deduped], ["shard"], [*count_cols, "originals"]
    ).selectExpr("shard", *count_cols, "events - originals AS repeats")


def telemetry_coverage_by_build(events: DataFrame) -> DataFrame:
    """Count users sending each telemetry signal and purchases with an amount, per build."""
    user_conditions = {
        "with_af_id": ev.attribution_id() != "",
        "with_player_id": bags.as_text("player_id", bags.PROPERTIES) != "",
        "with_online_time": ev.online_time().isNotNull(),
        "with_tutorial": ev.named(ev.TUTORIAL_STEP),
    }
    event_conditions = {
        "purchases": ev.named(ev.PURCHASE),
        "valued_purchases": ev.named(ev.PURCHASE) & ev.purchase_amount().isNotNull(),
    }
    measures = {**user_conditions, **event_conditions}
    return (
        events.groupBy("app_info.version", "user_pseudo_id")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in measures.items())
        )
        .groupBy(ev.build_number("version").alias("v"), "user_pseudo_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .groupBy("v")
        .agg(
            F.expr("count(user_pseudo_id) AS users"),
            *(
                F.expr(f"count(if({name} > 0, user_pseudo_id, NULL)) AS {name}")
                for name in user_conditions
            ),
            *(F.expr(f"sum({name}) AS {name}") for name in event_conditions),
        )
    )


def impression_log_reconciliation(events: DataFrame) -> DataFrame:
    """Compare each of the three ad impression logs with the canonical one, per day.

    Ratios near 1 confirm that the logs record the same impressions and must not be summed.
    """
    log_indices = range(len(ev.IMPRESSION_EVENTS))
    impressions = events.filter(ev.named(*ev.IMPRESSION_EVENTS)).select(
        "event_date",
        "user_pseudo_id",
        "event_name",
        bags.as_number("value").alias("value"),
    )
    per_viewer = impressions.groupBy("event_date", "user_pseudo_id").agg(
        *(
            ev.count_events_by_name(ev.IMPRESSION_EVENTS[i]).alias(f"imps_{i}")
            for i in log_indices
        ),
        *(
            F.sum(F.when(ev.named(ev.IMPRESSION_EVENTS[i]), F.col("value"))).alias(
                f"rev_{i}"
            )
            for i in log_indices
        ),
    )
    log_exprs = (
        f"struct('{ev.IMPRESSION_EVENTS[i]}' AS event_name, sum(imps_{i}) AS imps, "
        f"count(if(imps_{i} > 0, user_pseudo_id, NULL)) AS viewers, "
        f"zeroifnull(sum(rev_{i})) AS rev, "
        f"count(if(imps_{i} > 0 AND imps_0 = 0, user_pseudo_id, NULL)) AS viewers_not_in_max)"
        for i in log_indices
    )
    per_day = per_viewer.groupBy("event_date").agg(
        F.array(*map(F.expr, log_exprs)).alias("logs")
    )
    return (
        parse_event_date(per_day)
        .selectExpr("d", "inline(logs)", "logs[0] AS counted")
        .withColumn("imps_ratio", F.try_divide("imps", "counted.imps"))
        .withColumn("rev_ratio", F.try_divide("rev", "counted.rev"))
        .drop("counted")
    )


def _devices_per_id(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy(trim_to_null("af_id").alias("af_id")).agg(
        F.count("*").alias("devices"), F.sum("events").alias("events")
    )


def attribution_coverage(rollup: DataFrame, installs: DataFrame) -> DataFrame:
    """Count matched and unmatched records between ``device_rollup`` and installs, per campaign.

    The status is ``matched``, ``install_only``, ``unknown_id`` or ``no_id``.
    """
    status = F.expr(
        "CASE WHEN af_id IS NULL THEN 'no_id' WHEN campaign IS NULL THEN 'unknown_id' "
        "WHEN devices IS NULL THEN 'install_only' ELSE 'matched' END AS status"
    )
    return (
        _devices_per_id(rollup)
        .join(installs, "af_id", "full")
        .groupBy(status, "campaign")
        .agg(
            F.expr("count(install_date) AS installs"),
            F.expr("zeroifnull(sum(devices)) AS devices"),
            F.expr("zeroifnull(sum(events)) AS events"),
        )
    )


def install_count_reconciliation(
    first_opens: DataFrame,
    date_spine: DataFrame,
    rollup: DataFrame,
    installs: DataFrame,
) -> DataFrame:
    """Reconcile daily install counts across three definitions.

    These are users with a first open that day, users whose earliest first open is that day, and
    installs in the attribution reports. ``first_opens`` is the user-day summary of first opens.
    ``date_spine`` lists the dates ``d`` to include even if they have no installs.
    """
    logged_installs = with_cohorts(first_opens).selectExpr(
        "d", "1L AS first_open_users", "bigint(dd = 0) AS cohort_users"
    )
    reported_installs = installs.join(
        _devices_per_id(rollup), "af_id", "left"
    ).selectExpr(
        "install_date AS d",
        "1L AS reported_installs",
        f"bigint(campaign = '{ORGANIC_LABEL}') AS organic",
        "bigint(devices IS NOT NULL) AS matched",
    )
    measures = [*logged_installs.columns[1:], *reported_installs.columns[1:]]
    return sum_by_keys(
        [logged_installs, reported_installs, date_spine], ["d"], measures
    ).selectExpr(
        "d",
        "first_open_users",
        "cohort_users",
        "first_open_users - cohort_users AS repeat_users",
        "reported_installs",
        "organic",
        "matched",
        "reported_installs - cohort_users AS gap",
    )


def kpi_restatement(activity: DataFrame, latest_shard: Column) -> DataFrame:
    """Compare each daily KPI before and after ``latest_shard`` was loaded.

    ``activity`` is split by ``shard``, so both snapshots come from one pass over the log. Changes
    are expected on the day flagged ``was_partial``; other changes come from late-arriving rows.
    """
    snapshots = (
        activity.withColumn("known_before", F.col("shard") < latest_shard)
        .withColumn(
            "is_old",
            F.expr("explode(if(known_before, array(true, false), array(false)))"),
        )
        .transform(merge_user_days, ["is_old"])
    )
    comparison_exprs = (
        f"struct('{name}' AS measure, max(if(is_old, double({name}), NULL)) AS old_value, "
        f"max(if(is_old, NULL, double({name}))) AS new_value)"
        for name in DAILY_MEASURES
    )
    return (
        daily_kpis(snapshots, ["is_old"])
        .groupBy("d")
        .agg(
            F.bool_or("is_old").alias("existed"),
            F.array(*map(F.expr, comparison_exprs)).alias("pairs"),
        )
        .filter("existed")
        .selectExpr("d", "pairs", "d = max(d) OVER () AS was_partial")
        .selectExpr("d", "inline(pairs)", "was_partial")
        .selectExpr(
            "d",
            "measure",
            "old_value",
            "new_value",
            "NOT old_value <=> new_value AS changed",
            "was_partial",
        )
    )
