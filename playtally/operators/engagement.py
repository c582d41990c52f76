"""Daily users, sessions and revenue, and the dashboard metrics derived from them.

The ``activity`` parameter is always a summary produced by ``activity.user_days``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import exact, sum_amounts, merge_partial_sums
from playtally.operators.activity import active_days
from playtally.operators.shapes import sum_by_keys, densify, rank_top_k
from playtally.operators.window import ExportWindow

DAILY_MEASURES = (
    "dau",
    "new_users",
    "sessions",
    "iaa_rev",
    "iap_rev",
    "impressions",
    "ad_viewers",
    "iap_events",
    "payers",
)

OLDER_BUILDS = "older"
WEEK, FOUR_WEEKS = 7, 28


def daily_kpis(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily users, new users, sessions, ad and purchase revenue, impressions and payers.

    ``activity`` must have one row per day, user and ``by`` columns, which reduces the four exact
    distinct counts to plain counts. Events without a device ID are excluded only from user counts.
    """
    return (
        activity.filter("d IS NOT NULL")
        .groupBy("d", *by)
        .agg(
            F.expr("count(user_id) AS dau"),
            F.expr("count(user_id) FILTER (WHERE first_opens > 0) AS new_users"),
            F.expr("sum(sessions) AS sessions"),
            merge_partial_sums("iaa_rev", places=4).alias("iaa_rev"),
            merge_partial_sums("iap_rev", places=2).alias("iap_rev"),
            F.expr("sum(impressions) AS impressions"),
            F.expr("count(user_id) FILTER (WHERE impressions > 0) AS ad_viewers"),
            F.expr("sum(purchases) AS iap_events"),
            F.expr("count(user_id) FILTER (WHERE purchases > 0) AS payers"),
        )
    )


def _users_by_build(activity: DataFrame) -> DataFrame:
    dated_activity = activity.filter("d IS NOT NULL")
    return dated_activity.groupBy("d", "v").agg(
        F.count_distinct("user_id").alias("users")
    )


def dau_by_version(activity: DataFrame) -> DataFrame:
    """Count DAU per build from activity grouped by ``v``. A user can count in several builds."""
    return _users_by_build(activity).filter("v IS NOT NULL")


def dau_by_major_version(activity: DataFrame, min_volume: int = 500) -> DataFrame:
    """Return a dense grid of DAU per major build, from activity grouped by ``v``.

    Builds with more than ``min_volume`` user-days get a label such as ``v17``. The rest are summed
    under ``older``, which is always present.
    """
    volume = F.sum("users").over(Window.partitionBy("v"))
    label = F.when(volume > min_volume, F.expr("'v' || v")).otherwise(OLDER_BUILDS)
    dau_by_label = (
        _users_by_build(activity)
        .withColumn("label", F.when(F.isnotnull("v"), label))
        .groupBy("d", "label")
        .agg(F.sum("users").alias("users"))
    )
    return densify(dau_by_label, "label", ["users"], always=[OLDER_BUILDS])


def _day_revenue() -> Column:
    iap = F.zeroifnull("iap_rev")
    iaa = F.zeroifnull("iaa_rev")
    return F.coalesce((exact(iap) + exact(iaa)).cast("double"), iap + iaa)


def daily_arpdau(daily_metrics: DataFrame) -> DataFrame:
    """Compute revenue per active user for each ``daily_kpis`` row and flag the partial last day."""
    revenue = _day_revenue()
    return daily_metrics.select(
        "d",
        "dau",
        revenue.alias("revenue"),
        F.try_divide(revenue, "dau").alias("arpdau"),
        F.expr("d = max(d) OVER () AS is_partial"),
    )


def kpi_totals() -> list[Column]:
    """Return install and revenue aggregates over ``daily_kpis``, including the partial last day.

    Installs are the sum of daily new users, so a reinstall on a different day is counted again.
    """
    revenue_cols = {
        "iap_rev": ["iap_rev"],
        "iaa_rev": ["iaa_rev"],
        "total_rev": ["iap_rev", "iaa_rev"],
    }
    return [
        F.expr("zeroifnull(sum(new_users)) AS installs"),
        *(
            F.zeroifnull(sum_amounts(*cols)).alias(name)
            for name, cols in revenue_cols.items()
        ),
    ]


def peak_day() -> list[Column]:
    """Return aggregates over ``daily_kpis`` for the peak DAU day, breaking ties by earliest date."""
    return [
        F.expr("min_by(d, struct(-dau, d)) AS peak_day"),
        F.expr("max(dau) AS peak_dau"),
    ]


def last_full_day() -> list[Column]:
    """Return aggregates for the second-latest day in ``daily_kpis``, as the latest is partial."""
    arpdau = F.try_divide(_day_revenue(), "dau").alias("arpdau")
    day = F.get(
        F.sort_array(F.collect_list(F.struct("d", "dau", arpdau)), asc=False), 1
    )
    return [
        day["d"].alias("last_full_day"),
        day["dau"].alias("last_full_dau"),
        day["arpdau"].alias("last_full_arpdau"),
    ]


def kpi_headline(daily_metrics: DataFrame) -> DataFrame:
    """Return the dashboard's headline KPIs as a single row, even if the input is empty."""
    return daily_metrics.agg(*kpi_totals(), *peak_day(), *last_full_day())


def country_stats(activity: DataFrame) -> DataFrame:
    """Compute users, revenue and revenue per 1,000 users from activity grouped by ``country``.

    Undated events and null countries are included. Users count in every country they appear in.
    """
    return (
        activity.groupBy("country")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.zeroifnull(merge_partial_sums("iap_rev", "iaa_rev", places=2)).alias(
                "rev"
            ),
        )
        .withColumn("rev_per_1k", F.expr("try_divide(1000 * rev, users)"))
    )


def top_countries(countries: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` rows of ``country_stats``, ranked by user count."""
    return rank_top_k(countries, k, F.desc("users"), F.asc_nulls_last("country"))


def kpi_cube(
    activity: DataFrame, dimensions: Sequence[str] = ("d", "country", "v")
) -> DataFrame:
    """Aggregate users, sessions and revenue for every subset of the activity's ``dimensions``.

    ``grain`` lists each row's grouping dimensions, to distinguish null values from rolled-up
    dimensions. User counts are not additive, so they are computed exactly at each grain.
    """
    grouped_dims = (F.when(F.grouping(name) == 0, name) for name in dimensions)
    grain = F.coalesce(
        F.nullif(F.concat_ws(",", *grouped_dims), F.lit("")), F.lit("total")
    )
    grouping_sets = [["user_id"]]
    for name in dimensions:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    measures = ("first_opens", "purchases", "sessions", "revenue")
    return (
        activity.filter("d IS NOT NULL")
        .groupingSets(grouping_sets, "user_id", *dimensions)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .groupBy("grain", *dimensions)
        .agg(
            F.expr("count(user_id) AS users"),
            F.expr("count(user_id) FILTER (WHERE first_opens > 0) AS new_users"),
            F.expr("count(user_id) FILTER (WHERE purchases > 0) AS payers"),
            F.expr("sum(sessions) AS sessions"),
            F.expr("sum(revenue) AS revenue"),
        )
    )


def _days_since_active(activity: DataFrame, horizon: int) -> DataFrame:
    """Count ``users`` by date ``d`` and days ``since`` their last activity.

    Each user counts once per day, for up to ``horizon`` days after an active day. ``gap`` is the
    days between that active day and the previous one: null for the first, capped at ``horizon + 1``.
    Users are pre-aggregated by gap, so the exploded row count does not grow with the user count.
    """
    user_window = Window.partitionBy("user_id").orderBy("d")
    max_gap = F.lit(horizon + 1)
    gap = F.datediff("d", F.lag("d").over(user_window))
    return (
        active_days(activity)
        .select(
            "d",
            F.when(gap.isNotNull(), F.least(gap, max_gap)).alias("gap"),
            F.least(F.datediff(F.lead("d").over(user_window), "d"), max_gap).alias(
                "span"
            ),
        )
        .groupBy("d", "gap", "span")
        .agg(F.count("*").alias("users"))
        .withColumn("since", F.expr("explode(sequence(0, span - 1))"))
        .selectExpr("date_add(d, since) AS d", "since", "gap", "users")
    )


def _count_per_day(
    counts: DataFrame, window: ExportWindow, **conditions: str
) -> DataFrame:
    partial_counts = counts.filter(window.age("d") >= 0).selectExpr(
        "d",
        *(
            f"if({condition}, users, 0) AS {name}"
            for name, condition in conditions.items()
        ),
    )
    return sum_by_keys(
        [partial_counts, window.calendar(counts.sparkSession)], ["d"], list(conditions)
    )


def rolling_active_users(activity: DataFrame, window: ExportWindow) -> DataFrame:
    """Compute exact DAU, WAU, 28-day MAU and stickiness (DAU / MAU) for each calendar day."""
    return _count_per_day(
        _days_since_active(activity, FOUR_WEEKS),
        window,
        dau="since = 0",
        wau=f"since < {WEEK}",
        mau=f"since < {FOUR_WEEKS}",
    ).withColumn("stickiness", F.try_divide("dau", "mau"))


def daily_user_flows(
    activity: DataFrame, window: ExportWindow, live_days: int = 3
) -> DataFrame:
    """Count live, first-seen, returning and lapsed users for each calendar day.

    A user is live for ``live_days`` days starting on any active day. Each day's live count equals
    the previous day's plus ``first_seen`` plus ``returned`` minus ``lapsed``.
    """
    return _count_per_day(
        _days_since_active(activity, live_days),
        window,
        live=f"since < {live_days}",
        first_seen="since = 0 AND gap IS NULL",
        returned=f"since = 0 AND gap > {live_days}",
        lapsed=f"since = {live_days}",
    )
