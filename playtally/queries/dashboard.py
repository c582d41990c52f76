"""Queries for the KPI dashboard: engagement, retention, ads, products, levels and countries."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import change_drivers, change_points
from playtally.operators import (
    activity,
    ads,
    engagement,
    frequency,
    levels,
    purchases,
    retention,
)
from playtally.operators.activity import user_days
from playtally.plans import audiences, economy, figures, kpi
from playtally.queries.folder import load_game_data, read_table
from playtally.scratch import new_scratch_path


def kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's ten JSON tables and return their control totals."""
    data = load_game_data(spark, data_dir)
    return kpi.compute_control_totals(
        kpi.refresh_kpi(data, new_scratch_path(spark, "kpi")), data.window
    )


def derived_figures_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI and churn reports with their derived metrics and return control totals."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "figures")
    filters_df = read_table(spark, data_dir, "churn_filters")
    figures.refresh_with_figures(data, filters_df, output_path, require_claims=False)
    return figures.compute_figure_totals(spark, output_path)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users, new users, sessions, revenue, impressions and payers per day."""
    return engagement.daily_kpis(load_game_data(spark, data_dir).activity)


def daily_arpdau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per daily active user (ARPDAU) for each day."""
    return engagement.daily_arpdau(daily_kpis(spark, data_dir))


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total installs and revenue, plus metrics for the peak day and last complete day."""
    return engagement.kpi_headline(daily_kpis(spark, data_dir))


def dau_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users per app version."""
    return engagement.dau_by_version(
        user_days(load_game_data(spark, data_dir).events, by=["v"])
    )


def folded_version_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users per major app version, grouping the minor ones into one series."""
    return engagement.dau_by_major_version(
        user_days(load_game_data(spark, data_dir).events, by=["v"])
    )


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and revenue per country."""
    return engagement.country_stats(
        user_days(load_game_data(spark, data_dir).events, by=["country"])
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 countries by user count."""
    return engagement.top_countries(country_stats(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, sessions and revenue for every combination of day, country and app version."""
    return engagement.kpi_cube(
        user_days(load_game_data(spark, data_dir).events, by=["country", "v"])
    )


def kpi_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily users and revenue into stable periods, overall and by country and app version."""
    return change_points.kpi_change_points(kpi_cube(spark, data_dir))


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the countries and app versions that drive each change point in the overall KPIs."""
    return change_drivers.kpi_change_drivers(kpi_cube(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user sets for each day and campaign and return their pairwise overlap counts."""
    data = load_game_data(spark, data_dir)
    state_path = new_scratch_path(spark, "audiences")
    audiences.update_user_sets(data.events, data.installs, state_path)
    return audiences.compute_stored_overlap(spark, state_path)


def play_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily user sets and count users' active days over the last 28 days."""
    data = load_game_data(spark, data_dir)
    state_path = new_scratch_path(spark, "audiences")
    audiences.update_user_sets(data.events, data.installs, state_path)
    return frequency.play_frequency(audiences.read_user_sets(spark, state_path))


def currency_economy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the currency report and return daily flows, supply and balances."""
    state_path = new_scratch_path(spark, "balances")
    output_path = new_scratch_path(spark, "economy")
    report = economy.refresh_economy(
        load_game_data(spark, data_dir).events, state_path, output_path
    )
    return report.read(economy.DAILY_TABLE)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts for every calendar day."""
    data = load_game_data(spark, data_dir)
    return engagement.rolling_active_users(data.activity, data.window)


def daily_user_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, lapsed and reactivated users for every calendar day."""
    data = load_game_data(spark, data_dir)
    return engagement.daily_user_flows(data.activity, data.window)


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and day with at least one event."""
    active_days_df = activity.active_days(load_game_data(spark, data_dir).activity)
    return active_days_df.selectExpr("user_id AS u", "d AS ad")


def install_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each user's earliest first-open event."""
    return retention.install_cohorts(load_game_data(spark, data_dir).first_opens)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active days with their cohort and day offset."""
    return load_game_data(spark, data_dir).cohort_days


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day 1, 3, 7 and 14 retention for each first-open cohort."""
    return retention.cohort_retention(cohort_activity(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention across all cohorts for days 0 to 20."""
    data = load_game_data(spark, data_dir)
    return retention.retention_curve(data.cohort_days, data.window)


def mature_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for large cohorts, with nulls for days that are not yet complete."""
    data = load_game_data(spark, data_dir)
    return retention.mature_cohort_table(
        retention.cohort_retention(data.cohort_days), data.window
    )


def weighted_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall weighted retention across large, mature cohorts."""
    return retention.weighted_retention(mature_cohort_table(spark, data_dir))


def retention_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by app version at first open."""
    data = load_game_data(spark, data_dir)
    return retention.retention_by_build(data.events, data.window)


def ad_revenue_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions and revenue per ad format."""
    return ads.ad_revenue_by_format(
        ads.ad_slots(load_game_data(spark, data_dir).events)
    )


def ad_revenue_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions and revenue per rewarded ad placement."""
    return ads.ad_revenue_by_placement(
        ads.ad_slots(load_game_data(spark, data_dir).events)
    )


def top_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 rewarded ad placements by revenue."""
    return ads.top_placements(ad_revenue_by_placement(spark, data_dir))


def ad_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad requests, fills and shows per day and ad type."""
    return ads.ad_funnel(load_game_data(spark, data_dir).events)


def ad_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fill rate of interstitial and rewarded ads."""
    return ads.ad_fill_rate(ad_funnel(spark, data_dir))


def ad_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad request-to-response latency per day, ad type and outcome."""
    data = load_game_data(spark, data_dir)
    return ads.ad_response_latency(data.events, data.window)


def iap_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, buyers and revenue per store product."""
    return purchases.iap_by_product(load_game_data(spark, data_dir).events)


def unreported_iap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily unreported revenue from purchases with a missing amount."""
    return purchases.unreported_revenue(load_game_data(spark, data_dir).events)


def level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starters, wins, losses and time to win for levels 1 to 60."""
    return levels.level_stats(load_game_data(spark, data_dir).events)


def level_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss rate for levels 2 to 60."""
    return levels.level_difficulty(level_stats(spark, data_dir))
