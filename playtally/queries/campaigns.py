"""Queries for the campaign, retention and purchase reports on attributed installs."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import campaigns, purchases
from playtally.plans import campaigns as jobs
from playtally.queries.folder import load_game_data, read_table
from playtally.scratch import new_scratch_path


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign report and return lifetime value and retention per campaign."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "campaigns")
    return jobs.refresh_campaigns(data, output_path).read("campaign_report")


def campaign_cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per install for each campaign and install date."""
    data = load_game_data(spark, data_dir)
    return campaigns.campaign_cohort_ltv(data.install_days, data.window)


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ad spend report and return each campaign's cost, ROAS and payback day."""
    data = load_game_data(spark, data_dir)
    spend_df = read_table(spark, data_dir, "campaign_spend")
    return jobs.refresh_roas(data, spend_df, new_scratch_path(spark, "roas")).read(
        "campaign_roas"
    )


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retention report and return retention by install date and day offset."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "retention")
    return jobs.refresh_retention(data, output_path).read("retention_report")


def retention_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention pooled over mature install cohorts, per country and campaign filter."""
    data = load_game_data(spark, data_dir)
    return campaigns.retention_pooled(
        campaigns.retention_grid(data.install_days, data.window)
    )


def iap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purchase report and return revenue per install and per payer by filter."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "iap")
    return jobs.refresh_iap(data, output_path).read("iap_report")


def purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the anonymized purchases of matched installs, with sequence numbers."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "purchases")
    return jobs.refresh_purchase_extract(data, output_path)


def purchase_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers and value for the first three purchases, per country and campaign filter."""
    data = load_game_data(spark, data_dir)
    data.keep("attributed")
    first_purchases_df = purchases.first_purchases(
        data.events, data.attributed, data.matched
    )
    return purchases.purchase_ladder(first_purchases_df)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of revenue generated by the highest-revenue installs."""
    return purchases.revenue_concentration(load_game_data(spark, data_dir).matched)
