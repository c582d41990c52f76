"""Queries for install reports and how well they match the devices in the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import identity, installs, quality
from playtally.operators.skew import repartition_if_needed
from playtally.operators.window import get_event_dates
from playtally.plans.attribution import (
    LINKS_TABLE,
    RECOVERED_TABLE,
    infer_attribution,
    recover_campaigns,
)
from playtally.plans.campaigns import refresh_matched_installs
from playtally.plans.installs import load_installs, merge_pulls
from playtally.queries.folder import load_game_data, read_table
from playtally.scratch import new_scratch_path
from playtally.sources.install_csv import parse_install_csv


def install_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid and organic reports into the install table and return it."""
    data = load_game_data(spark, data_dir)
    return load_installs(
        data.install_records, data.period, new_scratch_path(spark, "installs")
    )


def install_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every downloaded CSV report into a common schema."""
    pulls_df = read_table(spark, data_dir, "install_pulls").drop("pulled_at")
    return parse_install_csv(repartition_if_needed(pulls_df, "pull_id"))


def install_pull_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the install table, upsert the organic and then the paid pulls, and return it."""
    data = load_game_data(spark, data_dir)
    state_path = new_scratch_path(spark, "installs")
    pulls_df = read_table(spark, data_dir, "install_pulls")
    is_organic = F.col("report") == installs.ORGANIC
    load_installs(data.install_records, data.period, state_path)
    merge_pulls(pulls_df.filter(is_organic), data.period, state_path)
    return merge_pulls(pulls_df.filter(~is_organic), data.period, state_path)


def install_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's status (kept, replaced or rejected) and the reason."""
    data = load_game_data(spark, data_dir)
    return installs.install_row_audit(data.install_records, data.period)


def matched_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the installs matched to devices, with country, events and revenue."""
    return refresh_matched_installs(
        load_game_data(spark, data_dir), new_scratch_path(spark, "matched")
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matched and unmatched installs and devices."""
    data = load_game_data(spark, data_dir)
    return quality.attribution_coverage(data.rollup, data.installs)


def inferred_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linkage model, then link unattributed devices to unmatched installs."""
    return infer_attribution(
        load_game_data(spark, data_dir), new_scratch_path(spark, "links")
    ).read(LINKS_TABLE)


def recovered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unattributed devices each campaign acquired, validated on held-out matches."""
    data = load_game_data(spark, data_dir)
    state_path = new_scratch_path(spark, "links")
    return recover_campaigns(data, state_path).read(RECOVERED_TABLE)


def install_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first opens, cohort sizes and reported installs per day."""
    data = load_game_data(spark, data_dir)
    return quality.install_count_reconciliation(
        data.first_opens, get_event_dates(data.events), data.rollup, data.installs
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into connected components linked by shared attribution IDs."""
    return identity.identity_clusters(load_game_data(spark, data_dir).events)
