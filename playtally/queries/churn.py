"""Queries for devices, players and the churn report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import churn, levels, payloads, players, sequences
from playtally.plans.churn import PLAYERS_TABLE, refresh_churn, validate_published
from playtally.plans.churn_export import export_churn_csv
from playtally.plans.history import backfill_churn_history
from playtally.queries.folder import load_game_data, read_table
from playtally.scratch import new_scratch_path


def device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest attribution ID, last activity, playtime and progress."""
    return load_game_data(spark, data_dir).rollup.drop("events", "tutorial_step")


def device_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inactivity status and progress of each attributed device."""
    return load_game_data(spark, data_dir).summaries.drop("tutorial_step")


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play sessions of each device."""
    return sequences.play_sessions(load_game_data(spark, data_dir).flat)


def quest_claim_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between consecutive main-quest claims."""
    return sequences.quest_claim_pacing(load_game_data(spark, data_dir).flat)


def churn_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the churn report and return its anonymized players table."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "churn")
    return refresh_churn(data, output_path, require_claims=False).read(PLAYERS_TABLE)


def churn_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the churn report and return its validation results and sanity-check counts."""
    data = load_game_data(spark, data_dir)
    output_path = new_scratch_path(spark, "churn")
    report = refresh_churn(data, output_path, require_claims=False)
    return validate_published(report, data.inactivity_hours)


def churn_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn report's metadata record."""
    data = load_game_data(spark, data_dir)
    return players.churn_meta(data.players, data.installs, data.window, data.period)


def churn_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each campaign's churn metrics as of every run date in the period."""
    data = load_game_data(spark, data_dir)
    first_run_date = data.period.start + timedelta(data.period.lag_days)
    return backfill_churn_history(
        data, first_run_date, new_scratch_path(spark, "history")
    )


def churn_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived churn report and return the result of each rule."""
    return payloads.validate_payloads(read_table(spark, data_dir, "churn_payloads"))


def _load_players_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_game_data(spark, data_dir).players, read_table(
        spark, data_dir, "churn_filters"
    )


def churn_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, inactive and active players per saved filter."""
    return churn.churn_tiles(*_load_players_and_filters(spark, data_dir))


def playtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playtime distribution of inactive players per saved filter."""
    return churn.playtime_histogram(*_load_players_and_filters(spark, data_dir))


def level_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who reached each level, per saved filter."""
    return churn.level_survival(*_load_players_and_filters(spark, data_dir))


def quest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who reached each main-quest claim, per saved filter."""
    return churn.quest_funnel(*_load_players_and_filters(spark, data_dir))


def last_event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of inactive players' last events per saved filter."""
    return churn.last_event_distribution(*_load_players_and_filters(spark, data_dir))


def tutorial_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tutorial progress of inactive players per saved filter."""
    return churn.tutorial_exits(*_load_players_and_filters(spark, data_dir))


def churn_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five churn tables as CSV for each saved filter and return the records."""
    filters_df = read_table(spark, data_dir, "churn_filters")
    return export_churn_csv(
        load_game_data(spark, data_dir), filters_df, new_scratch_path(spark, "exports")
    )


def level_exit_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each level's loss rate and the share of players who churned at that level."""
    data = load_game_data(spark, data_dir)
    difficulty_df = levels.level_difficulty(levels.level_stats(data.events))
    return levels.level_exit_walls(difficulty_df, data.players)
