"""Queries for sketch-based approximations, fitted models and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    bootstrap,
    curves,
    early_churn,
    early_ltv,
    level_skill,
    ltv_forecast,
    purchase_paths,
    segments,
)
from playtally.operators import sketches
from playtally.queries.folder import load_game_data
from playtally.scratch import checkpointed, new_scratch_path
from playtally.sources.store import replace_table


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per day and country, then estimate daily and weekly active users."""
    sketches_df = sketches.daily_user_sketches(load_game_data(spark, data_dir).events)
    stored_df = replace_table(
        new_scratch_path(spark, "sketches"), "user_sketches", sketches_df
    )
    return sketches.approx_active_users(stored_df)


def approx_win_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the time to win each level."""
    return sketches.approx_win_time_quantiles(load_game_data(spark, data_dir).events)


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: devices that send at least 1% of a shard's events."""
    return sketches.approx_heavy_devices(load_game_data(spark, data_dir).events)


def level_skill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each level's win probability for a player of average skill."""
    return level_skill.level_skill_model(load_game_data(spark, data_dir).events)


def purchase_path_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching a first purchase from each game event."""
    return purchase_paths.purchase_path_probability(
        load_game_data(spark, data_dir).flat
    )


def campaign_arpu_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase revenue per install by campaign, with a 95% bootstrap confidence interval."""
    return bootstrap.campaign_arpu_bootstrap(load_game_data(spark, data_dir).matched)


def early_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the first-day churn model, then score the users with a known label."""
    data = load_game_data(spark, data_dir)
    model_path = new_scratch_path(spark, "churn-model")
    examples_df = early_churn.churn_examples(data.events, data.window)
    examples_df = checkpointed(examples_df.filter("split != 'new'"))
    early_churn.train_churn_model(examples_df, model_path)
    return early_churn.score_churn(examples_df, model_path)


def early_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the early LTV model, then score every install with enough history."""
    data = load_game_data(spark, data_dir)
    model_path = new_scratch_path(spark, "ltv-model")
    examples_df = checkpointed(early_ltv.ltv_examples(data.install_days, data.window))
    early_ltv.train_ltv_model(examples_df, model_path)
    return early_ltv.score_ltv(examples_df, model_path)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural features and assign each user to one of five segments."""
    return segments.player_segments(
        segments.user_behaviour(load_game_data(spark, data_dir).events)
    )


def retention_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a retention curve per campaign and project day-30 retention and active days."""
    data = load_game_data(spark, data_dir)
    return curves.retention_curve_fit(data.install_days, data.window)


def long_range_ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each campaign's day-180 lifetime value, with lower and upper bounds."""
    data = load_game_data(spark, data_dir)
    return ltv_forecast.long_range_ltv_forecast(data.install_days, data.window)
