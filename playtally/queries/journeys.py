"""Player journey queries: exit patterns, churn survival analysis and conversion funnels."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import exits, hazards, survival
from playtally.operators import funnels
from playtally.queries.folder import load_game_data


def exit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent event sequences in players' final sessions, with their lift."""
    return exits.exit_sequences(load_game_data(spark, data_dir).flat)


def exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the exit sequences that predict an exit better than any of their subsequences."""
    return exits.exit_signals(exit_sequences(spark, data_dir))


def time_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's survival curve and confidence interval, tested against the rest."""
    subjects = survival.player_durations(load_game_data(spark, data_dir).players)
    return survival.survival_curves(subjects, "campaign")


def campaign_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's median player lifetime and two-week restricted mean lifetime."""
    return survival.summarize_lifetimes(time_to_churn(spark, data_dir), "campaign")


def churn_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn hazard ratio of each install-day covariate, controlling for the others."""
    data = load_game_data(spark, data_dir)
    subjects = hazards.install_day_subjects(data.players, data.install_days)
    return hazards.hazard_ratios(subjects, hazards.COVARIATES)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions that convert through level, win, reward and purchase within 24 hours."""
    return funnels.ordered_funnel(
        load_game_data(spark, data_dir).flat, funnels.purchase_steps()
    )


def funnel_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each funnel step's drop-offs: too late, still open, kept playing or exited."""
    return funnels.funnel_dropoffs(
        load_game_data(spark, data_dir).flat, funnels.purchase_steps()
    )
