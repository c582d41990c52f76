"""Predict from a user's first day whether they will be inactive for the next three days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.models.linear import fit_logistic, load_models, log_scale, save_models
from playtally.operators.activity import user_days
from playtally.operators.retention import with_cohorts
from playtally.operators.window import ExportWindow

AWAY_DAYS = 3
TEST_DAYS = 14
FEATURES = (
    "events",
    "sessions",
    "impressions",
    "purchases",
    "wins",
    "losses",
    "tutorial_steps",
    "removals",
    "engaged_seconds",
)


def churn_examples(events: DataFrame, window: ExportWindow) -> DataFrame:
    """Build one row per user with a cohort: day-0 ``FEATURES``, ``churned`` and ``split``.

    The split is time-based to mirror production: cohorts from the last ``TEST_DAYS`` days are
    ``test`` and older ones are ``train``. Users whose label is not yet known are ``new``.
    """
    engagement_ms = F.when(
        ev.named(ev.ENGAGEMENT), bags.as_loose("engagement_time_msec")
    )
    activity = user_days(
        events,
        wins=ev.count_events_by_name(ev.LEVEL_WIN),
        losses=ev.count_events_by_name(ev.LEVEL_LOSE),
        tutorial_steps=ev.count_events_by_name(ev.TUTORIAL_STEP),
        removals=ev.count_events_by_name(ev.APP_REMOVE),
        engaged_seconds=F.sum(engagement_ms) / 1000,
    )
    retained = F.expr(f"bool_or(dd BETWEEN 1 AND {AWAY_DAYS})").over(
        Window.partitionBy("user_id")
    )
    has_label = window.has_observed("cohort", AWAY_DAYS)
    split = F.when(window.has_observed("cohort", TEST_DAYS), "train").when(
        has_label, "test"
    )
    return (
        with_cohorts(activity)
        .withColumn("came_back", retained)
        .filter("dd = 0")
        .select(
            "user_id",
            "cohort",
            split.otherwise("new").alias("split"),
            F.when(has_label, ~F.col("came_back")).alias("churned"),
            *(log_scale(name).alias(name) for name in FEATURES),
        )
    )


def train_churn_model(examples: DataFrame, location: str) -> None:
    """Fit a logistic regression on the training split of ``churn_examples`` and save it."""
    model = fit_logistic(examples.filter("split = 'train'"), FEATURES, F.col("churned"))
    save_models(examples.sparkSession, location, churn=model)


def score_churn(examples: DataFrame, location: str) -> DataFrame:
    """Add the saved model's predicted churn probability to each example as ``score``."""
    model = load_models(examples.sparkSession, location)["churn"]
    return examples.withColumn("score", model.probability()).drop(*FEATURES)
