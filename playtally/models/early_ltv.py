"""Predict an install's day-14 revenue from its first three days.

Later revenue is zero-inflated and heavy-tailed, so this is a two-part (hurdle) model: ``chance``
predicts the probability of any later revenue, and ``size`` predicts its amount on a log scale.
"""

from dataclasses import replace
from math import isfinite, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.models.linear import (
    LinearModel,
    fit_least_squares,
    fit_logistic,
    load_models,
    log_scale,
    save_models,
)
from playtally.operators.installs import ORGANIC_LABEL
from playtally.operators.window import ExportWindow

LAST_EARLY_AGE = 2
TARGET_AGE = 14
TRAIN_AGE = 21


def _sum_over_ages_sql(
    measure: str, first_age: int = 0, last_age: int = LAST_EARLY_AGE
) -> str:
    return f"sum(if(age BETWEEN {first_age} AND {last_age}, {measure}, 0))"


_REVENUE = "iap_revenue + ad_revenue"
_FEATURES = {
    **{
        f"events_at_{age}": _sum_over_ages_sql("events", age, age)
        for age in range(LAST_EARLY_AGE + 1)
    },
    "sessions": _sum_over_ages_sql("sessions"),
    "impressions": _sum_over_ages_sql("impressions"),
    "purchases": _sum_over_ages_sql("purchases"),
    "revenue_mills": f"1000 * {_sum_over_ages_sql(_REVENUE)}",
    "is_paid": f"int(campaign != '{ORGANIC_LABEL}')",
}
FEATURES = tuple(_FEATURES)


def ltv_examples(install_days: DataFrame, window: ExportWindow) -> DataFrame:
    """Build one row of ``FEATURES`` per install from its first three days, once fully observed.

    Installs observed through day 14 have a ``revenue_14`` label; the latest week of them is
    ``test`` and the rest are ``train``. More recent installs are ``new``.
    """
    has_label = window.has_observed("install_date", TARGET_AGE)
    split = F.when(window.has_observed("install_date", TRAIN_AGE), "train").when(
        has_label, "test"
    )
    totals = (
        install_days.filter(window.has_observed("install_date", LAST_EARLY_AGE))
        .groupBy("af_id", "campaign", "install_date")
        .agg(
            F.expr(f"{_sum_over_ages_sql(_REVENUE)} AS early_revenue"),
            F.expr(f"{_sum_over_ages_sql(_REVENUE, 0, TARGET_AGE)} AS revenue_14"),
            *(F.expr(f"{sql} AS {name}") for name, sql in _FEATURES.items()),
        )
    )
    return totals.select(
        "af_id",
        "campaign",
        split.otherwise("new").alias("split"),
        "early_revenue",
        F.when(has_label, F.col("revenue_14")).alias("revenue_14"),
        *(log_scale(name).alias(name) for name in FEATURES),
    )


def _expected_revenue(chance: LinearModel, size: LinearModel) -> Column:
    return chance.probability() * size.exponential()


def train_ltv_model(examples: DataFrame, location: str) -> None:
    """Fit both models on the training split of ``ltv_examples`` and save them.

    A log-scale regression estimates the median, so the size model is then calibrated to make total
    predicted revenue match total actual revenue on the training set.
    """
    train = examples.filter("split = 'train'")
    later_revenue = F.expr("revenue_14 - early_revenue")
    has_revenue = (later_revenue > 0) & (later_revenue < float("inf"))
    classifier = fit_logistic(train, FEATURES, has_revenue)
    # Regularise heavily: amounts range from under a cent to large purchases, so small samples overfit.
    regressor = fit_least_squares(
        train.filter(has_revenue), FEATURES, F.log(later_revenue), penalty=300.0
    )
    actual, predicted = train.agg(
        F.sum(later_revenue), F.sum(_expected_revenue(classifier, regressor))
    ).first()
    if actual is not None and actual > 0 and isfinite(actual):
        regressor = replace(
            regressor,
            intercept=round(regressor.intercept + log(actual) - log(predicted), 6),
        )
    else:
        regressor = LinearModel(intercept=-30.0)
    save_models(examples.sparkSession, location, chance=classifier, size=regressor)


def score_ltv(examples: DataFrame, location: str) -> DataFrame:
    """Add the saved model's predicted revenue for ages 3 to 14 as ``predicted_later``."""
    models = load_models(examples.sparkSession, location)
    return examples.withColumn("predicted_later", _expected_revenue(**models)).drop(
        *FEATURES
    )
