"""Forecast each campaign's lifetime value (LTV) far beyond the observation window.

Revenue per install at age ``t`` is modelled as ``level * t ** exponent``. The level is estimated
per campaign. The exponent is shared, because a single campaign's daily revenue is mostly noise.
"""

from dataclasses import dataclass
from math import inf, isfinite

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playtally.functions.numbers import Z_95
from playtally.models.curves import fit_power_curve
from playtally.operators.shapes import sum_by_keys
from playtally.operators.window import ExportWindow
from playtally.scratch import checkpointed

# By Markov's inequality, revenue exceeds this multiple of its mean with probability at most 2.5%.
_MARKOV_FACTOR = 40


@dataclass(frozen=True)
class _DecayFit:
    """Decay exponent and its standard error. The defaults are a weak prior for too little data."""

    exponent: float = -1.0
    error: float = 0.5
    basis: str = "guessed"

    def exposure(self, first_age: str, last_age: str, shift: float = 0.0) -> Column:
        """Sum the curve over an age range, offsetting the exponent by ``shift`` standard errors."""
        power = self.exponent + shift * self.error
        return F.expr(
            f"if({first_age} > {last_age}, 0D, aggregate(sequence({first_age}, {last_age}), 0D, "
            f"(total, age) -> total + pow(age, {power!r}D)))"
        )


def _revenue_by_age(
    install_days: DataFrame, window: ExportWindow, horizon: int
) -> DataFrame:
    """Return revenue per install and age up to ``seen``, the last fully observed age."""
    revenue_expr = "if(age BETWEEN 0 AND seen, iap_revenue + ad_revenue, 0) AS revenue"
    return (
        install_days.filter(window.has_observed("install_date", 0))
        .withColumn("seen", F.least(window.age("install_date") - 1, F.lit(horizon)))
        .selectExpr("af_id", "campaign", "installs", "seen", "age", revenue_expr)
    )


def _fit_decay(install_revenue: DataFrame) -> _DecayFit:
    revenue = install_revenue.filter("age > 0").selectExpr("age AS dd", "revenue")
    eligible = (
        install_revenue.filter("seen > 0")
        .groupBy("seen")
        .agg(F.sum("installs").alias("eligible"))
        .selectExpr("explode(sequence(1, seen)) AS dd", "eligible")
    )
    daily_totals = sum_by_keys([revenue, eligible], ["dd"], ["revenue", "eligible"])
    fit = fit_power_curve(
        daily_totals, "try_divide(revenue, eligible)", "eligible"
    ).first()
    if fit.b is None or not isfinite(fit.b + fit.b_error):
        return _DecayFit()
    # Cap the exponent at 0 (flat revenue), since extrapolating growth over months is unreliable.
    return _DecayFit(
        min(fit.b, 0.0), fit.b_error, "fitted" if fit.b <= 0 else "held flat"
    )


def _campaign_totals(
    install_revenue: DataFrame, decay: _DecayFit, horizon: int
) -> DataFrame:
    """Aggregate observed revenue and past and future curve exposure per campaign.

    ``later`` is the revenue after day 0, and ``squares`` is its sum of squares over installs.
    """
    exposures = {
        "past": decay.exposure("1", "seen"),
        "future": decay.exposure("seen + 1", str(horizon)),
        "past_if_slower": decay.exposure("1", "seen", shift=1),
        "future_if_slower": decay.exposure("seen + 1", str(horizon), shift=1),
    }
    cohorts = (
        install_revenue.groupBy("af_id", "campaign", "seen")
        .agg(
            F.expr("sum(revenue) AS earned"),
            F.expr("sum(if(age > 0, revenue, 0)) AS later"),
        )
        .groupBy("campaign", "seen")
        .agg(
            F.expr("count(*) AS installs"),
            F.expr("sum(earned) AS earned"),
            F.expr("sum(later) AS later"),
            F.expr("sum(later * later) AS squares"),
        )
        .withColumns(
            {name: F.col("installs") * exposure for name, exposure in exposures.items()}
        )
    )
    sums = (F.sum(name).alias(name) for name in cohorts.columns[2:])
    return cohorts.groupBy("campaign").agg(F.max("seen").alias("observed_days"), *sums)


def _forecast_remaining_revenue(
    average_install: Row, prior_installs: int
) -> dict[str, Column]:
    """Estimate remaining revenue and its relative standard error from ``_campaign_totals``."""

    def with_prior(name: str) -> Column:
        return F.col(name) + prior_installs * (average_install[name] or 0.0)

    observed = F.greatest(with_prior("later"), F.lit(0.0))
    remaining = F.zeroifnull(observed * F.try_divide("future", with_prior("past")))
    remaining_if_slower = observed * F.try_divide(
        "future_if_slower", with_prior("past_if_slower")
    )
    # Revenue is concentrated in a few payers. Floor the dispersion at the global value, since a
    # small campaign may not have had a high spender yet.
    dispersion = F.greatest(
        F.try_divide(with_prior("squares"), observed),
        F.try_divide(
            F.lit(average_install.squares or 0.0), F.lit(average_install.later or 0.0)
        ),
    )
    level_var = F.try_divide(dispersion, observed)
    process_var = F.try_divide(dispersion, remaining)
    exponent_var = F.pow(F.log(F.try_divide(remaining_if_slower, remaining)), 2)
    variance = F.nanvl(F.zeroifnull(level_var + process_var + exponent_var), F.lit(inf))
    return {"to_come": remaining, "error": F.sqrt(variance)}


def long_range_ltv_forecast(
    install_days: DataFrame,
    window: ExportWindow,
    horizon: int = 180,
    prior_installs: int = 100,
) -> DataFrame:
    """Return each campaign's observed LTV and its ``horizon``-day forecast with an interval.

    The forecast is the revenue from fully observed days plus the remainder of the curve. The level
    is shrunk towards the global level by adding ``prior_installs`` average installs. ``ltv_lo`` to
    ``ltv_hi`` is an approximate 95% prediction interval for the realised LTV of these installs,
    symmetric on the square-root scale. It does not account for revenue that stops following a
    power law.

    ``decay_basis`` says whether the exponent was ``fitted``, ``held flat`` because revenue was
    still growing, or ``guessed`` because fewer than three days had revenue. ``hi_bounded`` flags
    intervals so wide that the upper bound is capped by Markov's inequality.
    """
    install_revenue = checkpointed(_revenue_by_age(install_days, window, horizon))
    decay = _fit_decay(install_revenue)
    campaigns = checkpointed(_campaign_totals(install_revenue, decay, horizon))
    avg_cols = ("later", "squares", "past", "past_if_slower")
    average = campaigns.selectExpr(
        *(f"sum({name}) / sum(installs) AS {name}" for name in avg_cols)
    )

    def scale_expr(z: float) -> str:
        return f"pow(greatest(0, 1 + {z / 2}D * error), 2)"

    def ltv_expr(factor: str) -> str:
        return f"(earned + to_come * {factor}) / installs"

    return campaigns.withColumns(
        _forecast_remaining_revenue(average.first(), prior_installs)
    ).selectExpr(
        "campaign",
        "installs",
        "observed_days",
        "earned / installs AS observed_ltv",
        f"{horizon} AS horizon_days",
        f"{decay.exponent!r}D AS decay_exponent",
        f"'{decay.basis}' AS decay_basis",
        f"{scale_expr(Z_95)} > {_MARKOV_FACTOR} AS hi_bounded",
        f"{ltv_expr('1')} AS ltv_forecast",
        f"{ltv_expr(scale_expr(-Z_95))} AS ltv_lo",
        ltv_expr(f"least({scale_expr(Z_95)}, {_MARKOV_FACTOR})") + " AS ltv_hi",
    )
