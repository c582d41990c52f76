"""Fit power curves and use them to extrapolate retention beyond the observed days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.campaigns import LTV_HORIZON, campaign_report
from playtally.operators.window import ExportWindow

MIN_POINTS = 3


def fit_power_curve(df: DataFrame, value: str, weight: str, *keys: str) -> DataFrame:
    """Fit ``ln(value) = a + b * ln(dd)`` per ``keys`` by weighted least squares.

    ``points`` counts the rows with a positive value. If there are fewer than ``MIN_POINTS``,
    ``a``, ``b`` and the standard error ``b_error`` are null.
    """
    log_points = df.selectExpr(
        *keys,
        "ln(dd) AS x",
        f"ln({value}) AS y",
        f"if({value} > 0, {weight}, NULL) AS w",
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    means = (
        F.expr(f"sum(w * {term}) / sum(w) AS {name}") for name, term in terms.items()
    )
    return (
        log_points.groupBy(*keys)
        .agg(F.expr("int(count(w)) AS points"), *means)
        .withColumn(
            "b", F.expr(f"if(points < {MIN_POINTS}, NULL, (xy - x * y) / (xx - x * x))")
        )
        .selectExpr(
            *keys,
            "points",
            "y - b * x AS a",
            "b",
            "sqrt(abs(try_divide(try_divide(yy - y * y, xx - x * x) - b * b, points - 2))) "
            "AS b_error",
        )
    )


def retention_curve_fit(install_days: DataFrame, window: ExportWindow) -> DataFrame:
    """Return fitted D1 and D30 retention and expected active days through day 30, per campaign.

    Each observed day is weighted by its retained installs. Fitted retention is capped at 100%.
    """
    observed = campaign_report(install_days, window, range(1, LTV_HORIZON + 1))
    fit = fit_power_curve(
        observed, "retention_pct / 100", "retained", "campaign", "installs"
    )
    curve_sql = "if(b IS NULL, NULL, transform(sequence(1, 30), t -> least(1D, exp(a + b * ln(t)))))"
    return fit.withColumn("shares", F.expr(curve_sql)).selectExpr(
        "campaign",
        "installs",
        "points",
        "100 * element_at(shares, 1) AS d1_pct",
        "100 * element_at(shares, 30) AS d30_pct",
        "aggregate(shares, 1D, (days, share) -> days + share) AS active_days_30",
    )
