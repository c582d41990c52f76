"""Campaign spend metrics: cost per install (CPI), return on ad spend (ROAS) and payback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import exact_sums
from playtally.functions.text import trim_to_null
from playtally.operators.installs import InstallPeriod
from playtally.operators.retention import RETENTION_DAYS
from playtally.operators.shapes import union_by_name
from playtally.operators.window import ExportWindow


def _compute_day_n_roas(spend_cohorts: DataFrame, days: Sequence[int]) -> DataFrame:
    """Compute each campaign's ROAS on each of ``days`` and the first day it reaches 1.

    A row contributes from day ``age`` up to but excluding day ``span``, which is not fully observed
    for its cohort. ROAS changes only at these boundaries, so running sums over them cover all days.
    """
    deltas = spend_cohorts.filter("age < span").selectExpr(
        "*",
        "inline(array(struct(age AS dd, 1 AS sign), struct(span AS dd, -1 AS sign)))",
    )
    running_window = Window.partitionBy("campaign").orderBy("dd")
    revenue, revenue_excess, cost_micros = (
        F.zeroifnull(F.sum(name).over(running_window)).cast("double")
        for name in ("revenue", "revenue_excess", "micros")
    )
    return (
        deltas.groupBy("campaign", "dd")
        .agg(
            *exact_sums(F.expr("sign * revenue"), "revenue"),
            F.expr("sum(sign * micros) AS micros"),
        )
        .withColumn(
            "roas",
            F.when(cost_micros > 0, (revenue + revenue_excess) / (cost_micros / 1e6)),
        )
        .groupBy("campaign")
        .agg(
            *(
                F.expr(f"max_by(roas, if(dd <= {n}, dd, NULL)) AS roas_d{n}")
                for n in days
            ),
            F.expr("min(if(roas >= 1, dd, NULL)) AS payback_day"),
        )
    )


def aggregate_spend_cohorts(
    spend: DataFrame,
    installs: DataFrame,
    install_days: DataFrame,
    window: ExportWindow,
    period: InstallPeriod,
) -> DataFrame:
    """Sum cost (``micros``), ``installs`` and ``revenue`` by campaign, install date and ``age``.

    The install date is represented as ``span``, the number of days to the last day of the export
    window. Cost is assigned to age 0.
    """
    costs = spend.filter(F.col("spend_date").between(period.start, period.end)).select(
        trim_to_null("campaign").alias("campaign"),
        F.col("spend_date").alias("install_date"),
        F.lit(0).alias("age"),
        F.col("cost_micros").cast("decimal(20, 0)").alias("micros"),
    )
    revenue = install_days.filter("age >= 0").selectExpr(
        "campaign", "install_date", "age", "iap_revenue + ad_revenue AS revenue"
    )
    return (
        union_by_name(
            [costs, revenue, installs.selectExpr("campaign", "1L AS installs")]
        )
        .groupBy("campaign", window.age("install_date").alias("span"), "age")
        .agg(*(F.sum(name).alias(name) for name in ("micros", "installs", "revenue")))
    )


def campaign_roas(
    spend_cohorts: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute CPI, ROAS and payback day per campaign from ``aggregate_spend_cohorts``.

    Day-N ROAS is revenue from days 0 to N divided by cost, both limited to cohorts whose day N is
    complete. ``payback_day`` is the first N on which it reaches 1. A ratio is null unless its
    denominator is positive.
    """
    totals = spend_cohorts.groupBy("campaign").agg(
        F.expr("double(zeroifnull(sum(micros))) / 1e6 AS cost"),
        F.expr("zeroifnull(sum(installs)) AS installs"),
        F.expr("zeroifnull(sum(revenue)) AS revenue"),
    )
    day_n_roas = _compute_day_n_roas(spend_cohorts, days).withColumnRenamed(
        "campaign", "of_campaign"
    )
    return (
        totals.withColumn("cpi", F.try_divide("cost", "installs"))
        .withColumn("roas", F.expr("if(cost > 0, revenue / cost, NULL)"))
        .join(day_n_roas, F.expr("campaign <=> of_campaign"), "left")
        .drop("of_campaign")
    )
