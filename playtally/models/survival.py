"""Survival analysis of player lifetimes with right-censoring.

An active player's duration is only a lower bound, so it is censored. Dropping these players or
counting them as churned would bias the results against recent campaigns.

``subjects`` have a non-negative integer ``duration`` and a ``churned`` flag, false if censored.
They are aggregated by group and duration first, so later steps do not grow with the subject count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.days import to_utc_date
from playtally.functions.numbers import Z_95


def player_durations(players: DataFrame) -> DataFrame:
    """Add ``duration`` (days from install to last activity) and ``churned`` (true if inactive)."""
    days = F.greatest(
        F.datediff(to_utc_date("last_activity_ts"), "install_date"), F.lit(0)
    )
    return players.withColumns({"duration": days, "churned": F.col("inactive")})


def life_table(subjects: DataFrame, group: str) -> DataFrame:
    """Count at-risk, churned and censored subjects per ``group`` and duration ``dd``."""
    descending_window = Window.partitionBy(group).orderBy(F.desc("dd"))
    return (
        subjects.groupBy(group, F.col("duration").alias("dd"))
        .agg(
            F.expr("count_if(churned) AS churned"),
            F.expr("count_if(NOT churned) AS censored"),
        )
        .withColumn(
            "at_risk", F.expr("sum(churned + censored)").over(descending_window)
        )
        .select(group, "dd", "at_risk", "churned", "censored")
    )


def with_survival(table: DataFrame, group: str, z: float = Z_95) -> DataFrame:
    """Add the Kaplan-Meier ``survival`` and Greenwood's confidence interval to a ``life_table``.

    ``lo`` and ``hi`` are clipped to [0, 1], and are null once survival reaches 0.
    """
    window = Window.partitionBy(group).orderBy("dd")
    survival = F.product(F.expr("1 - churned / at_risk")).over(window)
    greenwood_sum = F.expr(
        "sum(try_divide(churned, double(at_risk) * (at_risk - churned)))"
    ).over(window)
    margin = z * survival * F.sqrt(greenwood_sum)
    return table.withColumns(
        {
            "survival": survival,
            "lo": F.when(survival > 0, F.greatest(survival - margin, F.lit(0.0))),
            "hi": F.when(survival > 0, F.least(survival + margin, F.lit(1.0))),
        }
    )


def with_log_rank(table: DataFrame, group: str) -> DataFrame:
    """Add ``logrank_z``, each group's one-vs-rest log-rank statistic, to a ``life_table``.

    It is positive if the group churns sooner than expected, and null if no comparison is possible.
    A group is also at risk on days when only other groups churn, so each row is exploded over the
    days since the group's previous row.
    """
    group_window = Window.partitionBy(group)
    day_window = Window.partitionBy("day")
    start_day = F.lag("dd", default=-1).over(group_window.orderBy("dd")) + 1
    daily_counts = (
        table.withColumn("since", start_day)
        .withColumn("day", F.expr("explode(sequence(since, dd))"))
        .withColumn("observed", F.expr("if(day = dd, churned, 0)"))
        .withColumns(
            {
                "n": F.sum("at_risk").over(day_window),
                "gone": F.sum("observed").over(day_window),
            }
        )
    )
    excess_churn = F.expr("sum(observed - gone * (at_risk / n))").over(group_window)
    variance = F.expr(
        "sum(gone * (at_risk / n) * ((n - at_risk) / n) * try_divide(n - gone, n - 1))"
    ).over(group_window)
    return (
        daily_counts.withColumn(
            "logrank_z", F.try_divide(excess_churn, F.sqrt(variance))
        )
        .filter("day = dd")
        .select(*table.columns, "logrank_z")
    )


def survival_curves(subjects: DataFrame, group: str) -> DataFrame:
    """Build the ``life_table`` with survival, its confidence interval and the log-rank statistic."""
    table = life_table(subjects, group)
    curves = with_survival(with_log_rank(table, group), group)
    return curves.select(*table.columns, "survival", "lo", "hi", "logrank_z")


def summarize_lifetimes(curves: DataFrame, group: str, horizon: int = 14) -> DataFrame:
    """Aggregate ``survival_curves`` to one row per group.

    ``median_days`` is the first duration at which survival is at most 0.5, or null if none is.
    ``mean_days`` is the restricted mean survival time: the area under the curve up to ``horizon``.
    It is null if the curve ends before the horizon with survival above 0.
    """
    window = Window.partitionBy(group).orderBy("dd")
    steps = curves.withColumn(
        "until", F.least(F.lead("dd").over(window), F.lit(horizon))
    )
    area = f"least(min(dd), {horizon}) + sum(survival * greatest(until - dd, 0))"
    return steps.groupBy(group).agg(
        F.expr("max(at_risk) AS players"),
        F.expr("sum(churned) AS churned"),
        F.expr("min(dd) FILTER (WHERE round(survival, 12) <= 0.5) AS median_days"),
        F.expr(
            f"if(max(dd) + 1 >= {horizon} OR min(survival) = 0, {area}, NULL) AS mean_days"
        ),
        F.expr("max(logrank_z) AS logrank_z"),
    )
