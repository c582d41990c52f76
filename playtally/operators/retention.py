"""Classic day-N retention of first-open cohorts: active exactly N days after the first open."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.numbers import percent, rounded_percent, wilson_interval
from playtally.operators.activity import active_days, user_days
from playtally.operators.window import ExportWindow

RETENTION_DAYS = (1, 3, 7, 14)
MIN_COHORT_SIZE = 50


def install_cohorts(activity: DataFrame) -> DataFrame:
    """Return the earliest first-open date as ``cohort`` for each user ``u`` who has one."""
    first_opens = active_days(activity).filter("first_opens > 0")
    return first_opens.groupBy(F.col("user_id").alias("u")).agg(
        F.min("d").alias("cohort")
    )


def with_cohorts(activity: DataFrame) -> DataFrame:
    """Add ``cohort`` and day offset ``dd`` to active user-days, dropping users without a cohort.

    ``activity`` must have one row per user and day, so the number of days bounds each window
    partition. Activity before the first open has a negative offset.
    """
    cohort = F.expr("min(if(first_opens > 0, d, NULL))").over(
        Window.partitionBy("user_id")
    )
    return (
        active_days(activity)
        .withColumn("cohort", cohort)
        .filter("cohort IS NOT NULL")
        .withColumn("dd", F.datediff("d", "cohort"))
    )


def cohort_activity(activity: DataFrame) -> DataFrame:
    """Return one row per user ``u`` and active day ``ad``, with ``cohort`` and offset ``dd``."""
    return with_cohorts(activity).selectExpr("user_id AS u", "cohort", "d AS ad", "dd")


def cohort_retention(
    cohort_days: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute cohort size and retention percentage for each of ``days`` from ``cohort_activity``.

    Future days report 0; ``mature_cohort_table`` sets them to null.
    """
    cohort_size = F.expr("count_if(dd = 0)")
    return cohort_days.groupBy("cohort").agg(
        cohort_size.alias("size"),
        *(
            rounded_percent(F.expr(f"count_if(dd = {n})"), cohort_size).alias(f"d{n}")
            for n in days
        ),
    )


def retention_curve(
    cohort_days: DataFrame, window: ExportWindow, max_day: int = 20
) -> DataFrame:
    """Compute retention per day since first open, among users whose cohort has reached that day.

    Unlike the cohort tables, the curve counts the partial last day as observed. Offsets are
    exploded after aggregating by cohort, never per user.
    """
    cohort_counts = (
        cohort_days.filter(f"dd BETWEEN 0 AND {max_day}")
        .groupBy("cohort", F.col("dd").alias("active_on"))
        .count()
        .withColumn("age", window.age("cohort"))
        .withColumn("dd", F.expr(f"explode(sequence(0, {max_day}))"))
    )
    return (
        cohort_counts.groupBy("dd")
        .agg(
            F.expr("sum(if(active_on = dd, count, 0)) AS active"),
            F.expr("sum(if(active_on = 0 AND age >= dd, count, 0)) AS eligible"),
        )
        .withColumn("pct", F.zeroifnull(percent("active", "eligible")))
    )


def mature_cohort_table(
    retention: DataFrame,
    window: ExportWindow,
    days: Sequence[int] = RETENTION_DAYS,
    min_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Filter ``cohort_retention`` by ``min_size`` and set days not yet fully observed to null."""
    return retention.filter(F.col("size") >= min_size).select(
        "cohort",
        "size",
        window.age("cohort").alias("age"),
        *(
            F.when(window.has_observed("cohort", n), F.col(f"d{n}")).alias(f"d{n}")
            for n in days
        ),
    )


def weighted_retention(
    mature_cohorts: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute the size-weighted mean of ``mature_cohort_table`` per day offset, or 0 if no data."""
    # Sum integer tenths of a percent so the result is exact regardless of summation order.
    offset_exprs = (
        f"struct({n} AS dd, count(d{n}) AS cohorts, "
        f"zeroifnull(sum(size) FILTER (WHERE d{n} IS NOT NULL)) AS users, "
        f"sum(size * bigint(round(10 * d{n}))) AS tenths)"
        for n in days
    )
    return (
        mature_cohorts.agg(F.array(*map(F.expr, offset_exprs)).alias("cells"))
        .select(F.inline("cells"))
        .selectExpr(
            "dd",
            "cohorts",
            "users",
            "zeroifnull(try_divide(tenths, 10 * users)) AS pct",
        )
    )


def retention_by_build(
    events: DataFrame, window: ExportWindow, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N retention with Wilson intervals, grouped by first-open build ``v``.

    If a user has several first opens on the cohort day, the lowest build number is used.
    """
    first_open_build = F.when(ev.named(ev.FIRST_OPEN), ev.build_number())
    activity = user_days(events, opened_on=F.min(first_open_build))
    cohort_build = F.expr("min(if(dd = 0, opened_on, NULL))").over(
        Window.partitionBy("user_id")
    )
    cohort_counts = (
        with_cohorts(activity)
        .withColumn("v", cohort_build)
        .filter(F.col("dd").isin(0, *days))
        .groupBy("v", "cohort", F.col("dd").alias("active_on"))
        .count()
        .withColumn("dd", F.explode(F.lit(sorted(set(days)))))
        .withColumn("observed", window.has_observed("cohort", F.col("dd")))
    )
    return (
        cohort_counts.groupBy("v", "dd")
        .agg(
            F.expr("sum(if(active_on = 0, count, 0)) AS users"),
            F.expr("sum(if(active_on = 0 AND observed, count, 0)) AS eligible"),
            F.expr("sum(if(active_on = dd AND observed, count, 0)) AS retained"),
        )
        .withColumns(wilson_interval("retained", "eligible"))
    )
