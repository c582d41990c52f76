"""Lifetime value and retention of attributed installs, by campaign, country and install date.

Day 0 is the install date, and only complete days count towards a cohort. The ``install_days``
parameter is the output of ``matching.install_days``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playtally.functions.numbers import percent, wilson_interval
from playtally.operators.retention import RETENTION_DAYS
from playtally.operators.window import ExportWindow

CAMPAIGN_DAYS = (0, 1, 3, 7, 14)
LTV_HORIZON = 20


def group_by_filter_cube(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and the cube of campaign and country. A null dimension means all values."""
    dimension_sets = (["campaign", "country"], ["campaign"], ["country"], [])
    return df.groupingSets(
        [[*dims, *keys] for dims in dimension_sets], "campaign", "country", *keys
    )


def cohort_cells(
    install_days: DataFrame,
    window: ExportWindow,
    keys: Sequence[str],
    day_offsets: Iterable[int],
) -> DataFrame:
    """Return one row per cohort (``keys`` and install date) and offset ``dd`` in ``day_offsets``.

    Each row has the cohort's ``installs``, the number ``retained`` on exactly that day, cumulative
    IAP and ad revenue from day 0 through that day, and a ``mature`` flag. Installs are
    pre-aggregated by age before the offsets are exploded.
    """
    day_offsets = sorted(set(day_offsets))
    if not day_offsets or day_offsets[0] < 0:
        raise ValueError("Give at least one day offset, and none below 0.")
    cohort_keys = [*keys, "install_date"]
    age = F.expr(f"if(age BETWEEN 0 AND {day_offsets[-1]}, age, NULL) AS age")
    totals_by_age = install_days.groupBy(*cohort_keys, age).agg(
        F.expr("sum(installs) AS installs"),
        F.expr("count(*) AS active"),
        F.expr("sum(iap_revenue) AS iap_revenue"),
        F.expr("sum(ad_revenue) AS ad_revenue"),
    )
    return (
        totals_by_age.withColumn("dd", F.explode(F.lit(day_offsets)))
        .groupBy(*cohort_keys, "dd")
        .agg(
            F.expr("sum(installs) AS installs"),
            F.expr("sum(if(age = dd, active, 0)) AS retained"),
            F.expr("sum(if(age <= dd, iap_revenue, 0)) AS iap_revenue"),
            F.expr("sum(if(age <= dd, ad_revenue, 0)) AS ad_revenue"),
        )
        .withColumn("mature", window.has_observed("install_date", F.col("dd")))
    )


def campaign_report(
    install_days: DataFrame,
    window: ExportWindow,
    day_offsets: Iterable[int] = CAMPAIGN_DAYS,
) -> DataFrame:
    """Compute retention and cumulative revenue per install by campaign and day offset.

    Both metrics include only ``eligible`` installs, whose cohort is mature at that offset.
    """
    return (
        cohort_cells(install_days, window, ["campaign"], day_offsets)
        .groupBy("campaign", "dd")
        .agg(
            F.expr("sum(installs) AS installs"),
            F.expr("sum(if(mature, installs, 0)) AS eligible"),
            F.expr("sum(if(mature, retained, 0)) AS retained"),
            F.expr("sum(if(mature, iap_revenue + ad_revenue, 0)) AS revenue"),
        )
        .select(
            "campaign",
            "dd",
            "installs",
            "eligible",
            "retained",
            percent("retained", "eligible").alias("retention_pct"),
            "revenue",
            F.try_divide("revenue", "eligible").alias("ltv"),
        )
    )


def campaign_cohort_ltv(
    install_days: DataFrame, window: ExportWindow, horizon: int = LTV_HORIZON
) -> DataFrame:
    """Compute cumulative revenue per install by campaign, install date and mature day offset."""
    cells = cohort_cells(install_days, window, ["campaign"], range(horizon + 1))
    return cells.filter("mature").selectExpr(
        "campaign",
        "install_date",
        "dd",
        "installs",
        "iap_revenue",
        "ad_revenue",
        "try_divide(iap_revenue + ad_revenue, installs) AS ltv",
    )


def retention_grid(
    install_days: DataFrame,
    window: ExportWindow,
    day_offsets: Iterable[int] = RETENTION_DAYS,
) -> DataFrame:
    """Compute retention with Wilson intervals by install date and day offset, for every filter.

    Immature cells report only the cohort size; their other metrics are null.
    """
    cells = cohort_cells(install_days, window, ["campaign", "country"], day_offsets)
    return (
        group_by_filter_cube(cells, "install_date", "dd")
        .agg(
            F.expr("sum(installs) AS size"),
            F.expr("sum(if(mature, retained, NULL)) AS retained"),
        )
        .withColumns(wilson_interval("retained", "size"))
    )


def retention_pooled(grid: DataFrame) -> DataFrame:
    """Pool ``retention_grid`` across mature install dates, combining counts, not percentages."""
    return (
        grid.groupBy("campaign", "country", "dd")
        .agg(
            F.expr("count(retained) AS cohorts"),
            F.expr("sum(if(retained IS NULL, 0, size)) AS size"),
            F.expr("zeroifnull(sum(retained)) AS retained"),
        )
        .withColumns(wilson_interval("retained", "size"))
    )
