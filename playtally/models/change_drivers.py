"""Root cause analysis: attribute level shifts in an overall metric to countries or builds.

The largest dimension value usually changes most, so ranking by contribution alone would always
select it. Instead, values with a large contribution are candidates, and candidates are ranked by
how much their share of the total changed (Bhagwan et al., "Adtributor: Revenue debugging in
advertising systems", NSDI 2014). Contributions here are relative to the dimension's total absolute
change, not its net change. Otherwise every release would be flagged just because users migrate to
it from the previous build.

The input has one row per dimension value and day, and each row joins to at most two change points.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.days import day_literal
from playtally.models.change_points import kpi_series, level_segments

# Thresholds on the share of a dimension's absolute change: per candidate, and cumulative.
MIN_SHARE, ENOUGH_SHARE = 0.1, 0.67

# Round to this many decimals before comparing, so results do not depend on summation order.
_PLACES = 10


def _days_around_changes(
    segments: DataFrame, keys: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Return a row per ``change_day`` and day ``d`` in the segments before and ``after`` it."""
    by_time = Window.partitionBy(*keys).orderBy("first_day")
    opening_change = F.when(
        F.lag("first_day").over(by_time).isNotNull(), F.col("first_day")
    )
    calendar = F.array(*map(day_literal, days)).cast("array<date>")
    segment_days = F.filter(
        calendar, lambda d: d.between(F.col("first_day"), F.col("last_day"))
    )
    return (
        segments.withColumns(
            {"opening": opening_change, "closing": F.lead("first_day").over(by_time)}
        )
        .selectExpr(
            "*", "stack(2, opening, true, closing, false) AS (change_day, after)"
        )
        .filter("change_day IS NOT NULL")
        .select(
            *keys, "change_day", "after", "days", F.explode(segment_days).alias("d")
        )
    )


def _js_divergence_term(before: Column, after: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a pair of shares, in bits."""
    mixture = (before + after) / 2
    left, right = (
        F.zeroifnull(p * F.log2(F.try_divide(p, mixture))) for p in (before, after)
    )
    return (left + right) / 2


def change_drivers(
    breakdown: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    days: Sequence[date],
    min_share: float = MIN_SHARE,
    enough_share: float = ENOUGH_SHARE,
) -> DataFrame:
    """Attribute each change between adjacent ``level_segments`` to the labels of each dimension.

    ``breakdown`` has one ``value`` per ``keys``, ``dimension``, ``label`` and day ``d``. Missing
    values count as 0, a null label forms its own group, and keys must not be null. For each
    ``change_day`` (the first day of the new level) and label present in either segment, returns:

    - ``mean_before`` and ``mean_after``: the daily mean in each segment.
    - ``shift_share``: the label's share of the dimension's net change. Negative if it moved in the
      opposite direction, and null if the net change is zero.
    - ``surprise``: its Jensen-Shannon divergence term. The sum over a dimension ranges from 0
      (same distribution) to 1 (no labels in common). Uses the absolute value of negative means.
    - ``is_driver``: candidates move in the direction of the net change by at least ``min_share``
      of the dimension's total absolute change. They are selected by descending surprise, with ties
      broken by label, until their cumulative share reaches ``enough_share``. If it never does, as
      when volume only moves between labels, there are no drivers.
    """
    if not 0 < min_share <= enough_share:
        raise ValueError("min_share must be positive and at most enough_share")
    change_keys = [*keys, "change_day", "dimension"]
    by_dimension = Window.partitionBy(*change_keys)
    means = (
        breakdown.join(_days_around_changes(segments, keys, days), [*keys, "d"])
        .groupBy(*change_keys, "label")
        .agg(
            F.expr(
                "zeroifnull(sum(value / days) FILTER (WHERE NOT after)) AS mean_before"
            ),
            F.expr("zeroifnull(sum(value / days) FILTER (WHERE after)) AS mean_after"),
        )
    )

    def normalise(amount: Column) -> Column:
        return F.try_divide(amount, F.sum(amount).over(by_dimension))

    shares = means.withColumns(
        {
            "shift_share": normalise(F.expr("mean_after - mean_before")),
            "mix_before": F.zeroifnull(normalise(F.abs("mean_before"))),
            "mix_after": F.zeroifnull(normalise(F.abs("mean_after"))),
        }
    ).withColumns(
        {
            "surprise": _js_divergence_term(F.col("mix_before"), F.col("mix_after")),
            "movement": F.try_divide(
                "shift_share", F.sum(F.abs("shift_share")).over(by_dimension)
            ),
        }
    )

    is_candidate = F.round(F.zeroifnull("movement"), _PLACES) >= min_share
    explained_share = F.sum(F.when(is_candidate, F.col("movement")))
    by_surprise = by_dimension.orderBy(F.round("surprise", _PLACES).desc(), "label")
    is_explainable, already_explained = (
        F.round(F.zeroifnull(explained_share.over(window)), _PLACES) >= enough_share
        for window in (
            by_dimension,
            by_surprise.rowsBetween(Window.unboundedPreceding, -1),
        )
    )
    is_driver = (is_candidate & is_explainable & ~already_explained).alias("is_driver")
    return shares.select(*means.columns, "shift_share", "surprise", is_driver)


def kpi_change_drivers(cube: DataFrame, penalty_factor: float = 1.0) -> DataFrame:
    """Return the ``change_drivers`` of overall users and revenue, by ``country`` and ``build``.

    ``cube`` is the output of ``engagement.kpi_cube``. A user who changes country or build within a
    day is counted in both, so changes in user counts may not sum exactly to the overall change.
    """
    series, days = kpi_series(cube)
    segments = level_segments(
        series.filter("grain = 'd'"), ["metric"], days, penalty_factor
    )
    breakdown = series.filter("grain != 'd'").selectExpr(
        "metric",
        "if(grain = 'd,v', 'build', 'country') AS dimension",
        "coalesce(country, string(v)) AS label",
        "d",
        "value",
    )
    return change_drivers(breakdown, segments, ["metric"], days)
