"""Churn report tables, computed for any number of saved filters at once.

Each row of ``filters`` has a ``filter_id``, a ``campaign`` (or ``All``), and an inclusive install
date range from ``date_from`` to ``date_to``. Players are pre-aggregated by cohort before the join
to ``filters``, so adding filters does not fan out player-level rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import rounded_percent
from playtally.functions.text import first_non_empty
from playtally.operators.skew import expand_ranges

ALL_CAMPAIGNS = "All"
NO_CUSTOM_EVENT = "(no custom event)"


def select_players(players: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each row once per ``filter_id`` that matches its campaign and install date.

    A null ``date_from`` means no lower bound, while a null ``date_to`` matches no rows. Each row
    is exploded into join keys for its own campaign and ``All``, which allows an equi-join.
    """
    join_key = F.explode(F.array_distinct(F.array("campaign", F.lit(ALL_CAMPAIGNS))))
    return (
        players.withColumn("_choice", join_key)
        .join(filters.withColumnRenamed("campaign", "_choice"), "_choice")
        .filter(
            "(date_from IS NULL OR install_date >= date_from) AND install_date <= date_to"
        )
        .select("filter_id", *players.columns)
    )


def _distribution(
    players: DataFrame, filters: DataFrame, name: str, value: Column
) -> DataFrame:
    """Count ``users`` by filter and value, and add each filter's ``total``."""
    cohort_counts = players.groupBy(
        "campaign", "install_date", value.alias(name)
    ).count()
    return (
        select_players(cohort_counts, filters)
        .groupBy("filter_id", name)
        .agg(F.sum("count").alias("users"))
        .withColumn("total", F.sum("users").over(Window.partitionBy("filter_id")))
    )


def _inactive_shares(
    players: DataFrame, filters: DataFrame, name: str, value: Column
) -> DataFrame:
    counts = _distribution(players.filter("inactive"), filters, name, value)
    return counts.withColumn(
        "percent_of_inactive", rounded_percent("users", "total")
    ).drop("total")


def _count_users_reaching_steps(
    players: DataFrame, filters: DataFrame, progress_col: str
) -> DataFrame:
    """Count the users who reached each ``step``, from 1 to each filter's maximum progress.

    ``reached_first`` and ``reached_previous`` hold the counts for step 1 and the previous step.
    Running sums cover only distinct progress values; intermediate steps are filled in afterwards.
    """
    filter_window = Window.partitionBy("filter_id")
    descending_window = filter_window.orderBy(F.desc("best"))
    step_ranges = (
        _distribution(players, filters, "best", F.greatest(progress_col, F.lit(0)))
        .filter("best >= 1")
        .withColumns(
            {
                "reached": F.sum("users").over(descending_window),
                "reached_first": F.sum("users").over(filter_window),
                "first_step": F.lead("best", default=0).over(descending_window) + 1,
                "just_short": F.lead("users", default=0).over(descending_window),
            }
        )
    )
    steps = expand_ranges(step_ranges, F.col("first_step"), F.col("best"), "step")
    return steps.selectExpr(
        "filter_id",
        "step",
        "total",
        "reached",
        "reached_first",
        "reached + if(step = first_step, just_short, 0) AS reached_previous",
    )


def churn_tiles(players: DataFrame, filters: DataFrame) -> DataFrame:
    """Count matched, inactive and active players and their campaigns. Every filter gets a row."""
    cohort_counts = players.groupBy("campaign", "install_date").agg(
        F.count("*").alias("matched"), F.count_if("inactive").alias("inactive")
    )
    return (
        select_players(cohort_counts, filters)
        .unionByName(filters.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(
            F.expr("zeroifnull(sum(matched)) AS matched"),
            F.expr("zeroifnull(sum(inactive)) AS inactive"),
            F.expr("count(DISTINCT campaign) AS campaigns"),
        )
        .select(
            "filter_id",
            "matched",
            "inactive",
            rounded_percent("inactive", "matched").alias("inactive_pct"),
            F.expr("matched - inactive AS active"),
            "campaigns",
        )
    )


def playtime_histogram(
    players: DataFrame, filters: DataFrame, width: int = 10, open_from: int = 600
) -> DataFrame:
    """Count inactive players in ``width``-second playtime bins, with an open-ended final bin.

    Negative playtimes are clamped to 0, and empty bins are omitted.
    """
    bin_start = F.expr(
        f"if(playtime_seconds >= {open_from}, {open_from}L, "
        f"greatest(playtime_seconds, 0) DIV {width} * {width})"
    )
    return _inactive_shares(players, filters, "bin_start", bin_start).selectExpr(
        "filter_id",
        "bin_start",
        f"bin_start || if(bin_start = {open_from}, 's+', "
        f"'–' || (least(bin_start + {width}, {open_from}) - 1) || 's') AS time_bin",
        "users",
        "percent_of_inactive",
    )


def level_survival(players: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the count and share of selected players, active or not, who reached each level."""
    return _count_users_reaching_steps(players, filters, "max_level").select(
        "filter_id",
        F.expr("step AS level"),
        F.expr("reached AS users_remaining"),
        rounded_percent("reached", "total").alias("percent_of_selected_players"),
    )


def quest_funnel(players: DataFrame, filters: DataFrame) -> DataFrame:
    """Count players with at least N main-quest claims, with conversion rates between steps."""
    return _count_users_reaching_steps(players, filters, "main_quest_claims").select(
        "filter_id",
        F.expr("step AS quest"),
        F.expr("reached AS users"),
        rounded_percent("reached", "reached_first").alias("percent_of_quest_1"),
        rounded_percent("reached", "reached_previous").alias(
            "conversion_from_previous"
        ),
    )


def last_event_distribution(
    players: DataFrame, filters: DataFrame, top: int = 20
) -> DataFrame:
    """Rank last custom events by inactive player count, flagging the first ``top`` ranks."""
    last_event = first_non_empty("last_custom_event", F.lit(NO_CUSTOM_EVENT))
    rank_window = Window.partitionBy("filter_id").orderBy(F.desc("users"), "event")
    return (
        _inactive_shares(players, filters, "event", last_event)
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn("in_top", F.col("rank") <= top)
    )


def tutorial_exits(players: DataFrame, filters: DataFrame) -> DataFrame:
    """Count inactive players by their highest logged tutorial step.

    Players with no step count in the denominator but get no output row; no step is imputed.
    """
    exits = _inactive_shares(players, filters, "step", F.col("tutorial_step"))
    return exits.filter("step IS NOT NULL")
