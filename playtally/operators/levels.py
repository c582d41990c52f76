"""Per-level difficulty and player drop-off metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.numbers import (
    exact,
    excess,
    percent,
    round_half_up,
    sum_amounts,
)
from playtally.functions.once import with_computed

FIRST_LEVEL, LAST_LEVEL = 1, 60


def level_events(
    events: DataFrame,
    *event_names: str,
    first: int = FIRST_LEVEL,
    last: int = LAST_LEVEL,
) -> DataFrame:
    """Filter events by ``event_names`` and level range, extracting ``lvl`` and ``time_play``.

    The level is read only from the parameter's integer field.
    """
    matching_events = events.filter(ev.named(*event_names)).select(
        "event_name",
        F.col("user_pseudo_id").alias("user_id"),
        bags.as_number("time_play").alias("time_play"),
        bags.PARAMS,
    )
    with_level = with_computed(matching_events, lvl=bags.as_integer("level")).drop(
        bags.PARAMS
    )
    return with_level.filter(f"lvl BETWEEN {first} AND {last}")


def level_stats(
    events: DataFrame, first: int = FIRST_LEVEL, last: int = LAST_LEVEL
) -> DataFrame:
    """Compute distinct starting users, wins, losses and mean win time in seconds per level."""
    event_names = (ev.LEVEL_START, ev.LEVEL_WIN, ev.LEVEL_LOSE)
    win_time = F.when(ev.named(ev.LEVEL_WIN), F.col("time_play"))
    all_exact = F.count(excess(win_time)) == 0
    mean_time = F.when(all_exact, round_half_up(F.avg(exact(win_time)), 1)).otherwise(
        F.round(F.try_divide(sum_amounts(win_time), F.count(win_time)), 1)
    )
    return (
        level_events(events, *event_names, first=first, last=last)
        .groupBy("lvl")
        .agg(
            F.count_distinct(F.when(ev.named(ev.LEVEL_START), F.col("user_id"))).alias(
                "starters"
            ),
            ev.count_events_by_name(ev.LEVEL_WIN).alias("wins"),
            ev.count_events_by_name(ev.LEVEL_LOSE).alias("losses"),
            mean_time.alias("avg_win_time"),
        )
    )


def level_difficulty(levels: DataFrame, min_level: int = 2) -> DataFrame:
    """Compute the loss rate per row of ``level_stats``. The first level is excluded by default."""
    attempts = F.expr("wins + losses")
    return levels.filter(F.col("lvl") >= min_level).select(
        "lvl",
        "starters",
        attempts.alias("attempts"),
        "losses",
        F.zeroifnull(percent("losses", attempts)).alias("loss_pct"),
        "avg_win_time",
    )


def level_exit_walls(
    difficulty: DataFrame, players: DataFrame, last: int = LAST_LEVEL
) -> DataFrame:
    """Join each level's loss rate with the counts of players who reached it and churned on it.

    A player has churned on a level if it is their highest and they are inactive. ``last`` is the
    highest level that ``difficulty`` can contain.
    """
    exits = (
        players.filter("max_level >= 1")
        .groupBy(F.expr(f"least(max_level, {last + 1}) AS highest"))
        .agg(
            F.expr("count(*) AS players"),
            F.expr("count_if(inactive) AS gone"),
            F.expr(
                f"count_if(inactive AND last_custom_event = '{ev.LEVEL_LOSE}') AS gone_losing"
            ),
        )
        .withColumn("lvl", F.expr("explode(sequence(1L, highest))"))
        .groupBy("lvl")
        .agg(
            F.expr("sum(players) AS reached"),
            F.expr("sum(if(lvl = highest, gone, 0)) AS stopped"),
            F.expr("sum(if(lvl = highest, gone_losing, 0)) AS stopped_after_loss"),
        )
    )
    return (
        difficulty.select("lvl", "attempts", "loss_pct")
        .join(exits, "lvl", "left")
        .fillna(0, subset=["reached", "stopped", "stopped_after_loss"])
        .withColumn("exit_pct", percent("stopped", "reached"))
    )
