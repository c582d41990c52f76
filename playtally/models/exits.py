"""Sequential pattern mining on players' last sessions before they churn."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.models.sequence_mining import mine_frequent_patterns
from playtally.operators import devices
from playtally.operators.sequences import session_steps
from playtally.scratch import checkpointed, work_tables
from playtally.session import run_concurrently


def exit_sessions(
    events: DataFrame, hours: int = devices.INACTIVITY_HOURS
) -> DataFrame:
    """Return the ``user_id`` and ``start_ts`` of each inactive device's last session."""
    max_ts = events.agg(F.max("event_timestamp")).scalar()
    start_ts = F.when(ev.named(ev.SESSION_START), F.col("event_timestamp"))
    last_activity = F.coalesce(
        F.max(devices.heartbeat_time()), F.max("event_timestamp")
    )
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max(start_ts).alias("start_ts"), last_activity.alias("last_activity"))
        .filter(
            F.isnotnull("start_ts")
            & devices.is_inactive(F.col("last_activity"), max_ts, hours)
        )
        .drop("last_activity")
    )


def _session_key() -> Column:
    return F.concat_ws(" ", F.col("start_ts").cast("string"), "user_id").alias(
        "sequence"
    )


def exit_sequences(
    events: DataFrame,
    min_share: float = 0.01,
    min_exits: int = 10,
    hours: int = devices.INACTIVITY_HOURS,
) -> DataFrame:
    """Mine each game event ``pattern`` found in at least ``min_share`` and ``min_exits`` of exits.

    A session contains a pattern if its events occur at strictly increasing timestamps, with gaps
    allowed. The second and third events logged for an impression are excluded as duplicates.
    ``exits`` and ``sessions`` are the pattern's support in ``exit_sessions`` and in all sessions.
    ``lift`` is its frequency in exits divided by its overall frequency; both denominators include
    empty sessions.
    """
    is_gameplay = F.col("is_custom") & ~ev.named(*ev.IMPRESSION_EVENTS[1:])
    with work_tables(events.sparkSession) as store:
        item = F.col("event_name").alias("item")
        steps, exits = run_concurrently(
            events.sparkSession,
            [
                lambda: store(
                    session_steps(events, is_gameplay).select(
                        _session_key(), "ts", item
                    )
                ),
                lambda: store(exit_sessions(events, hours).select(_session_key())),
            ],
        )
        session_count = steps.filter("item IS NULL").count()
        exit_count = exits.count()
        min_support = max(min_exits, ceil(Fraction(str(min_share)) * exit_count), 1)
        exit_steps = store(steps.join(exits, "sequence", "left_semi"))
        patterns = mine_frequent_patterns(exit_steps, min_support, background=steps)

    exit_share = F.try_divide("support", F.lit(exit_count))
    return patterns.select(
        "pattern",
        F.col("support").alias("exits"),
        F.col("background_support").alias("sessions"),
        exit_share.alias("exit_share"),
        (exit_share / F.try_divide("background_support", F.lit(session_count))).alias(
            "lift"
        ),
    )


def _join_subpatterns(patterns: DataFrame) -> DataFrame:
    """Join each pattern to the counts of every subpattern (``part``) with one event removed.

    Subpatterns of a frequent pattern are also frequent, so only the empty pattern is unmatched. It
    occurs in every session, so its counts are the totals, derived from the pattern's share and lift.
    """
    subpatterns_sql = "transform(pattern, (left_out, gap) -> filter(pattern, (item, nth) -> nth != gap))"
    subpatterns = patterns.selectExpr(
        "pattern part", "exits part_exits", "sessions part_sessions"
    )
    totals = {
        "part_exits": "exits / exit_share",
        "part_sessions": "sessions * lift / exit_share",
    }
    return (
        patterns.withColumn(
            "part", F.explode(F.array_distinct(F.expr(subpatterns_sql)))
        )
        .join(subpatterns, "part", "left")
        .withColumns(
            {name: F.expr(f"ifnull({name}, round({n}))") for name, n in totals.items()}
        )
    )


def exit_signals(patterns: DataFrame, false_alarm: float = 0.05) -> DataFrame:
    """Flag the ``exit_sequences`` whose exit rate significantly exceeds that of their subpatterns.

    A pattern inherits the lift of any predictive event it contains, so thousands have high lift.
    Each ``exit_rate`` (exits / sessions) is therefore tested against every subpattern one event
    shorter (Webb, "Discovering significant patterns", Machine Learning 2007). ``part_rate`` is the
    highest subpattern rate and ``z`` the minimum z-score, taken as 0 where the rates cannot differ.
    ``signal`` uses a threshold that keeps the family-wise error rate at most about ``false_alarm``,
    assuming independent sessions.

    A pattern is ``closed`` unless a longer one occurs in exactly the same exits. No rows are
    filtered out. ``patterns`` must be the complete, unfiltered output of ``exit_sequences``.
    """
    if not 0 < false_alarm < 1:
        raise ValueError("false_alarm must lie between 0 and 1")
    patterns = checkpointed(patterns)
    pairs = _join_subpatterns(patterns).withColumn(
        "rate", F.expr("part_exits / part_sessions")
    )
    finite_pop_correction = "try_divide(part_sessions - sessions, part_sessions - 1)"
    z_score = f"try_divide(exits - sessions * rate, sqrt(sessions * rate * (1 - rate) * {finite_pop_correction}))"
    scored = pairs.groupBy("pattern", "exits", "sessions").agg(
        F.expr("exits / sessions AS exit_rate"),
        F.expr("max(rate) AS part_rate"),
        F.expr(f"min(zeroifnull({z_score})) AS z"),
    )
    # Bonferroni correction, using the normal tail bound P(Z > z) < exp(-z * z / 2).
    z_threshold = F.sqrt(2 * F.ln(patterns.agg(F.count("*")).scalar() / false_alarm))
    non_closed = pairs.filter("exits = part_exits").selectExpr(
        "part AS pattern", "false AS closed"
    )
    return (
        scored.withColumn("signal", F.col("z") >= z_threshold)
        .join(non_closed.distinct(), "pattern", "left")
        .fillna({"closed": True})
    )
