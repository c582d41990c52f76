"""Ordered funnels with a conversion window.

Each timestamp at which a device completes the first step is a funnel entry. The entry reaches each
subsequent step at the device's earliest matching event at or after the previous step. A funnel is
therefore a state machine whose state is the next expected step, and a time slice defines a fixed
transition for each state.

Slices are processed independently: for every step, a slice yields the chain of timestamps that an
entry expecting that step would match in it. Only these summaries are combined per device, and they
determine how each slice's incomplete chains continue. This distributes a high-volume device across
tasks and avoids a range join between entries and subsequent events.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.days import DAY, SECOND, time_bucket, to_utc_date
from playtally.operators.devices import is_quest_claim
from playtally.operators.skew import TIME_SLICE, salted_join
from playtally.scratch import stored

_NO_LIMIT = 2**63 - 1


def purchase_steps() -> list[Column]:
    """Return the step conditions: session start, level start, level win, quest claim, purchase."""
    initial_steps = map(ev.named, (ev.SESSION_START, ev.LEVEL_START, ev.LEVEL_WIN))
    return [*initial_steps, is_quest_claim(), ev.named(ev.PURCHASE)]


def _chains_in_slices(
    events: DataFrame, steps: Sequence[Column], slice_width: int
) -> DataFrame:
    """Compute ``chain_n`` per timestamp: the times matched from step ``n`` on, within the slice."""
    matches = (
        events.filter(F.isnotnull("user_id") & reduce(or_, steps))
        .groupBy("user_id", F.col("event_timestamp").alias("ts"))
        .agg(*(F.bool_or(step).alias(f"takes_{n}") for n, step in enumerate(steps)))
        .withColumn("slice", time_bucket("ts", slice_width))
    )
    desc_window = Window.partitionBy("user_id", "slice").orderBy(F.desc("ts"))
    lookahead = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    tail = "NULL"
    for n in reversed(range(len(steps))):
        chain = F.expr(f"if(takes_{n}, array(ts) || ifnull({tail}, array()), NULL)")
        matches = matches.withColumn(
            tail := f"chain_{n}", F.last(chain, True).over(lookahead)
        )
    return matches.withColumn("leads_slice", F.lead("ts").over(desc_window).isNull())


def _extend_chain(n: int, num_steps: int) -> Column:
    """Extend ``chain_n`` with matches from later slices, starting at its next expected step."""
    onward_cols = (
        ", ".join(f"onward_{step}" for step in range(n + 1, num_steps)) or "NULL"
    )
    return F.expr(
        f"chain_{n} || ifnull(get(array({onward_cols}), size(chain_{n}) - 1), array())"
    )


def funnel_entries(
    events: DataFrame,
    steps: Sequence[Column],
    within: int = DAY,
    slice_width: int = TIME_SLICE,
) -> DataFrame:
    """Return one row per funnel entry, with its ``user_id`` and the ``times`` of the steps reached.

    ``steps`` are predicates on the output of ``devices.flatten_events``. The last time is at most
    ``within`` microseconds after the first. Other events may occur between steps, and one event may
    match several entries or steps. Duplicate rows and ``slice_width`` do not affect the result.
    """
    if not steps or within < 0:
        raise ValueError("A funnel needs a step and a time limit that is not negative")
    chains = _chains_in_slices(events, steps, slice_width)
    lookahead = Window.partitionBy("user_id").orderBy(F.desc("slice"))
    lookahead = lookahead.rowsBetween(Window.unboundedPreceding, -1)
    slices = chains.filter("leads_slice")
    for n in reversed(range(1, len(steps))):
        next_chain = F.last(_extend_chain(n, len(steps)), ignorenulls=True).over(
            lookahead
        )
        slices = slices.withColumn(f"onward_{n}", next_chain)
    tails = slices.select(
        "user_id", "slice", *(f"onward_{n}" for n in range(1, len(steps)))
    )

    times = F.filter(
        _extend_chain(0, len(steps)), lambda time: time - F.col("ts") <= within
    )
    entries = chains.filter("takes_0").join(tails, ["user_id", "slice"])
    return entries.select("user_id", times.alias("times"))


def ordered_funnel(
    events: DataFrame, steps: Sequence[Column], within: int = DAY
) -> DataFrame:
    """Count the ``funnel_entries`` that reach each ``step`` (1-based), per UTC entry date.

    ``users`` counts distinct devices, ``conversion`` is the ratio to the previous step's entries,
    and ``avg_seconds`` is the mean time since entry. Steps with no entries still get a row.
    """
    entries = funnel_entries(events, steps, within).select(
        to_utc_date("times[0]").alias("d"), "user_id", "times"
    )
    indices = range(len(steps))
    device_totals = entries.groupBy("d", "user_id").agg(
        *(F.expr(f"count(get(times, {n})) AS entries_{n}") for n in indices),
        *(
            F.expr(f"sum((get(times, {n}) - times[0])::DECIMAL(19)) AS wait_{n}")
            for n in indices
        ),
    )
    step_metrics = (
        F.struct(
            F.lit(n + 1).alias("step"),
            F.expr(f"sum(entries_{n}) AS entries"),
            F.expr(f"count_if(entries_{n} > 0) AS users"),
            F.try_divide(
                F.sum(f"entries_{n}"), F.sum(f"entries_{n - 1}") if n else F.lit(0)
            ).alias("conversion"),
            F.expr(
                f"try_divide(double(sum(wait_{n})), sum(entries_{n})) / {SECOND} avg_seconds"
            ),
        )
        for n in indices
    )
    daily_metrics = device_totals.groupBy("d").agg(
        F.array(*step_metrics).alias("steps")
    )
    return daily_metrics.select("d", F.inline("steps"))


def stopped_entries(
    events: DataFrame, steps: Sequence[Column], within: int = DAY
) -> DataFrame:
    """Return incomplete entries with ``user_id``, ``entered``, the missed ``step`` and ``reason``.

    The first matching reason applies:

    - ``late``: the device completed the step after the conversion window;
    - ``pending``: no device has an event after the window, so the entry may still convert;
    - ``stayed``: the device was seen after the window, but never completed the step;
    - ``left``: the device was not seen after the window.

    Rows without a device ID are ignored, and duplicate rows do not affect the result.
    """
    if within < 0:
        raise ValueError("A funnel needs a time limit that is not negative")
    on_time_steps = F.size(
        F.filter("times", lambda time: time - F.col("times")[0] <= within)
    )
    entries = funnel_entries(events, steps, _NO_LIMIT).select(
        "user_id",
        F.col("times")[0].alias("entered"),
        (on_time_steps + 1).alias("step"),
        (F.size("times") > on_time_steps).alias("late"),
    )
    dropoffs = stored(entries.filter(F.col("step") <= len(steps)))
    by_device = events.filter("user_id IS NOT NULL").groupBy("user_id")
    last_seen = stored(by_device.agg(F.max("event_timestamp").alias("last_seen")))
    reason = (
        F.when(F.col("late"), "late")
        .when(
            last_seen.agg(F.max("last_seen")).scalar() - F.col("entered") <= within,
            "pending",
        )
        .when(F.col("last_seen") - F.col("entered") > within, "stayed")
        .otherwise("left")
    )
    joined = salted_join(dropoffs, last_seen, "user_id", ["entered"])
    return joined.select("user_id", "entered", "step", reason.alias("reason"))


def funnel_dropoffs(
    events: DataFrame, steps: Sequence[Column], within: int = DAY
) -> DataFrame:
    """Count ``stopped_entries`` per UTC entry date, missed ``step`` and ``reason``.

    For each day and step, ``entries`` sums to the drop-off in ``ordered_funnel``, and ``share`` is
    relative to that total. ``users`` counts distinct devices. Reasons with no entries are omitted.
    """
    keys = ["d", "step", "reason"]
    dropoffs = stopped_entries(events, steps, within).withColumn(
        "d", to_utc_date("entered")
    )
    per_device = dropoffs.groupBy(*keys, "user_id").count()
    counts = per_device.groupBy(*keys).agg(
        F.expr("sum(count) entries"), F.expr("count(*) users")
    )
    return counts.withColumn(
        "share", F.expr("entries / sum(entries) OVER (PARTITION BY d, step)")
    )
