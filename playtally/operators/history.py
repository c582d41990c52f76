"""Point-in-time churn metrics for multiple run dates, computed in one pass over the event log.

A later run sees more shards, so its window is at least as wide. An event included in one run is
therefore included in all later runs, and the same holds for install records. Both are assigned to
the first run that includes them, and running aggregates give the state at every later run.

Devices and installs have a row only for the runs in which they change. They are aggregated per
campaign and validity interval before being exploded to one row per run.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.days import DAY, day_literal, shard_name, time_bucket
from playtally.functions.once import with_computed
from playtally.functions.text import trim_to_null
from playtally.operators import devices
from playtally.operators.installs import InstallPeriod, install_claims
from playtally.operators.shapes import parse_event_date, union_by_name
from playtally.operators.window import ExportWindow
from playtally.scratch import checkpointed

# A device's contribution to its install. Unlike maxima, sums can be retracted when its ID changes.
_DEVICE_MEASURE_EXPRS = {
    "devices": "1L",
    "played": "bigint(playtime_seconds > 0)",
    "unplayed": "bigint(playtime_seconds = 0)",
    "claims": "main_quest_claims",
}


def historical_windows(
    events: DataFrame, run_dates: Sequence[date]
) -> dict[date, ExportWindow]:
    """Map each run date to the export window of the shards up to that date."""
    shard_dates = parse_event_date(events.select("shard", "event_date").distinct())
    shards = shard_dates.groupBy("shard").agg(F.min("d"), F.max("d")).collect()

    def build_window(run_date: date) -> ExportWindow:
        days = [
            day
            for shard, *bounds in shards
            if shard <= shard_name(run_date)
            for day in bounds
        ]
        return ExportWindow(min(days, default=None), max(days, default=None))

    return {run_date: build_window(run_date) for run_date in run_dates}


def dated_states(events: DataFrame, widest: ExportWindow) -> DataFrame:
    """Compute ``devices.device_states`` at a grain where no row straddles a window boundary.

    The grain is shard and event-time day. Midnight gets its own bucket because windows end on it.
    """
    bucket = time_bucket("event_timestamp", DAY) + time_bucket(
        "event_timestamp - 1", DAY
    )
    flat_events = devices.flatten_events(events, widest, keep=["shard"]).withColumn(
        "clock", bucket
    )
    return devices.device_states(flat_events, by=["shard", "clock"]).drop("clock")


def _first_matching_run(run_conditions: Sequence[Column]) -> Column:
    """Return the index of the first run whose condition is true."""
    return F.coalesce(
        *(F.when(condition, run) for run, condition in enumerate(run_conditions))
    )


def _build_validity_intervals(
    changes: DataFrame, key: str, aggs: Mapping[str, Column], num_runs: int
) -> DataFrame:
    """Accumulate changes, one per ``key`` and ``run``, into states valid ``until`` the next one."""
    run_window = Window.partitionBy(key).orderBy("run")
    running_aggs = (
        aggregate.over(run_window).alias(name) for name, aggregate in aggs.items()
    )
    valid_until = F.lead("run", default=num_runs).over(run_window)
    return changes.select(key, "run", valid_until.alias("until"), *running_aggs)


def device_changes(
    states: DataFrame,
    windows: Mapping[date, ExportWindow],
    hours: int = devices.INACTIVITY_HOURS,
) -> DataFrame:
    """Return each device's deltas to the measures and ``active``, per ``af_id`` and ``run``."""
    run_conditions = [
        (F.col("shard") <= shard_name(run_date)) & window.trusts_time()
        for run_date, window in windows.items()
    ]
    updates = checkpointed(
        states.withColumn("event_timestamp", F.col("last_event_ts"))
        .transform(with_computed, run=_first_matching_run(run_conditions))
        .filter("run IS NOT NULL")
        .drop("shard", "event_timestamp")
        .transform(devices.merge_device_states, ["run"])
    )
    run_max_ts = dict(updates.groupBy("run").agg(F.max("last_event_ts")).collect())
    min_ts = min(run_max_ts.values(), default=0)
    as_of_ts = list(
        accumulate((run_max_ts.get(run, min_ts) for run in range(len(windows))), max)
    )

    identified = updates.filter("user_id IS NOT NULL")
    aggs = devices.state_aggregates(identified.drop("user_id", "run").columns)
    interval_cols = ["run", "until"]
    rollup = devices.device_rollup(
        _build_validity_intervals(identified, "user_id", aggs, len(windows)),
        interval_cols,
    )
    summaries = devices.device_summaries(
        rollup, F.lit(as_of_ts[-1]), hours, interval_cols
    )

    def is_active(now: Column) -> Column:
        return ~devices.is_inactive(F.col("last_activity_ts"), now, hours)

    active_until = F.least(
        F.greatest(F.size(F.filter(F.lit(as_of_ts), is_active)), "run"), "until"
    )
    deltas = (
        F.expr(f"sign * {expr} AS {name}")
        for name, expr in _DEVICE_MEASURE_EXPRS.items()
    )
    return (
        summaries.withColumn("lapse", active_until)
        .selectExpr(
            "*",
            "stack(3, run, 1, 1, lapse, 0, -1, until, -1, 0) AS (due, sign, active)",
        )
        .filter(F.col("due") < len(windows))
        .select(
            trim_to_null("af_id").alias("af_id"),
            F.col("due").alias("run"),
            "active",
            *deltas,
        )
    )


def _install_changes(records: DataFrame, periods: Sequence[InstallPeriod]) -> DataFrame:
    claims = install_claims(records, periods[-1]).select("*", "claim.install_date")
    run = _first_matching_run([period.holds_install() for period in periods])
    return claims.select("af_id", run.alias("run"), "claim")


def churn_history(
    states: DataFrame,
    records: DataFrame,
    start: date,
    windows: Mapping[date, ExportWindow],
    hours: int = devices.INACTIVITY_HOURS,
) -> DataFrame:
    """Return the churn report's install and player counts per campaign, as of each run date.

    ``states`` comes from ``dated_states``, ``records`` holds the install reports, and ``windows``
    comes from ``historical_windows`` for one or more ascending run dates.
    """
    claims = _install_changes(
        records, [InstallPeriod(start, run_date) for run_date in windows]
    )
    aggs = {"claim": F.max("claim")} | {
        name: F.sum(name) for name in ("active", *_DEVICE_MEASURE_EXPRS)
    }
    changes = (
        union_by_name([claims, device_changes(states, windows, hours)])
        .groupBy("af_id", "run")
        .agg(*(aggregate.alias(name) for name, aggregate in aggs.items()))
    )
    counts = {
        "installs": "true",
        "matched": "devices > 0",
        "inactive": "devices > 0 AND active = 0",
        "zero_playtime": "active = 0 AND played = 0 AND unplayed > 0",
    }
    dates = F.slice(
        F.array(*map(day_literal, windows)), F.expr("run + 1"), F.expr("until - run")
    )
    return (
        _build_validity_intervals(changes, "af_id", aggs, len(windows))
        .filter("claim IS NOT NULL")
        .groupBy("claim.campaign", "run", "until")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in counts.items()
            ),
            F.expr("zeroifnull(max(claims)) AS max_claims"),
        )
        .withColumn("run_date", F.explode(dates))
        .groupBy("run_date", "campaign")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max("max_claims").alias("max_claims"),
        )
    )
