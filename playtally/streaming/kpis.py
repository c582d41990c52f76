"""Streaming daily KPIs and cohort retention.

Spark does not support exact distinct counts on a stream, so the state holds per-user aggregates.
Each batch emits only the aggregates that changed. These are added to a table partitioned by day,
and the batch operators recompute only the affected days. There is no watermark, because rows can
arrive weeks late and must still update the metrics for their event date.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import events as ev
from playtally.functions.days import parse_compact_date
from playtally.operators.activity import user_days
from playtally.operators.engagement import daily_kpis
from playtally.operators.retention import cohort_retention
from playtally.sources.deltas import DeltaTable, with_revision, latest_revision
from playtally.sources.store import TableStore
from playtally.streaming.runner import start_batch_sink

DAILY_TABLE = "daily"
RETENTION_TABLE = "retention"
USERS = DeltaTable("users", latest_revision("day", "user_id"), partition_by="day")


def _upsert_days(
    store: TableStore,
    user_updates: DataFrame,
    date_col: str,
    table: str,
    compute_metrics: Callable,
) -> None:
    """Store ``user_updates`` and recompute the rows of ``table`` for the affected dates."""
    dated_updates = user_updates.filter(F.isnotnull(date_col)).withColumn(
        "day", F.col(date_col).cast("string")
    )
    USERS.add(store, with_revision(dated_updates, store))
    affected_days = store.new_partitions(USERS.name)
    metrics = compute_metrics(USERS.read(store, affected_days))
    if table in store:
        metrics = (
            store.read(table)
            .filter(~F.col(date_col).isin(affected_days))
            .unionByName(metrics)
        )
    store.write({table: metrics.hint("rebalance")})


def stream_daily_kpis(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_TABLE`` with the daily KPIs of all events processed so far."""

    def process_batch(activity: DataFrame, store: TableStore) -> None:
        _upsert_days(store, activity, "d", DAILY_TABLE, daily_kpis)

    return start_batch_sink(user_days(events), "update", process_batch, output, every)


def stream_cohort_retention(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``RETENTION_TABLE`` with the cohort retention of all events processed so far.

    The state holds each user's first-open dates and active dates. A user gets one row per
    first-open date, but only the earliest carries their activity. A late-arriving first open
    therefore moves the user to the earlier cohort and clears their activity from the later one.
    """
    users = (
        events.filter("user_pseudo_id IS NOT NULL")
        .withColumn("d", parse_compact_date("event_date"))
        .groupBy(F.col("user_pseudo_id").alias("user_id"))
        .agg(
            F.collect_set(F.when(ev.named(ev.FIRST_OPEN), F.col("d"))).alias("opens"),
            F.collect_set("d").alias("days"),
        )
    )

    def compute_retention(cohort_members: DataFrame) -> DataFrame:
        active_days = cohort_members.select("cohort", F.explode("days").alias("ad"))
        return cohort_retention(
            active_days.withColumn("dd", F.datediff("ad", "cohort"))
        )

    def process_batch(user_updates: DataFrame, store: TableStore) -> None:
        cohort_members = user_updates.withColumn(
            "cohort", F.explode("opens")
        ).selectExpr(
            "user_id", "cohort", "if(cohort = array_min(opens), days, NULL) AS days"
        )
        _upsert_days(
            store, cohort_members, "cohort", RETENTION_TABLE, compute_retention
        )

    return start_batch_sink(users, "update", process_batch, output, every)
