"""In-game currency metrics: sources, sinks and user balances.

Amounts are summed as decimals, so a fully spent balance is exactly 0 regardless of row order.
Negative amounts and duplicate rows are included; timestamps and shards are ignored.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.numbers import exact_sums, magnitude_bucket
from playtally.operators.shapes import parse_event_date
from playtally.operators.skew import with_running_aggregates

_FLOWS = {"earned": ev.EARN, "spent": ev.SPEND}
_SUMS = [f"{flow}{suffix}" for flow in _FLOWS for suffix in ("", "_excess")]


def _aggregate_flows(events: DataFrame, group_key: Column) -> DataFrame:
    """Compute ``exact_sums`` of both flows by day and key, for events with a date and device ID."""
    amount = F.when(ev.named(*_FLOWS.values()), bags.as_number("value"))
    user_events = events.filter("user_pseudo_id IS NOT NULL").withColumn(
        "amount", amount
    )
    sum_exprs = (
        expr
        for flow, event_name in _FLOWS.items()
        for expr in exact_sums(F.when(ev.named(event_name), F.col("amount")), flow)
    )
    return parse_event_date(
        user_events.groupBy("event_date", group_key).agg(*sum_exprs)
    ).fillna(0, _SUMS)


def _flows_as_doubles() -> list[Column]:
    return [F.expr(f"double({flow}) + {flow}_excess AS {flow}") for flow in _FLOWS]


def _running_balance(running_window: WindowSpec) -> Column:
    base_balance = F.expr("sum(earned - spent)").over(running_window).cast("double")
    return base_balance + F.expr("sum(earned_excess - spent_excess)").over(
        running_window
    )


def user_balances(events: DataFrame) -> DataFrame:
    """Compute ``exact_sums`` of both flows and the running ``balance`` per user and active day."""
    daily_flows = _aggregate_flows(events, F.col("user_pseudo_id").alias("user_id"))
    return daily_flows.withColumn(
        "balance", _running_balance(Window.partitionBy("user_id").orderBy("d"))
    )


def flows_by_position(events: DataFrame) -> DataFrame:
    """Sum ``earned`` and ``spent`` by day and ``position``, keeping null positions as a group."""
    transactions = events.filter(ev.named(*_FLOWS.values()))
    flows = _aggregate_flows(transactions, bags.as_text("position").alias("position"))
    return flows.select("d", "position", *_flows_as_doubles())


def daily_economy(balances: DataFrame) -> DataFrame:
    """Aggregate ``user_balances`` into daily users, flows, ``supply`` and balance statistics.

    Supply includes inactive users' balances. ``median_balance`` and ``overdrawn`` cover only that
    day's active users. The median is exact and uses running counts to avoid a full sort per day.
    """
    balance_counts = balances.groupBy("d", "balance").agg(
        F.count("*").alias("users"), *(F.sum(name).alias(name) for name in _SUMS)
    )
    running_counts = with_running_aggregates(
        balance_counts,
        ["d"],
        [magnitude_bucket("balance")],
        ["balance"],
        sums=["users"],
    )
    lower_median_sql = (
        "max(balance) FILTER (WHERE users_before <= (users_total - 1) DIV 2)"
    )
    upper_median_sql = "max(balance) FILTER (WHERE users_before <= users_total DIV 2)"
    daily_stats = running_counts.groupBy("d").agg(
        *(F.sum(name).alias(name) for name in ("users", *_SUMS)),
        F.expr(f"{lower_median_sql} / 2 + {upper_median_sql} / 2 AS median_balance"),
        F.expr("sum(if(balance < 0, users, 0)) AS overdrawn"),
    )
    supply = _running_balance(Window.orderBy("d")).alias("supply")
    return daily_stats.select(
        "d", "users", *_flows_as_doubles(), supply, "median_balance", "overdrawn"
    )
