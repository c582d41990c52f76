"""The export window: the date range covered by the event log, which bounds every report."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.days import (
    DAY,
    parse_compact_date,
    day_literal,
    start_of_day_micros,
    shard_name,
)
from playtally.operators.shapes import parse_event_date
from playtally.scratch import checkpointed


@dataclass(frozen=True)
class ExportWindow:
    """The first and last day with events, both ``None`` if no event has a valid date.

    The last day is always partial. The bounds are literals, so filters built from them
    prune shard partitions and Parquet row groups.
    """

    first_day: date | None
    last_day: date | None

    @classmethod
    def from_label(cls, label: str | None) -> Self:
        """Parse a window from its ``label``."""
        return (
            cls(*map(date.fromisoformat, label.split("..")))
            if label
            else cls(None, None)
        )

    def __bool__(self) -> bool:
        return self.last_day is not None

    @property
    def label(self) -> str | None:
        """The window formatted as ``yyyyMMdd..yyyyMMdd``."""
        return (
            f"{shard_name(self.first_day)}..{shard_name(self.last_day)}"
            if self
            else None
        )

    def covers(self, other: Self) -> bool:
        """Return whether this window contains every day of ``other``."""
        if not (self and other):
            return not other
        return self.first_day <= other.first_day and other.last_day <= self.last_day

    def bounds(self) -> dict[str, Column]:
        """Return ``first_day`` and ``last_day`` as literal columns."""
        return {
            "first_day": day_literal(self.first_day),
            "last_day": day_literal(self.last_day),
        }

    def holds_shard(self) -> Column:
        """Return a predicate for shard names within the window, compared as strings."""
        if not self:
            return F.lit(False)
        first_shard = shard_name(self.first_day)
        last_shard = shard_name(self.last_day)
        return F.expr(f"shard >= '{first_shard}' AND shard <= '{last_shard}'")

    def holds_clock(self) -> Column:
        """Return a predicate for event timestamps within the window, with a one-day tolerance."""
        if not self:
            return F.lit(False)
        earliest = start_of_day_micros(self.first_day) - DAY
        latest = start_of_day_micros(self.last_day) + 2 * DAY
        return F.expr(
            f"event_timestamp >= {earliest}L AND event_timestamp <= {latest}L"
        )

    def trusts_time(self) -> Column:
        """Return a predicate for events that are valid for timestamp-based calculations."""
        return self.holds_shard() & self.holds_clock()

    def age(self, day: Column | str) -> Column:
        """Return the number of days from ``day`` to the last day of the window."""
        return F.datediff(day_literal(self.last_day), day)

    def has_observed(self, day: Column | str, offset: Column | int) -> Column:
        """Return a predicate for whether ``day + offset`` falls before the partial last day."""
        return self.age(day) > offset

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per day ``d``, including days without events."""
        num_days = (self.last_day - self.first_day).days + 1 if self else 0
        day = F.date_add(day_literal(self.first_day), F.col("id").cast("int"))
        return spark.range(num_days, numPartitions=1).select(day.alias("d"))


def get_event_dates(events: DataFrame) -> DataFrame:
    """Return one row per day ``d`` with at least one event."""
    return parse_event_date(events.select("event_date").distinct())


def detect_window(events: DataFrame) -> ExportWindow:
    """Detect the export window in a single scan of the date column."""
    return ExportWindow(*get_event_dates(events).agg(F.min("d"), F.max("d")).first())


def describe_window(events: DataFrame) -> DataFrame:
    """Summarize the window in one row: bounds, event days, and total, undated and outside rows."""
    counts = checkpointed(events.groupBy("shard", "event_date").count())
    window = detect_window(counts)
    counts = counts.withColumns(
        {"d": parse_compact_date("event_date"), "inside": window.holds_shard()}
    )
    return counts.agg(
        *(bound.alias(name) for name, bound in window.bounds().items()),
        F.expr("count(DISTINCT d) AS days"),
        F.expr("zeroifnull(sum(count)) AS total_rows"),
        F.expr("zeroifnull(sum(count) FILTER (WHERE d IS NULL)) AS undated_rows"),
        F.expr("zeroifnull(sum(count) FILTER (WHERE NOT inside)) AS outside_rows"),
    )
