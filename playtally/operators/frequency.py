"""Active days per user over a sliding window, computed only from the daily ``audiences`` bitmaps.

Each user has a bit-sliced counter: plane ``i`` holds bit ``i`` of all counters in a block (Rinfret,
O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001). As the window slides, one day's
bitmap is added to the counters and another is subtracted, 64 users at a time. User-day rows are
never materialized, and a task holds 4 KB per day regardless of the number of users.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.audiences import united
from playtally.shipping import ship_package

WINDOW_DAYS = 28


class SlicedCounters:
    """Bit-sliced counters from 0 to ``max_count``, one per bit of ``words`` 64-bit words."""

    def __init__(self, max_count: int, words: int):
        self._planes = np.zeros((max_count.bit_length(), words), np.uint64)

    def add(self, mask: np.ndarray) -> None:
        """Increment the counters selected by ``mask``. A bit that flips to 0 carries."""
        for plane in self._planes:
            plane ^= mask
            mask = mask & ~plane

    def subtract(self, mask: np.ndarray) -> None:
        """Decrement the counters selected by ``mask``. A bit that flips to 1 borrows."""
        for plane in self._planes:
            plane ^= mask
            mask = mask & plane

    def histogram(self) -> np.ndarray:
        """Return the number of counters at each value, starting from 0."""
        value_masks = ~np.zeros_like(self._planes[:1])
        for plane in self._planes:
            value_masks = np.concatenate([value_masks & ~plane, value_masks & plane])
        return np.bitwise_count(value_masks).sum(axis=1, dtype=np.int64)


def _block_frequency_histogram(block: pa.Table, window: int) -> pa.Table:
    """Compute the active-days histogram for each day whose window contains a user of the block."""
    bitmaps = [np.frombuffer(bits, np.uint64) for bits in block["bits"].to_pylist()]
    bitmap_by_day = dict(zip(block["day"].to_pylist(), bitmaps))
    counters = SlicedCounters(window, len(bitmaps[0]))
    rows = []
    for day in sorted(
        {day + offset for day in bitmap_by_day for offset in range(window + 1)}
    ):
        if day - window in bitmap_by_day:
            counters.subtract(bitmap_by_day[day - window])
        if day in bitmap_by_day:
            counters.add(bitmap_by_day[day])
        user_counts = counters.histogram()
        days_active = np.flatnonzero(user_counts[1:]) + 1
        rows.append(
            [np.full_like(days_active, day), days_active, user_counts[days_active]]
        )
    return pa.table([*np.concatenate(rows, axis=1)], ["day", "days_active", "users"])


def play_frequency(bitmaps: DataFrame, window: int = WINDOW_DAYS) -> DataFrame:
    """Count, per day ``d``, the ``users`` active on exactly ``days_active`` of ``window`` days.

    ``bitmaps`` is the output of ``audiences.build_user_bitmaps``, grouped by ``d`` and any other
    keys; overlaps and duplicates are allowed. The window spans calendar days and ends on ``d``.
    ``share`` is relative to all users active in the window. Days without activity and
    ``days_active`` values without users are omitted.
    """
    if window < 1:
        raise ValueError("The window needs at least one day")
    ship_package(bitmaps.sparkSession)
    dated = bitmaps.withColumn("day", F.unix_date(F.col("d").cast("date"))).filter(
        "day IS NOT NULL"
    )

    def compute_histogram(block: pa.Table) -> pa.Table:
        return _block_frequency_histogram(block, window)

    return (
        united(dated, ["day"])
        .groupBy("block")
        .applyInArrow(compute_histogram, "day long, days_active long, users long")
        .groupBy("day", "days_active")
        .agg(F.sum("users").alias("users"))
        .join(dated.select("day").distinct(), "day")
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("d"),
            F.col("days_active").cast("int"),
            "users",
            (F.col("users") / F.sum("users").over(Window.partitionBy("day"))).alias(
                "share"
            ),
        )
    )
