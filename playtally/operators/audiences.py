"""Exact user bitmaps that support union and intersection without rescanning the event log.

User IDs are dictionary-encoded rather than hashed, so there are no collisions. A set is stored as
one ``bits`` row per non-empty ``block`` of 32,768 user numbers. Blocks are independent, so all set
operations are parallelized by block.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.text import trim_to_null
from playtally.operators.shapes import parse_event_date
from playtally.operators.skew import salted_join, with_running_aggregates
from playtally.shipping import ship_package


def campaign_visits(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Return distinct ``(d, campaign, user_id)`` rows for events with a valid date and device ID.

    The campaign is looked up by each event's own attribution ID and is null if no install matches.
    """
    user_events = events.filter("user_pseudo_id IS NOT NULL").select(
        "event_date",
        F.col("user_pseudo_id").alias("user_id"),
        ev.attribution_id().alias("af_id"),
    )
    visits = parse_event_date(user_events.distinct()).withColumn(
        "af_id", trim_to_null("af_id")
    )
    attributed_visits = salted_join(visits, installs, "af_id", ["user_id"], "left")
    return attributed_visits.select("d", "campaign", "user_id").distinct()


def assign_user_numbers(users: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive numbers from ``start`` to distinct users, without a global sort."""
    bucket_keys = [F.shiftright(F.xxhash64("user_id"), 50)]
    running_counts = with_running_aggregates(
        users.withColumn("one", F.lit(1)), [], bucket_keys, ["user_id"], sums=["one"]
    )
    return running_counts.select(
        "user_id", (F.col("one_before") + start).alias("number")
    )


def build_user_bitmaps(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build bitmaps of user ``number`` values for each ``by`` group.

    Shuffle the narrow rows before aggregating, since a partial bitmap takes 4 KB even for one user.
    """
    position = F.col("number") + 1
    return (
        members.withColumn("block", F.bitmap_bucket_number(position))
        .repartition("block")
        .groupBy(*by, "block")
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    )


def united(sets: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Union the bitmaps in each ``by`` group. Duplicate inputs do not affect the result."""
    return sets.groupBy(*by, "block").agg(F.bitmap_or_agg("bits").alias("bits"))


def count_distinct_users(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact distinct ``users`` count across the bitmaps in each ``by`` group."""
    user_count = F.zeroifnull(F.sum(F.bitmap_count("bits")))
    return united(sets, by).groupBy(*by).agg(user_count.alias("users"))


def day_and_campaign_audiences(sets: DataFrame) -> DataFrame:
    """Roll up ``(d, campaign)`` bitmaps into one ``audience`` per day and one per campaign."""
    audience_name = F.expr(
        "explode(array_compact(array('day:' || string(d), 'campaign:' || campaign)))"
    )
    return united(sets.withColumn("audience", audience_name), ["audience"])


def _count_block_overlaps(block: pa.Table) -> pa.Table:
    """Count each bitmap's overlap with all subsequent ones, scanning only its nonzero words."""
    block = block.sort_by("audience")
    words = np.stack(
        [np.frombuffer(bits, np.uint64) for bits in block["bits"].to_pylist()], axis=1
    )
    pairs = []
    for i in range(len(block)):
        nonzero_words = words[words[:, i] != 0, i:]
        overlap_counts = np.bitwise_count(
            nonzero_words[:, 1:] & nonzero_words[:, :1]
        ).sum(axis=0, dtype=np.int64)
        offsets = np.flatnonzero(overlap_counts)
        pairs.append(
            [np.full_like(offsets, i), i + 1 + offsets, overlap_counts[offsets]]
        )
    *pair_indices, overlap_counts = np.concatenate(pairs, axis=1)
    audience_a, audience_b = map(block["audience"].take, pair_indices)
    return pa.table(
        {"audience_a": audience_a, "audience_b": audience_b, "shared": overlap_counts}
    )


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """Return sizes and Jaccard index for each overlapping pair, with ``audience_a < audience_b``.

    ``audiences`` must have one row per ``audience`` and block. Bitmaps are intersected locally
    within each block, and only the counts for overlapping pairs are shuffled.
    """
    ship_package(audiences.sparkSession)
    pairs = (
        audiences.groupBy("block")
        .applyInArrow(
            _count_block_overlaps, "audience_a string, audience_b string, shared long"
        )
        .groupBy("audience_a", "audience_b")
        .agg(F.sum("shared").alias("shared"))
    )
    sizes = count_distinct_users(audiences, ["audience"])
    for side in "ab":
        pairs = pairs.join(
            sizes.toDF(f"audience_{side}", f"users_{side}"), f"audience_{side}"
        )
    return pairs.withColumn(
        "combined", F.expr("users_a + users_b - shared")
    ).selectExpr(
        "audience_a",
        "audience_b",
        "users_a",
        "users_b",
        "shared",
        "combined",
        "shared / combined AS jaccard",
    )
