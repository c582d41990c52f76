"""Streaming deduplication of events that are delivered more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import events as ev
from playtally.functions.days import parse_compact_date
from playtally.operators.quality import event_fingerprint
from playtally.operators.shapes import sum_by_keys
from playtally.sources.deltas import DeltaTable
from playtally.sources.store import TableStore
from playtally.streaming.runner import held, start_batch_sink

DEDUPLICATED_TABLE = "kept"
INFLATION_TABLE = "inflation"

# Each fingerprint is written only once, so merging only needs to compact files.
SEEN = DeltaTable("seen", lambda df: df, partition_by="day_key", clustered=True)

_BROADCAST_MARKS = 2_000_000

_STATE_COLUMNS = ("day_key", "identity", "mark")
_KEYS = ("event_date", "event_name")
_MEASURES = ("delivered", "kept", "delivered_revenue", "kept_revenue")


def _aggregate_stage_totals(
    events: DataFrame, stage: str, revenue: Column
) -> DataFrame:
    return events.groupBy(*_KEYS).agg(
        F.count("*").alias(stage), F.sum(revenue).alias(f"{stage}_revenue")
    )


def _day_key() -> Column:
    """Return the partition key: the raw event date, or a placeholder if missing or invalid."""
    has_valid_date = parse_compact_date("event_date").isNotNull()
    return (
        F.when(has_valid_date, F.col("event_date"))
        .otherwise("undated")
        .alias("day_key")
    )


def _mark(events: DataFrame) -> Column:
    """Return a cheap 64-bit row hash. Duplicates always match, but distinct rows may collide."""
    return F.xxhash64(*events.drop("shard").columns).alias("mark")


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy("mark").count().filter("count > 1").select("mark")


def _first_copies(keyed: DataFrame) -> DataFrame:
    """Keep each event's row from the earliest shard. Most duplicates drop before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*_STATE_COLUMNS).orderBy("shard")
    )
    return keyed.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def _drop_seen_events(events: DataFrame, fingerprints: DataFrame) -> DataFrame:
    # Avoid an anti join: Catalyst would push it below the window and shuffle every duplicate.
    seen = fingerprints.select(*_STATE_COLUMNS, F.lit(True).alias("seen"))
    return (
        events.join(seen, list(_STATE_COLUMNS), "left")
        .filter("seen IS NULL")
        .select(events.columns)
    )


def _deduplicate_batch(
    batch: DataFrame, duplicate_hashes: DataFrame, seen: DataFrame | None
) -> DataFrame:
    """Deduplicate a batch and add state columns, comparing only rows in ``duplicate_hashes``."""
    join_strategy = (
        "broadcast" if duplicate_hashes.count() <= _BROADCAST_MARKS else "shuffle_hash"
    )
    hashed_events = batch.select("*", _mark(batch))
    duplicate_hashes = duplicate_hashes.hint(join_strategy)
    columns = (
        *batch.columns,
        _day_key(),
        event_fingerprint(batch).alias("identity"),
        "mark",
    )
    unique_events = hashed_events.join(duplicate_hashes, "mark", "left_anti").select(
        *columns
    )
    deduplicated = _first_copies(
        hashed_events.join(duplicate_hashes, "mark", "left_semi").select(*columns)
    )
    if seen is not None:
        deduplicated = _drop_seen_events(
            deduplicated, seen.join(duplicate_hashes, "mark", "left_semi")
        )
    return unique_events.unionByName(deduplicated)


def stream_event_dedup(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each event to ``DEDUPLICATED_TABLE`` once, no matter how late its duplicates arrive.

    ``INFLATION_TABLE`` compares row counts and revenue before and after deduplication, per date
    and event name.

    Deduplication state is stored in ``SEEN``, a table of fingerprints partitioned by day.
    Duplicates have the same date, so a batch reads only the partitions for its own dates. Streaming
    ``dropDuplicates`` would instead keep every event key in the state store indefinitely, and would
    shuffle all duplicates of a row to one task.

    Most events are unique, so a batch first shuffles only a 64-bit hash of each. Events with a
    unique hash are written by the task that reads them. The rest are compared by fingerprint.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        with (
            held(
                batch.select(*_KEYS, ev.revenue().alias("revenue"), _mark(batch))
            ) as hashed_events,
            held(
                _aggregate_stage_totals(hashed_events, "delivered", F.col("revenue"))
            ) as delivered_totals,
        ):
            partial_totals, hashes, seen = (
                [delivered_totals],
                hashed_events.select("mark"),
                None,
            )
            if DEDUPLICATED_TABLE in store:
                days = {
                    row.day_key
                    for row in delivered_totals.select(_day_key()).distinct().collect()
                }
                seen = SEEN.read(store, days)
                hashes = hashes.union(seen.select("mark"))
                partial_totals.append(store.read(INFLATION_TABLE))
            with held(_find_duplicate_hashes(hashes)) as duplicate_hashes:
                new_events = store.append(
                    DEDUPLICATED_TABLE,
                    _deduplicate_batch(batch, duplicate_hashes, seen),
                )
            SEEN.add(store, new_events.select(*_STATE_COLUMNS))
            partial_totals.append(
                _aggregate_stage_totals(new_events, "kept", ev.revenue())
            )
            store.write(
                {INFLATION_TABLE: sum_by_keys(partial_totals, _KEYS, _MEASURES)}
            )

    return start_batch_sink(
        events, "append", process_batch, output, every, layout="marks"
    )
