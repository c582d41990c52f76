"""Ingest raw inputs into landing tables, partitioning the event log by daily shard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.days import parse_compact_date
from playtally.operators.shapes import sum_by_keys
from playtally.sources.events import LANDED_TABLE, check_event_files, read_events
from playtally.sources.installs import LANDED_REPORT_TABLE, read_raw_report
from playtally.sources.store import TableStore, replace_table

QUARANTINE_TABLE = "quarantine"
REJECTION_REASONS = ("bad_date", "no_name", "no_timestamp")

# Use small input splits: landing sorts rows that include event_params and user_properties, which
# takes over twice the memory of a report's sort.
_SPLIT_BYTES = 8 * 2**20


def _rejection_reason() -> Column:
    conditions = (
        parse_compact_date("event_date").isNull(),
        F.expr("ifnull(event_name, '') = ''"),
        F.isnull("event_timestamp"),
    )
    return F.coalesce(
        *(F.when(cond, reason) for cond, reason in zip(conditions, REJECTION_REASONS))
    )


def land_shards(spark: SparkSession, source_path: str, target_path: str) -> TableStore:
    """Ingest the events at ``source_path`` into ``target_path``, partitioned by shard.

    Rows missing a valid date, a name or a timestamp are quarantined with a ``reason``; all others
    are written unchanged. Only the partitions of incoming shards are overwritten, and no shuffle
    is needed. Rows are sorted by event name within each file, so that reports filtering on a few
    event names can skip most Parquet pages.
    """
    check_event_files(spark, source_path)
    raw_df = read_events(spark, source_path, split_bytes=_SPLIT_BYTES)
    events_df = raw_df.withColumn("reason", _rejection_reason())
    accepted_df = events_df.filter("reason IS NULL").drop("reason")
    tables = {
        LANDED_TABLE: accepted_df.sortWithinPartitions("shard", "event_name"),
        QUARANTINE_TABLE: events_df.filter("reason IS NOT NULL"),
    }
    store = TableStore(spark, target_path)
    store.replace_partitions(tables, "shard")
    store.commit()
    return store


def land_report(
    spark: SparkSession, source_path: str, report_type: str, target_path: str
) -> None:
    """Ingest the ``paid`` or ``organic`` report unchanged into a table that supports erasure."""
    replace_table(
        target_path,
        LANDED_REPORT_TABLE,
        read_raw_report(spark, source_path, report_type),
    )


def landed_counts(store: TableStore) -> DataFrame:
    """Count accepted rows, rejected rows and parameter and property entries per stored shard."""
    accepted_df = store.read(LANDED_TABLE).selectExpr(
        "shard",
        "1L AS accepted",
        "array_size(event_params.key) AS param_entries",
        "array_size(user_properties.key) AS property_entries",
    )
    rejected_df = store.read(QUARANTINE_TABLE).selectExpr(
        "shard",
        *(f"bigint(reason = '{reason}') AS {reason}" for reason in REJECTION_REASONS),
    )
    measures = ["accepted", *REJECTION_REASONS, "param_entries", "property_entries"]
    return sum_by_keys([accepted_df, rejected_df], ["shard"], measures)
