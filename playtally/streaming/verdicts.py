"""Streaming queries that detect the absence of events and must know when their input is complete.

An event is on time if its timestamp falls on its shard's date or up to ``MAX_DELAY_DAYS`` earlier.
Shards arrive in order, so each one advances the query's watermark: the time before which no more
on-time events can arrive. The watermark depends only on shard dates, so clock skew cannot advance
it and an infrequent event type cannot stall it.

Each query writes two tables besides its verdicts. ``QUARANTINE_TABLE`` stores the full records of
events that are not on time. ``LATE_SHARDS_TABLE`` counts on-time events that arrived after a newer
shard or the end-of-stream marker. These never change a committed verdict and may have arrived too
late to be included in the results.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.days import DAY, parse_compact_date, to_utc_date
from playtally.operators.shapes import union_by_name
from playtally.session import bind_to_session, create_isolated_session
from playtally.sources import files
from playtally.sources.store import TableStore
from playtally.streaming.runner import await_all, held, start_batch_sink

QUARANTINE_TABLE = "set_aside"
LATE_SHARDS_TABLE = "late_shards"

MAX_DELAY_DAYS = 3

# Spark's watermarks start in 1970, so shift timestamps forward by five 400-year Gregorian cycles.
_GREGORIAN_CYCLE = 146_097 * DAY
TIME_SHIFT = 5 * _GREGORIAN_CYCLE

# The end-of-stream marker is a sentinel shard that sorts after every real shard.
_END_SHARD = "end"
_END_TIME = 25 * _GREGORIAN_CYCLE

_MAX_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
_MAX_BUFFERED_GROUPS = 500_000

FILE_CHECKSUM_CONF = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def is_on_time() -> Column:
    """Return whether the event date is 0 to ``MAX_DELAY_DAYS`` before the shard date. Never null."""
    delay_days = F.datediff(parse_compact_date("shard"), to_utc_date("event_timestamp"))
    return F.coalesce(delay_days.between(0, MAX_DELAY_DAYS), F.lit(False))


def with_event_time(df: DataFrame, col_name: str, micros: Column) -> DataFrame:
    """Add an event-time column to on-time rows for state eviction. Never advances the watermark."""
    timestamped_df = df.withColumn(col_name, F.timestamp_micros(micros + TIME_SHIFT))
    return timestamped_df.withWatermark(col_name, f"{_GREGORIAN_CYCLE // DAY} days")


def preaggregate_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows to the ``first`` and ``last`` value of ``ts`` and an ``events`` count per key.

    This is a map-side partial aggregation for custom stateful operators. It is stateless and runs
    within each task, so the output may still contain several rows per key.
    """
    spans_df = df.selectExpr(*keys, "ts AS first", "ts AS last", "1L AS events")
    columns = spans_df.columns
    aggs = [("first", "min"), ("last", "max"), ("events", "sum")]

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = (
            pa.Table.from_batches(batches)
            .group_by(keys, use_threads=False)
            .aggregate(aggs)
        )
        return (
            groups.select([*keys, *map("_".join, aggs)])
            .rename_columns(columns)
            .to_batches()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer += aggregate_batches([batch])
            if sum(map(len, buffer)) >= _MAX_BUFFERED_GROUPS:
                yield from aggregate_batches(buffer)
                buffer = []
        if buffer:
            yield from aggregate_batches(buffer)

    return spans_df.mapInArrow(aggregate_partition, spans_df.schema.toNullable())


def _end_marker_path(output: str) -> str:
    return f"{output}/end"


def _build_watermark_stream(
    events: DataFrame, output: str, margin_seconds: int
) -> DataFrame:
    """Return the per-shard spans that drive the watermark, delayed by an extra ``margin_seconds``."""
    on_time_df = events.filter(is_on_time()).selectExpr(
        "shard", "event_timestamp AS ts"
    )
    end_marker_df = events.sparkSession.readStream.text(
        f"{_end_marker_path(output)}/*"
    ).toDF("shard")
    cutoff_micros = (F.unix_date(parse_compact_date("shard")) - MAX_DELAY_DAYS).cast(
        "long"
    ) * DAY
    cutoff_ts = F.timestamp_micros(
        F.coalesce(cutoff_micros, F.lit(_END_TIME)) + TIME_SHIFT
    )
    shards_df = union_by_name(
        [preaggregate_spans(on_time_df, ["shard"]), end_marker_df]
    ).withColumn("horizon", cutoff_ts)
    return shards_df.withWatermark("horizon", f"{margin_seconds} seconds")


def append_verdicts(
    events: DataFrame,
    verdicts: DataFrame,
    untimely: DataFrame,
    table: str,
    output: str,
    every: str | None = None,
    margin_seconds: int = 0,
    due: str | None = None,
    **settings: int | str,
) -> StreamingQuery:
    """Start a query that appends ``verdicts`` to ``table`` as the watermark of ``events`` advances.

    If ``due`` names a column, a verdict is written only if an on-time event later than that value
    has been seen, even at the end of the stream. All three tables are committed together.

    State checksum files are disabled unless the session sets ``FILE_CHECKSUM_CONF``. Spark starts
    four threads per partition for them, which outlive the query, so a few restarts in one
    application can exhaust an executor. Checksums inside compressed state files are unaffected.
    """
    watermark_df = _build_watermark_stream(events, output, margin_seconds).select(
        "shard", "last", "events"
    )
    streams = {"verdict": verdicts, "untimely": untimely, "clock": watermark_df}
    combined_df = union_by_name(
        [df.select(F.struct("*").alias(name)) for name, df in streams.items()]
    )

    def write_batch(batch_df: DataFrame, store: TableStore) -> None:
        max_shard = store.notes.get("newest_shard", "")
        max_event_ts = store.notes.get("latest_event")
        is_late = F.col("clock.shard") < max_shard
        with held(batch_df):
            max_shard, max_event_ts, *row_counts = batch_df.agg(
                F.greatest(F.max("clock.shard"), F.lit(max_shard)),
                F.greatest(F.max("clock.last"), F.lit(max_event_ts)),
                F.count("verdict"),
                F.count("untimely"),
                F.count_if(is_late),
            ).first()
            verdicts_df = batch_df.filter("verdict IS NOT NULL").select("verdict.*")
            late_by_shard = batch_df.filter(is_late).groupBy("clock.shard")
            dfs_by_table = {
                table: (
                    verdicts_df.filter(F.col(due) < F.lit(max_event_ts))
                    if due
                    else verdicts_df
                ),
                QUARANTINE_TABLE: batch_df.filter("untimely IS NOT NULL").select(
                    "untimely.*"
                ),
                LATE_SHARDS_TABLE: late_by_shard.agg(
                    F.sum("clock.events").alias("events")
                ),
            }
            for (name, df), row_count in zip(dfs_by_table.items(), row_counts):
                if row_count or name not in store:
                    store.append(name, df.hint("rebalance"))
        store.notes.update(newest_shard=max_shard, latest_event=max_event_ts)

    spark = events.sparkSession
    checksum_conf = {FILE_CHECKSUM_CONF: spark.conf.get(FILE_CHECKSUM_CONF, "false")}
    combined_df = bind_to_session(
        combined_df,
        create_isolated_session(spark, _MAX_WATERMARK_SETTINGS | checksum_conf),
    )
    return start_batch_sink(
        combined_df, "append", write_batch, output, every, **settings
    )


def run_to_end(
    spark: SparkSession, output: str, start_query: Callable[[], StreamingQuery]
) -> None:
    """Process all available data, then write the end-of-stream marker and flush pending verdicts.

    ``start_query`` must start the query that writes to ``output``, without a trigger interval.
    Ending the stream is irreversible.
    """
    await_all(start_query())
    if "mark" not in files.list_names(spark, _end_marker_path(output)):
        files.create_text(spark, f"{_end_marker_path(output)}/mark", _END_SHARD)
    await_all(start_query())
