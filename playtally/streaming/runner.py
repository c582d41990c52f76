"""Streaming file sources, and a sink that commits each micro-batch to tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playtally.errors import PlaytallyError
from playtally.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    bind_to_session,
    create_isolated_session,
)
from playtally.sources import files, schemas
from playtally.sources.store import TableStore

# By default a file source ignores files a week older than its newest. Put the cutoff before 1970.
_UNLIMITED_FILE_AGE = "36500000d"


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    if TableStore(spark, path).version:
        raise PlaytallyError(
            f"{path} also holds replaced files. Stream the raw deliveries."
        )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(path)
        .select(schema.names)
    )


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from the Parquet files that arrive in ``path``."""
    return _read_parquet_stream(spark, path, schemas.EVENTS, files_per_batch)


def read_pull_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream install report downloads from the Parquet files that arrive in ``path``."""
    return _read_parquet_stream(spark, path, schemas.INSTALL_PULLS, files_per_batch)


def _with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_batch_sink(
    stream: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, TableStore], None],
    output: str,
    every: str | None = None,
    **settings: int | str | None,
) -> StreamingQuery:
    """Start a query that writes each batch to the tables under ``output`` via ``process_batch``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes the available files and terminates. In both cases, a restart resumes from
    the checkpoint in ``output``. The batch ID is committed with the tables, so replaying a batch
    after a failure is idempotent. ``settings`` are the options that the state depends on, and must
    match on restart.
    """
    spark = stream.sparkSession
    checkpoint_path = f"{output}/_checkpoint"
    store = TableStore(spark, output)
    if store.version and not files.list_names(spark, checkpoint_path):
        raise PlaytallyError(
            f"{output} holds tables but no checkpoint. Start in a new location."
        )
    if (stored_settings := store.notes.get("settings", settings)) != settings:
        raise PlaytallyError(
            f"The stream in {output} can only be resumed with {stored_settings}."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch", -1):
            process_batch(batch, store)
            store.commit(batch=batch_id, settings=settings)
        else:
            # Upstream stateful operators must still process the replayed batch.
            batch.write.format("noop").mode("append").save()

    # The number of state store partitions is fixed when the query first starts.
    if (num_partitions := str(get_fixed_partition_count(spark))) != spark.conf.get(
        SHUFFLE_PARTITIONS
    ):
        stream = bind_to_session(
            stream, create_isolated_session(spark, {SHUFFLE_PARTITIONS: num_partitions})
        )
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return _with_trigger(writer, every).start(checkpointLocation=checkpoint_path)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and materialize a batch for reuse and accurate size statistics; unpersist on exit."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()
