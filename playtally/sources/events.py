"""Read and validate the nested event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import SchemaMismatchError
from playtally.session import SPLIT_BYTES, bind_to_session, create_small_split_session
from playtally.sources import schemas
from playtally.sources.store import TableStore

LANDED_TABLE = "events"


def read_events(
    spark: SparkSession,
    location: str,
    first_shard: str | None = None,
    last_shard: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the event log, optionally filtered to an inclusive range of shard names.

    ``location`` is Parquet with a ``shard`` column, a directory of ``shard=yyyyMMdd`` partitions,
    or the output of ``plans.landing.land_shards``. Partitions outside the range are pruned.

    Each task reads up to roughly ``split_bytes``, or one row group if that is larger. Finding a
    device's latest value and writing by shard both sort all rows in a task, so this limit keeps
    their memory usage independent of the log size.
    """
    read_session = create_small_split_session(spark, split_bytes)
    store = TableStore(read_session, location)
    if LANDED_TABLE in store:
        events = store.read(LANDED_TABLE)
    else:
        events = read_session.read.schema(schemas.EVENTS).parquet(location)
    events = bind_to_session(events, spark)
    if first_shard is not None:
        events = events.filter(F.col("shard") >= first_shard)
    if last_shard is not None:
        events = events.filter(F.col("shard") <= last_shard)
    return events


def check_event_files(
    spark: SparkSession, location: str, every_file: bool = True
) -> None:
    """Raise if a declared field is missing from the Parquet files or has a different type.

    Reading with a declared schema alone would silently fill missing fields with nulls. If
    ``every_file`` is false, only one file is checked. Landed events were validated at ingestion.
    """
    if LANDED_TABLE in TableStore(spark, location):
        return
    actual_schema = (
        spark.read.option("mergeSchema", every_file).parquet(location).schema
    )
    if "shard" in actual_schema.names:
        # As a partition column, shard has no stored type and Spark would infer a numeric one.
        actual_schema["shard"].dataType = schemas.EVENTS["shard"].dataType
    if mismatches := schemas.find_schema_mismatches(actual_schema, schemas.EVENTS):
        raise SchemaMismatchError(
            f"{location} is not an event log: {'; '.join(mismatches)}"
        )
