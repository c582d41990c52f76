"""Helpers to create and configure Spark sessions and run actions concurrently."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Spark keeps several off-heap copies of each Arrow batch it sends to Python.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "2m"

# The nested event log expands to over 30x its on-disk size when decoded.
SPLIT_BYTES = 16 * 2**20
_FILES_PER_SPLIT = 32

# These settings speed up query planning and limit memory usage. They do not affect results.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_DEFAULT_SETTINGS = {
    _BATCH_BYTES: _SMALL_BATCH,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with job defaults for any unset cluster config."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot coalesce partitions.

    This is the session's shuffle partition count. If it is unset, local mode uses the default
    parallelism, because Spark's default of 200 would overload a single machine.
    """
    if is_local(spark):
        return int(
            spark.conf.get(
                SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism)
            )
        )
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``. ``spark`` is unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``df`` to another session of the same application, to run with that session's config."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` configured for small Arrow batches, unless its session sets a batch size.

    The original session is not modified. Sessions created by ``get_or_create_session`` already
    set a batch size, so they need no isolated session.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None):
        return df
    return bind_to_session(
        df, create_isolated_session(df.sparkSession, {_BATCH_BYTES: _SMALL_BATCH})
    )


def create_small_split_session(
    spark: SparkSession, split_bytes: int = SPLIT_BYTES
) -> SparkSession:
    """Create an isolated session whose input splits are small enough to sort in memory.

    A scan uses the split size of the session that created it, regardless of which session runs it.
    Spark does not split Parquet row groups, so a task reads at least one.
    """
    max_split_bytes = min(spark._jconf.filesMaxPartitionBytes(), split_bytes)
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
        "spark.sql.files.openCostInBytes": str(max_split_bytes // _FILES_PER_SPLIT),
    }
    return create_isolated_session(spark, overrides)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
