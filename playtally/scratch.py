"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playtally.errors import PlaytallyError
from playtally.session import bind_to_session, is_local, create_isolated_session
from playtally.sources import files

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session may leave the setting out and gets a temporary folder. A cluster may not,
    because its executors do not share a local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise PlaytallyError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory, to reuse the result or truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read_back(
    rows: DataFrame, path: str, write_session: SparkSession
) -> DataFrame:
    bind_to_session(rows, write_session).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer to ``checkpointed`` if results grow with the input.

    Readers benefit from column pruning, and the shuffle files for ``rows`` are freed immediately.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        rows,
        new_scratch_path(spark, "table"),
        create_isolated_session(spark, _SHUFFLE_CLEANUP_SETTINGS),
    )


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the ``with`` block exits."""
    write_session = create_isolated_session(spark, _SHUFFLE_CLEANUP_SETTINGS)
    with files.temporary_folder(spark, get_scratch_root(spark), "work") as temp_dir:
        yield lambda rows: _write_and_read_back(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", write_session
        )
