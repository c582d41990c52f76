"""Helpers for comparing Spark results with DuckDB or expected rows, and simulating job failures."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from playtally.queries.folder import TABLES, table_location
from playtally.sources.store import TableStore
from playtally.streaming.runner import read_event_stream, read_pull_stream
from tests.builders import write_file

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_location(str(data_dir), name)).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a key with non-float values first, so floating-point noise cannot change the order."""
    floats = [float(f"{value:.6g}") for value in row if isinstance(value, float)]
    return ["" if isinstance(value, float) else repr(value) for value in row], floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
        expected = expected.collect()
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Assert that ``actual`` matches the schema and rows DuckDB returns for ``statement``."""
    result = connection.sql(statement)
    spark_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    )
    expected_dtypes = list(zip(result.columns, spark_types))
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, result.fetchall())


def read_last_commit(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the rows that the latest commit under ``root`` wrote to a Parquet table."""
    store = TableStore(spark, root)
    (table_dir,) = Path(root).glob(f"v{store.version:08d}-*/{table}")
    return spark.read.schema(store.read(table).schema).parquet(str(table_dir))


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Simulate a crash between writing files and committing, and assert that the block raises."""
    with patch.object(TableStore, "commit", side_effect=OSError("stopped")):
        with pytest.raises(Exception, match="stopped"):
            yield


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark session config for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


class StreamHarness:
    """Manage the file source directories and output store for a streaming test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = str(root / "out")
        for table in ("app_events", "install_pulls"):
            (root / table).mkdir()
        self.events = read_event_stream(
            spark, str(root / "app_events"), files_per_batch=1
        )
        self.pulls = read_pull_stream(spark, str(root / "install_pulls"))

    def deliver(self, *rows, table="app_events"):
        source_dir = self.root / table
        return write_file(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet", rows, table
        )

    def stored(self, table):
        store = TableStore(self.spark, self.output)
        return store.read(table) if isinstance(table, str) else table.read(store)
