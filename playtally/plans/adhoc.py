"""Run ad hoc SQL queries on the event log and optionally cache the results by name."""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from playtally.errors import UnsafeQueryError
from playtally.sources.store import TableStore

EVENTS_VIEW = "app_events"

_RESULT = "result"
_SAFE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,127}")


def run_read_only_query(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``views`` as temporary views and return the full result of ``statement``.

    Commands and writes are rejected before execution: Spark's parser must accept the statement as a
    single query. This guards against mistakes but is not a substitute for access control.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\r\n")
        )
    except ParseException as error:
        raise UnsafeQueryError(f"Only a single query can be run. {error}") from error
    return spark.sql(statement)


@dataclass(frozen=True)
class NamedResult:
    """A query result, with flags for whether it was read from or written to the cache."""

    rows: DataFrame
    reused: bool = False
    written: bool = False


class ResultCache:
    """A cache of query results, stored as named Parquet tables under ``root``.

    Entries are validated against the SQL text rather than the data, so new events do not invalidate
    them. Pass an ``input_version``, such as the latest shard, to also invalidate when it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: Mapping[str, DataFrame],
        input_version: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.views = views
        self.input_version = input_version

    def store(self, name: str) -> TableStore:
        """Return the store for result ``name``, rejecting unsafe names before any I/O."""
        if not _SAFE_NAME.fullmatch(name):
            raise UnsafeQueryError(
                f"{name!r} cannot name a result. Start with a letter or digit, continue with "
                "those, '.', '_' or '-', and use at most 128 characters."
            )
        return TableStore(self.spark, f"{self.root}/{name}", disposable=True)

    def query(
        self, statement: str, name: str, *, persist: bool = False, force: bool = False
    ) -> NamedResult:
        """Return the result cached as ``name`` if it matches ``statement``, or run the statement.

        ``force`` skips the cache lookup. ``persist`` overwrites the entry when the statement runs.
        """
        store = self.store(name)
        cache_key = {
            "fingerprint": hashlib.sha256(statement.encode()).hexdigest(),
            "input_version": self.input_version,
        }
        if not force and _RESULT in store and cache_key.items() <= store.notes.items():
            return NamedResult(store.read(_RESULT), reused=True)
        result_df = run_read_only_query(self.spark, statement, self.views)
        if not persist:
            return NamedResult(result_df)
        store.write({_RESULT: result_df})
        saved_df = store.read(_RESULT)
        store.commit(**cache_key, row_count=saved_df.count())
        return NamedResult(saved_df, written=True)
