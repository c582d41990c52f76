"""Tests for ad hoc SQL queries and the result cache."""

import hashlib

import pytest

from playtally.errors import UnsafeQueryError
from playtally.plans.adhoc import ResultCache, run_read_only_query
from playtally.sources import files
from tests.support import assert_rows_equal, stopped_before_commit

COUNT_SQL = "SELECT count(*) AS n FROM numbers"


@pytest.fixture
def cache_over(spark, tmp_path):
    def make_cache(num_rows, **options):
        views = {"numbers": spark.range(num_rows)}
        return ResultCache(spark, str(tmp_path / "results"), views, **options)

    return make_cache


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW numbers",
        "CREATE TABLE copied AS SELECT * FROM numbers",
        "WITH n AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM n",
        "FROM numbers INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT id",
        "SELECT 1; DROP VIEW numbers",
        "EXECUTE IMMEDIATE 'DROP VIEW numbers'",
        "BEGIN DROP VIEW numbers; END",
        "RESET",
    ],
)
def test_rejects_non_read_only_statements(spark, tmp_path, statement):
    views = {"numbers": spark.range(3), "query": spark.range(1).toDF("reset")}
    with pytest.raises(UnsafeQueryError):
        run_read_only_query(spark, statement.format(folder=tmp_path / "out"), views)
    assert spark.table("numbers").count() == 3 and not list(tmp_path.iterdir())


def test_large_result_is_not_truncated(spark):
    statement = "-- drop nothing\nWITH n AS (SELECT id FROM numbers) SELECT * FROM n;"
    assert (
        run_read_only_query(
            spark, statement, {"numbers": spark.range(1_500_000)}
        ).count()
        == 1_500_000
    )


def test_cached_result_is_reused_unless_forced_or_input_version_changes(cache_over):
    assert cache_over(3).query(COUNT_SQL, "n", persist=True).written
    cached_result = cache_over(5).query(COUNT_SQL, "n")
    assert cached_result.reused and cached_result.rows.first().n == 3
    assert cache_over(5).query(COUNT_SQL, "n", force=True).rows.first().n == 5
    assert not cache_over(5, input_version="newer").query(COUNT_SQL, "n").reused

    metadata = cache_over(0).store("n").notes
    assert metadata["fingerprint"] == hashlib.sha256(COUNT_SQL.encode()).hexdigest()
    assert metadata["row_count"] == 1 and metadata["committed_at"]


def test_uncommitted_write_is_not_reused(cache_over):
    with stopped_before_commit():
        cache_over(3).query(COUNT_SQL, "n", persist=True)
    assert not cache_over(3).query(COUNT_SQL, "n").reused


@pytest.mark.parametrize("name", ["", "..", "../n", "a/b", "_n", "n\n", "é", "n" * 129])
def test_rejects_unsafe_name_without_writing_files(cache_over, tmp_path, name):
    with pytest.raises(UnsafeQueryError):
        cache_over(3).query(COUNT_SQL, name, persist=True)
    assert not list(tmp_path.iterdir())


def test_corrupt_manifest_triggers_recompute(spark, cache_over):
    cache = cache_over(3)
    cache.query(COUNT_SQL, "count", persist=True)
    store = cache.store("count")
    # Simulate a truncated manifest.
    files.create_text(spark, store.manifest_location(store.version + 1), '{"notes"')
    result = cache_over(4).query(COUNT_SQL, "count")
    assert not result.reused
    assert_rows_equal(result.rows, [(4,)])
