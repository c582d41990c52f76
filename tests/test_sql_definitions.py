"""Test that every query with a SQL definition matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.queries import sql
from playtally.queries.catalog import discover_queries
from playtally.scratch import checkpointed
from tests.support import assert_matches_sql, connect_duckdb

QUERIES = discover_queries()
DEFINITIONS = {name: name for name in QUERIES if name in sql.names()} | {
    "adhoc_sql": "currency_flows",
    "churn_refresh": "anonymous_players",
    "churn_csv_export": "churn_csv_records",
}


@pytest.fixture(scope="module", params=["small_dir", "messy_dir", "empty_dir"])
def results(request, spark):
    """Yield Spark result futures and a DuckDB connection for one dataset.

    The Spark queries are small, so they run concurrently.
    """
    input_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        return checkpointed(QUERIES[name](spark, input_dir))

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        connection = connect_duckdb(input_dir)
        for table, statement in sql.resolve_dependencies(
            map(DEFINITIONS.get, query_names)
        ).items():
            connection.execute(f"CREATE TABLE {table} AS {statement}")
        yield futures, connection


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, name):
    futures, connection = results
    assert_matches_sql(futures[name].result(), connection, f"FROM {DEFINITIONS[name]}")


def test_sql_definition_requires_only_input_tables(spark, medium_dir):
    retention_df = QUERIES["weighted_retention"](spark, medium_dir)
    assert_matches_sql(
        retention_df,
        connect_duckdb(medium_dir),
        sql.build_table_sql("weighted_retention"),
    )
