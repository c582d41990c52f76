"""Event log queries: date range, key-value arrays, data quality checks and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import bags, quality
from playtally.operators.activity import user_days
from playtally.operators.window import describe_window
from playtally.plans import adhoc, landing
from playtally.queries.folder import load_game_data, table_location
from playtally.scratch import new_scratch_path

CURRENCY_FLOWS = """
    WITH flows AS (
        SELECT event_name, user_pseudo_id,
            get(event_params.value.string_value,
                int(array_position(event_params.key, 'position')) - 1) AS position,
            get(event_params.value.int_value,
                int(array_position(event_params.key, 'value')) - 1) AS amount
        FROM app_events
        WHERE event_name IN ('earn', 'spend')
    )
    SELECT event_name, position, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
        try_cast(sum(CAST(amount AS DECIMAL(28, 0))) AS BIGINT) AS amount
    FROM flows
    GROUP BY event_name, position
"""

# These distinct counts are expensive enough to be worth storing in a result cache.
USERS_BY_EVENT = "SELECT event_name, count(DISTINCT user_pseudo_id) AS users FROM app_events GROUP BY event_name"
USERS_BY_SHARD = "SELECT shard, count(DISTINCT user_pseudo_id) AS users FROM app_events GROUP BY shard"


def export_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log's start and end dates and the rows outside that range."""
    return describe_window(load_game_data(spark, data_dir).events)


def event_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log and return the accepted and quarantined row counts per shard."""
    source_path = table_location(data_dir, "app_events")
    return landing.landed_counts(
        landing.land_shards(spark, source_path, new_scratch_path(spark, "events"))
    )


def typed_bag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's parameters and user properties with their four typed values."""
    return bags.typed_bag_values(load_game_data(spark, data_dir).events)


def bag_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value fields used by each event name."""
    return bags.bag_key_catalog(load_game_data(spark, data_dir).events)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with plausible timestamps, with churn fields flattened into typed columns."""
    return load_game_data(spark, data_dir).flat.drop("tutorial_step")


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each shard for late-arriving rows, clock skew, missing device IDs and duplicates."""
    data = load_game_data(spark, data_dir)
    return quality.event_quality_audit(data.events, data.window)


def telemetry_coverage_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which telemetry each app build sends."""
    return quality.telemetry_coverage_by_build(load_game_data(spark, data_dir).events)


def impression_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three ad impression logs."""
    return quality.impression_log_reconciliation(load_game_data(spark, data_dir).events)


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the latest shard changed the daily KPIs of earlier dates."""
    events = load_game_data(spark, data_dir).events
    latest_shard = events.select("shard").distinct().agg(F.max("shard")).scalar()
    return quality.kpi_restatement(user_days(events, by=["shard"]), latest_shard)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = CURRENCY_FLOWS
) -> DataFrame:
    """Run a read-only query on ``app_events``. Defaults to in-game currency sources and sinks."""
    views = {adhoc.EVENTS_VIEW: load_game_data(spark, data_dir).events}
    return adhoc.run_read_only_query(spark, statement, views)
