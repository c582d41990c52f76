"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from playtally.operators import purchases
from playtally.queries.catalog import discover_queries
from playtally.queries.folder import load_game_data
from tests.builders import event, install, write_folder
from tests.support import temporary_setting

QUERIES = discover_queries()
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(spark, small_dir, capsys):
    """Yield a plan-capturing function, with AQE and auto-broadcast off to simulate large tables."""

    def get_plan(query, mode="formatted"):
        df = QUERIES[query](spark, small_dir) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield get_plan


@pytest.mark.parametrize(
    "name",
    [
        "ad_fill_rate",
        "bag_key_catalog",
        "campaign_cohort_ltv",
        "churn_meta",
        "churn_tiles",
        "device_summaries",
        "folded_version_dau",
        "funnel_dropoffs",
        "install_csv_parse",
        "install_row_audit",
        "kpi_restatement",
        "level_exit_walls",
        "level_survival",
        "purchase_ladder",
        "retention_curve",
        "revenue_concentration",
        "rolling_active_users",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(explain, name):
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", explain(name))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("daily_kpis", "user_properties|event_timestamp|geo|app_info"),
        ("cohort_retention", "event_params|user_properties|event_value_in_usd"),
        ("ad_funnel", "int_value|user_properties|user_pseudo_id"),
        ("iap_by_product", "int_value|double_value|user_properties"),
        ("retention_pooled", "event_params|int_value"),
    ],
)
def test_scans_prune_unused_columns_and_nested_fields(explain, name, unread):
    schemas = re.findall("ReadSchema: .*", explain(name))
    assert schemas and not re.search(unread, " ".join(schemas))


def test_filters_are_pushed_down_to_scan(explain):
    assert re.search(r"PushedFilters: .*In\(event_name", explain("level_stats"))
    pushed_filters = re.search("PushedFilters: .*", explain("device_rollup"))[0]
    assert (
        "GreaterThanOrEqual(shard" in pushed_filters
        and "LessThanOrEqual(event_timestamp" in pushed_filters
    )


def test_daily_distinct_counts_avoid_expand(explain):
    plan = explain("daily_kpis", "simple")
    assert "Expand" not in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "name",
    [
        "play_sessions",
        "quest_claim_pacing",
        "ad_response_latency",
        "revenue_concentration",
    ],
)
def test_order_dependent_queries_scan_input_once(explain, name):
    assert len(re.findall(r"^\(\d+\) Scan ", explain(name), re.MULTILINE)) == 1


def test_codegen_for_widest_expressions_stays_under_jit_limit(
    spark, small_dir, explain
):
    data = load_game_data(spark, small_dir)
    for query in (
        data.players,
        data.install_days,
        "install_csv_parse",
        "typed_bag_values",
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(-?\d+)", explain(query, "codegen")
        )
        assert method_sizes and all(
            0 < int(size) < JIT_LIMIT_BYTES for size in method_sizes
        )


def test_purchases_avoid_duplicate_joins_and_partition_skew(spark, explain, tmp_path):
    skewed_events = [
        event("in_app_purchase", seconds=n, usd=1.0, af_id="a") for n in range(2000)
    ]
    input_dir = write_folder(
        tmp_path, app_events=skewed_events, paid_installs=[install("a")]
    )
    data = load_game_data(spark, input_dir)
    data.keep("attributed", "matched")
    purchases_df = purchases.owned_purchases(data.events, data.attributed, data.matched)
    for df, expected_joins in (
        (purchases_df, 4),
        (purchases.purchase_extract(purchases_df), 1),
    ):
        plan = re.sub(r"#\d+L?", "", explain(df, "simple"))
        join_keys = re.findall(r"SortMergeJoin (\[.*?\])", plan)
        assert len(join_keys) == len(set(join_keys)) == expected_joins
    assert (
        purchases_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )
