"""Build and publish the ten KPI dashboard tables from raw event shards."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import sum_amounts
from playtally.operators import ads, engagement, retention
from playtally.operators.activity import merge_user_days, user_days
from playtally.operators.levels import level_difficulty, level_stats
from playtally.operators.purchases import iap_by_product
from playtally.operators.shapes import union_by_name
from playtally.operators.window import ExportWindow
from playtally.plans.inputs import GameData
from playtally.scratch import checkpointed
from playtally.session import run_concurrently
from playtally.sources.reports import publish
from playtally.sources.store import TableStore

# Each table's count column, followed by any revenue columns, summed to sanity-check a refresh.
_CONTROL_COLUMNS = {
    "daily": ("dau", "iaa_rev", "iap_rev"),
    "dau_version": ("users",),
    "retention": ("size",),
    "ret_curve": ("active",),
    "iaa_by_format": ("imps", "rev"),
    "iaa_by_placement": ("imps", "rev"),
    "iap_by_product": ("buys", "rev"),
    "ad_funnel": ("requests",),
    "levels": ("starters",),
    "geo": ("users", "rev"),
}


def _build_derived_tables(
    tables: Mapping[str, DataFrame], segmented_activity: DataFrame, window: ExportWindow
) -> dict[str, DataFrame]:
    mature_cohorts = retention.mature_cohort_table(tables["retention"], window)
    return {
        "kpi_headline": engagement.kpi_headline(tables["daily"]),
        "daily_arpdau": engagement.daily_arpdau(tables["daily"]).orderBy("d"),
        "weighted_retention": retention.weighted_retention(mature_cohorts),
        "mature_cohort_table": mature_cohorts,
        "folded_version_dau": engagement.dau_by_major_version(
            segmented_activity
        ).orderBy("d", "label"),
        "ad_fill_rate": ads.ad_fill_rate(tables["ad_funnel"]).orderBy("d", "ad_type"),
        "top_placements": ads.top_placements(tables["iaa_by_placement"]),
        "level_difficulty": level_difficulty(tables["levels"]),
    }


def build_kpi_tables(
    events: DataFrame, window: ExportWindow, derived: bool = False
) -> dict[str, DataFrame]:
    """Build the ten KPI tables from the shards in the export window, sorted for display.

    The tables are built from five concurrent aggregations. Only the first reads all events; the
    others filter by event name, which is pushed down to the Parquet scan. If ``derived`` is true,
    also return eight tables of dashboard tiles and rates built from the same aggregations.
    """
    events = events.filter(window.holds_shard())
    aggregations = (
        user_days(events, by=["country", "v"]),
        ads.ad_slots(events),
        ads.ad_funnel(events),
        iap_by_product(events),
        level_stats(events),
    )
    segmented_activity, slots, funnel, products, levels = run_concurrently(
        events.sparkSession, [partial(checkpointed, df) for df in aggregations]
    )
    activity = merge_user_days(segmented_activity)
    cohort_days = retention.cohort_activity(activity)
    revenue_desc = F.desc("rev")
    tables = {
        "daily": engagement.daily_kpis(activity).orderBy("d"),
        "dau_version": engagement.dau_by_version(segmented_activity).orderBy("d", "v"),
        "retention": retention.cohort_retention(cohort_days).orderBy("cohort"),
        "ret_curve": retention.retention_curve(cohort_days, window).orderBy("dd"),
        "iaa_by_format": ads.ad_revenue_by_format(slots).orderBy(revenue_desc, "fmt"),
        "iaa_by_placement": ads.ad_revenue_by_placement(slots).orderBy(
            revenue_desc, "pl"
        ),
        "iap_by_product": products.orderBy(revenue_desc, "product"),
        "ad_funnel": funnel.orderBy("d", "ad_type"),
        "levels": levels.orderBy("lvl"),
        "geo": engagement.top_countries(engagement.country_stats(segmented_activity)),
    }
    return (
        tables | _build_derived_tables(tables, segmented_activity, window)
        if derived
        else tables
    )


def refresh_kpi(data: GameData, output: str, derived: bool = False) -> TableStore:
    """Publish the KPI tables as JSON under ``output``, replacing the previous tables as a set."""
    tables = build_kpi_tables(data.events, data.window, derived)
    return publish(data.spark, output, tables, event_window=data.window.label)


def compute_control_totals(store: TableStore, window: ExportWindow) -> DataFrame:
    """Read back each published KPI table and return its row count, control total and revenue."""

    def read_control_columns(
        table_name: str, count_col: str, *revenue_cols: str
    ) -> DataFrame:
        return store.read(table_name).select(
            F.expr(f"'{table_name}' AS table_name"),
            F.expr("1L AS row_count"),
            F.expr(f"{count_col} AS control_total"),
            *revenue_cols,
        )

    table_names_df = store.spark.range(1).select(
        F.explode(F.lit(list(_CONTROL_COLUMNS))).alias("table_name")
    )
    control_dfs = [
        read_control_columns(name, *cols) for name, cols in _CONTROL_COLUMNS.items()
    ]
    return (
        union_by_name([*control_dfs, table_names_df])
        .groupBy("table_name")
        .agg(
            F.count("row_count").alias("row_count"),
            F.zeroifnull(F.sum("control_total")).alias("control_total"),
            F.zeroifnull(sum_amounts("rev", "iaa_rev", "iap_rev")).alias("revenue"),
        )
        .withColumns(window.bounds())
    )
