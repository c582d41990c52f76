"""Publish the KPI and churn reports together with their dashboard tiles, rates and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.shapes import sum_by_keys
from playtally.plans.churn import refresh_churn
from playtally.plans.inputs import GameData
from playtally.plans.kpi import refresh_kpi
from playtally.sources.store import TableStore

# The column summed as a control total to sanity-check a refresh, by report and derived table.
_CONTROL_COLUMNS = {
    "kpi": {
        "kpi_headline": "total_rev",
        "daily_arpdau": "arpdau",
        "weighted_retention": "pct",
        "mature_cohort_table": "d1",
        "folded_version_dau": "users",
        "ad_fill_rate": "fill_pct",
        "top_placements": "ecpm",
        "level_difficulty": "loss_pct",
    },
    "churn": {
        "churn_tiles": "inactive_pct",
        "playtime_histogram": "users",
        "level_survival": "users_remaining",
        "quest_funnel": "users",
        "last_event_distribution": "users",
        "tutorial_exits": "users",
    },
}


def refresh_with_figures(
    data: GameData, filters: DataFrame, output: str, require_claims: bool = True
) -> None:
    """Publish ``output/kpi`` and ``output/churn``, each in one commit with its derived tables."""
    refresh_kpi(data, f"{output}/kpi", derived=True)
    refresh_churn(data, f"{output}/churn", require_claims, filters)


def compute_figure_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read each published derived table and return its row count, control total and ``tracked``.

    ``tracked`` is false only for ``tutorial_exits`` when the game logs no tutorial steps.
    """
    metric_dfs, label_structs = [], []
    for report, control_columns in _CONTROL_COLUMNS.items():
        store = TableStore(spark, f"{output}/{report}")
        for table, column in control_columns.items():
            is_tracked = table != "tutorial_exits" or store.notes["tutorial_available"]
            labels = (
                f"'{report}' AS report",
                f"'{table}' AS table_name",
                f"{is_tracked} AS tracked",
            )
            metrics = ("1L AS row_count", f"double({column}) AS control_total")
            metric_dfs.append(store.read(table).selectExpr(*labels, *metrics))
            label_structs.append(F.expr(f"struct({', '.join(labels)})"))
    all_tables = spark.range(1).select(F.inline(F.array(*label_structs)))
    totals = sum_by_keys(
        [*metric_dfs, all_tables], all_tables.columns, ["row_count", "control_total"]
    )
    return totals.select(
        "report", "table_name", "row_count", "control_total", "tracked"
    )
