"""Refresh all five reports in one resumable run so that their metrics are consistent."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.shapes import sum_by_keys
from playtally.plans.campaigns import refresh_campaigns, refresh_iap, refresh_retention
from playtally.plans.churn import refresh_churn
from playtally.plans.inputs import GameData
from playtally.plans.kpi import refresh_kpi
from playtally.sources.store import TableStore

REPORTS = ("kpi", "churn", "campaigns", "retention", "iap")

_INSTALL_BASED_REPORTS = ("campaigns", "retention", "iap")


def refresh_reports(
    data: GameData, output: str, require_claims: bool = True
) -> Iterator[str]:
    """Publish each report under ``output/<report>``, yielding its name once progress is committed.

    A rerun with the same inputs and settings skips completed reports. If either has changed, all
    reports are rebuilt so that they never mix different versions of the inputs. Execution is lazy
    and stops when the caller stops iterating.
    """
    jobs = {
        "kpi": refresh_kpi,
        "churn": partial(refresh_churn, require_claims=require_claims),
        "campaigns": refresh_campaigns,
        "retention": refresh_retention,
        "iap": refresh_iap,
    }
    progress = TableStore(data.spark, output)
    fingerprint = data.fingerprint(require_claims)
    completed_versions = (
        progress.notes["finished"] if progress.notes.get("run") == fingerprint else {}
    )
    for report in REPORTS:
        location = f"{progress.root}/{report}"
        if completed_versions.get(report) == TableStore(data.spark, location).version:
            continue
        if report in _INSTALL_BASED_REPORTS:
            data.keep("installs", "attributed", "install_days")
        completed_versions[report] = jobs[report](data, location).version
        progress.commit(run=fingerprint, finished=completed_versions)
        yield report


def published_row_counts(spark: SparkSession, output: str) -> DataFrame:
    """Count the records in the published files by ``report`` and ``table_name``."""
    count_dfs, label_structs = [], []
    for report in REPORTS:
        store = TableStore(spark, f"{output}/{report}")
        for table in store.names:
            labels = (f"'{report}' AS report", f"'{table}' AS table_name")
            lines = spark.read.text(store.locations(table))
            count_dfs.append(lines.selectExpr(*labels, "1L AS row_count"))
            label_structs.append(F.expr(f"struct({', '.join(labels)})"))
    all_tables = spark.range(1).select(F.inline(F.array(*label_structs)))
    return sum_by_keys(
        [*count_dfs, all_tables], ["report", "table_name"], ["row_count"]
    )
