"""Maintain the install table: a full load from the reports, then upserts from later pulls.

The table contains attribution IDs, so it must not be stored in a published location. Each install
stores the ``precedence`` of the selected record, which makes merges independent of pull order,
and its original values from the full load in ``loaded``. A merge only writes the IDs present in
its pulls. Records dated outside the run's install period are staged in ``PENDING`` and included
in any later period that covers their date.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.operators.installs import InstallPeriod, normalize_installs
from playtally.session import run_concurrently
from playtally.sources.deltas import DeltaTable
from playtally.sources.installs import parse_pulls
from playtally.sources.store import TableStore

_COLUMNS = ("af_id", "install_date", "campaign")


def _deduplicate_installs(rows: DataFrame, *keys: str) -> DataFrame:
    candidate = F.struct("precedence", "install_date", "campaign")
    return (
        rows.groupBy("af_id", *keys)
        .agg(F.max(candidate).alias("claim"), F.max("loaded").alias("loaded"))
        .select("af_id", "claim.*", "loaded")
    )


INSTALLS = DeltaTable("installs", _deduplicate_installs)
PENDING = DeltaTable(
    "pending", lambda rows: _deduplicate_installs(rows, "install_date")
)


def _deltas(
    records_df: DataFrame, period: InstallPeriod
) -> dict[DeltaTable, DataFrame]:
    """Split records that have an ID and a date into deltas for ``INSTALLS`` and ``PENDING``."""
    valid_df = (
        normalize_installs(records_df, period)
        .filter("flaw IS NULL OR flaw = 'out_of_range'")
        .selectExpr(
            "af_id",
            "claim.*",
            "if(claim.precedence.pull_id IS NULL, claim, NULL) loaded",
        )
    )
    in_period = period.holds_install()
    return {
        INSTALLS: _deduplicate_installs(valid_df.filter(in_period)),
        PENDING: PENDING.merge(valid_df.filter(~in_period)),
    }


def _open_store(
    spark: SparkSession, state_path: str, period: InstallPeriod
) -> TableStore:
    """Open the store, checking that the table exists and ``period`` covers its stored period.

    A narrower period is rejected because deduplication may have dropped a record inside it in
    favour of one outside it.
    """
    store = TableStore(spark, state_path)
    if INSTALLS.name not in store:
        raise PlaytallyError(
            f"There is no install table under {state_path}. Load the reports first."
        )
    stored_start, stored_end = store.notes["install_period"].split("..")
    if str(period.start) > stored_start or str(period.end) < stored_end:
        raise PlaytallyError(
            f"The installs under {state_path} were chosen among those of {stored_start}..{stored_end}. "
            "Give a period that covers that one, or load the reports again."
        )
    return store


def _read_current_installs(store: TableStore, period: InstallPeriod) -> DataFrame:
    pending_in_period_df = store.read(PENDING.name).filter(period.holds_install())
    return _deduplicate_installs(
        store.read(INSTALLS.name).unionByName(pending_in_period_df)
    )


def read_stored_installs(
    spark: SparkSession, state_path: str, period: InstallPeriod
) -> DataFrame:
    """Read the installs for ``period`` from the table at ``state_path``."""
    return _read_current_installs(
        _open_store(spark, state_path, period), period
    ).select(*_COLUMNS)


def load_installs(
    records_df: DataFrame, period: InstallPeriod, state_path: str
) -> DataFrame:
    """Overwrite the install table at ``state_path`` from both reports' records and return it."""
    store = TableStore(records_df.sparkSession, state_path)
    store.write({table.name: df for table, df in _deltas(records_df, period).items()})
    store.commit(install_period=period.label)
    return store.read(INSTALLS.name).select(*_COLUMNS)


def merge_pulls(
    pulls_df: DataFrame, period: InstallPeriod, state_path: str
) -> DataFrame:
    """Upsert a batch of report pulls into the install table. The operation is idempotent.

    Returns the table, with each install's ``change`` since the full load: ``inserted``,
    ``updated`` or ``unchanged``.
    """
    store = _open_store(pulls_df.sparkSession, state_path, period)
    deltas = _deltas(parse_pulls(pulls_df), period).items()
    run_concurrently(
        store.spark, [partial(table.add, store, df) for table, df in deltas]
    )
    store.commit(install_period=period.label)
    return _read_current_installs(store, period).selectExpr(
        *_COLUMNS,
        "CASE WHEN loaded IS NULL THEN 'inserted' "
        "WHEN loaded.install_date = install_date AND loaded.campaign = campaign THEN 'unchanged' "
        "ELSE 'updated' END AS change",
    )
