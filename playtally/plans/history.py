"""Backfill the churn report history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from playtally.errors import PlaytallyError
from playtally.operators import history
from playtally.plans.inputs import GameData
from playtally.scratch import checkpointed
from playtally.sources.reports import require_anonymous
from playtally.sources.store import TableStore

HISTORY_TABLE = "churn_history"


def backfill_churn_history(
    data: GameData, start_date: date, output: str, dates_per_commit: int = 40
) -> DataFrame:
    """Backfill churn metrics per campaign from ``start_date`` through ``data.period.run_date``.

    The table is partitioned by run date, and only partitions in the range are overwritten. They are
    committed in batches of ``dates_per_commit``. An interrupted backfill resumes from its last
    commit when rerun with the same range, inputs and settings.
    """
    num_dates = (data.period.run_date - start_date).days + 1
    if num_dates < 1:
        raise PlaytallyError("The first run date lies after the last.")
    run_dates = [start_date + timedelta(offset) for offset in range(num_dates)]
    store = TableStore(data.spark, output)
    fingerprint = data.fingerprint(start_date)
    num_completed = (
        store.notes["done"] if store.notes.get("unfinished") == fingerprint else 0
    )

    windows = history.historical_windows(data.events, run_dates)
    states = history.dated_states(data.events, windows[run_dates[-1]])
    if num_dates - num_completed > dates_per_commit:
        states = checkpointed(states)
    while num_completed < num_dates:
        batch_windows = {
            day: windows[day]
            for day in run_dates[num_completed : num_completed + dates_per_commit]
        }
        history_df = history.churn_history(
            states,
            data.install_records,
            data.period.start,
            batch_windows,
            data.inactivity_hours,
        )
        require_anonymous({HISTORY_TABLE: history_df})
        rebalanced_df = history_df.hint("rebalance", "run_date")
        store.append_partitions(
            HISTORY_TABLE,
            rebalanced_df,
            "run_date",
            replacing=set(map(str, batch_windows)),
        )
        num_completed += len(batch_windows)
        store.commit(
            done=num_completed,
            unfinished=fingerprint if num_completed < num_dates else None,
        )
    return store.read(HISTORY_TABLE)
