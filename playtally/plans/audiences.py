"""Maintain exact user sets per day and campaign.

The user index contains device IDs, so the state location must not be published.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audiences
from playtally.scratch import work_tables
from playtally.sources.deltas import DeltaTable
from playtally.sources.store import TableStore

_KEYS = ["d", "campaign"]

USER_INDEX_TABLE = "user_numbers"
USER_SETS = DeltaTable(
    "user_sets", partial(audiences.united, by=_KEYS), partition_by="d"
)


def update_user_sets(batch_df: DataFrame, installs: DataFrame, state: str) -> None:
    """Add the users in a batch of events to the sets stored under ``state``.

    User indices are stable, and only the days in the batch are written. Batches may arrive out of
    order, overlap or be replayed. Each event keeps the campaign assigned to it from ``installs``
    at ingestion time.
    """
    store = TableStore(batch_df.sparkSession, state)
    user_count = store.notes.get("users", 0)
    with work_tables(store.spark) as materialize:
        visits = materialize(audiences.campaign_visits(batch_df, installs))
        new_users = visits.select("user_id").distinct()
        if USER_INDEX_TABLE in store:
            new_users = new_users.join(
                store.read(USER_INDEX_TABLE), "user_id", "left_anti"
            )
        user_count += store.append(
            USER_INDEX_TABLE, audiences.assign_user_numbers(new_users, user_count)
        ).count()
        USER_SETS.add(
            store,
            audiences.build_user_bitmaps(
                visits.join(store.read(USER_INDEX_TABLE), "user_id"), _KEYS
            ),
        )
    store.commit(users=user_count)


def read_user_sets(spark: SparkSession, state: str) -> DataFrame:
    """Read the unmerged sets by ``d`` and ``campaign``. Filtering on ``d`` prunes partitions."""
    return TableStore(spark, state).read(USER_SETS.name)


def compute_stored_overlap(spark: SparkSession, state: str) -> DataFrame:
    """Compute the user overlap between any two days or campaigns using only the stored sets."""
    user_sets = read_user_sets(spark, state)
    return audiences.audience_overlap(audiences.day_and_campaign_audiences(user_sets))
