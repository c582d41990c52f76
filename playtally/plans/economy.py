"""Build the in-game currency report."""

from pyspark.sql import DataFrame

from playtally.operators import economy
from playtally.sources.reports import publish
from playtally.sources.store import TableStore, replace_table

BALANCES_TABLE = "balances"
DAILY_TABLE = "currency_daily"
POSITIONS_TABLE = "currency_positions"


def refresh_economy(events: DataFrame, state: str, output: str) -> TableStore:
    """Overwrite ``BALANCES_TABLE`` under ``state`` and the anonymized report under ``output``.

    The report contains ``DAILY_TABLE`` and ``POSITIONS_TABLE``, which splits daily flows by origin.
    """
    balances = replace_table(state, BALANCES_TABLE, economy.user_balances(events))
    tables = {
        DAILY_TABLE: economy.daily_economy(balances),
        POSITIONS_TABLE: economy.flows_by_position(events),
    }
    return publish(events.sparkSession, output, tables)
