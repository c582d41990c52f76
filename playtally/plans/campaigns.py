"""Build the campaign, retention and purchase reports from matched installs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.operators import campaigns, purchases, spend
from playtally.operators.retention import RETENTION_DAYS
from playtally.plans.inputs import GameData
from playtally.scratch import checkpointed
from playtally.sources.reports import publish, require_anonymous
from playtally.sources.store import TableStore, replace_table


def refresh_matched_installs(data: GameData, state: str) -> DataFrame:
    """Overwrite the per-install table. It contains IDs, so ``state`` must not be published."""
    matched_installs = data.matched.drop("sessions", "impressions", "purchases")
    return replace_table(state, "matched_installs", matched_installs)


def refresh_campaigns(
    data: GameData, output: str, days: Sequence[int] = campaigns.CAMPAIGN_DAYS
) -> TableStore:
    """Publish lifetime value and retention per campaign, and lifetime value per cohort."""
    data.keep("install_days")
    tables = {
        "campaign_report": campaigns.campaign_report(
            data.install_days, data.window, days
        ),
        "campaign_cohort_ltv": campaigns.campaign_cohort_ltv(
            data.install_days, data.window
        ),
    }
    return publish(data.spark, output, tables, event_window=data.window.label)


def refresh_roas(data: GameData, charges: DataFrame, output: str) -> TableStore:
    """Publish cost, revenue and ROAS per campaign. The period filter also applies to ``charges``."""
    data.keep("installs")
    cohorts = spend.aggregate_spend_cohorts(
        charges, data.installs, data.install_days, data.window, data.period
    )
    tables = {"campaign_roas": spend.campaign_roas(checkpointed(cohorts))}
    return publish(data.spark, output, tables, event_window=data.window.label)


def refresh_retention(
    data: GameData, output: str, days: Sequence[int] = RETENTION_DAYS
) -> TableStore:
    """Publish the retention grid and its pooled rows for every country and campaign filter."""
    grid = checkpointed(campaigns.retention_grid(data.install_days, data.window, days))
    tables = {
        "retention_report": grid,
        "retention_pooled": campaigns.retention_pooled(grid),
    }
    return publish(data.spark, output, tables, event_window=data.window.label)


def attributed_purchases(data: GameData) -> DataFrame:
    """Return the purchases of matched installs with their sequence numbers."""
    data.keep("attributed")
    matched_purchases = purchases.owned_purchases(
        data.events, data.attributed, data.matched
    )
    return purchases.purchase_extract(matched_purchases)


def refresh_purchase_extract(data: GameData, output: str) -> DataFrame:
    """Overwrite the anonymized Parquet extract of attributed purchases."""
    extract = attributed_purchases(data)
    require_anonymous({"purchase_extract": extract})
    return replace_table(output, "purchase_extract", extract)


def refresh_iap(data: GameData, output: str) -> TableStore:
    """Publish monetization and the purchase ladder for every filter, plus the purchase extract."""
    data.keep("attributed", "matched")
    extract = checkpointed(attributed_purchases(data))
    tables = {
        "iap_report": purchases.iap_monetization(data.matched),
        "purchase_ladder": purchases.purchase_ladder(extract),
        "purchase_extract": extract,
    }
    return publish(data.spark, output, tables, event_window=data.window.label)
