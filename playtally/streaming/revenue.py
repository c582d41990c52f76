"""Streaming revenue aggregation by campaign."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import events as ev
from playtally.functions.text import trim_to_null
from playtally.operators.shapes import sum_by_keys, parse_event_date
from playtally.sources.store import TableStore
from playtally.streaming.runner import start_batch_sink

REVENUE_TABLE = "revenue"


def stream_campaign_revenue(
    events: DataFrame, installs: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``REVENUE_TABLE`` with purchases, impressions and revenue per day and campaign.

    Each event is joined to an install on its own attribution ID; unmatched events get a null
    campaign. Batches are pre-aggregated by ID before joining ``installs``, so a hot key contributes
    only one row per day. The measures are additive, so the stored table is the only state needed.
    """
    revenue_events = events.filter(ev.named(ev.PURCHASE, ev.IMPRESSION)).select(
        "event_date",
        trim_to_null(ev.attribution_id()).alias("af_id"),
        ev.named(ev.PURCHASE).cast("long").alias("purchases"),
        ev.named(ev.IMPRESSION).cast("long").alias("impressions"),
        ev.iap_revenue().alias("iap_revenue"),
        ev.ad_revenue().alias("ad_revenue"),
    )
    measure_cols = revenue_events.columns[2:]

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        totals_by_id = parse_event_date(
            sum_by_keys([batch], ["event_date", "af_id"], measure_cols)
        )
        partial_totals = [totals_by_id.join(installs, "af_id", "left")]
        if REVENUE_TABLE in store:
            partial_totals.append(store.read(REVENUE_TABLE))
        store.write(
            {
                REVENUE_TABLE: sum_by_keys(
                    partial_totals, ["d", "campaign"], measure_cols
                )
            }
        )

    return start_batch_sink(revenue_events, "append", process_batch, output, every)
