"""Detect ad requests with no response, which fill rates cannot distinguish from no-fill responses.

Events are grouped into tumbling windows as long as the response timeout. The window is part of the
grouping key, which spreads a high-volume device across tasks. A request is answered if and only if
the last response in its own window or the first in the next falls within its timeout. A single
windowed aggregation therefore holds all the required state: each window's requests and those two
timestamps. A stream-stream join would add four state stores per partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.days import SECOND
from playtally.streaming import verdicts

UNANSWERED_TABLE = "unanswered"
WAIT_SECONDS = 60


def _aggregate_finalized_slices(ad_events: DataFrame, seconds: int) -> DataFrame:
    """Aggregate each finalized window's requests, its last response and the next window's first."""
    exploded_events = ad_events.selectExpr(
        "*", "explode(if(is_request, array(0), array(0, 1))) AS back"
    )
    return (
        verdicts.with_event_time(
            exploded_events, "time", F.expr(f"ts - back * {seconds * SECOND}L")
        )
        .groupBy("user_id", "ad_type", F.window("time", f"{seconds} seconds"))
        .agg(
            F.expr("collect_list(if(is_request, struct(ts, shard), NULL)) AS requests"),
            F.expr("max(if(back = 0 AND NOT is_request, ts, NULL)) AS last"),
            F.expr("min(if(back = 1, ts, NULL)) AS next"),
        )
    )


def stream_unanswered_requests(
    events: DataFrame,
    output: str,
    every: str | None = None,
    seconds: int = WAIT_SECONDS,
) -> StreamingQuery:
    """Append each on-time request with no response within ``seconds`` to ``UNANSWERED_TABLE``.

    Responses match requests on device and ad type, regardless of status. A response may be
    delivered before its request and may match multiple requests. Duplicate requests each produce a
    row. A row is written, and its state evicted, once no on-time response can arrive. Shards must
    arrive in order; ``verdicts.run_to_end`` flushes requests that are still pending.
    """
    timeout_micros = seconds * SECOND
    ad_type = bags.as_text("ad_type")
    has_keys = F.isnotnull("user_pseudo_id") & ad_type.isNotNull()
    ad_events = events.filter(ev.named(ev.AD_REQUEST, ev.AD_RESPONSE) & has_keys)
    on_time_events = ad_events.filter(verdicts.is_on_time()).select(
        F.col("user_pseudo_id").alias("user_id"),
        ad_type.alias("ad_type"),
        F.col("event_timestamp").alias("ts"),
        "shard",
        ev.named(ev.AD_REQUEST).alias("is_request"),
    )
    unanswered_requests = (
        _aggregate_finalized_slices(on_time_events, seconds)
        .selectExpr("user_id", "ad_type", "last", "next", "inline(requests)")
        .filter(f"(last >= ts OR next <= ts + {timeout_micros}L) IS NOT TRUE")
        .selectExpr("user_id", "ad_type", "ts AS request_ts", "shard")
    )
    quarantined_events = ad_events.filter(~verdicts.is_on_time())
    settings = {"wait_seconds": seconds, "layout": "slices"}
    return verdicts.append_verdicts(
        events,
        unanswered_requests,
        quarantined_events,
        UNANSWERED_TABLE,
        output,
        every,
        seconds,
        **settings,
    )
