"""In-app purchase metrics: revenue by product, per-install monetization and repeat purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import bags
from playtally.functions import events as ev
from playtally.functions.days import time_bucket
from playtally.functions.numbers import magnitude_bucket, percent, sum_amounts
from playtally.functions.text import remove_first
from playtally.operators.campaigns import group_by_filter_cube
from playtally.operators.shapes import parse_event_date
from playtally.operators.skew import (
    TIME_SLICE,
    expand_ranges,
    salted_join,
    with_running_aggregates,
)
from playtally.scratch import checkpointed

PRODUCT_PREFIX = "com.example."
LADDER_DEPTH = 3
TOP_PERCENTAGES = (1, 5, 10, 25, 50, 100)


def iap_by_product(events: DataFrame, prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Aggregate purchases, buyers and revenue per store product; ``label`` omits ``prefix``."""
    return (
        events.filter(ev.named(ev.PURCHASE))
        .groupBy(bags.as_text("product_id").alias("product"))
        .agg(
            F.count("*").alias("buys"),
            F.count_distinct("user_pseudo_id").alias("buyers"),
            sum_amounts(ev.purchase_amount(), places=2).alias("rev"),
        )
        .withColumn("label", remove_first(F.col("product"), prefix))
        .select("product", "label", "buys", "buyers", "rev")
    )


def _median_prices(purchase_counts: DataFrame) -> DataFrame:
    """Compute each product's exact median ``price``; running counts avoid a single-task sort."""
    priced = purchase_counts.dropna(subset=["product", "amount"])
    histogram = priced.groupBy("product", "amount").agg(F.sum("buys").alias("buys"))
    buckets = [magnitude_bucket("amount", resolution=0.01)]
    ranked = with_running_aggregates(
        histogram, ["product"], buckets, ["amount"], sums=["buys"]
    )
    median_low = "max(amount) FILTER (WHERE buys_before <= (buys_total - 1) DIV 2)"
    median_high = "max(amount) FILTER (WHERE buys_before <= buys_total DIV 2)"
    return ranked.groupBy("product").agg(
        F.expr(f"{median_low} / 2 + {median_high} / 2 AS price")
    )


def unreported_revenue(events: DataFrame) -> DataFrame:
    """Count purchases with a missing amount per day and estimate their revenue.

    ``missing_rev`` imputes each ``unvalued`` purchase with its product's median amount over the
    whole log. A purchase is also ``unpriced`` if its product is null or has no known amount.
    """
    product = bags.as_text("product_id")
    amount = ev.purchase_amount()
    purchase_counts = checkpointed(
        events.filter(ev.named(ev.PURCHASE))
        .groupBy("event_date", product.alias("product"), amount.alias("amount"))
        .agg(F.count("*").alias("buys"))
    )
    per_product = purchase_counts.groupBy("event_date", "product").agg(
        F.expr("sum(buys) AS purchases"),
        F.expr("sum(if(amount IS NULL, buys, 0)) AS unvalued"),
        F.expr("sum(buys * amount) AS reported"),
    )
    return (
        parse_event_date(per_product)
        .join(_median_prices(purchase_counts), "product", "left")
        .groupBy("d")
        .agg(
            F.expr("sum(purchases) AS purchases"),
            F.expr("sum(unvalued) AS unvalued"),
            F.expr("sum(if(price IS NULL, unvalued, 0)) AS unpriced"),
            F.expr("zeroifnull(sum(reported)) AS reported_rev"),
            F.expr("zeroifnull(sum(unvalued * price)) AS missing_rev"),
        )
    )


def iap_monetization(matched_installs: DataFrame) -> DataFrame:
    """Compute IAP ARPU, ARPPU, conversion and repeat purchase rate for every filter combination.

    ``matched_installs`` is the output of ``matching.matched_installs``, so ARPU is per install.
    An install counts as a payer even if its purchases have no amount.
    """
    segment_totals = matched_installs.groupBy("campaign", "country").agg(
        F.expr("count(*) AS installs"),
        F.expr("sum(purchases) AS purchases"),
        F.expr("count_if(purchases >= 1) AS payers"),
        F.expr("sum(iap_revenue) AS revenue"),
        F.expr("count_if(purchases >= 2) AS repeat_payers"),
    )
    return (
        group_by_filter_cube(segment_totals)
        .agg(*(F.sum(name).alias(name) for name in segment_totals.columns[2:]))
        .withColumns(
            {
                "arpu": F.try_divide("revenue", "installs"),
                "arppu": F.try_divide("revenue", "payers"),
                "conversion_pct": percent("payers", "installs"),
                "second_purchase_pct": percent("repeat_payers", "payers"),
            }
        )
        .drop("repeat_payers")
    )


def _select_purchases(events: DataFrame) -> DataFrame:
    return events.filter(ev.named(ev.PURCHASE) & F.isnotnull("user_pseudo_id")).select(
        "event_date",
        F.col("user_pseudo_id").alias("user_id"),
        "event_timestamp",
        ev.purchase_amount().alias("amount"),
    )


def _paying_devices(
    attributed_days: DataFrame, matched_installs: DataFrame
) -> DataFrame:
    """Join each paying device to its install."""
    devices = (
        attributed_days.filter("purchases > 0").select("user_id", "af_id").distinct()
    )
    installs = matched_installs.select("af_id", "install_date", "campaign", "country")
    return salted_join(devices, installs, "af_id", ["user_id"])


def owned_purchases(
    events: DataFrame, attributed_days: DataFrame, matched_installs: DataFrame
) -> DataFrame:
    """Join each device's distinct purchases to its install, with the row count in ``copies``.

    ``attributed_days`` is the output of ``matching.attributed_days``, and ``matched_installs`` is
    derived from it. The join is salted by purchase time and amount to handle skewed devices.
    """
    purchases = _select_purchases(events)
    deduped = parse_event_date(
        purchases.groupBy(purchases.columns).agg(F.count("*").alias("copies"))
    )
    salt_cols = ["d", "event_timestamp", "amount"]
    return salted_join(
        deduped,
        _paying_devices(attributed_days, matched_installs),
        "user_id",
        salt_cols,
    )


def first_purchases(
    events: DataFrame,
    attributed_days: DataFrame,
    matched_installs: DataFrame,
    depth: int = LADDER_DEPTH,
) -> DataFrame:
    """Return each install's first ``depth`` purchases, numbered ``nth`` as in ``purchase_extract``.

    Spark filters out later purchases within each task, before the shuffle.
    """
    order = [F.asc_nulls_last(name) for name in ("d", "event_timestamp", "amount")]

    def keep_first_n(df: DataFrame, key: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return df.withColumn("nth", row_number).filter(F.col("nth") <= depth)

    per_device = keep_first_n(parse_event_date(_select_purchases(events)), "user_id")
    return keep_first_n(
        per_device.join(_paying_devices(attributed_days, matched_installs), "user_id"),
        "af_id",
    )


def purchase_extract(purchases: DataFrame) -> DataFrame:
    """Build an anonymized extract of ``owned_purchases``, numbered ``nth`` within each install.

    Purchases are ordered by day, timestamp and amount, with nulls last. Duplicate rows count as
    separate purchases.
    """
    running_counts = with_running_aggregates(
        checkpointed(purchases.drop("user_id")),
        keys=["af_id"],
        slices=[F.unix_date("d"), time_bucket("event_timestamp", TIME_SLICE)],
        order=[F.asc_nulls_last("event_timestamp"), F.asc_nulls_last("amount")],
        sums=["copies"],
    )
    first = F.expr("copies_before + 1")
    last = F.expr("copies_before + copies")
    return expand_ranges(running_counts, first, last, "nth").selectExpr(
        "install_date",
        "campaign",
        "country",
        "datediff(d, install_date) AS age",
        "nth",
        "amount",
    )


def purchase_ladder(extract: DataFrame, depth: int = LADDER_DEPTH) -> DataFrame:
    """Build the repeat purchase funnel for every filter combination.

    Reports buyers and mean value for each of an install's first ``depth`` purchases.
    ``rate_from_previous`` at the second step is the second-purchase rate.
    """
    step_exprs = (
        f"struct({n} AS nth, count_if(nth = {n}) AS buyers, "
        f"avg(if(nth = {n}, amount, NULL)) AS avg_value, "
        f"try_divide(100D * count_if(nth = {n}), count_if(nth = {n - 1})) AS rate_from_previous)"
        for n in range(1, depth + 1)
    )
    return (
        group_by_filter_cube(extract.filter(F.col("nth") <= depth))
        .agg(F.array(*map(F.expr, step_exprs)).alias("steps"))
        .select("campaign", "country", F.inline("steps"))
    )


def revenue_concentration(
    matched_installs: DataFrame, percentages: Sequence[int] = TOP_PERCENTAGES
) -> DataFrame:
    """Compute the revenue share of the top ``percentages`` of installs, using exact ranks.

    Installs are ranked within narrow revenue buckets to avoid a global sort.
    """
    # A sum of doubles can differ on task retry, so checkpoint it before using it as a grouping key.
    per_install = checkpointed(
        matched_installs.selectExpr("iap_revenue + ad_revenue AS total")
    )
    histogram = per_install.groupBy("total").agg(F.count("*").alias("installs"))
    ranked = with_running_aggregates(
        histogram,
        keys=[],
        slices=[-magnitude_bucket("total", resolution=1e-6)],
        order=[F.desc("total")],
        sums=["installs"],
    )
    return (
        ranked.withColumn("top_pct", F.explode(F.lit(sorted(set(percentages)))))
        .withColumn("wanted", F.expr("(top_pct * installs_total + 99) DIV 100"))
        .withColumn(
            "taken", F.expr("greatest(0, least(installs, wanted - installs_before))")
        )
        .groupBy("top_pct")
        .agg(
            F.expr("sum(taken) AS installs"),
            F.expr("sum(taken * total) AS revenue"),
            F.expr("min(total) FILTER (WHERE taken > 0) AS cutoff"),
            F.expr(
                "try_divide(100 * sum(taken * total), sum(installs * total)) AS share_pct"
            ),
        )
    )
