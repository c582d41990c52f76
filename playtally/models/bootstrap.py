"""Confidence intervals for purchase revenue per install, which a few high spenders dominate.

Uses a Poisson bootstrap (Chamandy et al., "Estimating uncertainty for massive data streams",
2012): instead of drawing n installs, each resample gives every install a Poisson(1) weight, which
needs no coordination between tasks. A block of n installs with equal revenue gets the sum of their
weights, which is Poisson(n). The bootstrap is also balanced: across all resamples, a block uses
each quantile of its distribution exactly once, so sampling noise cannot over- or underweight a high
spender. The quantile order is derived from a hash, so results are deterministic.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.scratch import checkpointed
from playtally.session import get_fixed_partition_count

# Must be prime so that every stride produces a permutation of the quantiles.
RESAMPLES = 2003


def poisson_quantiles(mean: Column | str) -> Column:
    """Return ``RESAMPLES`` evenly spaced Poisson quantiles for an integer ``mean``."""
    levels = (np.arange(RESAMPLES) + 0.5) / RESAMPLES

    def compute_quantiles(mean: int) -> np.ndarray:
        # Truncate the support: probabilities further from the mean are below double precision.
        half_width = int(10 * np.sqrt(mean)) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_weights = np.concatenate([[0], np.cumsum(np.log(mean / support[1:]))])
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        return support[np.searchsorted(cumulative, levels * cumulative[-1])]

    def compute_batch_quantiles(means: pd.Series) -> pd.Series:
        quantiles_by_mean = {mean: compute_quantiles(mean) for mean in means.unique()}
        return pd.Series([quantiles_by_mean[mean] for mean in means])

    return F.pandas_udf(compute_batch_quantiles, "array<long>")(mean)


def campaign_arpu_bootstrap(matched_df: DataFrame) -> DataFrame:
    """Compute ``arpu``, its standard error and 95% interval per campaign in ``matched_installs``.

    Installs with equal revenue, notably those with zero revenue, are resampled as one block. The
    cost per resample therefore scales with the number of distinct amounts rather than installs.
    """
    revenue_df = checkpointed(matched_df.select("campaign", "iap_revenue"))
    campaign_stats_df = revenue_df.groupBy("campaign").agg(
        F.expr("count(*) AS installs"),
        F.expr("count_if(round(iap_revenue, 12) != 0) AS payers"),
        F.expr("avg(iap_revenue) AS arpu"),
        F.expr("min(iap_revenue) AS lowest"),
        F.expr("max(iap_revenue) AS highest"),
    )

    # Round to merge amounts that differ only because of floating-point summation order.
    blocks_df = (
        revenue_df.groupBy("campaign", F.round("iap_revenue", 9).alias("amount"))
        .agg(F.count("*").alias("installs"))
        .withColumn("seed", F.xxhash64("campaign", "amount"))
        .withColumn("stride", F.expr(f"1 + pmod(xxhash64(seed), {RESAMPLES - 1})"))
        .repartition(get_fixed_partition_count(matched_df.sparkSession), "seed")
    )
    resample_means_df = (
        blocks_df.withColumn("weights", poisson_quantiles("installs"))
        .select("*", F.posexplode_outer("weights").alias("quantile", "weight"))
        .withColumn(
            "resample", F.expr(f"pmod(seed DIV 2 + stride * quantile, {RESAMPLES})")
        )
        .groupBy("campaign", "resample")
        .agg(F.expr("try_divide(sum(weight * amount), sum(weight)) AS mean"))
    )
    bootstrap_stats_df = resample_means_df.groupBy("campaign").agg(
        F.stddev_pop("mean").alias("std_error"),
        F.percentile("mean", [0.025, 0.975]).alias("ends"),
    )
    return campaign_stats_df.join(bootstrap_stats_df, "campaign").selectExpr(
        "campaign",
        "installs",
        "payers",
        "arpu",
        "if(lowest = highest, 0, std_error) AS std_error",
        "least(highest, greatest(lowest, ends[0])) AS lo",
        "least(highest, greatest(lowest, ends[1])) AS hi",
    )
