"""Deduplicate raw install report records to one install date and campaign per attribution ID.

``records`` must have the schema produced by ``sources.installs``.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.days import parse_date_prefix, parse_epoch_seconds
from playtally.functions.once import with_computed
from playtally.functions.text import trim_to_null
from playtally.operators.skew import with_group_aggregates

PAID, ORGANIC = "paid", "organic"
ORGANIC_LABEL = "Organic"


@dataclass(frozen=True)
class InstallPeriod:
    """The range of install dates that a run reports on.

    Attribution lags behind gameplay, so the period ends ``lag_days`` before the run date.
    """

    start: date
    run_date: date
    lag_days: int = 1

    @property
    def end(self) -> date:
        """The last install date included in the period."""
        return self.run_date - timedelta(days=self.lag_days)

    @property
    def label(self) -> str:
        """The period as ``yyyy-MM-dd..yyyy-MM-dd``."""
        return f"{self.start}..{self.end}"

    def holds_install(self) -> Column:
        """Check whether ``install_date`` falls within the period."""
        return F.expr(
            f"install_date >= DATE'{self.start}' AND install_date <= DATE'{self.end}'"
        )


def campaign_label() -> Column:
    """Return the campaign, falling back to the network, or ``Organic`` without a paid network."""
    media = trim_to_null("media")
    is_paid = (F.col("report") != ORGANIC) & ~media.rlike(r"(?i)\Aorganic\z")
    return F.when(is_paid, F.coalesce(trim_to_null("campaign"), media)).otherwise(
        ORGANIC_LABEL
    )


def normalize_installs(records: DataFrame, period: InstallPeriod) -> DataFrame:
    """Clean each record and set ``flaw`` to ``no_id``, ``bad_date``, ``out_of_range`` or null.

    ``claim`` is a struct of precedence, install date and campaign, so ``max`` selects the
    highest-precedence claim.
    """
    cleaned = with_computed(
        records,
        af_id=trim_to_null("af_id"),
        install_date=parse_date_prefix("install_time"),
        campaign=campaign_label(),
    )
    rejection_reason = (
        F.when(F.isnull("af_id"), "no_id")
        .when(F.isnull("install_date"), "bad_date")
        .when(~period.holds_install(), "out_of_range")
    )
    claim = F.expr("struct(precedence, install_date, campaign) AS claim")
    return cleaned.select(
        "report", "af_id", "install_time", claim, rejection_reason.alias("flaw")
    )


def install_claims(records: DataFrame, period: InstallPeriod) -> DataFrame:
    """Return the ``af_id`` and ``claim`` of each valid record. Supports streaming input."""
    return (
        normalize_installs(records, period)
        .filter("flaw IS NULL")
        .select("af_id", "claim")
    )


def winning_claims(claims: DataFrame) -> DataFrame:
    """Return the maximum claim per ID. The merge is associative, commutative and idempotent."""
    return claims.groupBy("af_id").agg(F.max("claim").alias("claim"))


def install_table(claims: DataFrame) -> DataFrame:
    """Return the ``install_date`` and ``campaign`` of the winning claim for each ``af_id``."""
    return winning_claims(claims).select(
        "af_id", "claim.install_date", "claim.campaign"
    )


def timed_installs(records: DataFrame, period: InstallPeriod) -> DataFrame:
    """Return the ``campaign`` and epoch ``second`` (if any) of each install's winning record."""
    return (
        normalize_installs(records, period)
        .filter("flaw IS NULL")
        .groupBy("af_id")
        .agg(F.max(F.struct("claim", "install_time")).alias("won"))
        .select(
            "af_id",
            "won.claim.campaign",
            parse_epoch_seconds("won.install_time").alias("second"),
        )
    )


def install_row_audit(records: DataFrame, period: InstallPeriod) -> DataFrame:
    """Return each stored report row's outcome: ``kept``, ``replaced`` or its rejection reason.

    ``conflict`` flags a replaced row whose date or campaign differs from the winning record.
    """
    normalized = normalize_installs(records, period).withColumn(
        "row_seq", F.col("claim.precedence.position")
    )
    winner_agg = {"winner": (F.max, F.expr("if(flaw IS NULL, claim, NULL)"))}
    return with_group_aggregates(
        normalized, "af_id", ["row_seq"], winner_agg
    ).selectExpr(
        "report",
        "row_seq",
        "af_id",
        "coalesce(flaw, if(claim = winner, 'kept', 'replaced')) AS outcome",
        "flaw IS NULL AND (claim.install_date != winner.install_date "
        "OR claim.campaign != winner.campaign) AS conflict",
    )
