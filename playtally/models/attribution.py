"""Probabilistic campaign attribution for devices that never sent an attribution ID.

A first open follows its install within seconds, so these devices can be linked by timestamp to
installs with no matching device. To evaluate the linkage, a fifth of the known one-to-one matches
are held out and added to the unmatched records. The model cannot distinguish them from the rest.

With many installs per second, a timestamp no longer identifies a single install. It still gives a
probability for each campaign, and these probabilities sum to the expected number of devices missing
from the campaign's reports.
"""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions import events as ev
from playtally.functions.days import SECOND, time_bucket
from playtally.functions.numbers import exact
from playtally.functions.text import trim_to_null
from playtally.models.time_linkage import MAX_GAP_SECONDS, LinkModel, Timeline
from playtally.operators.shapes import sum_by_keys
from playtally.scratch import checkpointed
from playtally.sources.store import TableStore

HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class LinkageInputs:
    """The records to link, the training data and the held-out ground truth.

    ``devices``     ``user_id``, ``open_ts`` and ``true_id``, which only held-out devices have
    ``candidates``  ``af_id``, ``campaign`` and ``second`` of unmatched and held-out installs
    ``known_gaps``  seconds from install to first open for the matches that are not held out,
                    null if the install has no time of day
    """

    devices: DataFrame
    candidates: DataFrame
    known_gaps: DataFrame

    @classmethod
    def split(
        cls,
        events_df: DataFrame,
        installs_df: DataFrame,
        hold_out_every: int = HOLD_OUT_EVERY,
    ) -> Self:
        """Split the output of ``flatten_events`` and ``timed_installs`` into linkage inputs.

        Devices without a first open are excluded. A device is held out if it is the only one for
        its install and the second of its first open is divisible by ``hold_out_every``.
        """
        first_open_ts = F.min(F.when(ev.named(ev.FIRST_OPEN), F.col("event_timestamp")))
        latest_id = trim_to_null(F.max(ev.with_event_time("af_id"))["value"])
        devices_df = checkpointed(
            events_df.filter("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(first_open_ts.alias("open_ts"), latest_id.alias("af_id"))
        )
        devices_per_install_df = devices_df.groupBy("af_id").agg(
            F.expr("count(*) AS devices"),
            F.expr("min(user_id) AS user_id"),
            F.expr("if(count(*) = 1, min(open_ts), NULL) AS open_ts"),
        )
        open_second = time_bucket("open_ts", SECOND)
        matches_df = checkpointed(
            installs_df.join(devices_per_install_df, "af_id", "left").withColumn(
                "held_out", (open_second % hold_out_every).eqNullSafe(0)
            )
        )
        unattributed_df = devices_df.filter("af_id IS NULL AND open_ts IS NOT NULL")
        held_out_df = matches_df.filter("held_out").select(devices_df.columns)
        train_df = matches_df.filter("NOT held_out AND open_ts IS NOT NULL")
        return cls(
            unattributed_df.union(held_out_df).withColumnRenamed("af_id", "true_id"),
            matches_df.filter("held_out OR devices IS NULL").select(
                installs_df.columns
            ),
            train_df.select((open_second - F.col("second")).alias("gap")),
        )

    def timeline(self, reach: int = MAX_GAP_SECONDS) -> Timeline:
        """Build the model input, which has only the ID and time of each device and candidate."""
        open_second = time_bucket("open_ts", SECOND).alias("second")
        devices_df = self.devices.select(F.col("user_id").alias("id"), open_second)
        return Timeline(
            devices_df, self.candidates.selectExpr("af_id AS id", "second"), reach
        )

    def attributed(self, links_df: DataFrame) -> DataFrame:
        """Return every device with its inferred ``af_id``, ``campaign`` and ``score``, if any."""
        renamed_df = links_df.selectExpr(
            "left_id AS user_id", "right_id AS af_id", "score"
        )
        linked_df = renamed_df.join(self.candidates, "af_id")
        return self.devices.join(linked_df, "user_id", "left").selectExpr(
            "user_id",
            "open_ts",
            "true_id IS NOT NULL AS held_out",
            "af_id",
            "campaign",
            "score",
        )

    def campaign_chances(self, timeline: Timeline, model: LinkModel) -> DataFrame:
        """Return the probability (``chance``) of each ``campaign`` per first-open ``second``."""
        labelled_df = self.candidates.selectExpr("second", "campaign AS label")
        return timeline.label_chances(model, labelled_df).withColumnRenamed(
            "label", "campaign"
        )

    def campaign_totals(
        self, probabilities_df: DataFrame, reach: int = MAX_GAP_SECONDS
    ) -> DataFrame:
        """Aggregate ``campaign_chances`` for every campaign that has a candidate install.

        ``unclaimed`` counts the campaign's installs without a device, and ``recovered`` is its
        expected number of devices without an ID. For validation, ``held_out_expected`` is the same
        estimate for the held-out devices, and ``held_out`` is their actual count.

        The model considers only installs within ``reach`` seconds. Both estimates are scaled up to
        account for the share of known matches outside that range, assuming that this share is the
        same for all campaigns.
        """
        scale_df = self.known_gaps.selectExpr(
            f"(count(*) + 1) / (count_if(abs(gap) <= {reach}) + 1)"
        )
        scaled_probability = F.col("chance") * scale_df.scalar()
        open_counts_df = self.devices.groupBy(
            time_bucket("open_ts", SECOND).alias("second")
        ).agg(
            F.expr("count_if(true_id IS NULL) AS recovered"),
            F.expr("count(true_id) AS held_out_expected"),
        )
        estimate_cols = ("recovered", "held_out_expected")
        expected_df = probabilities_df.join(open_counts_df, "second").select(
            "campaign",
            *(
                exact(scaled_probability * F.col(name)).alias(name)
                for name in estimate_cols
            ),
        )
        held_out_df = self.devices.selectExpr(
            "true_id AS af_id", "1 AS held_out"
        ).dropna()
        observed_df = self.candidates.join(held_out_df, "af_id", "left").selectExpr(
            "campaign", "int(held_out IS NULL) AS unclaimed", "held_out"
        )
        measure_cols = ("unclaimed", "recovered", "held_out", "held_out_expected")
        totals_df = sum_by_keys([observed_df, expected_df], ["campaign"], measure_cols)
        return totals_df.withColumns(
            {name: F.col(name).cast("double") for name in estimate_cols}
        )

    def quality(self, attributed_df: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics for the held-out devices in ``attributed_df``.

        Ratios with a zero denominator are null. ``campaign_precision`` also credits a link to the
        wrong install in the right campaign, and ``mean_score`` is the model's expected precision.
        """
        labels_df = self.candidates.selectExpr(
            "af_id AS true_id", "campaign AS true_campaign"
        )
        ground_truth_df = self.devices.join(labels_df, "true_id").drop("open_ts")
        metrics_df = attributed_df.join(ground_truth_df, "user_id").agg(
            F.expr("count(*) AS held_out"),
            F.expr("count(af_id) AS linked"),
            F.expr("count_if(af_id = true_id) AS correct"),
            F.expr("avg(int(campaign = true_campaign)) AS campaign_precision"),
            F.expr("avg(score) AS mean_score"),
        )
        return metrics_df.selectExpr(
            "*",
            "try_divide(correct, linked) AS precision",
            "try_divide(correct, held_out) AS recall",
            "try_divide(2 * correct, linked + held_out) AS f1",
        )


def save_link_model(spark: SparkSession, location: str, model: LinkModel) -> None:
    """Save the model to ``location``, replacing any existing one."""
    TableStore(spark, location).commit(link_model=asdict(model))


def load_link_model(spark: SparkSession, location: str) -> LinkModel:
    """Load the model most recently saved to ``location``."""
    if (model_params := TableStore(spark, location).notes.get("link_model")) is None:
        raise PlaytallyError(f"No link model is saved at {location}")
    return LinkModel(**model_params)
