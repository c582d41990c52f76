"""Input sources for a run, and the intermediate DataFrames shared across reports."""

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions.events import FIRST_OPEN, named
from playtally.operators import devices, matching, retention
from playtally.operators.activity import user_days
from playtally.operators.installs import InstallPeriod, install_claims, install_table
from playtally.operators.players import attribute_players
from playtally.operators.window import ExportWindow, detect_window
from playtally.plans.incremental import StoredDevices, read_stored_devices
from playtally.plans.installs import read_stored_installs
from playtally.scratch import checkpointed
from playtally.sources.events import read_events
from playtally.sources.installs import read_install_reports


@dataclass(frozen=True)
class InputLocations:
    """Input paths. A job only requires the paths that it reads.

    An ``install_table`` maintained by ``plans.installs`` is used instead of the two install
    reports. A ``device_table`` maintained by ``plans.incremental`` lets the churn jobs run without
    reading the event log.
    """

    events: str | None = None
    paid_installs: str | None = None
    organic_installs: str | None = None
    install_format: str = "parquet"
    install_table: str | None = None
    device_table: str | None = None

    def needed(self, name: str) -> str:
        """Return the required location ``name``, raising ``PlaytallyError`` if it is not set."""
        if (location := getattr(self, name)) is None:
            raise PlaytallyError(
                f"This job needs the location of the {name.replace('_', ' ')}."
            )
        return location

    def given(self) -> list[str]:
        """Return all configured locations."""
        report_paths = (self.paid_installs, self.organic_installs)
        return list(
            filter(
                None,
                (self.events, *report_paths, self.install_table, self.device_table),
            )
        )


class GameData:
    """Shared inputs, so all reports in a run use the same export window and install table.

    Every table is a lazy DataFrame, so Catalyst can prune whatever a report does not need. Jobs
    that read a table more than once should call ``keep`` first to checkpoint it.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: InputLocations,
        period: InstallPeriod | None = None,
        inactivity_hours: int = devices.INACTIVITY_HOURS,
    ):
        self.spark = spark
        self.locations = locations
        self.period = period
        self.inactivity_hours = inactivity_hours
        self._kept: set[str] = set()

    def keep(self, *table_names: str) -> None:
        """Checkpoint each named table once, in order, so that tables built later reuse them."""
        for name in table_names:
            if name not in self._kept:
                setattr(self, name, checkpointed(getattr(self, name)))
                self._kept.add(name)

    def fingerprint(self, *settings: object) -> str:
        """Hash the run's settings and each input file's path, size and modification time."""
        files_df = self.spark.read.load(
            self.locations.given(), "binaryFile", recursiveFileLookup=True
        )
        stats_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        run_key = (
            self.locations,
            self.period,
            self.inactivity_hours,
            *settings,
            *stats_df.first(),
        )
        return hashlib.sha256(repr(run_key).encode()).hexdigest()

    @cached_property
    def events(self) -> DataFrame:
        """The event log with its nested schema."""
        return read_events(self.spark, self.locations.needed("events"))

    @cached_property
    def window(self) -> ExportWindow:
        """The date range covered by the event log."""
        if self.locations.events is None and self.locations.device_table:
            return self._stored_devices.window
        return detect_window(self.events)

    @cached_property
    def activity(self) -> DataFrame:
        """Daily activity, with one row per user and day."""
        return user_days(self.events)

    @cached_property
    def first_opens(self) -> DataFrame:
        """First-open events, aggregated to one row per user and day."""
        return user_days(self.events.filter(named(FIRST_OPEN)))

    @cached_property
    def cohort_days(self) -> DataFrame:
        """The active days of users with a first-open event."""
        return retention.cohort_activity(self.activity)

    @cached_property
    def install_records(self) -> DataFrame:
        """Raw records from the paid and organic install reports."""
        paid_path, organic_path = map(
            self.locations.needed, ("paid_installs", "organic_installs")
        )
        return read_install_reports(
            self.spark, paid_path, organic_path, self.locations.install_format
        )

    @cached_property
    def installs(self) -> DataFrame:
        """Deduplicated installs, with one install date and campaign per attribution ID."""
        if self.locations.install_table:
            return read_stored_installs(
                self.spark, self.locations.install_table, self.period
            )
        return install_table(install_claims(self.install_records, self.period))

    @cached_property
    def flat(self) -> DataFrame:
        """Events with a plausible timestamp, flattened into typed columns."""
        return devices.flatten_events(self.events, self.window)

    @cached_property
    def _stored_devices(self) -> StoredDevices:
        return read_stored_devices(self.spark, self.locations.device_table)

    @cached_property
    def states(self) -> DataFrame:
        """Aggregated state per device, plus one group for all events without a device ID."""
        if self.locations.device_table:
            return self._stored_devices.states
        return devices.device_states(self.flat)

    @cached_property
    def latest_event_time(self) -> Column:
        """The latest plausible event timestamp, as a scalar subquery.

        Uses the device states only if they are already materialized. Otherwise it is cheaper to
        scan one column of the event log.
        """
        if self.locations.device_table or "states" in self._kept:
            return self.states.agg(F.max("last_event_ts")).scalar()
        return self.flat.agg(F.max("event_timestamp")).scalar()

    @cached_property
    def rollup(self) -> DataFrame:
        """The device rollup, with one row per device."""
        return devices.device_rollup(self.states)

    @cached_property
    def summaries(self) -> DataFrame:
        """Churn summary per attributed device."""
        return devices.device_summaries(
            self.rollup, self.latest_event_time, self.inactivity_hours
        )

    @cached_property
    def players(self) -> DataFrame:
        """Churn summary per matched install, still including the attribution ID."""
        return attribute_players(self.summaries, self.installs)

    @cached_property
    def attributed(self) -> DataFrame:
        """Daily device activity, keyed by the device's attribution ID."""
        return matching.attributed_days(self.events, self.window)

    @cached_property
    def matched(self) -> DataFrame:
        """The lifetime totals of each matched install."""
        return matching.matched_installs(self.attributed, self.installs)

    @cached_property
    def install_days(self) -> DataFrame:
        """The active days of each matched install."""
        return matching.install_days(self.attributed, self.installs)
