"""Standard data directory layout and its reporting period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.installs import InstallPeriod
from playtally.plans.inputs import GameData, InputLocations
from playtally.sources import schemas

# Session config keys for the queries' install period, and the default used when they are unset.
START_SETTING = "spark.playtally.start"
RUN_DATE_SETTING = "spark.playtally.runDate"
PERIOD = InstallPeriod(start=date(2026, 6, 29), run_date=date(2026, 8, 2))

TABLES = {
    "app_events": schemas.EVENTS,
    "paid_installs": schemas.PAID_INSTALLS,
    "organic_installs": schemas.ORGANIC_INSTALLS,
    "install_pulls": schemas.INSTALL_PULLS,
    "churn_payloads": schemas.CHURN_PAYLOADS,
    "churn_filters": schemas.CHURN_FILTERS,
    "campaign_spend": schemas.CAMPAIGN_SPEND,
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of one of ``TABLES`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def get_reporting_period(spark: SparkSession) -> InstallPeriod:
    """Return the install period from the session config, falling back to ``PERIOD``."""
    defaults = {START_SETTING: PERIOD.start, RUN_DATE_SETTING: PERIOD.run_date}
    iso_dates = (spark.conf.get(key, str(default)) for key, default in defaults.items())
    return InstallPeriod(*map(date.fromisoformat, iso_dates))


def load_game_data(spark: SparkSession, data_dir: str) -> GameData:
    """Load the event log and install reports from ``data_dir``."""
    locations = InputLocations(
        events=table_location(data_dir, "app_events"),
        paid_installs=table_location(data_dir, "paid_installs"),
        organic_installs=table_location(data_dir, "organic_installs"),
    )
    return GameData(spark, locations, get_reporting_period(spark))
