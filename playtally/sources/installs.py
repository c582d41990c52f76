"""Readers that normalize all install report formats to a common schema.

The output has one row per report record: ``report`` (``paid`` or ``organic``), the raw strings
``af_id``, ``install_time``, ``media`` and ``campaign``, and ``precedence``, the sort key for
deduplication. For each attribution ID, the record with the highest precedence takes priority.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.once import with_computed
from playtally.functions.text import first_non_empty
from playtally.operators.installs import ORGANIC, PAID
from playtally.sources import schemas
from playtally.sources.install_csv import HEADERS, parse_install_csv, read_csv_folder
from playtally.sources.store import TableStore

LANDED_REPORT_TABLE = "report"

_SCHEMAS = {PAID: schemas.PAID_INSTALLS, ORGANIC: schemas.ORGANIC_INSTALLS}

# Source columns for each field in the stored reports, in priority order.
_STORED_COLUMNS = {
    "af_id": ("appsflyer_id",),
    "install_time": ("install_time", "install_date"),
    "media": ("media_source_pid", "media_source"),
    "campaign": ("campaign_c", "campaign"),
}


def _precedence(
    position: str, file: str = "NULL", pulled_at: str = "NULL", pull_id: str = "NULL"
) -> Column:
    """Build a sort key that prefers organic over paid, then later downloads, files and records.

    Nulls sort first, so any download takes precedence over a stored row of the same report.
    """
    return F.expr(
        f"struct(report = '{ORGANIC}' AS organic, timestamp({pulled_at}) AS pulled_at, "
        f"bigint({pull_id}) AS pull_id, string({file}) AS file, {position} AS position) "
        "AS precedence"
    )


def read_raw_report(spark: SparkSession, location: str, report: str) -> DataFrame:
    """Read a report's raw rows from Parquet or from the output of ``plans.landing.land_report``."""
    store = TableStore(spark, location)
    if LANDED_REPORT_TABLE in store:
        return store.read(LANDED_REPORT_TABLE)
    return spark.read.schema(_SCHEMAS[report]).parquet(location)


def _read_parquet_report(spark: SparkSession, location: str, report: str) -> DataFrame:
    schema = _SCHEMAS[report]
    missing_cols = (
        f"'' AS {name}"
        for name in schemas.PAID_INSTALLS.names
        if name not in schema.names
    )
    raw_df = read_raw_report(spark, location, report)
    aligned_df = raw_df.selectExpr("*", f"'{report}' AS report", *missing_cols)
    fields = {
        field: first_non_empty(*names) for field, names in _STORED_COLUMNS.items()
    }
    return with_computed(aligned_df, **fields).select(
        "report", *fields, _precedence("row_seq")
    )


def _read_csv_report(spark: SparkSession, location: str, report: str) -> DataFrame:
    records = read_csv_folder(spark, location).withColumn("report", F.lit(report))
    return records.select("report", *HEADERS, _precedence("record_no", file="file"))


_READERS = {"parquet": _read_parquet_report, "csv": _read_csv_report}
REPORT_FORMATS = tuple(_READERS)


def read_install_reports(
    spark: SparkSession, paid_path: str, organic_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read and union the paid and organic install reports from Parquet or CSV files."""
    read = _READERS[file_format]
    return read(spark, paid_path, PAID).unionByName(read(spark, organic_path, ORGANIC))


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Parse subsequent report downloads into records. ``pulls`` may be a streaming DataFrame."""
    precedence = _precedence("record_no", pulled_at="pulled_at", pull_id="pull_id")
    return parse_install_csv(pulls).select("report", *HEADERS, precedence)
