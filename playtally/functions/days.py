"""Helpers for dates and epoch microseconds, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)


def parse_compact_date(column: str) -> Column:
    """Parse a ``yyyyMMdd`` column, returning null unless it is a valid eight-digit date."""
    iso_date_sql = f"concat_ws('-', left({column}, 4), substr({column}, 5, 2), substr({column}, 7, 2))"
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A(?!0000)[0-9]{{8}}\z' THEN try_cast({iso_date_sql} AS DATE) END"
    )


def parse_date_prefix(column: str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a string column, returning null if invalid."""
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' "
        f"THEN try_cast(left({column}, 10) AS DATE) END"
    )


def parse_epoch_seconds(column: str) -> Column:
    """Parse a string's leading UTC timestamp into epoch seconds, returning null if invalid.

    The seconds field is optional, and anything after it is ignored.
    """
    time_pattern = r"\A.{10}[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])|(?!:))"
    hour, minute, second = (
        F.regexp_extract(column, time_pattern, n).try_cast("long") for n in (1, 2, 3)
    )
    epoch_days = F.unix_date(parse_date_prefix(column)).cast("long")
    return ((epoch_days * 24 + hour) * 60 + minute) * 60 + F.zeroifnull(second)


def time_bucket(micros: str, width: int) -> Column:
    """Return the time bucket index, computed as ``floor(micros / width)``."""
    return F.expr(f"({micros}) DIV {width}L - int(({micros}) % {width}L < 0)")


def to_utc_date(column: str) -> Column:
    """Convert a column of epoch microseconds to a UTC date."""
    return F.date_from_unix_date(time_bucket(column, DAY).cast("int"))


def day_literal(day: date | None) -> Column:
    """Return ``day`` as a date literal, or a null date for ``None``."""
    return F.expr(f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS DATE)")


def start_of_day_micros(day: date) -> int:
    """Return the start of ``day`` in UTC as epoch microseconds."""
    return (day - _EPOCH).days * DAY


def shard_name(day: date) -> str:
    """Return the ``yyyyMMdd`` name of the daily shard for ``day``."""
    return day.isoformat().replace("-", "")
