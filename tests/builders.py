"""Builders for small test input tables. All IDs, names and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.functions.days import SECOND, start_of_day_micros, shard_name
from playtally.queries.folder import PERIOD, TABLES, table_location

_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def day(number: int) -> date:
    """Return the date ``number`` days into the reporting period."""
    return PERIOD.start + timedelta(days=number)


def shard(number: int) -> str:
    """Return the shard name for ``day(number)``."""
    return shard_name(day(number))


def micros_at(number: int, seconds: float = 0) -> int:
    """Return the time ``seconds`` into ``day(number)`` in epoch microseconds."""
    return start_of_day_micros(day(number)) + round(seconds * SECOND)


def entry(key: str | None, value: object) -> dict:
    """Build a key-value entry. A scalar goes in the field for its type; a dict is used as is."""
    value_struct = (
        {_VALUE_FIELD_BY_TYPE[type(value)]: value}
        if type(value) in _VALUE_FIELD_BY_TYPE
        else value
    )
    return {"key": key, "value": value_struct}


def event(
    name: str | None,
    user: str | None = "u",
    on: int = 0,
    seconds: float = 0,
    params: Mapping[str, object] | None = None,
    *,
    af_id: str | None = None,
    online_time: object = None,
    usd: float | None = None,
    version: str | None = "17",
    country: str | None = "Chile",
    **columns: object,
) -> dict:
    """Build an event log row for ``day(on)``; ``columns`` overrides any of its fields."""
    properties = {"appsflyer_id": af_id, "online_time": online_time}
    return {
        "shard": shard(on),
        "event_date": shard(on),
        "event_timestamp": micros_at(on, seconds),
        "event_name": name,
        "user_pseudo_id": user,
        "event_value_in_usd": usd,
        "app_info": {"version": version},
        "geo": {"country": country},
        "event_params": [entry(key, value) for key, value in (params or {}).items()],
        "user_properties": [
            entry(*pair) for pair in properties.items() if pair[1] is not None
        ],
        **columns,
    }


def install(
    af_id: str | None, on: int = 0, campaign: str | None = "spring", **cells
) -> dict:
    """Build a stored install report row; ``row_seq`` defaults to its position in the list."""
    install_time = f"{day(on)} 10:00:00"
    defaults = {
        "appsflyer_id": af_id,
        "install_time": install_time,
        "media_source": "net",
    }
    return {**defaults, "campaign": campaign, **cells}


def make_pull(
    pull_id: int, csv_text: str | None, report: str = "paid", minute: int = 0
) -> dict:
    """Build a row for one install report download."""
    pulled_at = datetime(2026, 8, 2, 12, minute, tzinfo=timezone.utc)
    return {
        "pull_id": pull_id,
        "report": report,
        "pulled_at": pulled_at,
        "csv_text": csv_text,
    }


def make_churn_filter(
    filter_id: int, campaign: str = "All", first: int | None = 0, last: int | None = 33
):
    """Build a saved churn report filter; ``first`` and ``last`` are day offsets."""
    dates = [None if offset is None else day(offset) for offset in (first, last)]
    return dict(zip(TABLES["churn_filters"].names, (filter_id, campaign, *dates)))


def make_charge(
    usd: float | None, on: int | None = 0, campaign: str | None = "spring"
) -> dict:
    """Build a row for an ad network charge or credit."""
    return {
        "spend_date": None if on is None else day(on),
        "campaign": campaign,
        "cost_micros": None if usd is None else round(usd * 1e6),
    }


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the declared schema of the input table ``name``."""
    numbered_rows = [{"row_seq": row_seq, **row} for row_seq, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(TABLES[name]))


def frame(
    spark: SparkSession, rows: Iterable[dict], name: str = "app_events"
) -> DataFrame:
    """Convert ``rows`` to a DataFrame with the declared schema of the input table ``name``."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_file(path: Path, rows: Iterable[dict], name: str = "app_events") -> str:
    """Write ``rows`` to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)
    return str(path)


def write_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder``, leaving unspecified tables empty."""
    for name in TABLES:
        write_file(Path(table_location(str(folder), name)), tables.get(name, ()), name)
    return str(folder)
