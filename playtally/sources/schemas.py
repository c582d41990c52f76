"""Explicit schemas for the input tables. Schema inference is not used."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


KEY_VALUE_ARRAY = ArrayType(
    _struct(
        key=_TEXT,
        value=_struct(
            string_value=_TEXT,
            int_value=_LONG,
            float_value=_DOUBLE,
            double_value=_DOUBLE,
        ),
    )
)

EVENTS = _struct(
    shard=_TEXT,
    event_date=_TEXT,
    event_timestamp=_LONG,
    event_name=_TEXT,
    user_pseudo_id=_TEXT,
    event_value_in_usd=_DOUBLE,
    app_info=_struct(version=_TEXT),
    geo=_struct(country=_TEXT),
    event_params=KEY_VALUE_ARRAY,
    user_properties=KEY_VALUE_ARRAY,
)

PAID_INSTALLS = _struct(
    row_seq=_LONG,
    appsflyer_id=_TEXT,
    install_time=_TEXT,
    install_date=_TEXT,
    media_source_pid=_TEXT,
    media_source=_TEXT,
    campaign_c=_TEXT,
    campaign=_TEXT,
)

ORGANIC_INSTALLS = _struct(
    row_seq=_LONG,
    appsflyer_id=_TEXT,
    install_time=_TEXT,
    install_date=_TEXT,
    media_source=_TEXT,
)

INSTALL_PULLS = _struct(
    pull_id=_LONG, report=_TEXT, pulled_at=TimestampType(), csv_text=_TEXT
)

CHURN_PAYLOADS = _struct(payload_id=_LONG, published_at=TimestampType(), body=_TEXT)

CHURN_FILTERS = _struct(
    filter_id=_LONG, campaign=_TEXT, date_from=DateType(), date_to=DateType()
)

CAMPAIGN_SPEND = _struct(
    spend_id=_LONG,
    spend_date=DateType(),
    campaign=_TEXT,
    ad_set=_TEXT,
    cost_micros=_LONG,
)


def flatten_fields(
    dtype: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    """Recursively yield the path and type name of every field. Array elements appear as ``[]``."""
    if path:
        yield path, dtype.typeName()
    if isinstance(dtype, ArrayType):
        yield from flatten_fields(dtype.elementType, (*path, "[]"))
    elif isinstance(dtype, StructType):
        for field in dtype.fields:
            yield from flatten_fields(field.dataType, (*path, field.name))


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Describe missing fields and type mismatches in ``actual``. Extra fields are allowed."""
    actual_types = dict(flatten_fields(actual))
    return [
        f"{'.'.join(path)} is {actual_types.get(path, 'missing')}, expected {expected_type}"
        for path, expected_type in flatten_fields(expected)
        if actual_types.get(path) != expected_type
    ]
