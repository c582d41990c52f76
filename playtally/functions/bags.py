"""Typed accessors for the key/value arrays (bags) on every event.

A bag is an array of ``(key, value)`` structs, and each value has four fields: string, integer,
float and double. Clients may populate any of them, so the reports use four accessors:

``as_text``     the string field
``as_integer``  the integer field
``as_number``   first non-null of double, float, integer; used for money and durations
``as_loose``    first non-null of integer, double, numeric string; used for progression

Non-finite numbers become null. For duplicate keys, the first entry is used.

Lookups use ``array_position`` on the key array because, unlike ``filter`` with a lambda, it
supports whole-stage code generation. Repeated subexpressions are kept to a minimum because the
JVM does not JIT-compile methods larger than 8,000 bytes, and a few unoptimized lookups are
enough to exceed that limit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.numbers import finite_sql
from playtally.functions.text import sql_literal

PARAMS = "event_params"
PROPERTIES = "user_properties"
VALUE_FIELDS = ("string_value", "int_value", "float_value", "double_value")

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

_VALUE_CONVERSIONS = {
    "as_text": "{string_value}",
    "as_integer": "{int_value}",
    "as_number": finite_sql(
        "coalesce({double_value}, {float_value}, double({int_value}))"
    ),
    "as_loose": finite_sql(
        "coalesce(double({int_value}), {double_value}, "
        f"CASE WHEN {{string_value}} RLIKE r'{_DECIMAL_NUMBER}' "
        "THEN try_cast({string_value} AS DOUBLE) END)"
    ),
}


def _index(bag: str, key: str) -> str:
    return f"int(array_position({bag}.key, {sql_literal(key)})) - 1"


def _get_value_field(field: str, key: str, bag: str) -> Column:
    """Look up one value field, projecting it before indexing so Parquet prunes the other three."""
    return F.expr(f"get({bag}.value.{field}, {_index(bag, key)})")


def _convert_value(conversion: str, value_sql: str) -> Column:
    return F.expr(
        _VALUE_CONVERSIONS[conversion].format(
            **{field: f"{value_sql}.{field}" for field in VALUE_FIELDS}
        )
    )


def as_text(key: str, bag: str = PARAMS) -> Column:
    """Return the raw string value for ``key``, or null if the key is missing."""
    return _get_value_field("string_value", key, bag)


def as_integer(key: str, bag: str = PARAMS) -> Column:
    """Return the integer value for ``key``, ignoring numbers in the other fields."""
    return _get_value_field("int_value", key, bag)


def as_number(key: str, bag: str = PARAMS) -> Column:
    """Coalesce the double, float and integer values for ``key``. Strings are ignored."""
    return _convert_value("as_number", f"get({bag}, {_index(bag, key)}).value")


def as_loose(key: str, bag: str = PARAMS) -> Column:
    """Coalesce the integer, double and numeric string values for ``key``. Floats are ignored."""
    return _convert_value("as_loose", f"get({bag}, {_index(bag, key)}).value")


def typed_value_columns(value_col: str) -> list[Column]:
    """Return all four conversions of the ``value_col`` struct, aliased by accessor name."""
    return [
        _convert_value(conversion, value_col).alias(conversion)
        for conversion in _VALUE_CONVERSIONS
    ]
