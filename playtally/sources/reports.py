"""Validate that report tables contain no identifiers and publish them as JSON records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import UnfitToPublish
from playtally.operators.players import ID_FIELDS
from playtally.sources.schemas import flatten_fields
from playtally.sources.store import TableStore


def require_anonymous(tables: Mapping[str, DataFrame]) -> None:
    """Raise if any table has an identifier field, including nested fields."""
    identifier_paths = [
        ".".join((name, *path))
        for name, table in tables.items()
        for path, _ in flatten_fields(table.schema)
        if path[-1] in ID_FIELDS
    ]
    if identifier_paths:
        raise UnfitToPublish(
            f"Identifiers must not be published: {', '.join(identifier_paths)}"
        )


def _sanitize_for_json(table: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null. JSON has neither, so Spark would write strings."""
    float_cols = [name for name, dtype in table.dtypes if dtype in ("double", "float")]
    return table.withColumns(
        {name: F.when(F.abs(name) < float("inf"), F.col(name)) for name in float_cols}
    )


def json_lines(table: DataFrame) -> DataFrame:
    """Serialize ``table`` to JSON strings in a ``value`` column, as ``publish`` writes them."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return _sanitize_for_json(table).select(record.alias("value"))


def publish(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame], **notes: object
) -> TableStore:
    """Atomically replace the report at ``output`` with ``tables``, which must have no identifiers.

    Tables are written as JSON Lines, with null fields preserved.
    """
    require_anonymous(tables)
    store = TableStore(spark, output)
    store.write(
        {name: _sanitize_for_json(table) for name, table in tables.items()}, "json"
    )
    store.keep_only(tables)
    store.commit(**notes)
    return store
