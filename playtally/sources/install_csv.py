"""Parse downloaded install reports, each a CSV document with its own header.

Spark's CSV source applies one header to all files and treats column names as case-insensitive, but
the downloads vary in column names and order and may contain both ``Campaign`` and ``campaign``.
Reports are therefore parsed with regular expressions in the JVM, each against its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.once import with_computed
from playtally.functions.text import first_non_empty, sql_literal
from playtally.operators.skew import salted_join
from playtally.scratch import checkpointed
from playtally.sources.csv_records import read_records, split_cells, split_records

# Header aliases that the attribution service uses for each field, in priority order.
HEADERS = {
    "af_id": ("AppsFlyer ID", "appsflyer_id"),
    "install_time": ("Install Time", "install_time", "install_date"),
    "media": ("Media Source", "Media Source (pid)", "media_source"),
    "campaign": ("Campaign", "Campaign (c)", "campaign"),
}


def _find_header_index(aliases: tuple[str, ...]) -> Column:
    """Return the last column index of each alias, or -1 (which matches no cell) if it is absent."""
    aliases_sql = ", ".join(map(sql_literal, aliases))
    from_end = "int(array_position(reverse(_header), name))"
    return F.expr(
        f"transform(array({aliases_sql}), name -> if({from_end} > 0, size(_header) - {from_end}, -1))"
    )


def _with_field_indexes(df: DataFrame, header: Column | str) -> DataFrame:
    """Add ``_places``, a struct of each field's candidate column indexes in ``header``."""
    indexes = F.struct(
        *(
            _find_header_index(aliases).alias(field)
            for field, aliases in HEADERS.items()
        )
    )
    return df.withColumn("_header", split_cells(header)).withColumn("_places", indexes)


def _extract_fields(records: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Extract the fields of each non-header ``_record`` using the indexes in ``_places``."""

    def coalesce_aliases(field: str) -> Column:
        indexes = range(len(HEADERS[field]))
        return first_non_empty(
            *(F.expr(f"get(_cells, _places.{field}[{i}])") for i in indexes)
        )

    cells_df = records.filter("record_no > 0").withColumn(
        "_cells", split_cells("_record")
    )
    fields_df = with_computed(
        cells_df, **{field: coalesce_aliases(field) for field in HEADERS}
    )
    return fields_df.select(
        *passthrough_cols, F.col("record_no").cast("long"), *HEADERS
    )


def parse_install_csv(df: DataFrame, column: str = "csv_text") -> DataFrame:
    """Parse the CSV documents in ``column`` into one row per data record.

    The output has the other columns of ``df``, followed by a one-based ``record_no`` and the
    ``HEADERS`` fields, each set to the first non-empty value among its aliases. Values are not
    trimmed or validated. A byte-order mark and empty lines are skipped, and a document without
    records produces no rows.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    split_df = with_computed(df, _records=split_records(column))
    records = _with_field_indexes(split_df, F.get("_records", 0)).select(
        *passthrough_cols,
        "_places",
        F.posexplode("_records").alias("record_no", "_record"),
    )
    return _extract_fields(records, passthrough_cols)


def read_csv_folder(spark: SparkSession, location: str) -> DataFrame:
    """Parse UTF-8 reports from a file or directory like ``parse_install_csv``, adding ``file``.

    Large files are split across tasks, and malformed quoting affects only the file it occurs in.
    """
    records = checkpointed(
        read_records(spark, location).withColumnRenamed("record", "_record")
    )
    headers = _with_field_indexes(records.filter("record_no = 0"), "_record").select(
        "file", "_places"
    )
    return _extract_fields(
        salted_join(records, headers, "file", ["record_no"]), ["file"]
    )
