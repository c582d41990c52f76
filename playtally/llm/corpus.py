"""Row key and join helpers shared by the corpus operators.

Operators work on narrow tables and join back to the text only when needed. IDs may be null or
duplicated, so the row key combines the ID with a hash of the text. Rows with the same ID and text
share a key. Keys sort by ID, with nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLS = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"
ROW_KEY_TYPE = "struct<row_id: long, row_hash: long>"

_MAX_ID = 2**63 - 1


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Build the ``ROW_KEY_COLS`` columns. The hash is negative if and only if the ID is not null."""
    text_hash = F.shiftrightunsigned(F.xxhash64(text_col), 1)
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID)).alias("row_id"),
        F.when(F.isnull(id_col), text_hash)
        .otherwise(F.bitwise_not(text_hash))
        .alias("row_hash"),
    ]


def get_doc_id(key: Column) -> Column:
    """Extract the original document ID from a struct of ``ROW_KEY_COLS``."""
    return F.when(key["row_hash"] < 0, key["row_id"])


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``ROW_KEY_COLS`` and a binary ``text`` column."""
    return docs.select(*row_key(id_col, text_col), to_utf8(text_col).alias("text"))


def join_to_docs(
    docs: DataFrame,
    annotations: DataFrame,
    id_col: str,
    text_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``annotations``, which must be unique on ``ROW_KEY_COLS``, to the documents.

    The columns of ``docs`` are nested in a ``doc`` struct to avoid name collisions. A shuffle hash
    join avoids sorting the text.
    """
    keyed_docs = docs.select(*row_key(id_col, text_col), F.struct("*").alias("doc"))
    return keyed_docs.join(annotations.hint("shuffle_hash"), ROW_KEY_COLS, how)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for joining back to rows that may be skewed on that key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. The redundant second grouping column forces Spark to reshuffle the small result.
    """
    return (
        df.groupBy(key, F.isnull(key).alias("no_key")).agg(*aggregates).drop("no_key")
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate ``key``, adding the key's count as ``occurrences``."""
    counts = aggregate_by_key(df, key, F.count("*").alias("occurrences"))
    return df.join(counts.filter("occurrences > 1"), key)
