"""String helpers for cleaning identifiers and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's trim only strips ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first non-null, non-empty string, or null. Whitespace counts as non-empty."""
    return F.coalesce(*(F.nullif(column, F.lit("")) for column in columns))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding whitespace from ``text``, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def remove_first(text: Column, substring: str) -> Column:
    """Remove the first occurrence of the literal ``substring`` from ``text``."""
    position = F.instr(text, substring)
    return F.when(
        position > 0, F.overlay(text, F.lit(""), position, len(substring))
    ).otherwise(text)


def csv_record(*values: Column) -> Column:
    """Format ``values`` as a CSV record of double-quoted fields. Nulls become empty strings."""
    escaped = (
        F.replace(F.coalesce(value.cast("string"), F.lit("")), F.lit('"'), F.lit('""'))
        for value in values
    )
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"'))
