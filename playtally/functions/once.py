"""Optimizer barrier that prevents re-evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace ``columns``, placed last and evaluated once per row at this point in the plan.

    Catalyst inlines a column's expression into every downstream filter on it and pushes those
    filters toward the scan. This can parse a date per event instead of per group, and expand nested
    cleaning expressions until the generated code is too large to compile. Generators block
    predicate pushdown, so the columns are passed through a single-row generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
