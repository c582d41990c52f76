"""Parse CSV into records and cells using regular expressions evaluated in the JVM.

A quote opens a quoted cell only at the start of a cell, and only if it has a closing quote.
Anywhere else it is treated as a literal character.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.skew import with_running_aggregates
from playtally.scratch import checkpointed

# Possessive quantifiers give linear matching time and constant stack depth for any input length.
_QUOTED = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_QUOTED}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping line terminators, empty lines and a leading BOM."""
    body = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD), 1), "")


def split_cells(record: Column | str) -> Column:
    """Split a CSV record into an array of unquoted values."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(F.startswith(cell, F.lit('"')), unescaped).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_CELL}),"), 1)
    return F.transform(cells, unquote)


def _with_file_running_aggregates(
    lines: DataFrame, **aggregates: list[str]
) -> DataFrame:
    return with_running_aggregates(
        checkpointed(lines), ["file"], [F.col("block")], ["place"], **aggregates
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add 1/0 flags for whether each line ``starts`` and ``ends`` outside quotes.

    Each line is evaluated from both initial states: outside and inside quotes. If both lead to the
    same end state, the line determines the state on its own. Otherwise it preserves or toggles the
    incoming state. The state before a line is therefore the last determined state, inverted once
    for each toggling line since.
    """
    open_from_outside = F.col("line").rlike(_ENDS_IN_QUOTES)
    open_from_inside = F.concat(F.lit('"'), "line").rlike(_ENDS_IN_QUOTES)
    transitions = lines.withColumns(
        {
            "opens": open_from_outside.cast("long"),
            "settles": open_from_outside == open_from_inside,
            "flips": (open_from_outside & ~open_from_inside).cast("long"),
        }
    )
    running_counts = _with_file_running_aggregates(
        transitions, sums=["flips", "filled"]
    ).withColumn(
        "settled",
        F.expr(
            "if(settles, struct(block, place, opens - flips_before AS state), NULL)"
        ),
    )
    in_quotes_sql = "pmod(zeroifnull(settled_before.state) + flips_before, 2)"
    return _with_file_running_aggregates(running_counts, maxes=["settled"]).selectExpr(
        *lines.columns,
        "filled_before",
        f"1 - {in_quotes_sql} AS starts",
        f"1 - if(settles, opens, ({in_quotes_sql} + flips) % 2) AS ends",
    )


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read UTF-8 CSV files into rows of ``file``, zero-based ``record_no`` and ``record``.

    Files of any size are read in blocks of lines, and a record may span lines and blocks.
    After an unterminated quote, each remaining line of that file is treated as a separate record.
    """
    lines = spark.read.text(location, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
        r"bigint(value NOT IN ('', '\r')) AS filled",
    )
    flagged_lines = _with_quote_state(lines).selectExpr(
        "*",
        "starts * filled AS records",
        "if(starts = 1, filled_before, NULL) AS opening",
    )
    record_no = F.expr("""CASE
            WHEN starts = 0 AND ends_before < ends_total THEN records_before - 1
            WHEN filled = 0 THEN NULL
            WHEN starts = 1 THEN records_before
            ELSE records_before - 1 + filled_before - opening_before
        END AS record_no""")
    sorted_lines = F.expr("sort_array(collect_list(struct(block, place, line))).line")
    return (
        _with_file_running_aggregates(
            flagged_lines, sums=["records", "ends"], maxes=["opening"]
        )
        .select("file", "block", "place", "line", record_no)
        .filter("record_no IS NOT NULL")
        .groupBy("file", "record_no")
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "record"
            )
        )
    )
