"""Small synthetic corpora for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = " ".join(f"w{i}" for i in range(120_000))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row_id row_hash id digest salt content members keep_id kept spans result place
lines line_nos n_removed node first copy matches found score lang_pred token_ids n_tokens counts
host wrapper page draw words item rank bytes key step run path depth ends tokens""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``. Bare texts use their 0-based index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    extra_cols = (
        F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )
    return rows.select("*", *extra_cols)


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"t{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_removed] = prose(rng, num_added)
    return words
