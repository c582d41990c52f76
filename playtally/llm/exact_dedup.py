"""Exact deduplication that handles skew, even when one text makes up a third of the corpus.

Duplicates are aggregated in three stages: per batch, per digest and salt, and across salts. Each
stage compares the full text; the digest is only a partitioning key. Text reaches the third stage
only if its digest appears under multiple salts, so a text with no duplicates is shuffled once.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.corpus import to_utf8
from playtally.llm.workers import Columns, map_batches
from playtally.operators.skew import SALTS


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 digest of ``content``."""
    return hashlib.sha256(content).digest()


def _pre_aggregate_batch(
    batch: pa.RecordBatch, digest: Callable[[bytes], bytes], salts: int
) -> Iterator[Columns]:
    """Group a batch by lowercased text and collect the document IDs in each group.

    The salt is derived from the partition ID, so a retried task sends each document ID to the same
    shuffle partition regardless of row order.
    """
    ids_by_content = defaultdict(list)
    for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
        ids_by_content[text.lower()].append(doc_id)
    yield {
        "digest": [digest(content) for content in ids_by_content],
        "salt": [TaskContext.get().partitionId() % salts] * len(ids_by_content),
        "content": list(ids_by_content),
        "members": list(ids_by_content.values()),
    }


def _merge_salted_groups(salted_groups: DataFrame) -> DataFrame:
    """Compute each group's maximum ID and total size for digests that span multiple salts."""
    representatives = salted_groups.filter("leads")
    multi_group_keys = (
        representatives.select("digest", "salt", "salt_size")
        .withColumn(
            "digest_size", F.sum("salt_size").over(Window.partitionBy("digest"))
        )
        .filter("digest_size > salt_size")
    )
    content_window = Window.partitionBy("digest", "content")
    return representatives.join(
        multi_group_keys, ["digest", "salt"], "left_semi"
    ).select(
        "digest",
        "salt",
        "variant",
        F.max("salt_winner").over(content_window).alias("winner"),
        F.sum("salt_size").over(content_window).alias("size"),
    )


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = SALTS,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Group documents whose text is identical after ASCII lowercasing.

    Returns one row per input row with its ID, ``keep_id`` (the largest ID in its group),
    ``group_size``, ``kept``, and the ``digest`` of its lowercased text. Hash collisions in
    ``digest`` do not affect grouping. Each group is distributed across up to ``salts`` tasks.

    Text is compared in full regardless of length. Null text is treated as empty, and empty texts
    form a regular group. Duplicate rows all count towards the group size, and every row whose ID
    equals ``keep_id`` is marked as kept. A row with a null ID is kept only if all IDs in its group
    are null. Other columns are ignored, and empty input returns no rows.
    """
    # Non-nullable keys avoid inferred null filters, so all branches below reuse one text shuffle.
    pre_aggregated = map_batches(
        docs.select(
            F.col(id_col).cast("long").alias("id"), to_utf8(text_col).alias("text")
        ),
        partial(_pre_aggregate_batch, digest=digest, salts=salts),
        "digest binary NOT NULL, salt long NOT NULL, content binary, members array<long>",
    )

    rank_window = Window.partitionBy("digest", "salt").orderBy("content")
    content_window = Window.partitionBy("digest", "salt", "content")
    salted_groups = pre_aggregated.repartition("digest", "salt").select(
        "*",
        F.dense_rank().over(rank_window).alias("variant"),
        (F.rank().over(rank_window) == F.row_number().over(rank_window)).alias("leads"),
        F.max(F.array_max("members")).over(content_window).alias("salt_winner"),
        F.sum(F.size("members")).over(content_window).alias("salt_size"),
    )

    doc_groups = salted_groups.join(
        _merge_salted_groups(salted_groups), ["digest", "salt", "variant"], "left"
    ).select(
        F.explode_outer("members").alias("id"),
        F.coalesce("winner", "salt_winner").alias("keep_id"),
        F.coalesce("size", "salt_size").alias("group_size"),
        "digest",
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return doc_groups.select(
        F.col("id").alias(id_col), "keep_id", "group_size", is_kept, "digest"
    )
