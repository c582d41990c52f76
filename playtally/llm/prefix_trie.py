"""Build a trie of conversation prefixes and compute the tokens saved by prefix caching.

A turn ID is a fixed-width big-endian integer: a 128-bit digest of the role and text, followed by
the token count. A conversation's key is its concatenated turn IDs, so text is never shuffled.

Spark range-partitions and sorts the keys, which avoids skew from a common first turn or heavily
duplicated conversations. Each bounded run of sorted keys is loaded into an adaptive radix tree, and
the byte depths at turn boundaries become trie nodes. Only nodes on the path of a run's first or
last key can also appear in other runs. These few are merged afterwards; the rest are already final.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.corpus import text_or_empty
from playtally.llm.radix_tree import Branch
from playtally.llm.workers import Columns, map_partitions
from playtally.scratch import stored

_DIGEST_BYTES, _COUNT_BYTES = 16, 4
TURN_BYTES = _DIGEST_BYTES + _COUNT_BYTES

NODE_KEY_COLS = ["conv_id", "depth"]
_COUNT_COLS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PART_TYPES = {
    **dict.fromkeys([*NODE_KEY_COLS, "parent_conv_id", *_COUNT_COLS, "tokens"], "long"),
    "ends": "array<long>",
    "path": "binary",
    "parent_path": "binary",
}
_DIGEST_BATCH_SIZE = 10_000


@dataclass(slots=True, eq=False)
class _Part:
    """A partial trie node from one run. ``path`` identifies the node if it may span several runs."""

    parent: "_Part | None"
    depth: int
    turn: bytes
    ends: list[int] = field(default_factory=list)
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    path: bytes | None = None

    @property
    def tokens(self) -> int:
        return int.from_bytes(self.turn[_DIGEST_BYTES:])

    @property
    def parent_conv_id(self) -> int | None:
        return self.parent and self.parent.conv_id

    @property
    def parent_path(self) -> bytes | None:
        return self.parent and self.parent.path


def _split_at_turn_boundaries(tree: Branch) -> list[_Part]:
    """Return a partial node for each turn boundary in the tree, in key order with parents first."""
    parts = [_Part(None, 0, b"")]
    stack = [(tree, parts[0])]
    while stack:
        branch, part = stack.pop()
        for end in range((part.depth + 1) * TURN_BYTES, branch.depth + 1, TURN_BYTES):
            parts.append(
                part := _Part(part, part.depth + 1, branch.key[end - TURN_BYTES : end])
            )
        part.ends += branch.values
        stack += [(child, part) for child in reversed(branch.children())]
    return parts


def _aggregate_subtrees(parts: list[_Part]) -> None:
    for part in reversed(parts):
        part.conv_id = min([part.conv_id, *part.ends])
        part.n_convs += len(part.ends)
        part.n_leaves += not part.n_children
        part.saved_tokens += (part.n_convs - 1) * part.tokens
        if parent := part.parent:
            parent.conv_id = min(parent.conv_id, part.conv_id)
            parent.n_convs += part.n_convs
            parent.n_children += 1
            parent.n_leaves += part.n_leaves
            parent.saved_tokens += part.saved_tokens


def _assign_prefix_digests(last_part: _Part) -> None:
    """Set ``path`` on ``last_part`` and each of its ancestors to that node's prefix digest."""
    lineage, hasher = [last_part], hashlib.sha256()
    while lineage[-1].parent:
        lineage.append(lineage[-1].parent)
    for part in reversed(lineage):
        hasher.update(part.turn)
        part.path = hasher.digest()


def _build_partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the partial nodes of each batch (run) of sorted keys. Run IDs follow key order."""
    for run_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        tree = Branch()
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            tree.insert(key, conv_id)
        parts = _split_at_turn_boundaries(tree)
        _aggregate_subtrees(parts)
        _assign_prefix_digests(next(part for part in parts if part.ends))
        _assign_prefix_digests(parts[-1])
        columns = {
            name: [getattr(part, name) for part in parts] for name in _PART_TYPES
        }
        yield {"run": [run_id] * len(parts), **columns}


def _merge_partial_nodes(parts_df: DataFrame) -> DataFrame:
    """Merge partial nodes with the same ``path`` into complete nodes.

    The counts need correcting when a prefix spans consecutive runs: both runs count its nodes as
    children, each leaves one copy of its tokens out of the savings, and the earlier run may have
    counted its last node as a leaf.
    """
    node_window = Window.partitionBy("path")
    run_window = Window.partitionBy("run")
    bottom_up_window = run_window.orderBy(F.desc("depth"))
    flagged_df = parts_df.withColumns(
        {
            "resumed": F.col("run") > F.min("run").over(node_window),
            "goes_on": F.col("run") < F.max("run").over(node_window),
        }
    ).withColumns(
        {
            "resumed_depth": F.expr("max(if(resumed, depth, NULL))").over(run_window),
            "paid_twice": F.expr("sum(if(resumed, tokens, 0))").over(bottom_up_window),
            "false_leaf": F.expr("bool_or(goes_on AND n_children = 0)").over(
                run_window
            ),
        }
    )
    return flagged_df.groupBy("path", "depth").agg(
        F.expr("min(conv_id) AS conv_id"),
        F.expr("min(parent_conv_id) AS parent_conv_id"),
        F.expr("first(parent_path) AS parent_path"),
        F.expr("min(run) AS run"),
        F.expr("sum(n_convs) AS n_convs"),
        F.expr(
            "sum(n_children - int(resumed AND depth < resumed_depth)) AS n_children"
        ),
        F.expr("sum(n_leaves - int(goes_on AND false_leaf)) AS n_leaves"),
        F.expr("sum(saved_tokens + if(resumed, paid_twice, 0)) AS saved_tokens"),
    )


def _with_min_member(
    df: DataFrame, boundary_df: DataFrame, path_col: str, member_col: str
) -> DataFrame:
    """Set ``member_col`` to the minimum ``conv_id`` across all runs of the node at ``path_col``.

    The join key includes the run to avoid skew when one node has many children.
    """
    min_conv_id = F.min("conv_id").over(Window.partitionBy("path")).alias("least")
    corrections_df = boundary_df.select(
        "run", F.col("path").alias(path_col), min_conv_id
    )
    joined_df = df.join(corrections_df, ["run", path_col], "left")
    return joined_df.withColumn(member_col, F.coalesce("least", member_col))


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_node_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in groupby(rows, itemgetter(0, 1)):
            hasher = hashlib.sha256()
            for i, (*_, serialized_ids) in enumerate(chunks):
                hasher.update(b"," + serialized_ids if i else serialized_ids)
            yield *node_key, hasher.hexdigest()

    digests = iter_node_digests()
    while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield dict(zip([*NODE_KEY_COLS, "ends_sha256"], zip(*rows)))


@dataclass(frozen=True)
class PrefixTrie:
    """Distinct conversation prefixes. A prefix's members are the conversations that start with it.

    ``nodes`` has one row per prefix, keyed by its minimum member ``conv_id`` and its ``depth`` in
    turns. Each row has ``parent_conv_id`` (null for the root), the member count ``n_convs`` and
    ``n_children``. Two columns aggregate over the subtree, including the node itself: ``n_leaves``
    counts the leaves, and ``saved_tokens`` sums each node's last-turn tokens times ``n_convs - 1``.

    ``endings`` lists in ``ends`` the members that terminate at each node. Long lists are split
    across rows, each sorted in ascending order, with non-overlapping ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of each node's comma-separated ``ends``.

        SHA-256 cannot be parallelized, so the chunks are sorted and serialized in parallel, then
        streamed through the hash sequentially.
        """
        serialized_ids = F.array_join(F.col("ends").cast("array<string>"), ",").cast(
            "binary"
        )
        chunks_df = self.endings.select(
            *NODE_KEY_COLS,
            F.get("ends", 0).alias("first"),
            serialized_ids.alias("listed"),
        )
        sorted_df = (
            chunks_df.repartition(*NODE_KEY_COLS)
            .sortWithinPartitions(*NODE_KEY_COLS, "first")
            .drop("first")
        )
        digests_df = map_partitions(
            sorted_df, _compute_digests, "conv_id long, depth long, ends_sha256 string"
        )
        joined_df = self.nodes.join(digests_df, NODE_KEY_COLS, "left")
        return joined_df.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _turn_id(role: Column, text: Column, tokens: Column) -> Column:
    """Return the turn ID as hex. The role is length-prefixed to delimit it from the text."""
    digest = F.sha2(
        F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256
    )
    count_hex = F.hex(F.greatest(tokens.cast("int"), F.lit(0)))
    return F.concat(
        F.substring(digest, 1, 2 * _DIGEST_BYTES),
        F.lpad(count_hex, 2 * _COUNT_BYTES, "0"),
    )


def build_prefix_trie(
    turns_df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokens: Column | None = None,
    conversations: DataFrame | None = None,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns_df``, which has one row per turn.

    Two turns are equal if their role and text match. ``tokens`` is a turn's token count, defaulting
    to its length in code points; it must be the same for equal turns. ``conversations`` may supply
    additional IDs, and those with no turns terminate at the root.

    Turns are ordered by ``turn_col``, nulls first, with ties broken by digest. Duplicate rows count
    as repeated turns. A null role or text is treated as empty, and a null or negative token count
    as 0. Rows with a null ID are dropped. Text length is unlimited, but each conversation must fit
    in one task at a few hundred bytes per turn. Other columns are ignored. If there are no
    conversations, the trie is empty and has no root.
    """
    role = text_or_empty(role_col)
    text = text_or_empty(text_col)
    turn_id = _turn_id(role, text, F.length(text) if tokens is None else tokens)
    conv_id = F.col(id_col).cast("long").alias("conv_id")
    turn_struct = F.struct(F.col(turn_col).alias("place"), turn_id.alias("id"))
    turn_ids_df = turns_df.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        turn_ids_df = turn_ids_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    keys_df = (
        turn_ids_df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.expr("unhex(array_join(sort_array(collect_list(step)).id, '')) AS key"))
        .repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {"run": "long", **_PART_TYPES}.items()
    )
    parts_df = stored(map_partitions(keys_df, _build_partial_nodes, schema))

    boundary_df = parts_df.filter("path IS NOT NULL")
    merged_df = _merge_partial_nodes(boundary_df)
    complete_df = (
        parts_df.filter("path IS NULL").select(merged_df.columns).union(merged_df)
    )
    nodes_df = _with_min_member(
        complete_df, boundary_df, "parent_path", "parent_conv_id"
    )
    endings_df = _with_min_member(
        parts_df.filter("size(ends) > 0"), boundary_df, "path", "conv_id"
    )
    return PrefixTrie(
        nodes_df.select(*NODE_KEY_COLS, "parent_conv_id", *_COUNT_COLS),
        endings_df.select(*NODE_KEY_COLS, "ends"),
    )
