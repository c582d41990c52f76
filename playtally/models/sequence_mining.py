"""Exact frequent subsequence mining for sequences of any length.

A sequence contains a pattern if the pattern's items occur in it at strictly increasing timestamps.
Longer candidates are generated from shorter frequent patterns (Srikant and Agrawal, "Mining
sequential patterns", EDBT 1996). Each task counts them locally, so a pass shuffles only counts.

A sequence never has to fit in one partition. Rows are range-partitioned and sorted, which may split
a long sequence into segments, and each segment is summarised by the set of candidates it contains.
Every contiguous subpattern of a candidate is tracked too, so the sets of two adjacent segments can
be merged into the set for their concatenation.

``steps`` DataFrames have a numeric or string ``sequence`` ID, a timestamp ``ts`` and an ``item``.
They are read several times, so persist or checkpoint them first.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.operators.shapes import union_by_name
from playtally.scratch import checkpointed
from playtally.session import get_fixed_partition_count
from playtally.shipping import ship_package

Pattern = tuple[int, ...]

_MAX_MATCHES_PER_BATCH = 1 << 24

# A pass speculatively counts longer candidates too, as long as the total stays within this limit.
_MAX_SPECULATIVE_CANDIDATES = 20_000

# Parallelism of the merge stage. Each range partition emits at most two rows, whatever its size.
_LANES = 16

_SEGMENT_SCHEMA = (
    "sequence string, ts long, contained binary, nodes array<long>, counts array<long>"
)


class PatternTrie:
    """A trie of encoded patterns and their contiguous subpatterns. Node 0 is the empty pattern."""

    def __init__(self, patterns: Sequence[Pattern]):
        closure, frontier = {()}, set(patterns)
        while frontier:
            closure |= frontier
            frontier = {
                sub for pattern in frontier for sub in (pattern[:-1], pattern[1:])
            } - closure
        nodes = {
            pattern: node
            for node, pattern in enumerate(sorted(sorted(closure), key=len))
        }
        self.size = len(nodes)
        self.wanted = np.array([nodes[pattern] for pattern in patterns], np.int32)
        self._last = np.array(
            [pattern[-1] if pattern else 0 for pattern in nodes], np.int32
        )
        self._parent = np.array([nodes[pattern[:-1]] for pattern in nodes], np.int32)
        self._tail = np.array([nodes[pattern[1:]] for pattern in nodes], np.int32)
        self._children = 1 + self._parent[1:].searchsorted(np.arange(self.size + 1))

    def tally(self, next_pos: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the segments, delimited by ``offsets``, that contain each node's pattern.

        ``next_pos[pos, code]`` is the position just past the next occurrence of that item. Greedily
        matching each item at its earliest occurrence finds the pattern whenever it is present.
        """
        counts = np.zeros(self.size, np.int64)
        chunk_size = max(1, _MAX_MATCHES_PER_BATCH // self.size)
        for chunk_start in range(0, len(offsets) - 1, chunk_size):
            bounds = offsets[chunk_start : chunk_start + chunk_size + 1]
            pos = bounds[:-1]
            end = bounds[1:]
            node = np.zeros(len(bounds) - 1, np.int64)
            while len(node):
                np.add.at(counts, node, 1)
                fan_out = self._children[node + 1] - self._children[node]
                source = np.repeat(np.arange(len(node)), fan_out)
                shift = self._children[node + 1] - fan_out.cumsum()
                node = np.arange(len(source)) + shift[source]
                pos = next_pos[pos[source], self._last[node]]
                end = end[source]
                in_segment = pos <= end
                pos = pos[in_segment]
                end = end[in_segment]
                node = node[in_segment]
        return counts

    def joined(self, left_mask: np.ndarray, right_mask: np.ndarray) -> np.ndarray:
        """Merge the node masks of two adjacent segments into the mask of their concatenation."""
        prefix = suffix = np.arange(self.size)
        while not left_mask[prefix].all():
            prefix = np.where(left_mask[prefix], prefix, self._parent[prefix])
        while prefix.any():
            prefix, suffix = self._parent[prefix], np.where(
                prefix, self._tail[suffix], suffix
            )
        return right_mask[suffix]


def _next_occurrence_table(codes: pa.ListArray, alphabet_size: int) -> np.ndarray:
    positions = codes.value_parent_indices().to_numpy()
    next_pos = np.full((len(codes) + 1, alphabet_size), len(codes) + 1, np.int32)
    next_pos[positions, codes.flatten().to_numpy()] = positions + 1
    return np.minimum.accumulate(next_pos[::-1])[::-1]


def _scan_range(
    batches: Iterable[pa.RecordBatch], trie: PatternTrie, alphabet_size: int
) -> list[dict]:
    """Return a partition's boundary segments. The first also holds the interior segment counts."""
    segments = []
    interior_counts = np.zeros(trie.size, np.int64)
    for batch in filter(len, batches):
        next_pos = _next_occurrence_table(batch["codes"], alphabet_size)
        offsets = np.append(0, pc.run_end_encode(batch["sequence"]).run_ends)
        interior_counts += trie.tally(next_pos, offsets[1:-1])
        for i in sorted({0, len(offsets) - 2}):
            (first_row,) = (
                batch.select(["sequence", "ts"]).slice(offsets[i], 1).to_pylist()
            )
            contained = trie.tally(next_pos, offsets[i : i + 2]) > 0
            if segments and segments[-1]["sequence"] == first_row["sequence"]:
                segments[-1]["contained"] = trie.joined(
                    segments[-1]["contained"], contained
                )
            else:
                segments.append(first_row | {"contained": contained})
            if len(segments) > 2:
                interior_counts += segments.pop(1)["contained"]
    for segment, counts in zip(segments, (interior_counts, interior_counts[:0])):
        packed = np.packbits(segment["contained"]).tobytes()
        nodes = np.flatnonzero(counts)
        segment.update(contained=packed, nodes=nodes, counts=counts[nodes])
    return segments


def _merge_segments(batches: Iterable[pa.RecordBatch], trie: PatternTrie) -> np.ndarray:
    """Merge sorted segments by sequence and return per-node support, including interior counts."""
    support = np.zeros(trie.size, np.int64)
    segments = (segment for batch in batches for segment in batch.to_struct_array())
    for _, sequence_segments in groupby(
        segments, lambda segment: segment["sequence"].as_py()
    ):
        contained = np.arange(trie.size) == 0
        for segment in sequence_segments:
            bits = np.frombuffer(segment["contained"].as_py(), np.uint8)
            contained = trie.joined(contained, np.unpackbits(bits, count=trie.size) > 0)
            support[segment["nodes"].values.to_numpy()] += segment[
                "counts"
            ].values.to_numpy()
        support += contained
    return support


class SortedSequences:
    """Steps filtered to ``items`` and sorted for support counting. Items are encoded by index.

    Each broadcast trie covers at most ``patterns_at_once`` patterns; more require extra scans.
    """

    def __init__(
        self, steps: DataFrame, items: Sequence[str], patterns_at_once: int = 200_000
    ):
        self._alphabet = len(items)
        self._patterns_at_once = patterns_at_once
        code = (
            F.array_position(F.lit(list(items)).cast("array<string>"), F.col("item"))
            - 1
        )
        # Range-partition last, since the aggregation may reshuffle rows.
        itemsets = (
            steps.select(
                F.col("sequence").cast("string"), "ts", code.cast("int").alias("code")
            )
            .where("code >= 0")
            .groupBy("sequence", "ts")
            .agg(F.collect_set("code").alias("codes"))
            .repartitionByRange(
                get_fixed_partition_count(steps.sparkSession), "sequence", "ts"
            )
            .sortWithinPartitions("sequence", "ts")
        )
        self.moments = checkpointed(itemsets)

    def supports(self, patterns: Sequence[Pattern]) -> DataFrame:
        """Return the ``support`` of each pattern that occurs, by its ``index`` in ``patterns``."""
        offsets = range(0, max(len(patterns), 1), self._patterns_at_once)
        return union_by_name(
            [self._count(patterns[n : n + self._patterns_at_once], n) for n in offsets]
        )

    def _count(self, patterns: Sequence[Pattern], offset: int) -> DataFrame:
        spark = self.moments.sparkSession
        alphabet_size = self._alphabet
        ship_package(spark)
        trie = spark.sparkContext.broadcast(PatternTrie(patterns))
        schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                _scan_range(batches, trie.value, alphabet_size), schema
            )

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = _merge_segments(batches, trie.value)[trie.value.wanted]
            matched = np.flatnonzero(counts)
            yield pa.record_batch(
                {"index": offset + matched, "support": counts[matched]}
            )

        return (
            self.moments.mapInArrow(scan_partition, _SEGMENT_SCHEMA)
            .repartition(F.pmod(F.xxhash64("sequence"), F.lit(_LANES)))
            .sortWithinPartitions("sequence", "ts")
            .mapInArrow(merge_partition, "index long, support long")
            .groupBy("index")
            .agg(F.sum("support").alias("support"))
        )


def _generate_candidates(patterns: Sequence[Pattern]) -> Iterator[Pattern]:
    """Generate candidates one item longer whose prefix and suffix are both in ``patterns``."""
    extensions = defaultdict(list)
    for pattern in patterns:
        extensions[pattern[:-1]].append(pattern[-1])
    return (
        (*pattern, code)
        for pattern in patterns
        for code in extensions.get(pattern[1:], ())
    )


def _candidates(frequent: Sequence[Pattern]) -> list[Pattern]:
    """Return all next-level candidates, plus further complete levels within the speculative cap."""
    candidates = longest = list(_generate_candidates(frequent))
    while longest and len(longest[0]) <= 2 * len(frequent[0]):
        longest = list(
            islice(_generate_candidates(longest), _MAX_SPECULATIVE_CANDIDATES + 1)
        )
        if len(candidates) + len(longest) > _MAX_SPECULATIVE_CANDIDATES:
            break
        candidates = candidates + longest
    return candidates


def mine_frequent_patterns(
    steps: DataFrame,
    min_support: int,
    background: DataFrame,
    patterns_at_once: int = 200_000,
) -> DataFrame:
    """Return every ``pattern`` contained in at least ``min_support`` sequences of ``steps``.

    ``support`` counts the matching sequences in ``steps``, and ``background_support`` those in
    ``background``, which is scanned only once. Null items and duplicate rows are ignored. Only
    frequent patterns are collected to the driver; their number depends on ``min_support`` as a
    fraction of all sequences, not on the input size.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    item_counts = (
        steps.where("item IS NOT NULL")
        .groupBy("item")
        .agg(F.count_distinct("sequence"))
    )
    item_support = dict(
        item_counts.toDF("item", "support")
        .where(F.col("support") >= min_support)
        .collect()
    )
    items = sorted(item_support)
    pattern_support = {(code,): item_support[item] for code, item in enumerate(items)}

    sequences = SortedSequences(steps, items, patterns_at_once)
    longest = list(pattern_support)
    while candidates := _candidates(longest):
        frequent_df = sequences.supports(candidates).where(
            F.col("support") >= min_support
        )
        frequent = {
            candidates[index]: support for index, support in frequent_df.collect()
        }
        longest = [
            pattern for pattern in frequent if len(pattern) == len(candidates[-1])
        ]
        pattern_support |= frequent

    decoded_patterns = [
        [items[code] for code in pattern] for pattern in pattern_support
    ]
    columns = {
        "index": pa.array(range(len(pattern_support)), pa.int64()),
        "pattern": pa.array(decoded_patterns, pa.list_(pa.utf8())),
        "support": pa.array(pattern_support.values(), pa.int64()),
    }
    background_support = SortedSequences(background, items, patterns_at_once).supports(
        list(pattern_support)
    )
    return (
        steps.sparkSession.createDataFrame(pa.table(columns))
        .join(
            background_support.withColumnRenamed("support", "background_support"),
            "index",
            "left",
        )
        .fillna({"background_support": 0})
        .drop("index")
    )
