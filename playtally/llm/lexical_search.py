"""BM25 search that scans texts with an Aho-Corasick automaton instead of using a document index.

The automaton stores every term of the search items between two separators, so it matches whole
terms only (Aho and Corasick, "Efficient string matching", CACM 1975). Each match maps to the items
that contain the term. The first corpus scan counts documents and terms, and the second computes
scores. Each task keeps only the top-k documents per item, so neither texts nor per-document term
counts are shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.corpus import to_utf8
from playtally.llm.words import Words
from playtally.llm.workers import Columns, broadcast, map_partitions
from playtally.operators.skew import SALTS, with_running_aggregates
from playtally.scratch import Store, stored, work_tables

_TERM_SEPARATOR = b" "

# Terms are runs of ASCII letters, digits and non-ASCII bytes. Other bytes map to the separator.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _TERM_SEPARATOR[0]
    for byte in range(256)
).lower()

_SCORE_BATCH_SIZE = 1 << 18
_HIT_SCHEMA = "item int, item_id long, id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Parameters for integer BM25, which keeps scores independent of summation order.

    k1 is given in tenths and b in percent. A score is about 1e9 / (k1 + 1) times the standard BM25
    score.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"Unusable settings: {self}")


class TermCounts(NamedTuple):
    """Term frequency ``tf`` per (``text``, ``term``), sorted by text, plus all text ``lengths``."""

    text: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    lengths: np.ndarray


class TermAutomaton:
    """Matches the terms of (ID, text) search items and maps each to the items containing it."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]]):
        postings = defaultdict(list)
        for item_idx, (_, text) in enumerate(items):
            for term, query_tf in Counter(
                bytes(text).translate(_TERM_BYTES).split()
            ).items():
                postings[term].append((item_idx, query_tf))
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.n_terms = len(postings)
        self._firsts = arrays.counts_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        flat_postings = np.array([*chain.from_iterable(postings.values())], np.int64)
        self._items, self._repeats = flat_postings.reshape(-1, 2).T.copy()
        self._automaton = ahocorasick.Automaton()
        for term_idx, term in enumerate(postings):
            self._automaton.add_word(
                (_TERM_SEPARATOR + term + _TERM_SEPARATOR).decode("latin-1"), term_idx
            )
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> TermCounts:
        """Count term occurrences in each full text. Adjacent terms share a separator."""
        normalized = [text.translate(_TERM_BYTES) for text in texts.to_pylist()]
        matches = self._automaton.iter(
            _TERM_SEPARATOR.join([b"", *normalized, b""]).decode("latin-1")
        )
        ends, term_idx = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        text_idx = (
            arrays.counts_to_offsets(
                [len(text) + 1 for text in normalized]
            ).searchsorted(ends)
            - 1
        )
        pairs, tf = np.unique(text_idx * self.n_terms + term_idx, return_counts=True)
        return TermCounts(*np.divmod(pairs, self.n_terms), tf, Words(normalized).counts)

    def item_sums(
        self, counts: TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum scores by text and item, yielding (first text index, matrix) in bounded batches."""
        n_texts = len(counts.lengths)
        n_items = len(self.item_ids)
        fan_out = np.diff(self._firsts)[counts.term]
        offsets = counts.text.searchsorted(np.arange(n_texts + 1))
        row_costs = n_items + np.diff(arrays.counts_to_offsets(fan_out)[offsets])
        for rows in arrays.slice_by_weight(row_costs, _SCORE_BATCH_SIZE):
            batch_slice = slice(offsets[rows.start], offsets[rows.stop])
            match_idx, posting_idx = arrays.expand_ranges(
                self._firsts[counts.term[batch_slice]], fan_out[batch_slice]
            )
            cell_idx = ((counts.text[batch_slice] - rows.start) * n_items)[
                match_idx
            ] + self._items[posting_idx]
            sums = np.zeros((rows.stop - rows.start) * n_items, np.int64)
            np.add.at(
                sums,
                cell_idx,
                term_scores[batch_slice][match_idx] * self._repeats[posting_idx],
            )
            yield rows.start, sums.reshape(-1, n_items)


@dataclass(frozen=True)
class _CorpusStats:
    """The count of ``documents`` with terms, their total ``terms``, and item term IDF weights."""

    documents: int
    terms: int
    weights: np.ndarray

    def gains(self, counts: TermCounts, bm25: Bm25) -> np.ndarray:
        """Return each (text, term) pair's score contribution for a query term frequency of 1."""
        b = bm25.b_percent
        norms = [
            100 - b + b * n * self.documents // self.terms
            for n in counts.lengths.tolist()
        ]
        denominator = 1000 * counts.tf + bm25.k1_tenths * np.array(norms)[counts.text]
        return self.weights[counts.term] * (10**9 * counts.tf // denominator)


def _compute_corpus_stats(texts_df: DataFrame, automaton_bc: Broadcast) -> _CorpusStats:
    """Compute BM25 statistics (first scan), collecting one row per term and one for the corpus."""
    vocab_size = automaton_bc.value.n_terms

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        n_docs = 0
        total_terms = 0
        for batch in batches:
            counts = automaton_bc.value.count(batch["text"])
            np.add.at(doc_freqs, counts.term, 1)
            n_docs += np.count_nonzero(counts.lengths)
            total_terms += counts.lengths.sum()
        seen_terms = np.flatnonzero(doc_freqs)
        yield {
            "term": seen_terms,
            "documents": doc_freqs[seen_terms],
            "terms": np.zeros_like(seen_terms),
        }
        yield {"term": [None], "documents": [n_docs], "terms": [total_terms]}

    partial_counts_df = map_partitions(
        texts_df, count_partition, "term long, documents long, terms long"
    )
    totals_df = partial_counts_df.groupBy("term").sum("documents", "terms")
    totals_by_term = {term: totals for term, *totals in totals_df.collect()}
    n_docs, total_terms = totals_by_term.pop(None, (0, 0))
    idf_weights = np.zeros(vocab_size, np.int64)
    for term, (doc_freq, _) in totals_by_term.items():
        idf_weights[term] = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    return _CorpusStats(n_docs, max(total_terms, 1), idf_weights)


class _TopKCollector:
    """Tracks the ``top`` highest-scoring documents seen so far for each item."""

    def __init__(self, item_ids: pa.Array, top: int):
        self._item_ids, self._top = item_ids, top
        self._to_beat = np.ones(len(item_ids), np.int64)
        self._hits = pa.table(
            {name: pa.array([], pa.int64()) for name in ("item", "id", "score")}
        )

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Merge documents into the top-k results. ``scores`` has one row per document."""
        rows, item_idx = np.nonzero(scores >= self._to_beat)
        if not len(rows):
            return
        candidates = pa.table(
            {
                "item": item_idx,
                "id": doc_ids.take(rows),
                "score": scores[rows, item_idx],
            }
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("id", "ascending"),
        ]
        hits = (
            pa.concat_tables([self._hits, candidates])
            .combine_chunks()
            .sort_by(sort_keys)
        )
        item_idx = hits["item"].to_numpy()
        _, rank = arrays.expand_ranges(1, np.diff(arrays.run_offsets(item_idx)))
        self._to_beat[item_idx[rank == self._top]] = hits["score"].to_numpy()[
            rank == self._top
        ]
        self._hits = hits.filter(rank <= self._top)

    def columns(self) -> Columns:
        """Return the hits as columns, including each hit's item index and item ID."""
        hits = {
            name: self._hits[name].combine_chunks() for name in self._hits.column_names
        }
        return {**hits, "item_id": self._item_ids.take(hits["item"])}


def _rank_documents(
    texts_df: DataFrame, automaton_bc: Broadcast, top: int, bm25: Bm25
) -> DataFrame:
    """Run both scans for one automaton, merging per-task top-k hits by (item, salt), then item."""
    stats = _compute_corpus_stats(texts_df, automaton_bc)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        collector = _TopKCollector(automaton_bc.value.item_ids, top)
        for batch in batches:
            counts = automaton_bc.value.count(batch["text"])
            for start, scores in automaton_bc.value.item_sums(
                counts, stats.gains(counts, bm25)
            ):
                collector.offer(batch["id"].slice(start), scores)
        yield collector.columns()

    hits_df = map_partitions(texts_df, score_partition, _HIT_SCHEMA).withColumn(
        "salt", F.spark_partition_id() % SALTS
    )
    for partition_cols in (["item", "salt"], ["item"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("id")
        )
        hits_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= top
        )
    return hits_df.select("item_id", "rank", "id", "score")


def _split_item_blocks(
    items: DataFrame, block_bytes: int, store: Store
) -> Iterator[DataFrame]:
    """Split items into blocks of at most ``block_bytes``, not counting each block's last item."""
    sized_df = items.withColumn("bytes", F.length("text") + 8)
    total_bytes = sized_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items
        return
    hashed_df = sized_df.withColumn("draw", F.xxhash64("item_id", "text"))
    bucket_cols = [F.shiftright("draw", 54)]
    order_cols = ["draw", "item_id"]
    offsets_df = store(
        with_running_aggregates(hashed_df, [], bucket_cols, order_cols, sums=["bytes"])
    )
    for start in range(0, total_bytes, block_bytes):
        in_block = F.col("bytes_before").between(start, start + block_bytes - 1)
        yield offsets_df.filter(in_block).select(items.columns)


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    top: int = 20,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Rank documents by BM25 for each row of ``items``, a table of ``item_id`` and ``text``.

    Returns each item's ``top`` documents with a positive score: ``item_id``, 1-based ``rank``, the
    document ID and ``score``. Only A to Z are lowercased, and a term repeated in an item counts
    once per occurrence. One automaton is broadcast per ``block_bytes`` of items, and each
    additional block requires two more scans. The block size does not affect the results.

    Ties are broken by ascending ID, nulls last. A null text has no terms, and texts without terms
    are excluded from the document count. Texts are never truncated. Duplicate documents are counted
    and ranked separately. Items are deduplicated by ID and text; those that share only an ID, even
    a null one, are ranked separately. Other columns are ignored, and no rows are returned if either
    input is empty.
    """
    if top < 1 or block_bytes < 1:
        raise ValueError("top and block_bytes must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("id"), to_utf8(text_col).alias("text")
    )
    items = items.select(
        F.col("item_id").cast("long"), to_utf8("text").alias("text")
    ).distinct()
    results = []
    with work_tables(spark) as store:
        for block_df in _split_item_blocks(items, block_bytes, store):
            if (automaton := TermAutomaton(block_df.collect())).n_terms:
                with broadcast(spark, automaton) as automaton_bc:
                    results.append(
                        stored(_rank_documents(texts_df, automaton_bc, top, bm25))
                    )
    if not results:
        results.append(
            spark.createDataFrame([], "item_id long, rank int, id long, score long")
        )
    return reduce(DataFrame.union, results).withColumnRenamed("id", id_col)
