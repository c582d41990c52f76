"""Substring deduplication: remove long repeated word spans using a compacted de Bruijn graph.

1. Each window of words selects its minimizer, the k-mer with the smallest hash. Minimizers are the
   edges of a sparse de Bruijn graph, and a document is a walk over them (Rautiainen and Marschall,
   "MBG", Bioinformatics 2021). Identical windows select the same edge, so a duplicate window always
   lies on an edge that is traversed more than once.
2. Joining the repeated edges to their predecessors identifies the non-branching parts of the graph.
   These are joined back to the walks and compacted into paths, and each occurrence of a path keeps
   its source offsets.
3. The words at those offsets are compared across the occurrences of each path. Only this exact
   comparison marks duplicates, so hash collisions cause neither false positives nor false negatives.

The graph has about one row per twelve words, and only repeated text is shuffled for step 3.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.corpus import (
    ROW_KEY_COLS,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    to_utf8,
    join_to_docs,
    find_duplicate_key_rows,
)
from playtally.llm.words import Words
from playtally.llm.workers import Columns, make_arrow_udf, map_batches, map_groups
from playtally.scratch import Store, stored, work_tables

# Split longer paths so that all copies of a very long document do not end up in a single task.
_EDGES_PER_PATH = 32

_POSITION_BITS = np.uint64(0xFFFFFFFF)


def _extract_edges(batch: pa.RecordBatch, window: int, kmer: int) -> Iterator[Columns]:
    """Yield each document's edges, with the index of the first window that selects each edge."""
    words = Words(batch["text"].to_pylist())
    kmer_hashes = arrays.reduce_windows(words.hashes(), kmer, arrays.hash_pairs)
    sort_keys = kmer_hashes & ~_POSITION_BITS | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    doc_idx, window_starts = words.windows(window)
    minimizer_idx = (
        arrays.reduce_windows(sort_keys, window - kmer + 1, np.minimum)[window_starts]
        & _POSITION_BITS
    )
    run_starts = arrays.run_offsets(minimizer_idx)[:-1]
    offsets = np.searchsorted(doc_idx[run_starts], np.arange(batch.num_rows + 1))
    yield {
        **{name: batch[name] for name in ROW_KEY_COLS},
        "edges": arrays.to_list_array(
            kmer_hashes[minimizer_idx[run_starts]].view(np.int64), offsets
        ),
        "firsts": arrays.to_list_array(
            window_starts[run_starts] - words.offsets[doc_idx[run_starts]], offsets
        ),
        "windows": words.counts - window + 1,
    }


def _explode_walks(walks_df: DataFrame) -> DataFrame:
    """Return one row per edge traversal, with the preceding edge and the range of windows."""
    return walks_df.select("*", F.posexplode("edges").alias("step", "edge")).selectExpr(
        *ROW_KEY_COLS,
        "step",
        "edge",
        "get(edges, step - 1) AS previous",
        "get(firsts, step) AS first",
        "coalesce(get(firsts, step + 1), windows) - 1 AS last",
    )


def _find_repeated_edges(steps_df: DataFrame, store: Store) -> DataFrame:
    """Return edges traversed more than once, and whether each ``extends`` its predecessor's path.

    An edge extends a path if it always follows the same edge and both have the same traversal
    count, since no walk can then enter or leave between them. An edge without a unique predecessor
    is treated as its own source.
    """
    has_single_source = F.expr(
        "count(previous) = count(*) AND min(previous) = max(previous)"
    )
    edges_df = store(
        steps_df.groupBy("edge")
        .agg(
            F.count("*").alias("walks"),
            F.when(has_single_source, F.min("previous"))
            .otherwise(F.col("edge"))
            .alias("source"),
        )
        .filter("walks > 1")
    )
    sources_df = edges_df.selectExpr("edge AS source", "walks", "true AS unbranched")
    return edges_df.join(sources_df, ["source", "walks"], "left").selectExpr(
        "edge", "walks", "unbranched IS NOT NULL AND source != edge AS extends"
    )


def _compact_paths(
    steps_df: DataFrame, edges_df: DataFrame, group_size: int
) -> DataFrame:
    """Return each document's ``paths`` as window ranges, each assigned to a comparison group."""
    walk_window = Window.partitionBy(*ROW_KEY_COLS).orderBy("step")
    steps_since_branch = F.col("step") - F.max(
        F.when(~F.col("extends"), F.col("step"))
    ).over(walk_window)
    occurrences_df = (
        steps_df.join(edges_df, "edge")
        .withColumn("head", F.col("step") - steps_since_branch % _EDGES_PER_PATH)
        .groupBy(*ROW_KEY_COLS, "head", "walks")
        .agg(
            F.min_by("edge", "step").alias("path"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    num_groups = F.ceil(F.col("walks") / group_size)
    salted_key = F.xxhash64(
        "path", F.pmod(F.xxhash64(*ROW_KEY_COLS, "head"), num_groups)
    )
    path = F.struct(
        salted_key.alias("group"), (num_groups > 1).alias("split"), "first", "last"
    )
    return occurrences_df.groupBy(*ROW_KEY_COLS).agg(
        F.collect_list(path).alias("paths")
    )


def _extract_path_texts(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield the source text of each path occurrence."""
    words = Words(batch["text"].to_pylist())
    doc_idx = batch["paths"].value_parent_indices()
    paths = batch["paths"].flatten()
    doc_offsets = words.offsets[doc_idx.to_numpy()]
    first_windows, last_windows = (
        doc_offsets + paths.field(name).to_numpy() for name in ("first", "last")
    )
    yield {
        **{name: batch[name].take(doc_idx) for name in ROW_KEY_COLS},
        **{name: paths.field(name) for name in ("group", "split", "first")},
        "text": list(map(words.between, first_windows, last_windows + window)),
    }


def _find_duplicate_windows(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield ranges of windows that have word-for-word duplicates within the batch.

    A split path also has occurrences in other groups, so each of its distinct windows is emitted
    once with its ``words`` for comparison across groups.
    """
    words = Words(batch["text"].to_pylist())
    path_idx, window_starts = words.windows(window)
    window_ids = arrays.reduce_windows(words.numbers(), window, arrays.number_pairs)[
        window_starts
    ]
    source_offsets = (
        window_starts - words.offsets[path_idx] + batch["first"].to_numpy()[path_idx]
    )

    def build_ranges(
        first_idx: np.ndarray, last_idx: np.ndarray, window_texts: list
    ) -> Columns:
        keys = {name: batch[name].take(path_idx[first_idx]) for name in ROW_KEY_COLS}
        return {
            **keys,
            "first": source_offsets[first_idx],
            "last": source_offsets[last_idx],
            "words": window_texts,
        }

    duplicate_idx = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    run_offsets = arrays.run_offsets(
        path_idx[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    yield build_ranges(
        duplicate_idx[run_offsets[:-1]],
        duplicate_idx[run_offsets[1:] - 1],
        [None] * (len(run_offsets) - 1),
    )

    split_idx = np.flatnonzero(batch["split"].to_numpy(zero_copy_only=False)[path_idx])
    distinct_idx = split_idx[np.unique(window_ids[split_idx], return_index=True)[1]]
    window_texts = [
        b" ".join(words.between(start, start + window).split())
        for start in window_starts[distinct_idx]
    ]
    yield build_ranges(distinct_idx, distinct_idx, window_texts)


def _find_repeated_spans(
    docs: DataFrame, id_col: str, text_col: str, window: int, kmer: int, group_size: int
) -> DataFrame:
    """Return the sorted, possibly overlapping word ``spans`` to remove from each document."""
    with work_tables(docs.sparkSession) as store:
        walks_df = map_batches(
            select_keyed_texts(docs, id_col, text_col),
            partial(_extract_edges, window=window, kmer=kmer),
            f"{ROW_KEY_SCHEMA}, edges array<long>, firsts array<int>, windows int",
        )
        steps_df = _explode_walks(store(walks_df))
        paths_df = store(
            _compact_paths(steps_df, _find_repeated_edges(steps_df, store), group_size)
        )

        text = to_utf8(F.col("doc")[text_col]).alias("text")
        occurrences_df = map_batches(
            join_to_docs(docs, paths_df, id_col, text_col).select(
                *ROW_KEY_COLS, "paths", text
            ),
            partial(_extract_path_texts, window=window),
            f"{ROW_KEY_SCHEMA}, group long, split boolean, first int, text binary",
        )
        schema = f"{ROW_KEY_SCHEMA}, first int, last int, words binary"
        candidates_df = store(
            map_groups(
                occurrences_df,
                "group",
                partial(_find_duplicate_windows, window=window),
                schema,
            )
        )
        cross_group_df = find_duplicate_key_rows(
            candidates_df.filter("words IS NOT NULL"), "words"
        )
        duplicates_df = candidates_df.filter("words IS NULL").unionByName(
            cross_group_df.drop("occurrences")
        )

        span = F.struct(
            F.col("first").alias("start"), (F.col("last") + window).alias("end")
        )
        return stored(
            duplicates_df.groupBy(*ROW_KEY_COLS).agg(
                F.sort_array(F.collect_set(span)).alias("spans")
            )
        )


def _merged(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple]:
    words = Words(texts.to_pylist())
    for doc_offset, word_count, doc_spans in zip(
        words.offsets, words.counts, spans.to_pylist()
    ):
        removed_spans = _merged(doc_spans or [])
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span.values()),
            word_count,
        ]
        retained_spans = [
            (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
        ]
        text = b" ".join(
            words.between(doc_offset + start, doc_offset + end)
            for start, end in retained_spans
        )
        yield word_count, word_count - sum(
            end - start for start, end in retained_spans
        ), removed_spans, text


def remove_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    kmer: int = 12,
    group_size: int = 1024,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document or in duplicate rows, so no
    tie-breaking is needed. Returns one row per input row: its ID, ``n_words``, ``n_removed``, the
    removed ``spans`` as half-open ranges of word indices, and the remaining ``text``. Retained
    segments keep their internal whitespace and are joined with a single space.

    ``kmer`` and ``group_size`` affect only performance: shorter k-mers produce fewer edges but more
    unnecessary comparisons, and a path with over ``group_size`` occurrences is split across tasks.

    A null text has no words, and a text shorter than a window is retained. Each text is loaded in
    full and needs a few dozen times its size in memory. IDs may be null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 1 <= kmer <= window:
        raise ValueError("kmer must lie between 1 and window")
    spans_df = _find_repeated_spans(docs, id_col, text_col, window, kmer, group_size)
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_spans,
        "n_words long, n_removed long, spans array<struct<start: int, end: int>>, text binary",
    )
    doc = F.col("doc")
    return (
        join_to_docs(docs, spans_df, id_col, text_col, "left")
        .select(
            doc[id_col].alias(id_col),
            remove_spans_udf(to_utf8(doc[text_col]), "spans").alias("result"),
        )
        .select(id_col, "result.*")
        .withColumn("text", F.col("text").cast("string"))
    )
