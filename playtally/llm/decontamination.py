"""Benchmark contamination detection using the CGK embedding; see ``leak_search`` for the algorithm.

Word matching ignores case and punctuation. For a small benchmark, the index is broadcast and the
corpus is scanned once without a shuffle. A larger benchmark stays distributed: its LSH keys are
joined to the document window keys, and only documents with a candidate match are fetched for
verification. Both strategies make a fixed number of passes over the corpus and write no copy of it.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays, corpus, leak_search
from playtally.llm.corpus import ROW_KEY_COLS, ROW_KEY_SCHEMA, to_utf8
from playtally.llm.leak_search import (
    MatchConfig,
    PassageWindows,
    PassageIndex,
    WindowScanner,
)
from playtally.llm.words import Words, normalize_text
from playtally.llm.workers import Columns, make_arrow_udf, broadcast, map_batches
from playtally.scratch import Store, stored, work_tables

_MATCHES_TYPE = (
    "array<struct<item_id: long, partial: boolean, edits: int, weak: boolean>>"
)
_PASSAGE_SCHEMA = "item_id long, partial boolean, passage binary, n_words long"


def _split_normalized_words(texts: pa.Array) -> Words:
    return Words([normalize_text(text) for text in texts.to_pylist()])


def _passages(
    items: pa.RecordBatch | pa.Table, matching: MatchConfig
) -> Iterator[Columns]:
    """Yield search passages: each full item, plus its sufficiently long lines marked ``partial``."""
    rows = []
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        lines = text.split(b"\n") if matching.by_line and b"\n" in text else []
        for i, passage in enumerate([text, *lines]):
            if len(words := normalize_text(passage).split()) >= (
                matching.min_words if i else 1
            ):
                rows.append((item_id, i > 0, b" ".join(words), len(words)))
    if rows:
        yield dict(zip(("item_id", "partial", "passage", "n_words"), zip(*rows)))


def _match_by_broadcast(
    docs: DataFrame, items: DataFrame, text_col: str, matching: MatchConfig
) -> DataFrame:
    items_by_passage = defaultdict(list)
    for columns in _passages(items.toArrow(), matching):
        for item_id, is_line, passage, n_words in zip(*columns.values()):
            items_by_passage[passage].append(
                (item_id, is_line, n_words < matching.telling_words)
            )
    if not items_by_passage:
        return docs.select(
            F.struct("*").alias("doc"), F.array().cast(_MATCHES_TYPE).alias("matches")
        )
    spark = docs.sparkSession
    broadcast_index = spark.sparkContext.broadcast(
        (PassageIndex([*items_by_passage], matching), [*items_by_passage.values()])
    )

    def find_best_matches(texts: pa.Array) -> list[list[tuple]]:
        index, passage_items = broadcast_index.value
        matches_by_text = [defaultdict(list) for _ in range(len(texts))]
        for text_idx, passage_idx, edits in index.matches(
            _split_normalized_words(texts)
        ):
            for item_id, is_line, is_weak in passage_items[passage_idx]:
                matches_by_text[text_idx][item_id].append((is_line, edits, is_weak))
        return [
            [(item_id, *min(hits)) for item_id, hits in hits_by_item.items()]
            for hits_by_item in matches_by_text
        ]

    matches = make_arrow_udf(spark, find_best_matches, _MATCHES_TYPE)(to_utf8(text_col))
    return docs.select(F.struct("*").alias("doc"), matches.alias("matches"))


def _scanner(passages: DataFrame, matching: MatchConfig) -> WindowScanner:
    """Build the scanner's filter in Spark, collecting only the filter cells and window lengths."""
    bits = leak_search.filter_bits(passages.agg(F.sum("n_words")).first()[0] or 0)

    def emit_filter_entries(batch: pa.RecordBatch) -> Iterator[Columns]:
        for length, _, rows in PassageWindows(batch["passage"].to_pylist()).by_length():
            cells, flags = leak_search.filter_entries(rows, matching, bits)
            yield {"length": np.full(len(cells), length), "cell": cells, "flags": flags}

    entries = map_batches(
        passages, emit_filter_entries, "length long, cell long, flags long"
    )
    lengths = sorted(
        row.length for row in entries.select("length").distinct().collect()
    )
    cells = entries.groupBy("cell").agg(F.bit_or("flags")).toArrow()
    scanner = WindowScanner(lengths, bits, matching)
    scanner.admit(*(column.to_numpy() for column in cells.columns))
    return scanner


def _to_key_lists(keys: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        keys.ravel().view(np.int64), np.arange(len(keys) + 1) * keys.shape[1]
    )


def _emit_passage_keys(batch: pa.RecordBatch, scanner: Broadcast) -> Iterator[Columns]:
    windows = PassageWindows(batch["passage"].to_pylist())
    for length, selection, rows in windows.by_length():
        yield {
            "digest": batch["digest"].take(windows.passage[selection]),
            "offset": windows.offset[selection],
            "keys": _to_key_lists(scanner.value.walks[length].keys(rows)),
        }


def _emit_window_keys(batch: pa.RecordBatch, scanner: Broadcast) -> Iterator[Columns]:
    for text_indices, starts, keys in scanner.value.windows(
        _split_normalized_words(batch["text"])
    ):
        row_keys = {name: batch[name].take(text_indices) for name in ROW_KEY_COLS}
        yield {**row_keys, "start": starts, "keys": _to_key_lists(keys)}


def _find_candidates(
    texts: DataFrame, passages: DataFrame, matching: MatchConfig, store: Store
) -> DataFrame:
    """Return candidate passages and their possible starting word offsets, grouped by document."""
    with broadcast(texts.sparkSession, _scanner(passages, matching)) as scanner:
        join_sides = (
            (
                texts,
                _emit_window_keys,
                f"{ROW_KEY_SCHEMA}, start long, keys array<long>",
            ),
            (
                passages,
                _emit_passage_keys,
                "digest binary, offset long, keys array<long>",
            ),
        )
        window_keys, passage_keys = (
            map_batches(df, partial(emit_keys, scanner=scanner), schema)
            .withColumn("key", F.explode("keys"))
            .drop("keys")
            for df, emit_keys, schema in join_sides
        )
        return store(
            window_keys.join(passage_keys.hint("merge"), "key")
            .groupBy(*ROW_KEY_COLS, "digest")
            .agg(F.expr("sort_array(collect_set(start - offset)) AS begins"))
            .join(passages, "digest")
            .groupBy(*ROW_KEY_COLS)
            .agg(F.expr("collect_list(struct(digest, passage, begins)) AS suspicions"))
        )


def _verify_candidates(
    batch: pa.RecordBatch, matching: MatchConfig
) -> Iterator[Columns]:
    words = _split_normalized_words(batch["text"])
    candidates = batch["suspicions"].flatten()
    text_indices = batch["suspicions"].value_parent_indices()
    edits = [
        leak_search.verify_edit_distance(
            words,
            text_idx,
            candidate["passage"],
            np.array(candidate["begins"]),
            matching,
        )
        for text_idx, candidate in zip(text_indices.to_pylist(), candidates.to_pylist())
    ]
    row_keys = {name: batch[name].take(text_indices) for name in ROW_KEY_COLS}
    yield {**row_keys, "digest": candidates.field("digest"), "edits": edits}


def _match_by_join(
    docs: DataFrame, items: DataFrame, id_col: str, text_col: str, matching: MatchConfig
) -> DataFrame:
    """Match by join, materializing tables joined to the corpus so Spark can broadcast small ones."""
    texts = corpus.select_keyed_texts(docs, id_col, text_col)
    with work_tables(docs.sparkSession) as store:
        raw_passages = map_batches(
            items, partial(_passages, matching=matching), _PASSAGE_SCHEMA
        )
        item_passages = store(
            raw_passages.withColumn("digest", F.unhex(F.sha2("passage", 256)))
        )
        passages = store(
            item_passages.select("digest", "passage", "n_words").distinct()
        )
        candidate_docs = texts.join(
            _find_candidates(texts, passages, matching, store), ROW_KEY_COLS
        )
        verify = partial(_verify_candidates, matching=matching)
        match_struct = F.expr(
            f"struct(partial, edits, n_words < {matching.telling_words} AS weak)"
        )
        matches = stored(
            map_batches(
                candidate_docs, verify, f"{ROW_KEY_SCHEMA}, digest binary, edits int"
            )
            .filter("edits IS NOT NULL")
            .join(item_passages, "digest")
            .groupBy(*ROW_KEY_COLS, "item_id")
            .agg(F.min(match_struct).alias("best"))
            .groupBy(*ROW_KEY_COLS)
            .agg(F.expr("collect_list(struct(item_id, best.*)) AS matches"))
        )
    keyed_docs = docs.select(
        *corpus.row_key(id_col, text_col), F.struct("*").alias("doc")
    )
    return keyed_docs.join(matches, ROW_KEY_COLS, "left").selectExpr(
        "doc", "ifnull(matches, array()) AS matches"
    )


def _flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    matching: MatchConfig,
) -> DataFrame:
    """Return each document as a ``doc`` struct with its ``matches`` and a ``contaminated`` flag."""
    items = benchmark.select(
        F.col("item_id").cast("long"), to_utf8("text").alias("text")
    ).distinct()
    if (
        items.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    ) <= matching.broadcast_bytes:
        doc_matches = _match_by_broadcast(docs, items, text_col, matching)
    else:
        doc_matches = _match_by_join(docs, items, id_col, text_col, matching)
    return doc_matches.withColumn(
        "contaminated", F.expr("array_contains(matches.weak, false)")
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Search each document's full text for the items in ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with its ID, ``contaminated``, and a sorted ``matches`` array. Each
    match has its edit distance in ``edits``, and is marked ``partial`` if only a line of the item
    matches, or ``weak`` if it is too short to be conclusive. Any non-weak match flags the document
    as contaminated. Items with identical text are all reported.

    Documents and items may be any length. Null or empty text has no matches, items with no words
    are ignored, and an empty benchmark flags no documents. Rows are processed independently, so IDs
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    return _flag_contaminated(
        docs.select(id_col, text_col), benchmark, id_col, text_col, matching
    ).select(
        F.col("doc")[id_col].alias(id_col),
        "contaminated",
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, keeping all columns."""
    flagged_docs = _flag_contaminated(docs, benchmark, id_col, text_col, matching)
    return flagged_docs.filter("NOT contaminated").select("doc.*")
