"""Line-level deduplication of a corpus, by exact match or bounded edit distance.

Each line emits its deletion neighbourhood as hashed keys: one per placement of ``max_edits`` gaps,
where a gap either deletes a word or falls between two words. Gap positions are part of the key
(Bocek et al., "Fast similarity search in large dictionaries", 2007), so two lines share a key if
and only if they are within the edit bound. Each line is therefore compared only with the earliest
line per key, avoiding an all-pairs join, and each pair is verified by word-level edit distance.

Two lossless filters limit the number of variants. Exact duplicates are removed first. Then, since
the edits must leave one of ``max_edits + 1`` segments unchanged, lines that share no segment with
another line cannot have a near duplicate and are skipped.

Lines with few words, such as addresses or sentences in scripts without spaces, are tokenized into
characters, which are then treated as words.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays, corpus
from playtally.llm.corpus import (
    ROW_KEY_COLS,
    ROW_KEY_SCHEMA,
    join_to_docs,
    find_duplicate_key_rows,
)
from playtally.llm.edits import edit_distance
from playtally.llm.exact_dedup import sha256
from playtally.llm.words import Words
from playtally.llm.workers import Columns, make_arrow_udf, map_batches
from playtally.scratch import Store, stored, work_tables

# Shorter lines, such as "Chapter 2", must match exactly: one character can change their meaning.
MIN_BYTES = 16

_KEY_BATCH_SIZE = 250_000
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


@cache
def _char_to_token(character: str) -> bytes:
    """Encode a character as a token. The 0xFF prefix, invalid in UTF-8, avoids word collisions."""
    return b"\xff" + character.encode().strip()


def _tokenize_line(line: bytes, min_words: int) -> list[bytes]:
    """Split a line into words. Below ``min_words``, return characters, or nothing if too short."""
    words = line.split()
    if len(words) >= min_words:
        return words
    if len(normalized := b" ".join(words)) < MIN_BYTES:
        return []
    return list(map(_char_to_token, normalized.decode(errors="replace")))


def _length_bucket(length: int) -> int:
    """Round a length down to three significant bits, so most near duplicates share a bucket."""
    shift = max(length.bit_length() - 3, 0)
    return length >> shift << shift


def _segment_keys(tokens: list[bytes], max_edits: int, min_length: int) -> list[int]:
    """Return blocking keys such that any two lines within ``max_edits`` share at least one.

    The outer segments are anchored at the ends of the line. Inner segments can shift, so they are
    shortened and hashed at several offsets.
    """
    keys = set()
    candidate_lengths = range(max(len(tokens) - max_edits, min_length), len(tokens) + 1)
    for length in set(map(_length_bucket, candidate_lengths)):
        size = length // (max_edits + 1)
        segments = [(0, tokens[:size]), (max_edits, tokens[len(tokens) - size :])]
        for segment_idx in range(1, max_edits):
            for start in range(segment_idx * size, segment_idx * size + max_edits + 1):
                segments.append(
                    (segment_idx, tokens[start : start + max(size - max_edits, 0)])
                )
        for segment_idx, segment in segments:
            keys.add(
                xxhash.xxh3_64_intdigest(b" ".join(segment), length << 16 | segment_idx)
                >> 1
            )
    return list(keys)


def _fingerprint_lines(
    batch: pa.RecordBatch, max_edits: int, min_words: int
) -> Iterator[Columns]:
    doc_indices = []
    line_numbers = []
    digests = []
    segments = []
    for doc_idx, text in enumerate(batch["text"].to_pylist()):
        for line_number, line in enumerate(text.split(b"\n")):
            if words := line.split():
                doc_indices.append(doc_idx)
                line_numbers.append(line_number)
                digests.append(sha256(b" ".join(words))[:16])
                if len(words) >= min_words:
                    segments.append(_segment_keys(words, max_edits, min_words))
                else:
                    segments.append(
                        _segment_keys(_tokenize_line(line, min_words), max_edits, 1)
                    )
    row_keys = {
        name: batch[name].take(pa.array(doc_indices, pa.int32()))
        for name in ROW_KEY_COLS
    }
    yield {**row_keys, "line_no": line_numbers, "digest": digests, "segments": segments}


def deletion_variants(
    words: Words, num_gaps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's hashed deletion neighbourhood in bounded (text indices, keys) batches."""
    hashes = words.hashes()
    powers = np.cumprod(np.full(len(hashes), arrays.GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(len(hashes) + 1, pow(int(arrays.GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])

    def extend_keys(
        keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return arrays.hash_pairs(
            keys, (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        )

    def expand(
        lines: np.ndarray, starts: np.ndarray, keys: np.ndarray, gaps_left: int
    ) -> Iterator:
        ends = words.offsets[lines + 1]
        if not gaps_left:
            yield lines, extend_keys(keys, starts, ends)
            return
        num_choices = 2 * (ends - starts) + 1
        for chunk in arrays.slice_by_weight(num_choices, _KEY_BATCH_SIZE):
            state_idx, choice = arrays.expand_ranges(0, num_choices[chunk])
            state_idx += chunk.start
            gap_pos = starts[state_idx] + choice // 2
            num_deleted = choice % 2
            prefix_keys = extend_keys(keys[state_idx], starts[state_idx], gap_pos)
            yield from expand(
                lines[state_idx], gap_pos + num_deleted, prefix_keys, gaps_left - 1
            )

    lines = np.arange(len(words.counts))
    return expand(lines, words.offsets[:-1], np.ones(len(lines), np.uint64), num_gaps)


def _emit_variants(
    batch: pa.RecordBatch, max_edits: int, min_words: int
) -> Iterator[Columns]:
    tokens = Words(
        [
            b" ".join(_tokenize_line(line, min_words))
            for line in batch["line"].to_pylist()
        ]
    )
    for line_indices, keys in deletion_variants(tokens, max_edits):
        offsets = arrays.run_offsets(line_indices)
        yield {
            "place": batch["place"].take(line_indices[offsets[:-1]]),
            "variants": arrays.to_list_array(keys.view(np.int64), offsets),
        }


def _compute_edit_distances(
    lines: pa.Array, others: pa.Array, min_words: int
) -> list[int]:
    pairs = zip(lines.to_pylist(), others.to_pylist())
    return [
        edit_distance(*(_tokenize_line(line, min_words) for line in pair))
        for pair in pairs
    ]


def _group_by_document(locations: DataFrame) -> DataFrame:
    line_numbers = F.collect_set("line_no").alias("line_nos")
    return locations.select("place.*").groupBy(*ROW_KEY_COLS).agg(line_numbers)


def _lookup_lines(
    docs: DataFrame, locations: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Look up the ``line`` text for each ``place`` (row key and line number)."""
    selected_lines = F.expr(
        "transform(line_nos, n -> struct(n AS line_no, lines[n] AS line))"
    )
    return (
        join_to_docs(docs, _group_by_document(locations), id_col, text_col)
        .select(
            *ROW_KEY_COLS,
            "line_nos",
            F.split(F.col("doc")[text_col], "\n").alias("lines"),
        )
        .select(*ROW_KEY_COLS, F.inline(selected_lines))
        .select(
            F.struct(*ROW_KEY_COLS, "line_no").alias("place"),
            F.col("line").cast("binary"),
        )
        .distinct()
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, min_words: int, store: Store
) -> DataFrame:
    """Return the ``place`` of each candidate line within ``max_edits`` of an earlier candidate."""
    schema = (
        "place struct<row_id: long, row_hash: long, line_no: int>, variants array<long>"
    )
    emit_variants = partial(_emit_variants, max_edits=max_edits, min_words=min_words)
    variant_lists = store(map_batches(candidates, emit_variants, schema))
    variants = variant_lists.select("place", F.explode("variants").alias("variant"))
    matches = store(find_duplicate_key_rows(variants, "variant"))
    earliest = corpus.aggregate_by_key(
        matches, "variant", F.min("place").alias("earliest")
    )
    pairs = (
        matches.join(earliest, "variant")
        .filter("place != earliest")
        .select("place", "earliest")
    )
    compute_distances = partial(_compute_edit_distances, min_words=min_words)
    distance_udf = make_arrow_udf(candidates.sparkSession, compute_distances, "int")
    return (
        pairs.distinct()
        .join(candidates, "place")
        .join(
            candidates.selectExpr("place AS earliest", "line AS earlier_line"),
            "earliest",
        )
        .filter(distance_udf("line", "earlier_line") <= max_edits)
        .select("place")
    )


def _find_duplicate_lines(
    docs: DataFrame, id_col: str, text_col: str, max_edits: int, min_words: int
) -> DataFrame:
    """Return the ``line_nos`` to remove from each document."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    with work_tables(docs.sparkSession) as store:
        fingerprints = map_batches(
            corpus.select_keyed_texts(docs, id_col, text_col),
            partial(_fingerprint_lines, max_edits=max_edits, min_words=min_words),
            f"{ROW_KEY_SCHEMA}, line_no int, digest binary, segments array<long>",
        )
        lines = store(fingerprints).withColumn(
            "place", F.struct(*ROW_KEY_COLS, "line_no")
        )
        distinct_lines = store(
            lines.groupBy("digest").agg(
                F.min("place").alias("place"),
                F.count("*").alias("copies"),
                F.first("segments").alias("segments"),
            )
        )
        originals = distinct_lines.filter("copies > 1").selectExpr(
            "digest", "place AS first"
        )
        duplicates = (
            lines.join(originals, "digest").filter("place != first").select("place")
        )
        if max_edits:
            segments = distinct_lines.select(
                "place", F.explode("segments").alias("segment")
            )
            segment_matches = store(
                find_duplicate_key_rows(segments, "segment").select("place")
            )
            candidates = store(_lookup_lines(docs, segment_matches, id_col, text_col))
            duplicates = duplicates.union(
                _find_near_duplicate_lines(candidates, max_edits, min_words, store)
            )
        return stored(_group_by_document(duplicates))


def _remove_duplicate_lines(
    docs: DataFrame, id_col: str, text_col: str, max_edits: int, min_words: int
) -> DataFrame:
    duplicates = _find_duplicate_lines(docs, id_col, text_col, max_edits, min_words)
    text = F.col("doc")[text_col]
    has_duplicates = F.isnotnull("line_nos")
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), line_nos), n -> lines[n])"
    )
    return (
        join_to_docs(docs, duplicates, id_col, text_col, "left")
        .withColumn("lines", F.when(has_duplicates, F.split(text, "\n")))
        .select(
            "doc",
            F.coalesce(F.sort_array("line_nos"), F.array()).alias("removed_lines"),
            F.when(has_duplicates, F.array_join(remaining_lines, "\n"))
            .otherwise(text)
            .alias("text"),
        )
    )


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = 1,
    min_words: int = 5,
) -> DataFrame:
    """Remove each line that is within ``max_edits`` edits of an earlier line of the input.

    Lines are split on line feeds and compared word by word, case-sensitively and with whitespace
    normalized. Lines with fewer than ``min_words`` words are compared with each other by character
    instead, and must match exactly if also shorter than ``MIN_BYTES``. Blank lines are always kept.
    Lines are never truncated; a line of n words has about (2n) ** max_edits / max_edits! variants.
    Returns one row per input row: its ID, ``n_removed``, the zero-based ``removed_lines``, and the
    remaining ``text``.

    Lines are ordered by document ID, then line number. Null IDs sort last, and a hash of the text
    breaks ties between equal IDs. Duplicate rows count as one document and get the same result.
    Null text stays null. Other columns are ignored, and empty input returns no rows.
    """
    return _remove_duplicate_lines(docs, id_col, text_col, max_edits, min_words).select(
        F.col("doc")[id_col].alias(id_col),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_edits: int = 1,
    min_words: int = 5,
) -> DataFrame:
    """Return ``docs`` with text from ``dedup_lines``, dropping documents that lose all words."""
    return (
        _remove_duplicate_lines(docs, id_col, text_col, max_edits, min_words)
        .filter(
            (F.size("removed_lines") == 0) | F.col("text").rlike(_WORD_CHAR_PATTERN)
        )
        .select(F.col("doc").withField(text_col, F.col("text")).alias("doc"))
        .select("doc.*")
    )
