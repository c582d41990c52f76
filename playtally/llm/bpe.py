"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each word is stored as an array of parts and an array of merge ranks for adjacent pairs. Each step
scans for the lowest rank, merges that pair, and updates the two neighbouring ranks. The step is
vectorized over all distinct words in a batch with the same number of remaining parts. Scanning is
quadratic in word length, so the rare long words use a heap, which produces the same result.
"""

import heapq
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.arrays import to_list_array, counts_to_offsets
from playtally.llm.byte_level import ByteVocabulary, character_classes, find_word_starts
from playtally.llm.corpus import to_utf8
from playtally.llm.workers import make_arrow_udf

_SHORT_WORD_LENGTH = 64
_NO_PART = -1


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class BytePairCodec:
    """Batch encoder and decoder for a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary):
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        left, right, self._merged = vocabulary.merges.T
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        self._no_rank = len(self._pairs)
        self._classes = character_classes()
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pack_pair_keys(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._no_rank, ranks)

    def _merge_short(
        self, token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges to the given words in ``token_ids`` in place, padding with ``_NO_PART``.

        Each row of ``parts`` ends in a ``_NO_PART`` sentinel that never merges. Index -1 wraps
        around to it, so the first and last parts need no special handling.
        """
        max_length = lengths.max(initial=0)
        parts, ranks = np.empty((0, max_length + 1), np.int32), np.empty(
            (0, max_length), np.int64
        )
        active_starts = starts[:0]
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            positions = new_starts[:, None] + np.arange(width)
            new_parts = np.pad(
                token_ids[positions], [(0, 0), (0, 1)], constant_values=_NO_PART
            )
            token_ids[positions] = _NO_PART
            active_starts, parts = np.concatenate(
                [active_starts, new_starts]
            ), np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == self._no_rank
            token_ids[active_starts[done, None] + np.arange(width)] = parts[done, :-1]
            active_starts, parts, ranks, merge_pos = (
                rows[~done] for rows in (active_starts, parts, ranks, merge_pos)
            )

            row = np.arange(len(merge_pos))
            parts[row, merge_pos] = self._merged[ranks[row, merge_pos]]
            keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
            parts = parts[keep_mask].reshape(len(merge_pos), width)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 1)
            for left in (merge_pos - 1, merge_pos):
                ranks[row, left] = self._ranks(parts[row, left], parts[row, left + 1])

    def _merge_long(self, word: np.ndarray) -> None:
        """Apply the same merges as ``_merge_short`` to one word of any length, in O(n log n)."""
        ranks = [
            *self._ranks(word[:-1], word[1:]).tolist(),
            self._no_rank,
            self._no_rank,
        ]
        parts = [*word.tolist(), _NO_PART]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(parts)))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._no_rank
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            parts[pos], parts[right], ranks[right] = (
                int(self._merged[rank]),
                _NO_PART,
                self._no_rank,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in {prev_pos[pos], pos} - {-1}:
                key = parts[left] << 32 | parts[next_pos[left]]
                ranks[left] = (
                    self._pairs.get_loc(key) if key in self._pairs else self._no_rank
                )
                if ranks[left] != self._no_rank:
                    heapq.heappush(heap, (ranks[left], left))
        word[:] = parts[:-1]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy().copy()
        offsets = counts_to_offsets(lengths)
        token_ids = self._byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        for token, token_id in self._added.items():
            if (word_idx := words.index(token.encode()).as_py()) >= 0:
                token_ids[offsets[word_idx] : offsets[word_idx + 1]] = _NO_PART
                token_ids[offsets[word_idx]], lengths[word_idx] = token_id, 1
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._merge_short(token_ids, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            self._merge_long(token_ids[offsets[word_idx] : offsets[word_idx + 1]])
        is_token = token_ids != _NO_PART
        return to_list_array(token_ids[is_token], counts_to_offsets(is_token)[offsets])

    def _split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into words and per-text offsets. Each added token is one word."""
        segments = [
            segment for text in texts for segment in self._added_pattern.split(text)
        ]
        is_word_start = np.append(find_word_starts(segments, self._classes), True)
        for segment, start in zip(
            segments, counts_to_offsets([len(segment) for segment in segments])
        ):
            if segment in self._added:
                is_word_start[start + 1 : start + len(segment)] = False
        data = "".join([*texts, " "]).encode()
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        word_starts = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(char_offsets[word_starts]), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        return words, np.searchsorted(
            word_starts, counts_to_offsets([len(text) for text in texts])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        words, offsets = self._split(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
        dict_encoded = words.dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(tokens.flatten(), tokens.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.Array) -> list[str | None]:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().fill_null(_NO_PART).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._tokens.take(valid_ids).fill_null(b""), offsets), b""
        )
        return [
            text.decode(errors="replace") if is_valid else None
            for text, is_valid in zip(joined.to_pylist(), ids.is_valid().to_pylist())
        ]

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning ``token_ids`` and ``decoded``."""
        ids = self.encode(texts)
        decoded = pa.array(self.decode(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])


class BytePairTokenizer:
    """Column functions for the byte-level BPE tokenizer loaded from ``path``.

    Output matches the ``tokenizers`` library without special token insertion, truncation or
    padding. No shuffle is needed, and only the vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        codec = spark.sparkContext.broadcast(
            BytePairCodec(ByteVocabulary.from_file(path))
        )
        self._encode = make_arrow_udf(
            spark, lambda texts: codec.value.encode(texts), "array<int>"
        )
        self._decode = make_arrow_udf(
            spark, lambda ids: codec.value.decode(ids), "string"
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs, mapping special token strings to their IDs.

        Null or empty text returns an empty array.
        """
        return self._encode(to_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, including special tokens.

        Null and unknown IDs are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array
        returns null.
        """
        return self._decode(ids)


def encode_and_decode(
    docs: DataFrame, path: str | Path, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Round-trip each row's text, returning its ID, ``n_tokens``, ``token_ids`` and ``decoded``.

    Null text is treated as empty. Rows are processed independently, so IDs may be null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(BytePairCodec(ByteVocabulary.from_file(path)))
    return_type = "token_ids array<int>, decoded string"
    round_trip_udf = make_arrow_udf(
        spark, lambda texts: codec.value.round_trip(texts), return_type
    )
    return docs.select(
        id_col, round_trip_udf(to_utf8(text_col)).alias("result")
    ).select(
        id_col, F.size("result.token_ids").cast("long").alias("n_tokens"), "result.*"
    )
