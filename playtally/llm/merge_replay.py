"""Byte-level BPE that replays the vocabulary's merges over a corpus instead of word by word.

The distinct words of the corpus are stored in one linked list of tokens. An inverted index maps
each token pair to its positions. Merges are applied in rank order, each at all its positions at
once, and only the pairs to the left and right of a merge are reindexed.

Words are tokenized independently, so each task replays the merges on its own partition. This
produces the same IDs as a single replay over the whole corpus and requires no shuffle.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.byte_level import character_classes, find_word_starts
from playtally.llm.corpus import to_utf8
from playtally.llm.rank_file import NO_TOKEN, RankedVocabulary
from playtally.llm.workers import Columns, make_arrow_udf, map_partitions

# Pre-tokenizes texts into a flat array of words and each text's offset into that array.
Splitter = Callable[[Sequence[str]], tuple[pa.Array, np.ndarray]]

# Memory used per byte of a distinct word, across the linked list, index and temporary arrays.
_BYTES_PER_POSITION = 64


class MergeReplay:
    """Linked list of tokens for a batch of words, with one position per byte.

    Each token is stored at its first byte. A trailing sentinel position holds no token and acts as
    the neighbour at both ends of every word.
    """

    def __init__(
        self, vocabulary: RankedVocabulary, content: np.ndarray, offsets: np.ndarray
    ):
        self._vocabulary = vocabulary
        self._offsets = offsets
        sentinel = len(content)
        self.tokens = np.append(vocabulary.byte_ids[content], np.int32(NO_TOKEN))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = sentinel

        # Pairs are keyed by merge rank. Stale postings are skipped rather than removed.
        self._pair_at = np.full_like(self.tokens, NO_TOKEN)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._index(positions)

    def run(self) -> None:
        """Apply all applicable merges, lowest rank first."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._postings.pop(rank))
            if len(positions := positions[self._pair_at[positions] == rank]):
                self._merge(rank, self._without_conflicts(rank, positions))

    def _post(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._postings:
            heapq.heappush(self._due, rank)
        self._postings.setdefault(rank, []).append(positions)

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merged(
            self.tokens[positions], self.tokens[self._after[positions]]
        )
        self._pair_at[positions] = ranks
        order = np.flatnonzero(ranks != NO_TOKEN)
        order = order[ranks[order].argsort()]
        for start, end in pairwise(arrays.run_offsets(ranks[order]).tolist()):
            self._post(int(ranks[order[start]]), positions[order[start:end]])

    def _without_conflicts(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can merge at once while preserving left-to-right semantics.

        If the new token is part of a lower-ranked merge, that merge takes priority over the word's
        other positions, so they are requeued. In a run of equal tokens, every other pair merges.
        """
        if rank in self._vocabulary.undercut:
            positions = np.unique(positions)
            self._post(rank, positions)
            return positions[
                arrays.run_offsets(self._offsets.searchsorted(positions, side="right"))[
                    :-1
                ]
            ]
        if rank in self._vocabulary.doubled:
            positions = np.unique(positions)
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                indices * (self._before[positions] != np.roll(positions, 1))
            )
            return positions[(indices - run_start) % 2 == 0]
        return positions

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self._pair_at[right_positions] = NO_TOKEN
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._index(np.concatenate([self._before[positions], positions]))


def encode_words(words: pa.Array, vocabulary: RankedVocabulary) -> pa.ListArray:
    """Encode each of the binary ``words`` as token IDs in a single merge replay."""
    offsets = arrays.counts_to_offsets(pc.binary_length(words).to_numpy())
    content = pc.binary_join(
        arrays.to_list_array(words.cast(pa.binary()), [0, len(words)]), b""
    )
    replay = MergeReplay(
        vocabulary, np.frombuffer(content[0].as_py(), np.uint8), offsets
    )
    replay.run()
    is_whole_word = pc.is_in(words, pa.array(list(vocabulary.whole_words), words.type))
    for word_idx in pc.indices_nonzero(is_whole_word).to_pylist():
        replay.tokens[offsets[word_idx] : offsets[word_idx + 1]] = NO_TOKEN
        replay.tokens[offsets[word_idx]] = vocabulary.whole_words[
            words[word_idx].as_py()
        ]
    token_starts = np.flatnonzero(replay.tokens != NO_TOKEN)
    return arrays.to_list_array(
        replay.tokens[token_starts], token_starts.searchsorted(offsets)
    )


def _split_by_classes(
    texts: Sequence[str], classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    word_starts = np.flatnonzero(np.append(find_word_starts(texts, classes), True))
    data = "".join([*texts, " "]).encode()
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    buffers = [None, pa.py_buffer(char_offsets[word_starts]), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
    return words, word_starts.searchsorted(
        arrays.counts_to_offsets([len(text) for text in texts])
    )


def _split_by_pattern(
    texts: Sequence[str], pattern: str
) -> tuple[pa.Array, np.ndarray]:
    words_per_text = [
        [match[0] for match in regex.finditer(pattern, text)] for text in texts
    ]
    offsets = arrays.counts_to_offsets([len(words) for words in words_per_text])
    return pa.array(chain.from_iterable(words_per_text), pa.large_binary()), offsets


def make_splitter(pattern: str | None = None) -> Splitter:
    """Build a pre-tokenizer from ``pattern``, defaulting to ``byte_level.find_word_starts``."""
    if pattern is None:
        return partial(_split_by_classes, classes=character_classes())
    return partial(_split_by_pattern, pattern=pattern)


class _PretokenizedBatch(NamedTuple):
    """Documents buffered for a merge replay, with their words dictionary-encoded."""

    ids: pa.Array
    words: pa.DictionaryArray
    offsets: np.ndarray


def _group_batches_by_memory(
    batches: Iterator[pa.RecordBatch], splitter: Splitter, memory_bytes: int
) -> Iterator[list[_PretokenizedBatch]]:
    """Pre-tokenize batches and group them so that each replay uses about ``memory_bytes``."""
    group, estimated_bytes = [], 0
    for batch in batches:
        texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        words, offsets = splitter(texts)
        dict_encoded = words.dictionary_encode()
        # Copy the IDs so the batch can be freed; they share a buffer with its texts.
        group.append(
            _PretokenizedBatch(pa.concat_arrays([batch["id"]]), dict_encoded, offsets)
        )
        estimated_bytes += dict_encoded.nbytes + 2 * offsets.nbytes
        estimated_bytes += (
            _BYTES_PER_POSITION
            * pc.binary_length(dict_encoded.dictionary).to_numpy().sum()
        )
        if estimated_bytes >= memory_bytes:
            yield group
            group, estimated_bytes = [], 0
    if group:
        yield group


def _encode_batch_group(
    group: list[_PretokenizedBatch], vocabulary: RankedVocabulary
) -> Iterator[Columns]:
    distinct_words = pa.concat_arrays(
        [batch.words.dictionary for batch in group]
    ).dictionary_encode()
    tokens_by_word = encode_words(distinct_words.dictionary, vocabulary)
    dict_offsets = arrays.counts_to_offsets(
        [len(batch.words.dictionary) for batch in group]
    )
    for batch, start in zip(group, dict_offsets):
        tokens = tokens_by_word.take(
            distinct_words.indices.slice(start).take(batch.words.indices)
        )
        offsets = tokens.offsets.to_numpy()[batch.offsets]
        yield {
            "id": batch.ids,
            "token_ids": arrays.to_list_array(tokens.flatten(), offsets),
        }


def encode_corpus(
    docs: DataFrame,
    vocabulary: RankedVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str | None = None,
    round_trip: bool = False,
    memory_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each input row's full text, returning its ID, ``n_tokens`` and ``token_ids``.

    The token IDs match ``tiktoken`` without special tokens, provided it uses the same split
    ``pattern`` as ``make_splitter``. With ``round_trip``, ``decoded`` holds the IDs decoded back to
    bytes. A task starts a new replay whenever its words reach ``memory_bytes``, which does not
    affect the result. The vocabulary and splitter are sent in a single broadcast.

    Null text is treated as empty and has no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Runtime is roughly linear in the length of a word or text, and each needs a few dozen times its
    size in memory. Rows are independent, so IDs may be null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, make_splitter(pattern))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab, splitter = tokenizer_bc.value
        for group in _group_batches_by_memory(batches, splitter, memory_bytes):
            for columns in _encode_batch_group(group, vocab):
                decoded = (
                    {"decoded": vocab.decode(columns["token_ids"])}
                    if round_trip
                    else {}
                )
                yield columns | decoded

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), to_utf8(text_col).alias("text")
    )
    schema = "id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    encoded = map_partitions(texts, encode_partition, schema)
    token_count = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(F.col("id").alias(id_col), token_count, *encoded.columns[1:])


def decode_to_bytes(
    spark: SparkSession, vocabulary: RankedVocabulary, ids: Column | str
) -> Column:
    """Decode an array of token IDs to bytes, which may end in an incomplete UTF-8 character.

    Returns null if the array is null or contains a null or unknown ID.
    """
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    return make_arrow_udf(
        spark, lambda token_ids: vocabulary_bc.value.decode(token_ids), "binary"
    )(ids)
