"""Fuzzy passage search over a batch of texts, tolerating word-level edits.

Passages and passage-sized windows of the texts go through the CGK embedding. Windows that share a
sampled key with a passage become candidates, which are verified by exact edit distance.

Embedding every window many times would cost far more than reading the corpus, so an n-gram
prefilter is applied. One edit affects at most three word trigrams, so a window that shares too few
trigrams with the passages cannot start a match and is skipped. Very short passages use bigrams or
unigrams in the same way.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from playtally.llm import arrays, cgk
from playtally.llm.edits import substring_edit_distance
from playtally.llm.words import Words

# Longer passages are split into chunks; at least one has an edit rate no higher than the passage's.
MAX_WINDOW_LENGTH = 64

_WINDOW_BATCH_SIZE = 512
_MAX_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search settings for matching benchmark items against documents.

    A document matches if it has a span within ``edit_rate`` word edits per word of the item. Items
    shorter than ``min_words`` words must match exactly. Items shorter than ``telling_words`` can
    easily match by chance, so their matches are marked as weak. With ``by_line``, each line of at
    least ``min_words`` is also searched separately, since deduplication may have removed the other
    lines. Exact matches are always found. At the maximum edit distance, ``recall`` is the fraction
    of matches found by the aligned window alone.

    A benchmark of up to ``broadcast_bytes`` is indexed in about forty times that much memory and
    broadcast; a larger one is joined, with the same result. Disabling ``skip_hopeless`` bypasses
    the n-gram prefilter and embeds every window, at a far higher cost.
    """

    edit_rate: float = 0.15
    by_line: bool = True
    min_words: int = 8
    telling_words: int = 4
    recall: float = 0.99
    broadcast_bytes: int = 4 << 20
    skip_hopeless: bool = True

    def __post_init__(self):
        if not (0 <= self.edit_rate <= 0.5 and 0 < self.recall < 1):
            raise ValueError(f"Unusable settings: {self}")
        if not 1 <= self.min_words <= MAX_WINDOW_LENGTH // 2:
            raise ValueError(f"min_words must be from 1 to {MAX_WINDOW_LENGTH // 2}")

    def max_edits(self, length: int) -> int:
        """Return the maximum edit distance allowed for ``length`` words."""
        return int(self.edit_rate * length + 1e-9) if length >= self.min_words else 0

    def intact_grams(self, length: int) -> tuple[int, int]:
        """Return the prefilter's n-gram size and the minimum number of n-grams a match retains."""
        counts = (
            (size, length + 1 - size * (1 + self.max_edits(length)))
            for size in (3, 2, 1)
        )
        return next((size, count) for size, count in counts if count > 0)

    def walks(self, length: int) -> cgk.SampledWalks:
        """Return the CGK embedding for windows of ``length`` words."""
        repetitions = cgk.repetitions_for(length, self.max_edits(length), self.recall)
        return cgk.SampledWalks.draw(length, range(repetitions))


class PassageWindows:
    """Passages split into chunks. Chunk ``i`` starts at word ``offset[i]`` of ``passage[i]``."""

    def __init__(self, passages: Sequence[bytes]):
        words = Words(passages)
        chunk_counts = -(-words.counts // MAX_WINDOW_LENGTH)
        self.passage, chunk_idx = arrays.expand_ranges(0, chunk_counts)
        word_counts = words.counts[self.passage]
        chunk_counts = chunk_counts[self.passage]
        self.offset = word_counts * chunk_idx // chunk_counts
        self._lengths = word_counts * (chunk_idx + 1) // chunk_counts - self.offset
        self._firsts = words.offsets[self.passage] + self.offset
        self._hashes = words.hashes()

    def by_length(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distinct length with its chunk indices and word hashes, one row per chunk."""
        for length in np.unique(self._lengths).tolist():
            chunk_idx = np.flatnonzero(self._lengths == length)
            yield length, chunk_idx, self._hashes[
                self._firsts[chunk_idx, None] + np.arange(length)
            ]


def filter_bits(n_words: int) -> int:
    """Return the number of filter index bits for passages with ``n_words`` words in total."""
    return min((32 * max(n_words, 1)).bit_length(), _MAX_FILTER_BITS)


def _cell_indices(ngrams: np.ndarray, index_bits: int) -> np.ndarray:
    return (ngrams >> 64 - index_bits).view(np.int64)


def _bit_masks(ngrams: np.ndarray, length: int) -> np.ndarray:
    return 1 << (ngrams.view(np.int64) + length) % 64


def filter_entries(
    chunk_hashes: np.ndarray, matching: MatchConfig, index_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the filter cell index and bit mask of every n-gram in equal-length chunks."""
    length = chunk_hashes.shape[1]
    size, _ = matching.intact_grams(length)
    ngrams = arrays.reduce_windows(chunk_hashes.T, size, arrays.hash_pairs).ravel()
    return _cell_indices(ngrams, index_bits), _bit_masks(ngrams, length)


class WindowScanner:
    """Embeds the windows that could start a match. Uses at most 32 MB for any benchmark.

    Its Bloom-style filter sets a bit for each (n-gram, chunk length) pair. Hash collisions only
    cause false positives, which let more windows through.
    """

    def __init__(self, lengths: Sequence[int], index_bits: int, matching: MatchConfig):
        self.walks = {length: matching.walks(length) for length in lengths}
        self._bits, self._matching = index_bits, matching
        self._filter = np.zeros(1 << index_bits, np.int64)

    def admit(self, cell_idx: np.ndarray, masks: np.ndarray) -> None:
        """Add the output of ``filter_entries`` to the filter."""
        np.bitwise_or.at(self._filter, cell_idx, masks)

    def _known_grams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        ngrams = arrays.reduce_windows(hashes, size, arrays.hash_pairs)
        cells = self._filter[_cell_indices(ngrams, self._bits)]
        positions = np.flatnonzero(cells)
        return positions, ngrams[positions], cells[positions]

    def _starts(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window length with the word positions where such a match could start."""
        thresholds = {
            length: self._matching.intact_grams(length) for length in self.walks
        }
        hits_by_size = {
            size: self._known_grams(hashes, size) for size in dict(thresholds.values())
        }
        for length, (size, min_hits) in thresholds.items():
            if not self._matching.skip_hopeless:
                yield length, np.arange(len(hashes))
                continue
            positions, ngrams, cells = hits_by_size[size]
            hits = positions[cells & _bit_masks(ngrams, length) != 0]
            max_offset = length - size + self._matching.max_edits(length)
            lower = np.maximum(hits[min_hits - 1 :] - max_offset, 0)
            upper = hits[: len(lower)]
            lower, upper = lower[lower <= upper], upper[lower <= upper]
            lower[1:] = np.maximum(lower[1:], upper[:-1] + 1)
            yield length, arrays.expand_ranges(lower, upper - lower + 1)[1]

    def windows(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of each window's text index, word offset in that text, and keys."""
        hashes = words.hashes()
        for length, all_starts in self._starts(hashes):
            for batch_start in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
                starts = all_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
                positions = starts[:, None] + np.arange(length)
                in_bounds = positions < words.offsets[text_idx + 1, None]
                windows = np.where(
                    in_bounds, hashes.take(positions, mode="clip"), cgk.PADDING
                )
                yield text_idx, starts - words.offsets[text_idx], self.walks[
                    length
                ].keys(windows)


def verify_edit_distance(
    words: Words,
    text_idx: int,
    passage: bytes,
    starts: np.ndarray,
    matching: MatchConfig,
) -> int | None:
    """Return the exact edit distance of a passage to a text, or None if it exceeds the maximum.

    Only spans around ``starts`` are compared. These are the candidate word offsets of the passage
    in the text, in ascending order.
    """
    passage_words = passage.split()
    text_offset = words.offsets[text_idx]
    length = distance = len(passage_words)
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > 3 * length) + 1):
        low = max(cluster[0] - length, 0)
        high = min(cluster[-1] + 2 * length, words.counts[text_idx])
        span_words = words.between(text_offset + low, text_offset + high).split()
        distance = min(distance, substring_edit_distance(passage_words, span_words))
        if not distance:
            break
    return distance if distance <= matching.max_edits(length) else None


class PassageIndex:
    """In-memory key index of one or more passages, each normalized and at least one word long."""

    def __init__(self, passages: Sequence[bytes], matching: MatchConfig):
        self._passages = passages
        self._matching = matching
        chunks = PassageWindows(passages)
        self._passage_of = chunks.passage
        self._offset_of = chunks.offset
        groups = list(chunks.by_length())
        index_bits = filter_bits(sum(chunk_hashes.size for *_, chunk_hashes in groups))
        self._scanner = WindowScanner(
            [length for length, *_ in groups], index_bits, matching
        )
        entries = []
        for length, chunk_idx, chunk_hashes in groups:
            self._scanner.admit(*filter_entries(chunk_hashes, matching, index_bits))
            keys = self._scanner.walks[length].keys(chunk_hashes)
            entries.append(
                [keys.ravel().view(np.int64), np.repeat(chunk_idx, keys.shape[1])]
            )
        entries = np.concatenate(entries, axis=1)
        self._keys, self._parts = entries[:, entries[0].argsort()].copy(order="C")

    def _candidates(self, words: Words) -> np.ndarray:
        """Return sorted, distinct rows of (text index, passage index, candidate word offset)."""
        candidates = [np.empty((0, 3), np.int64)]
        for text_idx, starts, keys in self._scanner.windows(words):
            query_keys = keys.ravel().view(np.int64)
            lower, upper = (
                self._keys.searchsorted(query_keys, side) for side in ("left", "right")
            )
            query_idx, entry_idx = arrays.expand_ranges(lower, upper - lower)
            window_idx = query_idx // keys.shape[1]
            chunk_idx = self._parts[entry_idx]
            columns = [
                text_idx[window_idx],
                self._passage_of[chunk_idx],
                starts[window_idx] - self._offset_of[chunk_idx],
            ]
            candidates.append(np.unique(np.stack(columns, axis=1), axis=0))
        return np.unique(np.concatenate(candidates), axis=0)

    def matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, edit distance) for each verified match."""
        text_indices, passage_indices, match_starts = self._candidates(words).T
        for start, end in pairwise(arrays.run_offsets(text_indices, passage_indices)):
            text_idx = int(text_indices[start])
            passage_idx = int(passage_indices[start])
            passage = self._passages[passage_idx]
            distance = verify_edit_distance(
                words, text_idx, passage, match_starts[start:end], self._matching
            )
            if distance is not None:
                yield text_idx, passage_idx, distance
