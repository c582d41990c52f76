"""Split a batch of texts into words without allocating a Python object per word."""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, expand_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_NON_LATIN_PATTERN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ɏ]+")

# Unicode character name prefixes of scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


class Words:
    """The words in a batch of UTF-8 texts, split on ASCII whitespace.

    Words are indexed across the whole batch. The words of text ``i`` range from ``offsets[i]`` to
    ``offsets[i + 1]``, exclusive.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self._data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts, self._ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(
            self._starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def between(self, start: int, end: int) -> bytes:
        """Return the text of words ``[start, end)``, preserving internal whitespace."""
        return self._data[self._starts[start] : self._ends[end - 1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``size``-word window within a text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def distinct(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        boundaries = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()

    def numbers(self) -> np.ndarray:
        """Return a batch-local ID for each word. Words share an ID if and only if they are equal."""
        return self.distinct().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(blocks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(self._starts, self._ends)
        long_word_idx = np.flatnonzero(self._ends - self._starts > 8)
        starts = self._starts[long_word_idx]
        ends = self._ends[long_word_idx]
        word_idx, block_idx = expand_ranges(1, (ends - starts - 1) // 8)
        np.add.at(
            hashes,
            long_word_idx[word_idx],
            hash_blocks(starts[word_idx] + 8 * block_idx, ends[word_idx]),
        )
        return hashes


@cache
def _normalize_character(character: str) -> str:
    if unicodedata.category(character)[0] not in "LMN":
        return " "
    is_unspaced_script = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    return f" {character} " if is_unspaced_script else character


def normalize_text(text: bytes) -> bytes:
    """Apply NFKC normalization and case folding, and replace non-alphanumerics with spaces.

    In scripts that are written without spaces, each character becomes a word.
    """
    if not text.isascii():
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_LATIN_PATTERN.sub(
            lambda match: "".join(map(_normalize_character, match[0])), normalized
        ).encode()
    return text.translate(_ASCII_NORMALIZATION_TABLE)
