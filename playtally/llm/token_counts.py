"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie. When the next byte has no transition, a failure link gives the
node where matching resumes after the longest pieces are popped from the front of the match, along
with the number of pieces popped (Song et al., "Fast WordPiece tokenization", EMNLP 2021). Each byte
is read only once.
"""

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.arrays import counts_to_offsets
from playtally.llm.byte_level import ByteVocabulary
from playtally.llm.corpus import to_utf8
from playtally.llm.words import Words
from playtally.llm.workers import make_arrow_udf

_ROOT, _NO_LINK = 0, -1


class WordPieceAutomaton:
    """Longest-match automaton over ``pieces``. Word-initial pieces start with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        nodes = {b"": _ROOT}
        self._edges: dict[int, int] = {}
        self._links, self._pops = [_NO_LINK], [0]
        for prefix in sorted(prefixes, key=len):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            link, pops = (_ROOT, 1) if prefix in pieces else self._failure(parent, byte)
            nodes[prefix] = self._edges[parent << 8 | byte] = len(self._links)
            self._links.append(link)
            self._pops.append(pops)

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute the failure link and pop count for the child of ``parent`` on ``byte``."""
        node = self._links[parent]
        pops = self._pops[parent]
        while node != _NO_LINK and node << 8 | byte not in self._edges:
            node, pops = self._links[node], pops + self._pops[node]
        return self._edges.get(node << 8 | byte, _NO_LINK), pops

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "WordPieceAutomaton":
        """Build from a WordPiece vocabulary; ``continuation_prefix`` marks non-initial pieces."""
        return cls(
            (
                piece.removeprefix(continuation_prefix)
                if piece.startswith(continuation_prefix)
                else f" {piece}"
            ).encode()
            for piece in pieces
        )

    @classmethod
    def from_byte_level_file(cls, path: str | Path) -> "WordPieceAutomaton":
        """Build from a byte-level tokenizer, excluding added tokens. No word is then unknown."""
        vocabulary = ByteVocabulary.from_file(path)
        return cls(
            {*vocabulary.tokens} - {token.encode() for token in vocabulary.added}
        )

    def count(self, word: bytes) -> int:
        """Count the pieces in ``word`` using greedy longest matching, or return 0 if that fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, num_pieces = _ROOT, 0
        for byte in b" " + word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, num_pieces = links[node], num_pieces + pops[node]
                if node == _NO_LINK:
                    return 0
            node = child
        while node > _ROOT:
            node, num_pieces = links[node], num_pieces + pops[node]
        return num_pieces if node == _ROOT else 0

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Count words, tokens and unknown words per text, matching each distinct word once."""
        words = Words(texts.to_pylist())
        encoded_words = words.distinct()
        pieces_per_entry = np.array(
            [self.count(word) for word in encoded_words.dictionary.to_pylist()],
            np.int64,
        )
        pieces_per_word = pieces_per_entry[encoded_words.indices.to_numpy()]
        token_counts, unknown_counts = (
            np.diff(counts_to_offsets(values)[words.offsets])
            for values in (np.maximum(pieces_per_word, 1), pieces_per_word == 0)
        )
        return pa.StructArray.from_arrays(
            [words.counts, token_counts, unknown_counts],
            ["n_words", "n_tokens", "n_unknown"],
        )


def count_tokens(
    docs: DataFrame,
    automaton: WordPieceAutomaton,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are split on ASCII whitespace and may have any length. A word that cannot be tokenized is
    unknown and counts as one token. Null or empty texts have zero counts. Rows are processed
    independently, so IDs may be null or duplicated. Other columns are ignored, and empty input
    returns no rows. There is no shuffle, and only the automaton is broadcast.
    """
    spark = docs.sparkSession
    automaton_broadcast = spark.sparkContext.broadcast(automaton)
    return_type = "n_words long, n_tokens long, n_unknown long"
    count_udf = make_arrow_udf(
        spark, lambda texts: automaton_broadcast.value.count_texts(texts), return_type
    )
    return docs.select(id_col, count_udf(to_utf8(text_col)).alias("counts")).select(
        id_col, "counts.*"
    )
