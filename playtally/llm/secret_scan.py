"""Detect credentials in text using fixed regex patterns and a token randomness model."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.corpus import to_utf8
from playtally.llm.secret_model import TOKEN_CHARACTER, RandomnessModel
from playtally.llm.workers import make_arrow_udf

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# Matches the segments of a token between path and identifier separators.
_TOKEN_SEGMENT_PATTERN = re.compile("[A-Za-z0-9+]+")

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets with the fixed patterns, using ``model`` for all other formats.

    A token of at least ``min_chars`` characters is reported if it scores at least ``min_bits`` in
    total and ``min_bits_per_char`` per character, unless pattern matches already cover it fully. If
    it scores too low, the same check is applied to each span between its ordinary words, so a key
    embedded in a long path or identifier is still detected.
    """

    model: RandomnessModel
    min_chars: int = 16
    min_bits: float = 20.0
    min_bits_per_char: float = 1.0

    def _looks_random(self, token: str) -> bool:
        return self.model.score(token) >= max(
            self.min_bits, self.min_bits_per_char * len(token)
        )

    def _is_word(self, segment: re.Match) -> bool:
        text = segment[0]
        return len(text) > 2 and self.model.score(text) < self.min_bits_per_char * len(
            text
        )

    def _random_stretches(self, token: re.Match) -> Iterator[tuple[int, int]]:
        if self._looks_random(token[0]):
            yield token.span()
            return
        for is_word, group in groupby(
            _TOKEN_SEGMENT_PATTERN.finditer(token.string, *token.span()), self._is_word
        ):
            segments = list(group)
            start = segments[0].start()
            end = segments[-1].end()
            candidate = token.string[start:end]
            # Skip dates and serial numbers, which are common in paths and have very few letters.
            if (
                is_word
                or len(candidate) < self.min_chars
                or sum(map(str.isalpha, candidate)) <= 4
            ):
                continue
            if self._looks_random(candidate):
                yield start, end

    def scan(self, text: str) -> list[Span]:
        """Return (kind, start, exclusive end) for each finding, sorted by start, then ``KINDS`` order."""
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        coverage_mask = bytearray(len(text))
        for _, start, end in spans:
            coverage_mask[start:end] = b"\1" * (end - start)
        token_pattern = f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{{self.min_chars},}}"
        for token in re.finditer(token_pattern, text):
            random_spans = self._random_stretches(token)
            spans += [
                (RANDOM, *span)
                for span in random_spans
                if coverage_mask.find(0, *span) >= 0
            ]
        return sorted(spans, key=lambda span: span[1])

    def scan_texts(self, texts: pa.Array) -> list[list[Span]]:
        """Run ``scan`` on each UTF-8 encoded text."""
        return [self.scan(text.decode(errors="replace")) for text in texts.to_pylist()]


def find_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's ID and the ``spans`` of the secrets detected in its full text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Assignment spans include the variable name. Spans of the same kind never overlap, but spans of
    different kinds may. Null or empty text has no spans. Rows are processed independently, so IDs
    may be null or duplicated. Other columns are ignored, and empty input returns no rows. The
    broadcast model has a fixed size.
    """
    spark = docs_df.sparkSession
    broadcast_scanner = spark.sparkContext.broadcast(scanner)
    return_type = "array<struct<kind: string, start: int, end: int>>"
    scan_udf = make_arrow_udf(
        spark, lambda texts: broadcast_scanner.value.scan_texts(texts), return_type
    )
    return docs_df.select(id_col, scan_udf(to_utf8(text_col)).alias("spans"))
