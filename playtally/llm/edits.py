"""Exact edit distances between sequences of words.

Uses bit-parallel dynamic programming (Myers, "A fast bit-vector algorithm for approximate string
matching based on dynamic programming", JACM 1999): two bit vectors encode the positive and negative
vertical deltas in a column of the DP table.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import takewhile
from operator import eq


def _iter_last_dp_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[int]:
    symbol_masks = defaultdict(int)
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << index
    distance = len(pattern)
    last_row_bit = 1 << len(pattern)
    column_mask = last_row_bit - 1
    vert_pos, vert_neg = column_mask, 0
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & column_mask
        horiz_pos = ((vert_neg | ~(diag_zero | vert_pos)) & column_mask) << 1 | anchored
        horiz_neg = (vert_pos & diag_zero) << 1
        distance += (horiz_pos >= last_row_bit) - (horiz_neg >= last_row_bit)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero
        yield distance


def _common_prefix_length(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between ``left`` and ``right``.

    The common prefix and suffix are stripped first to speed up long, nearly identical lines.
    """
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:][::-1]
    right = right[prefix_length:][::-1]
    suffix_length = _common_prefix_length(left, right)
    *_, distance = _iter_last_dp_row(
        left[suffix_length:], right[suffix_length:], anchored=True
    )
    return distance


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    return min(_iter_last_dp_row(pattern, text, anchored=False))
