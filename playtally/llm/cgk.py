"""Locality-sensitive hashing (LSH) using the CGK embedding of edit distance into Hamming distance.

At each step, a random walk over a sequence emits the current symbol, and a random bit determined by
the step and symbol decides whether the pointer advances. Walks over two similar sequences diverge
at each edit but soon resynchronize, so their outputs agree at most positions (Chakraborty,
Goldenberg and Koucký, STOC 2016). Each LSH key samples a few of those positions, as in Zhang and
Zhang, "EmbedJoin", KDD 2017.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from playtally.llm.arrays import mix64, random_uint64

PADDING = np.uint64(0)

_SAMPLED_STEPS = 3
_TRIALS = 2000
_REPETITION_BATCH_SIZE = 4


@dataclass(frozen=True)
class SampledWalks:
    """Independent random walks over fixed-length sequences, with one array column per repetition.

    ``coins`` holds the multipliers that hash a symbol to the random bit for each step. ``weights``
    is zero at the steps that a repetition does not sample.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, repetitions: range) -> "SampledWalks":
        """Generate deterministic walks for the given repetitions, with two steps per symbol."""
        shape = repetitions.stop, 3, 2 * length
        coins, weights, sort_keys = random_uint64(length, *shape)[
            repetitions
        ].transpose(1, 2, 0)
        is_sampled = sort_keys.argsort(axis=0).argsort(axis=0) < _SAMPLED_STEPS
        return cls(
            np.ascontiguousarray(coins | 1),
            np.ascontiguousarray((weights | 1) * is_sampled),
        )

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one LSH key per repetition for each row of 64-bit symbols."""
        n_rows, length = sequences.shape
        padded = np.pad(
            sequences, [(0, 0), (0, length)], constant_values=PADDING
        ).ravel()
        pointers = np.repeat(
            np.arange(n_rows)[:, None] * 2 * length, self.coins.shape[1], axis=1
        )
        keys = np.tile(self.coins[0], (n_rows, 1))
        for coins, weights in zip(self.coins, self.weights):
            symbols = padded.take(pointers)
            keys += symbols * weights
            pointers += (symbols * coins >> 63).view(np.int64)
        return mix64(keys)


def _apply_random_edits(
    originals: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return same-length copies with random insertions, deletions and substitutions applied."""
    n_rows, length = originals.shape
    edited = np.hstack(
        [originals, rng.integers(2**64, size=(n_rows, edits + 1), dtype=np.uint64)]
    )
    positions = np.arange(edited.shape[1])
    for _ in range(edits):
        edit_pos = rng.integers(length, size=(n_rows, 1))
        shift = rng.integers(-1, 2, size=(n_rows, 1))
        source_indices = np.clip(
            positions + shift * (positions >= edit_pos), 0, positions[-1]
        )
        random_symbols = rng.integers(2**64, size=(n_rows, 1), dtype=np.uint64)
        shifted = np.take_along_axis(edited, source_indices, axis=1)
        edited = np.where(
            (positions == edit_pos) & (shift <= 0), random_symbols, shifted
        )
    return edited[:, :length]


@cache
def repetitions_for(length: int, edits: int, recall: float) -> int:
    """Estimate the repetitions needed to reach ``recall`` on copies with ``edits`` random edits.

    The theoretical distortion bound is too loose for tuning, so repetitions are added until the
    target fraction of a fixed set of edited copies share a key with their originals.
    """
    rng = np.random.default_rng([length, edits])
    originals = rng.integers(2**64, size=(_TRIALS, length), dtype=np.uint64)
    edited = _apply_random_edits(originals, edits, rng)
    repetitions = 0
    while len(originals) > (1 - recall) * _TRIALS:
        walks = SampledWalks.draw(
            length, range(repetitions, repetitions + _REPETITION_BATCH_SIZE)
        )
        unmatched = (walks.keys(originals) != walks.keys(edited)).all(axis=1)
        originals = originals[unmatched]
        edited = edited[unmatched]
        repetitions += _REPETITION_BATCH_SIZE
    return repetitions
