"""NumPy helpers for variable-length sequences stored in a single flat array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_uint64(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are deterministic across machines and retries."""
    initial_state = mix64(np.array([seed], np.uint64))
    return mix64(
        initial_state + GOLDEN_GAMMA * np.arange(1, 1 + np.prod(shape), dtype=np.uint64)
    ).reshape(shape)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(left * GOLDEN_GAMMA + right)


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit values, assigning a unique ID to each distinct pair."""
    return (
        pa.array((left.astype(np.int64) << 32) + right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def reduce_windows(values: np.ndarray, size: int, combine: Combine) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by doubling. Combined ranges may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def counts_to_offsets(counts) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges of ``counts[i]`` integers from ``starts[i]`` into (range indices, values)."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into consecutive slices, each weighing under ``limit`` excluding its last element."""
    boundaries = run_offsets(counts_to_offsets(weights)[:-1] // limit)
    return map(slice, boundaries[:-1], boundaries[1:])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
