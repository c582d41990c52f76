"""HyperMinHash set sketches, LSH band keys and Jaccard similarity estimation.

The first byte of a hash selects one of 256 buckets. Each bucket stores its minimum hash in 16 bits,
encoded as the leading-zero count and the ten bits after the first set bit (Yu and Weber,
"HyperMinHash: MinHash in LogLog space", TKDE 2020). Zero marks an empty bucket.
"""

import numpy as np

from playtally.llm import arrays

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FLOAT_BITS = 53
_DENSIFICATION_ORDER = np.argsort(arrays.random_uint64(1, BUCKETS, BUCKETS), axis=0)
_BAND_WEIGHTS = arrays.random_uint64(2, BUCKETS) | np.uint64(1)


def build_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one row of registers per set.

    Set ``i`` consists of the next ``counts[i]`` values in ``hashes``, which must be sorted per set.
    """
    set_ids = np.repeat(np.arange(len(counts)), counts)
    register_indices = set_ids * BUCKETS + (hashes >> 64 - BUCKET_BITS).view(np.int64)
    min_hash_offsets = arrays.run_offsets(register_indices)[:-1]
    remainder = hashes[min_hash_offsets] << BUCKET_BITS >> 64 - _FLOAT_BITS
    fraction, exponent = np.frexp(np.maximum(remainder, 1).astype(np.float64))
    leading_zeros = _FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(counts), BUCKETS), np.uint16)
    registers.flat[register_indices[min_hash_offsets]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band width with a false negative rate <= ``max_miss_rate`` at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (BUCKETS // w) <= max_miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each band of ``width`` registers.

    Each empty bucket is filled from the first non-empty bucket in its own fixed probe sequence, so
    small sets collide at the rate their similarity predicts (Shrivastava, "Optimal densification
    for fast and accurate minwise hashing", ICML 2017).
    """
    tagged = registers | np.arange(BUCKETS, dtype=np.uint64) << 16
    rows, columns = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_buckets = probes[columns]
        is_filled = registers[rows, source_buckets] != 0
        tagged[rows[is_filled], columns[is_filled]] = tagged[
            rows[is_filled], source_buckets[is_filled]
        ]
        rows = rows[~is_filled]
        columns = columns[~is_filled]
    num_bands = BUCKETS // width
    weighted = (tagged * _BAND_WEIGHTS)[:, : num_bands * width]
    return arrays.mix64(weighted.reshape(-1, num_bands, width).sum(axis=2)).view(
        np.int64
    )


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of registers that collide by chance between two disjoint sets.

    A bucket's minimum hash is approximately exponentially distributed, and a register cannot
    distinguish values within a relative width of about 2 ** -MANTISSA_BITS / ln 4. The estimate
    integrates that width over both densities.
    """
    load_factor = (sizes + other_sizes) / BUCKETS
    size_balance = sizes * other_sizes / (sizes + other_sizes) ** 2.0
    return (
        BUCKETS
        / 2**MANTISSA_BITS
        / np.log(4)
        * size_balance
        * (1 - np.exp(-load_factor) * (1 + load_factor))
    )


def estimate_jaccard(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for non-empty sets."""
    num_occupied = np.count_nonzero(registers | other_registers, axis=-1)
    num_matches = num_occupied - np.count_nonzero(registers != other_registers, axis=-1)
    chance_collisions = expected_collisions(sizes, other_sizes)
    return (num_matches - chance_collisions) / (
        num_occupied - chance_collisions
    ), num_occupied
