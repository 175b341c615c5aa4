"""HyperMinHash sketches (Yu and Weber, 2020): MinHash in 16 bits per bucket.

The top bits of a shingle's hash determine its bucket. Each bucket's register stores the minimum
hash in floating-point form: the number of leading zeros and the ten bits after the first set bit.

LSH banding needs a value in every register, so each empty bucket is filled from the first non-empty
bucket in its fixed probe order (Shrivastava, "Optimal densification", 2017). These densified
registers are flagged and excluded from the similarity estimate.
"""

import numpy as np

from ledgerprep.llm.batches import parent_indices, run_starts, mix64
from ledgerprep.llm.shingles import ShingleSets

REGISTER_DTYPE = np.dtype("<u2")
NUM_BUCKETS = 256

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = np.uint16(1 << 15)
# Prune a pair if its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute one row of registers per set of hashes. All registers of an empty set are flagged."""
    buckets = (sets.values >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    flat_indices = parent_indices(sets.sizes) * NUM_BUCKETS + buckets
    min_indices = run_starts(flat_indices)
    registers = np.full((len(sets.sizes), NUM_BUCKETS), _DENSIFIED_FLAG, REGISTER_DTYPE)
    registers.ravel()[flat_indices[min_indices]] = _compress(
        sets.values[min_indices] << np.uint64(_BUCKET_BITS)
    )
    return _densify(registers)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates for a non-empty set against other sets, and the bucket counts used."""
    is_filled = registers < _DENSIFIED_FLAG
    other_is_filled = other_registers < _DENSIFIED_FLAG
    matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    union_counts = np.count_nonzero(other_is_filled | is_filled, axis=1)
    shared_counts = np.count_nonzero(other_is_filled & is_filled, axis=1)
    collision_prob = collision_rate(size, other_sizes)
    return (
        np.maximum(matches - collision_prob * shared_counts, 0)
        / (1 - collision_prob)
        / union_counts,
        union_counts,
    )


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, bucket_counts: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could reach the threshold, allowing for estimation error."""
    standard_error = np.sqrt(threshold * (1 - threshold) / bucket_counts)
    return (
        estimates >= threshold - _STANDARD_ERRORS * standard_error - 1 / bucket_counts
    )


def collision_rate(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the probability that two sets' distinct minima compress to the same register value.

    This is the paper's approximation for large sets. It depends only on the ratio of their sizes.
    """
    ratios = size / other_sizes
    return 0.169919487159739 * 4 * ratios / (1 + ratios) ** 2 / 2**_MANTISSA_BITS


def _compress(hashes: np.ndarray) -> np.ndarray:
    fractions, exponents = np.frexp((hashes >> np.uint64(11) | np.uint64(1)) / 2.0**53)
    mantissas = ((2 * fractions - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return np.minimum(-exponents, _MAX_ZEROS) << _MANTISSA_BITS | mantissas


def _densify(registers: np.ndarray) -> np.ndarray:
    is_empty = registers == _DENSIFIED_FLAG
    rows, buckets = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    original = registers.ravel()
    dense = registers.flatten()
    rows = rows * NUM_BUCKETS
    for probe_buckets in _PROBE_ORDERS:
        if not len(rows):
            break
        probed_values = original[rows + probe_buckets[buckets]]
        dense[rows + buckets] = probed_values | _DENSIFIED_FLAG
        rows = rows[probed_values == _DENSIFIED_FLAG]
        buckets = buckets[probed_values == _DENSIFIED_FLAG]
    return dense.reshape(registers.shape)


def _build_probe_orders() -> np.ndarray:
    """Build a matrix whose column ``b`` lists all buckets in the probe order for bucket ``b``."""
    sort_keys = mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    return sort_keys.reshape(NUM_BUCKETS, NUM_BUCKETS).argsort(axis=0).astype(np.uint8)


_PROBE_ORDERS = _build_probe_orders()
