"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. Each register stores its bucket's minimum hash as a
16-bit float: the leading-zero count followed by the mantissa bits. Zero marks an empty bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from starmart.llm import batches as arrays

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_FRACTION_BITS = 53
# Maximum probability of missing a pair exactly at the threshold. Limits the LSH band length.
FALSE_NEGATIVE_RATE = 1e-5
# Prune a pair only if its estimate is this many standard errors below the threshold.
MAX_STANDARD_ERRORS = 6


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    fractions = (hashes << np.uint64(BUCKET_BITS)) >> np.uint64(64 - _FRACTION_BITS)
    min_hashes = np.full((len(offsets) - 1) * BUCKETS, np.inf)
    np.minimum.at(
        min_hashes,
        arrays.offsets_to_parent_indices(offsets) * BUCKETS + buckets,
        fractions.astype(float),
    )
    non_empty = np.isfinite(min_hashes)
    significand, bit_length = np.frexp(np.maximum(min_hashes[non_empty], 1))
    leading_zeros = _FRACTION_BITS - bit_length
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(min_hashes), "<u2")
    registers[non_empty] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def pack_registers(registers: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        registers.ravel(), np.arange(len(registers) + 1) * BUCKETS
    )


def unpack_registers(sketches: pa.Array) -> np.ndarray:
    return arrays.flatten_bytes(sketches)[0].view("<u2").reshape(-1, BUCKETS)


def band_length(threshold: float) -> int:
    """Return the registers per band for a similarity threshold, e.g. 6 (42 bands) for 0.8."""
    lengths = range(1, BUCKETS + 1)
    feasible = [
        n
        for n in lengths
        if (1 - threshold**n) ** (BUCKETS // n) <= FALSE_NEGATIVE_RATE
    ]
    return max(feasible, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed probe sequence.

    Otherwise all short texts would collide on their empty bands. See Shrivastava, "Optimal
    densification for fast and accurate minwise hashing" (2017).
    """
    probes = np.random.RandomState(0).rand(BUCKETS, BUCKETS).argsort(axis=0)
    tagged_registers = np.where(registers > 0, np.arange(BUCKETS) << 16 | registers, 0)
    dense = tagged_registers.copy()
    rows, buckets = np.nonzero(tagged_registers == 0)
    for probe in probes:
        dense[rows, buckets] = fill_values = tagged_registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def band_keys(registers: np.ndarray, length: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing every band of `length` registers with its index."""
    num_bands = BUCKETS // length
    bands = _densify(registers)[:, : num_bands * length].reshape(-1, num_bands, length)
    band_indices = np.broadcast_to(
        np.arange(num_bands)[:, None], (len(bands), num_bands, 1)
    )
    symbols = np.concatenate([band_indices, bands], axis=2).ravel()
    return arrays.rolling_hash(symbols, length + 1)[:: length + 1].reshape(
        -1, num_bands
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between unrelated sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. With z leading zeros, a
    register covers a range of width 2^-(z + 1 + MANTISSA_BITS), and a collision requires both
    minima to fall in the same range.
    """
    left_rate = left_sizes[:, None] / BUCKETS
    right_rate = right_sizes[:, None] / BUCKETS
    rate = left_rate + right_rate
    lower = 0.5 ** np.arange(1, 33)
    density = (
        left_rate
        * right_rate
        / rate
        * (np.exp(-rate * lower) - np.exp(-2 * rate * lower))
    )
    return BUCKETS * (density * lower).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate collision-corrected Jaccard similarity of non-empty sets, row-wise or one-to-many."""
    non_empty = (left | right) > 0
    num_matches = np.count_nonzero((left == right) & non_empty, axis=1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return (num_matches - collisions) / np.count_nonzero(non_empty, axis=1)


def estimate_lower_bound(threshold: float) -> float:
    standard_error = math.sqrt(threshold * (1 - threshold) / BUCKETS)
    return threshold - MAX_STANDARD_ERRORS * standard_error - 1 / BUCKETS
