"""Per-document helpers for HyperMinHash sketches of word shingles (Yu and Weber, 2017)."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 7
N_REGISTERS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Each LSH band packs four 16-bit registers into one 64-bit integer. The probability that a pair shares
# none of the 32 bands is 5e-6 at a similarity of 0.75, and 5e-8 at 0.8.
N_BANDS = N_REGISTERS // 4

# Expected probability that two different minima compress to the same register value, times 2 ** MANTISSA_BITS.
_COLLISION_RATE = 0.169919487159739

# A pair is pruned if its estimate is this many standard deviations below the threshold.
_ERROR_MARGIN = 5

_BUCKET_LOWER_BOUNDS = np.arange(N_REGISTERS, dtype=np.uint64) << np.uint64(
    64 - BUCKET_BITS
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(data: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's `width`-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than `width` words yields one shingle, and a text
    with no words yields none.
    """
    words = data.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        shingles = _mix_hash(shingles ^ word_hashes[offset : offset + n_shingles])
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the registers of a non-empty set: each bucket's minimum hash as a leading-zero count and a mantissa.

    Empty buckets are densified with the minimum of the whole set under a bucket-specific hash. Short texts
    therefore never match on empty registers, and each register matches with probability equal to the Jaccard
    similarity.
    """
    first_hashes = shingles[
        np.minimum(np.searchsorted(shingles, _BUCKET_LOWER_BOUNDS), len(shingles) - 1)
    ]
    is_empty = (first_hashes ^ _BUCKET_LOWER_BOUNDS) >> np.uint64(64 - BUCKET_BITS) != 0
    minima = first_hashes << np.uint64(BUCKET_BITS)
    if is_empty.any():
        salts = _mix_hash(np.flatnonzero(is_empty).astype(np.uint64) + _HASH_MULTIPLIER)
        minima[is_empty] = _mix_hash(salts[:, None] ^ shingles).min(axis=1)
    fraction, exponent = np.frexp((minima >> np.uint64(11)).astype(np.float64) + 1)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return ((54 - exponent).astype(np.uint16) << MANTISSA_BITS) | mantissa


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a sketch's Jaccard similarity to each row of `other_registers`, correcting for register collisions."""
    size_ratio = other_sizes / size
    collision_prob = (
        _COLLISION_RATE / 2**MANTISSA_BITS * 4 * size_ratio / (1 + size_ratio) ** 2
    )
    match_rate = np.count_nonzero(other_registers == registers, axis=1) / N_REGISTERS
    return np.maximum(match_rate - collision_prob, 0) / (1 - collision_prob)


def min_candidate_estimate(threshold: float) -> float:
    """Return the lowest estimate at which a pair's true similarity may still reach `threshold`."""
    return (
        threshold - _ERROR_MARGIN * (threshold * (1 - threshold) / N_REGISTERS) ** 0.5
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values * _HASH_MULTIPLIER
