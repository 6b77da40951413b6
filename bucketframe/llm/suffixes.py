"""Suffix arrays and longest previous factors for small shards, and the minimisers used as shard keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Longer texts are scanned in overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15


class Segmenter:
    """Splits text into segments of consecutive `length`-byte windows that share an anchor.

    A window's anchor is its minimiser: the minimum hash over its n-grams of `ngram_size` bytes. It depends
    only on the window's content, so identical windows have the same anchor regardless of position.
    """

    def __init__(self, length: int, ngram_size: int):
        self.length, self.gram = length, ngram_size
        self.powers = np.full(
            WINDOWS_PER_CHUNK + length, _HASH_BASE, np.uint64
        ).cumprod()
        self.inverses = np.full(
            WINDOWS_PER_CHUNK + length, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def segments(self, data: bytes) -> Iterator[tuple[int, int, int, bool]]:
        """Yield each segment's start and end offsets, its anchor, and whether the anchor repeats within it."""
        ngrams_per_window = self.length - self.gram + 1
        for chunk_start in range(0, len(data) - self.length + 1, WINDOWS_PER_CHUNK):
            hashes = self._gram_hashes(
                data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + self.length - 1]
            )
            anchors = _sliding_minima(hashes, ngrams_per_window)
            boundaries = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                len(anchors),
            ]
            for run_start, run_end in zip(boundaries, boundaries[1:]):
                anchor = anchors[run_start]
                # Cap segments at `length` windows; only text that repeats a short string has longer runs.
                for first in range(run_start, run_end, self.length):
                    last = min(first + self.length, run_end) - 1
                    anchor_repeats = (
                        np.count_nonzero(
                            hashes[first : last + ngrams_per_window] == anchor
                        )
                        > 1
                    )
                    yield chunk_start + first, chunk_start + last + self.length, int(
                        anchor
                    ), bool(anchor_repeats)

    def _gram_hashes(self, chunk: bytes) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(chunk, np.uint8) * self.powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        ngram_sums = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        return (
            ngram_sums * self.inverses[: len(ngram_sums)] * np.uint64(_HASH_BASE)
        ).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of suffixes truncated to equal-length rows."""
    suffix_length = suffixes.shape[1]
    suffix_array = np.argsort(suffixes.view(f"V{suffix_length}").ravel())
    sorted_suffixes = suffixes[suffix_array]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[~mismatches[np.arange(len(lcp)), lcp]] = suffix_length
    return suffix_array, np.concatenate([[0], lcp])


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier match for each position.

    Among all earlier suffixes, the best match is the previous or next smaller value in the suffix array
    (Crochemore and Ilie, 2008). The match position is undefined where the length is zero.
    """
    prev_smaller, prev_lcp = _find_previous_smaller(suffix_array, lcp)
    next_smaller, next_lcp = _find_previous_smaller(
        suffix_array[::-1], np.concatenate([[0], lcp[:0:-1]])
    )
    next_smaller = next_smaller[::-1]
    next_lcp = next_lcp[::-1]
    match_lengths = np.empty_like(suffix_array)
    match_positions = np.empty_like(suffix_array)
    match_lengths[suffix_array] = np.maximum(prev_lcp, next_lcp)
    match_positions[suffix_array] = np.where(
        prev_lcp >= next_lcp, prev_smaller, next_smaller
    )
    return match_lengths, match_positions


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's nearest smaller position to the left and their LCP length, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    pending = np.arange(len(positions))
    while len(
        pending := pending[
            (lengths[pending] > 0) & (positions[pointers[pending]] > positions[pending])
        ]
    ):
        larger_idx = pointers[pending]
        lengths[pending], pointers[pending] = (
            np.minimum(lengths[pending], lengths[larger_idx]),
            pointers[larger_idx],
        )
    return positions[pointers], lengths
