"""Word-level super-k-mers: runs of consecutive windows that share a minimiser, each packed into one string.

A window's minimiser is its word n-gram with the smallest hash. It depends only on the window's content, so
identical windows have the same minimiser, and adjacent windows usually share one (Li et al., 2013;
Deorowicz et al., 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multiplier (2 ** 64 divided by the golden ratio) that makes the n-gram hash sensitive to word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class MinimiserWindows:
    """Sliding windows of `length` words, with minimisers of `minimiser_length` words."""

    length: int
    minimiser_length: int

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_length <= self.length:
            raise ValueError(
                "a minimiser needs at least one word, and must fit into a window"
            )

    @property
    def n_leads(self) -> int:
        """Number of possible leads, where a lead is the minimiser's word offset within its window."""
        return self.length - self.minimiser_length + 1

    def cut(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split a text of at least `length` words into super-k-mers.

        Returns parallel arrays of minimiser hash, first window, end window (exclusive) and lead.
        """
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        ngram_hashes = np.zeros(len(words) - self.minimiser_length + 1, np.uint64)
        for offset in range(self.minimiser_length):
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(ngram_hashes)]
            )

        # Store the position in the low bits so the sliding minimum breaks ties by the leftmost n-gram.
        keys = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        current_width = 1
        while current_width < self.n_leads:
            step = min(current_width, self.n_leads - current_width)
            keys = np.minimum(keys[:-step], keys[step:])
            current_width = current_width + step
        positions = (keys & _POSITION_MASK).astype(np.int32)
        boundaries = np.concatenate(
            [
                [0],
                np.flatnonzero(positions[1:] != positions[:-1]) + 1,
                [len(positions)],
            ],
            dtype=np.int32,
        )
        starts = boundaries[:-1]
        return (
            ngram_hashes[positions[starts]].view(np.int64),
            starts,
            boundaries[1:],
            positions[starts] - starts,
        )

    def pack(self, words: list[bytes], first: int, end: int) -> bytes:
        """Pack the windows in `[first, end)` into one space-separated byte string."""
        return b" ".join(words[first : end + self.length - 1])

    def unpack(self, packed: bytes) -> list[bytes]:
        """Expand a packed string into its individual windows."""
        starts = [0, *accumulate(len(word) + 1 for word in packed.split(b" "))]
        return [
            packed[start : end - 1] for start, end in zip(starts, starts[self.length :])
        ]

    def divide(
        self, packed: bytes, lead: int, leads_per_part: int
    ) -> Iterator[tuple[int, int, bytes, int]]:
        """Split a super-k-mer by lead range, yielding each part's new bucket, lead, packed string and first window.

        Windows in the same lead range overlap on more words than the minimiser, and all of those words are
        hashed into the bucket key. With one lead per part, the whole window is hashed.
        """
        words = packed.split(b" ")
        last_lead = lead - (len(words) - self.length)
        for min_lead in range(
            last_lead - last_lead % leads_per_part, lead + 1, leads_per_part
        ):
            max_lead = min(min_lead + leads_per_part, self.n_leads) - 1
            shared_text = b" ".join(
                words[lead - min_lead : lead - max_lead + self.length]
            )
            first = max(lead - max_lead, 0)
            end = lead - max(min_lead, last_lead) + 1
            yield xxh3_64_intdigest(
                shared_text, seed=min_lead
            ) >> 1, lead - first, self.pack(words, first, end), first
