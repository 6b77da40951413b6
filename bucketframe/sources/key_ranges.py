"""Split a large listing into key ranges that can be listed in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

from bucketframe.sources.store_client import Entry, Shard

MAX_SPLITS = 64


def list_or_split(
    shard: Shard, entries: Iterable[Entry], max_entries: int
) -> Iterator[Entry | Shard]:
    """Yield up to `max_entries` of the shard's entries, then split any remaining range into new shards.

    `entries` must be sorted by key and start at or before the beginning of the shard.
    """
    listed_keys = []
    for entry in entries:
        if shard.until is not None and entry.object_key > shard.until:
            return
        if shard.after is None or entry.object_key > shard.after:
            listed_keys.append(entry.object_key)
            yield entry
        if len(listed_keys) == max_entries:
            yield from split_remaining_range(shard, listed_keys)
            return


def split_remaining_range(shard: Shard, listed_keys: list[str]) -> list[Shard]:
    """Split the part of a shard after `listed_keys` into contiguous key ranges.

    The listed keys serve as a sample of the key alphabet: each split point is a prefix of the last key
    followed by a sampled character. Poor split points only produce skewed shards, which are split again.
    """
    last_key = listed_keys[-1]
    common_prefix_len = len(commonprefix([listed_keys[0], last_key]))
    alphabet = set("".join(key[common_prefix_len:] for key in listed_keys))
    splits = sorted(
        last_key[:position] + char
        for position in range(
            len(shard.prefix), min(common_prefix_len + 1, len(last_key))
        )
        for char in alphabet
        if char > last_key[position]
    )
    splits = [split for split in splits if shard.until is None or split < shard.until]
    splits = splits[:: len(splits) // MAX_SPLITS + 1]
    return [
        Shard(shard.prefix, after, until)
        for after, until in zip([last_key, *splits], [*splits, shard.until])
    ]
