"""Bloom filters of destination keys, compact enough to send to a remote site.

Each filter is a blocked Bloom filter stored as a table of 64-bit words. A key hashes to one word and
sets a few bits in it, so building takes one aggregation and probing takes one equi-join, at any size.
There are no false negatives, and the false positive rate is about 1 in 2,800.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from bucketframe.functions.numbers import ceil_div
from bucketframe.operators.diff import get_in_scope_origin_entries
from bucketframe.operators.keyspace import filter_scope
from bucketframe.operators.rules import filter_valid_rules
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources import paths
from bucketframe.sources.scratch import save

KEYS_PER_WORD = 2
BITS_PER_KEY = 8


@dataclass(frozen=True)
class KeyBloomFilters:
    """`sizes` has `n_words` per `dest_bucket`; `words` has the `bits` of each non-zero `word`."""

    sizes: DataFrame
    words: DataFrame


def save_bloom_filters(
    listings: DataFrame, rules: DataFrame, folder: str
) -> KeyBloomFilters:
    """Build a Bloom filter for each valid rule's destination bucket and save them under a new folder."""
    by_bucket = filter_scope(listings).groupBy(col("bucket_name").alias("dest_bucket"))
    sizes = by_bucket.agg(ceil_div(count("*"), KEYS_PER_WORD).alias("n_words"))
    sizes = save(
        sizes.join(filter_valid_rules(rules), "dest_bucket", "left_semi"),
        paths.join(folder, "sizes"),
    )
    dest_keys = filter_scope(listings).select(
        col("bucket_name").alias("dest_bucket"), "object_key"
    )
    by_word = skew_safe_join(dest_keys, sizes, ["dest_bucket"], "inner").groupBy(
        "dest_bucket", _word_index()
    )
    words = by_word.agg(bit_or(_bit_mask()).alias("bits"))
    return KeyBloomFilters(sizes, save(words, paths.join(folder, "words")))


def find_definitely_missing_keys(
    listings: DataFrame, rules: DataFrame, filters: KeyBloomFilters
) -> DataFrame:
    """Return each rule's in-scope origin keys that the destination's Bloom filter reports as absent."""
    probes = skew_safe_join(
        get_in_scope_origin_entries(listings, rules), filters.sizes, ["dest_bucket"]
    )
    probed = probes.select("rule_id", "dest_bucket", "object_key", _word_index()).join(
        filters.words, ["dest_bucket", "word"], "left"
    )
    missing_bits = bitwise_not(coalesce("bits", lit(0))).bitwiseAND(_bit_mask())
    return probed.where(missing_bits != 0).select("rule_id", "object_key").distinct()


def _word_index() -> Column:
    return pmod(xxhash64("object_key"), coalesce("n_words", lit(1))).alias("word")


def _bit_mask() -> Column:
    """Return the key's bit mask. Each bit position is taken from six bits of a single hash."""
    key_hash = xxhash64(lit("bits"), "object_key")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
