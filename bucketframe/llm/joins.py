"""Bloom filter joins between a corpus and a small subset of its keys that avoid shuffling most of the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from bucketframe.sources.scratch import materialize

# Maximum number of fixed-width rows to broadcast.
BROADCAST_ROWS = 500_000

# A Bloom filter has at most 2 ** FILTER_BITS 64-bit words, regardless of the number of keys.
FILTER_BITS = 19


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to fixed-width rows if `n_rows` is within the limit. Otherwise Spark shuffles them."""
    return broadcast(rows) if n_rows <= BROADCAST_ROWS else rows


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows whose integer join key is in `keys`, plus some false positives, without shuffling them.

    The keys are broadcast as a Bloom filter of bounded size. Too many keys saturate the filter so that most
    rows pass, which slows down the exact join that must follow but does not affect its correctness.
    """
    return _probe_bloom_filter(rows, keys, on, "left_semi")


def bloom_left_join(
    rows: DataFrame, right_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Perform a left join, shuffling only the rows that are likely to match.

    The right side is never broadcast, since the on-disk size of arrays is a poor estimate of their in-memory size.
    """
    joined_df = bloom_prefilter(rows, right_df, [key]).join(
        right_df.hint("merge"), key, "left"
    )
    return joined_df.unionByName(
        _probe_bloom_filter(rows, right_df, [key], "left_anti"),
        allowMissingColumns=True,
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Perform an anti join, shuffling only the rows that are likely to match. Rows with a null key are kept."""
    keys = keys.select(key).dropna()
    false_positives = bloom_prefilter(rows, keys, [key]).join(keys, key, "left_anti")
    return _probe_bloom_filter(rows, keys, [key], "left_anti").unionByName(
        false_positives
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Perform a semi join that avoids shuffling the matching rows. Rows with a null key are dropped.

    A key-only join identifies the false positives from `bloom_prefilter`, which are then removed.
    """
    candidates = bloom_prefilter(rows.where(col(key).isNotNull()), keys, [key])
    false_positive_keys = materialize(
        candidates.select(key).join(keys.select(key), key, "left_anti"), "stray-keys"
    )
    return bloom_anti_join(candidates, false_positive_keys, key)


def _probe_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    word_index, mask = _bloom_word_and_mask([col(name) for name in on])
    bloom = keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    word_index, mask = _bloom_word_and_mask([rows[name] for name in on])
    return rows.join(
        broadcast(bloom),
        (word_index == bloom["word"]) & (bloom["bits"].bitwiseAND(mask) == mask),
        how,
    )


def _bloom_word_and_mask(key: list[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its two bits within that word."""
    key_hash = xxhash64(*(column.cast("long") for column in key))
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    return shiftrightunsigned(key_hash, 64 - FILTER_BITS), first_bit.bitwiseOR(
        second_bit
    )
