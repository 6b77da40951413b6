"""Plan a fill, generate its keys and payloads, and verify the result.

A fill assigns the same quota to every prefix of a style: the requested count divided by the number of
prefixes, rounded up. Any object under a prefix counts towards its quota, and surplus objects are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
)

from bucketframe.functions import payloads
from bucketframe.functions.keys import deterministic_uuid
from bucketframe.functions.numbers import ceil_div
from bucketframe.functions.objects import body_length
from bucketframe.functions.styles import key_prefix, style_alphabet
from bucketframe.operators.keyspace import with_prefixes
from bucketframe.operators.skew import explode_range


def fill_request_error() -> Column:
    """Return the validation error for a saved fill request, or null if it is valid."""
    return (
        when(style_alphabet("prefix_style").isNull(), "unknown_style")
        .when(isnull("object_count"), "no_count")
        .when(isnull("object_size"), "no_size")
        .when(col("object_size") < payloads.CHECKSUM_BYTES, "size_too_small")
    )


def summarize_prefix_keys(keys: DataFrame) -> DataFrame:
    """Aggregate distinct keys into a count (`n_existing`) and a hash (`key_set`) per bucket and prefix."""
    return keys.groupBy("bucket_name", key_prefix().alias("key_prefix")).agg(
        count("*").alias("n_existing"), bit_xor(xxhash64("object_key")).alias("key_set")
    )


def fill_plan(requests: DataFrame, prefix_summaries: DataFrame) -> DataFrame:
    """Expand each request to one row per prefix of its style, with `quota`, `n_existing` and `to_create`.

    `requests` must have `bucket_name`, `prefix_style` and `object_count` columns.
    `prefix_summaries` is the output of `summarize_prefix_keys`.
    """
    alphabet_size = F.length("alphabet")
    quotas = requests.withColumn("alphabet", style_alphabet("prefix_style")).withColumn(
        "quota",
        ceil_div(greatest("object_count", lit(0)), alphabet_size * alphabet_size),
    )
    return (
        with_prefixes(quotas)
        .join(prefix_summaries, ["bucket_name", "key_prefix"], "left")
        .fillna(0, ["n_existing", "key_set"])
        .withColumn("to_create", greatest(col("quota") - col("n_existing"), lit(0)))
        .drop("alphabet")
    )


def generate_keys(
    plan: DataFrame, seed: str = "", num_partitions: int | None = None
) -> DataFrame:
    """Generate one row per object that a fill plan still needs, with its `ordinal` and new `object_key`.

    Each key is its prefix followed by a UUID derived from the ordinal and the existing keys. Retries
    are therefore idempotent and cannot overfill a prefix, while a later fill sees different existing
    keys and generates new ones.
    """
    new_objects = explode_range(
        plan, col("n_existing") + 1, col("quota"), "ordinal", num_partitions
    )
    suffix = deterministic_uuid(
        lit(seed), "bucket_name", "key_prefix", "key_set", "ordinal"
    )
    return new_objects.withColumn("object_key", concat("key_prefix", suffix))


def generate_payloads(keys: DataFrame) -> DataFrame:
    """Add a test payload of `size_bytes` as `body`, dropping rows whose size cannot hold a checksum."""
    size = col("size_bytes")
    return keys.where(size >= payloads.CHECKSUM_BYTES).withColumn(
        "body", payloads.payload(size)
    )


def verify_payloads(objects: DataFrame) -> DataFrame:
    """Return each object's stored and actual checksums, and whether they match (`valid`)."""
    checksums = objects.select(
        "object_key",
        payloads.stored_checksum("body").alias("stored_crc"),
        payloads.compute_checksum("body").alias("actual_crc"),
    )
    return checksums.withColumn(
        "valid", coalesce(col("stored_crc") == col("actual_crc"), lit(False))
    )


def diagnose_corruption(objects: DataFrame) -> DataFrame:
    """Report how and where each body differs from the expected test payload of the same length.

    `damage` is `too_short` (cannot hold a checksum), `foreign` (valid checksum, but not a test payload),
    `truncated` (cut off within the byte pattern), `trailer` (only the checksum differs) or `data`.
    Matching bodies are filtered out in the JVM; only mismatches are sent to Python for a byte comparison.
    """
    length = body_length()
    expected = when(length >= payloads.CHECKSUM_BYTES, payloads.payload(length))
    mismatches = objects.where(~equal_null("body", expected)).select(
        "object_key",
        "body",
        payloads.byte_differences("body", expected).alias("differences"),
    )
    corruption_type = (
        when(length < payloads.CHECKSUM_BYTES, "too_short")
        .when(payloads.has_valid_checksum("body"), "foreign")
        .when(col("body") == payloads.generate_byte_ramp(length), "truncated")
        .when(
            col("differences.first_offset") >= length - payloads.CHECKSUM_BYTES,
            "trailer",
        )
        .otherwise("data")
    )
    return mismatches.select(
        "object_key",
        corruption_type.alias("damage"),
        col("differences.first_offset").alias("first_bad_offset"),
        col("differences.n_bytes").alias("n_bad_bytes"),
    )
