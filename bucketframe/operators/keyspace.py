"""Prefix tables, and filters that select keys by prefix or prefix style."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substring

from bucketframe.functions.keys import skip_reason
from bucketframe.functions.styles import (
    DEFAULT_STYLE,
    PREFIX_LENGTH,
    get_alphabet,
    is_in_scope,
    prefix_from_id,
    count_prefixes,
    style_alphabet,
    normalize_style_name,
)


def prefix_table(
    spark: SparkSession, style: str = DEFAULT_STYLE, length: int = PREFIX_LENGTH
) -> DataFrame:
    """Return `prefix_id` and `key_prefix` for every string of the given length over the style's alphabet."""
    prefix_ids = spark.range(count_prefixes(style, length)).withColumnRenamed(
        "id", "prefix_id"
    )
    return prefix_ids.withColumn(
        "key_prefix", prefix_from_id(lit(get_alphabet(style)), col("prefix_id"), length)
    )


def with_prefixes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per prefix over its `alphabet`, adding `prefix_id` and `key_prefix`."""
    alphabet_size = F.length("alphabet").cast("long")
    exploded = df.withColumn(
        "prefix_id", explode(sequence(lit(0), alphabet_size * alphabet_size - 1))
    )
    return exploded.withColumn(
        "key_prefix", prefix_from_id(col("alphabet"), col("prefix_id"))
    )


def prefixes_in_use(saved_jobs: DataFrame) -> DataFrame:
    """Return the prefixes of every known style that appears in `prefix_style`."""
    styles = saved_jobs.select(
        normalize_style_name("prefix_style").alias("prefix_style")
    ).distinct()
    known_styles = styles.withColumn("alphabet", style_alphabet("prefix_style")).where(
        "alphabet IS NOT NULL"
    )
    return with_prefixes(known_styles).select("prefix_style", "key_prefix", "prefix_id")


def filter_prefix(entries: DataFrame, prefix: str) -> DataFrame:
    """Return entries whose key starts with the literal prefix. The filter is pushed down to the Parquet scan."""
    return entries.where(col("object_key").startswith(prefix))


def filter_scope(
    entries: DataFrame,
    style: str | None = DEFAULT_STYLE,
    length: int = PREFIX_LENGTH,
    invert: bool = False,
) -> DataFrame:
    """Return the entries in scope for a style or, with `invert`, those out of scope."""
    if style is not None:
        count_prefixes(style, length)
    in_scope = is_in_scope(style, length=length)
    return entries.where(~in_scope if invert else in_scope)


def out_of_scope_keys(listings: DataFrame) -> DataFrame:
    """Return the distinct keys that are out of scope even for the widest style, each with a `reason`."""
    skipped = (
        filter_scope(listings, invert=True)
        .select("bucket_name", "object_key")
        .distinct()
    )
    return skipped.withColumn("reason", skip_reason("object_key"))


def filter_by_first_char(manifest: DataFrame, first_chars: str) -> DataFrame:
    """Return rows whose key starts with one of `first_chars`, or all rows if it is empty."""
    if not first_chars:
        return manifest
    # The range predicate enables data skipping on tables sorted by key.
    in_range = (col("object_key") >= min(first_chars)) & (
        col("object_key") < chr(ord(max(first_chars)) + 1)
    )
    return manifest.where(in_range & substring("object_key", 1, 1).isin(*first_chars))
