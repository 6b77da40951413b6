"""Inventory reports built from saved bucket listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketframe.operators import inventory, keyspace, shards
from bucketframe.sources.tables import read_table

_ENTRY_COLUMNS = ["bucket_name", "object_key", "size_bytes"]


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose key starts with the literal prefix `_t`, such as temporary folders."""
    return keyspace.filter_prefix(read_table(spark, data_dir, "listings"), "_t").select(
        *_ENTRY_COLUMNS
    )


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries covered by the `nonnumeric` prefix style."""
    return keyspace.filter_scope(
        read_table(spark, data_dir, "listings"), "nonnumeric"
    ).select(*_ENTRY_COLUMNS)


def out_of_scope_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects that no prefix style covers, which a sync or purge would therefore skip."""
    return keyspace.out_of_scope_keys(read_table(spark, data_dir, "listings"))


def count_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, objects and bytes for each listed or configured bucket."""
    return inventory.count_objects(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "bucket_configs"),
    )


def prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per bucket for each of the default style's 4,900 prefixes, including empty ones."""
    return inventory.prefix_counts(read_table(spark, data_dir, "listings"))


def prefix_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's five largest prefixes, which cause stragglers in jobs with one task per prefix."""
    return inventory.prefix_skew(read_table(spark, data_dir, "listings"))


def narrowest_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bucket, find the style with the fewest prefixes that covers every object the default style does."""
    return inventory.narrowest_style(read_table(spark, data_dir, "listings"))


def adaptive_prefix_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard each bucket into variable-length prefixes holding at most 1/500 of its keys or ten keys each."""
    return shards.adaptive_prefix_shards(read_table(spark, data_dir, "listings"))


def prefix_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per prefix so remote sites can detect differences without exchanging listings."""
    return inventory.prefix_fingerprints(read_table(spark, data_dir, "listings"))


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects and bytes under each folder, to help prioritize migrations and purges."""
    return inventory.folder_usage(read_table(spark, data_dir, "listings"))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would collide in a store that normalizes case, Unicode forms or folder paths."""
    return inventory.key_collisions(read_table(spark, data_dir, "listings"))


def sole_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bucket's unreplicated objects and bytes, which would be lost if it were emptied."""
    return inventory.sole_copies(read_table(spark, data_dir, "listings"))
