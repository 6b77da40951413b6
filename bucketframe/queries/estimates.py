"""Approximate queries based on sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketframe.operators import estimates
from bucketframe.operators.key_filters import (
    save_bloom_filters,
    find_definitely_missing_keys,
)
from bucketframe.sources.scratch import new_folder_path
from bucketframe.sources.tables import read_table


def approx_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key and content counts per bucket and overall, to within a few percent."""
    return estimates.estimate_object_counts(read_table(spark, data_dir, "listings"))


def approx_bucket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap of each bucket pair to detect replicas and replica drift."""
    return estimates.estimate_bucket_overlap(read_table(spark, data_dir, "listings"))


def approx_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boundary keys that split each bucket into 16 ranges of similar count, regardless of prefix skew."""
    return estimates.estimate_key_ranges(read_table(spark, data_dir, "listings"))


def approx_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rule's missing keys using saved Bloom filters of the destinations.

    Every returned key is missing, but Bloom filter false positives may hide a few missing keys.
    """
    listings = read_table(spark, data_dir, "listings")
    rules = read_table(spark, data_dir, "sync_rules")
    return find_definitely_missing_keys(
        listings,
        rules,
        save_bloom_filters(listings, rules, new_folder_path(spark, "key-filters")),
    )


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail request latency per bucket and action."""
    return estimates.estimate_request_latency(
        read_table(spark, data_dir, "transfer_log"),
        read_table(spark, data_dir, "job_runs"),
    )


def approx_hot_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes that receive roughly 1% or more of all change events, where a sync may lag."""
    return estimates.estimate_hot_prefixes(read_table(spark, data_dir, "object_events"))
