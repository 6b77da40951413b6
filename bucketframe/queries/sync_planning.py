"""Queries that evaluate sync rules against saved listings without accessing any bucket."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, when

from bucketframe.operators import diff, inventory, keyspace, propagation
from bucketframe.operators.rules import validate_rules
from bucketframe.sources.bucketed_manifests import (
    save_bucketed_manifest,
    choose_shard_count,
)
from bucketframe.sources.scratch import new_folder_path, save_with_metrics
from bucketframe.sources.tables import read_table

log = logging.getLogger(__name__)


def validate_sync_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's first argument or endpoint error. Valid and invalid rules are saved in separate partitions."""
    rules = validate_rules(
        read_table(spark, data_dir, "sync_rules"),
        read_table(spark, data_dir, "bucket_configs"),
    )
    folder = new_folder_path(spark, "checked-rules")
    validation_status = when(isnull("problem"), "runnable").otherwise("refused")
    saved_rules, metrics = save_with_metrics(
        rules.withColumn("verdict", validation_status),
        folder,
        "verdict",
        n_refused=count("problem"),
    )
    log.info("refused %d sync rules; see %s", metrics["n_refused"], folder)
    return saved_rules.select("rule_id", "problem", "side")


def prefix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered two-character prefixes of every style used by a rule."""
    return keyspace.prefixes_in_use(read_table(spark, data_dir, "sync_rules"))


def missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, return the origin entries whose key is missing from the destination."""
    return diff.missing_objects_by_rule(*_read_listings_and_rules(spark, data_dir))


def missing_objects_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `missing_objects`, but use a bucketed manifest that later runs and other rules can reuse without a shuffle."""
    listings, rules = _read_listings_and_rules(spark, data_dir)
    entries = listings.select("bucket_name", "object_key", "size_bytes")
    manifest = save_bucketed_manifest(
        entries,
        new_folder_path(spark, "manifest"),
        choose_shard_count(spark, entries.count()),
    )
    return diff.missing_in_manifest_by_rule(manifest, rules)


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin, destination and missing counts for each rule."""
    return diff.sync_summary_by_rule(*_read_listings_and_rules(spark, data_dir))


def stale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, find keys listed in both buckets with different digests. A sync does not update these."""
    return diff.stale_copies(*_read_listings_and_rules(spark, data_dir))


def differing_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes whose keys differ between two synced buckets. Only these prefixes need to be listed."""
    listings, rules = _read_listings_and_rules(spark, data_dir)
    return diff.differing_prefixes(inventory.prefix_fingerprints(listings), rules)


def copy_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each rule's pending copies into contiguous key ranges of about 1 GiB for staged transfer."""
    return diff.copy_batches(*_read_listings_and_rules(spark, data_dir))


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 100 keys present on both sides of each sync for byte-by-byte comparison."""
    return diff.spot_check_sample(*_read_listings_and_rules(spark, data_dir))


def fan_in_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting content across syncs into the same bucket, where the first write would win."""
    return diff.fan_in_conflicts(*_read_listings_and_rules(spark, data_dir))


def chained_sync_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate all rules until convergence and return the objects each bucket receives in each round."""
    return propagation.simulate_sync_propagation(
        *_read_listings_and_rules(spark, data_dir)
    )


def _read_listings_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listings"), read_table(
        spark, data_dir, "sync_rules"
    )
