"""Reports that compare the origin and destination buckets by content and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketframe.operators import comparison
from bucketframe.sources.tables import read_table


def reconcile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key as present in only one bucket, different in size, content or metadata, or identical."""
    return comparison.reconcile(*_read_origin_and_dest(spark, data_dir))


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user metadata entries that were removed, added or changed between an object and its copy."""
    return comparison.metadata_drift(*_read_origin_and_dest(spark, data_dir))


def renamed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing objects that need no transfer because the destination has the same content under another key."""
    return comparison.renamed_objects(*_read_origin_and_dest(spark, data_dir))


def _read_origin_and_dest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "origin_objects"), read_table(
        spark, data_dir, "dest_objects"
    )
