"""Helpers for opening saved object tables as buckets and inspecting them after a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bucketframe.functions.objects import object_summary_columns
from bucketframe.sources.bucket import Bucket
from bucketframe.sources.scratch import new_folder_path
from bucketframe.sources.table_bucket import TableBucket
from bucketframe.sources.tables import table_path


def open_saved_bucket(spark: SparkSession, data_dir: str, table: str) -> TableBucket:
    """Open a saved object table as a read-only bucket."""
    return TableBucket(spark, table_path(data_dir, table))


def clone_saved_bucket(
    spark: SparkSession, data_dir: str, table: str, max_object_bytes: int | None = None
) -> TableBucket:
    """Create a bucket in the shared folder, seeded with the objects of a saved table."""
    return TableBucket.create(
        spark,
        new_folder_path(spark, table),
        table_path(data_dir, table),
        max_object_bytes,
    )


def flag_ledger_keys(
    ledger: DataFrame, action: str, status: str, flag_col: str
) -> DataFrame:
    """Return the ledger keys with the given action and status, with `flag_col` set to true."""
    entries = ledger.where((col("action_type") == action) & (col("status") == status))
    return entries.select("object_key", lit(True).alias(flag_col))


def flag_bucket_keys(bucket: Bucket, flag_col: str) -> DataFrame:
    """Return all keys in the bucket, with `flag_col` set to true."""
    return bucket.list(style=None).select("object_key", lit(True).alias(flag_col))


def join_on_object_key(*dfs: DataFrame, how: str = "full") -> DataFrame:
    """Join DataFrames on `object_key`. Each input must have one row per key."""
    return reduce(lambda left, right: left.join(right, "object_key", how), dfs)


def describe_remaining_objects(origin: Bucket, dest: Bucket) -> DataFrame:
    """Summarize every object in both buckets, with a `side` column identifying its bucket."""
    origin_objects, dest_objects = (
        bucket.scan(*object_summary_columns()).select(lit(side).alias("side"), "*")
        for side, bucket in (("origin", origin), ("dest", dest))
    )
    return origin_objects.union(dest_objects)
