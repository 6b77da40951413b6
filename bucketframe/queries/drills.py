"""Failure and recovery scenarios that show how jobs behave when interrupted, denied writes or run in sequence.

A restarted job is given newly opened buckets, so it can rely only on persisted state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from bucketframe.functions.objects import object_summary_columns
from bucketframe.functions.payloads import payload
from bucketframe.functions.styles import key_prefix
from bucketframe.plans.fill import fill_bucket
from bucketframe.plans.ledger import COPY, DELETE, PUT, read_ledger
from bucketframe.plans.objects import write_objects
from bucketframe.plans.rehearsal import rehearse_migration
from bucketframe.plans.run import JobFailed, JobOptions, JobStopped, Report, stop_after
from bucketframe.plans.sync import sync_buckets
from bucketframe.queries.saved_buckets import (
    clone_saved_bucket,
    flag_bucket_keys,
    flag_ledger_keys,
    describe_remaining_objects,
    open_saved_bucket,
    join_on_object_key,
)
from bucketframe.sources.bucket import OK
from bucketframe.sources.scratch import new_folder_path
from bucketframe.sources.table_bucket import TableBucket
from bucketframe.sources.tables import read_table


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a sync halfway, rerun it, and return the destination's objects with the run that wrote each copy."""
    origin = open_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    first_ledger = _run_and_stop_halfway(
        spark, partial(sync_buckets, origin, dest), COPY
    )
    second_ledger = sync_buckets(_reopen_bucket(origin), _reopen_bucket(dest)).ledger
    copies_df = (
        flag_ledger_keys(first_ledger, COPY, OK, "copied")
        .withColumn("stored_by", lit(1))
        .union(
            flag_ledger_keys(second_ledger, COPY, OK, "copied").withColumn(
                "stored_by", lit(2)
            )
        )
    )
    dest_df = join_on_object_key(
        dest.scan(*object_summary_columns()), copies_df, how="left"
    )
    return dest_df.select(
        "object_key",
        isnotnull("copied").alias("copied"),
        "stored_by",
        "body_md5",
        "meta",
    )


def migrate_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a migration during its copies and again during its deletes, finish it, and return both buckets' objects."""
    origin = clone_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    for action in (COPY, DELETE):
        _run_and_stop_halfway(
            spark,
            partial(
                sync_buckets, _reopen_bucket(origin), _reopen_bucket(dest), delete=True
            ),
            action,
        )
    sync_buckets(_reopen_bucket(origin), _reopen_bucket(dest), delete=True)
    return describe_remaining_objects(origin, dest).drop("n_bytes")


def fill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fill of the test bucket halfway, rerun it, and return object counts per `numeric` prefix."""
    size, style = 260, "numeric"
    bucket = clone_saved_bucket(spark, data_dir, "test_objects")
    baseline = open_saved_bucket(spark, data_dir, "test_objects")
    n_objects = baseline.list(style=None).count()
    first_ledger = _run_and_stop_halfway(
        spark, partial(fill_bucket, bucket, size, n_objects), PUT, style
    )
    prefixes_df = (
        fill_bucket(_reopen_bucket(bucket), size, n_objects, JobOptions(style))
        .tables["plan"]
        .select("key_prefix")
    )

    is_intact = (col("body") == payload(lit(size))).alias("intact")
    objects_df = join_on_object_key(
        bucket.scan(is_intact),
        flag_bucket_keys(baseline, "old"),
        flag_ledger_keys(first_ledger, PUT, OK, "first"),
        how="left",
    )
    counts_df = objects_df.groupBy(key_prefix().alias("key_prefix")).agg(
        count("old").alias("n_before"),
        count("*").alias("n_after"),
        count_if(isnull("old") & col("intact")).alias("n_new_intact"),
        count("first").alias("n_first_run"),
    )
    return prefixes_df.join(counts_df, "key_prefix", "left").fillna(0)


def write_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a write of all origin objects after half its bytes, resume it, and return the destination's objects.

    `n_puts` is the number of times each key was written across both runs.
    """
    objects_df = read_table(spark, data_dir, "origin_objects")
    bucket = clone_saved_bucket(spark, data_dir, "dest_objects")
    try:
        report = write_objects(
            objects_df, bucket, JobOptions(waves=2, on_progress=stop_after(PUT))
        )
    except JobStopped as exc:
        report = write_objects(
            objects_df, _reopen_bucket(bucket), JobOptions(resume=exc.progress.folder)
        )
    put_counts_df = (
        report.ledger.where(col("status") == OK)
        .groupBy("object_key")
        .agg(count("*").alias("n_puts"))
    )
    dest_df = join_on_object_key(
        bucket.scan(*object_summary_columns()), put_counts_df, how="left"
    ).fillna(0, "n_puts")
    return dest_df.select("object_key", "n_puts", "n_bytes", "body_md5", "meta")


def migrate_with_failed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each in-scope object is after a migration to a bucket that rejects bodies over 512 bytes."""
    origin = clone_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects", max_object_bytes=512)
    try:
        report = sync_buckets(origin, dest, delete=True)
    except JobFailed as exc:
        report = exc.report
    origin_keys = (
        report.tables["listing"].where("origin IS NOT NULL").select("object_key")
    )
    copies_df = report.ledger.where(col("action_type") == COPY)
    return join_on_object_key(
        origin_keys,
        copies_df,
        flag_bucket_keys(origin, "in_origin"),
        flag_bucket_keys(dest, "in_dest"),
        how="left",
    ).select(
        "object_key",
        coalesce("status", lit("not_needed")).alias("copy_status"),
        "error_text",
        isnotnull("in_origin").alias("in_origin"),
        isnotnull("in_dest").alias("in_dest"),
    )


def fill_sync_verify_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inventory of both buckets as the test bucket is filled, synced to a new bucket and emptied."""
    origin = clone_saved_bucket(spark, data_dir, "test_objects")
    dest = _create_empty_bucket(spark)
    return rehearse_migration(
        origin, dest, size=64, count=origin.list(style=None).count(), fill_style="hex"
    )


def _create_empty_bucket(spark: SparkSession) -> TableBucket:
    return TableBucket.create(spark, new_folder_path(spark, "bucket"))


def _reopen_bucket(bucket: TableBucket) -> TableBucket:
    return TableBucket(bucket.spark, bucket.location)


def _run_and_stop_halfway(
    spark: SparkSession,
    job: Callable[[JobOptions], Report],
    action: str,
    style: str = "all",
) -> DataFrame:
    """Run a job in two batches (`waves=2`), stop it after the first batch of `action`, and return its ledger."""
    try:
        return job(JobOptions(style, waves=2, on_progress=stop_after(action))).ledger
    except JobStopped as exc:
        return read_ledger(spark, exc.progress.folder)
