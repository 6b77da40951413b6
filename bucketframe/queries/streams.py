"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketframe.functions.objects import object_summary_columns
from bucketframe.queries.saved_buckets import clone_saved_bucket
from bucketframe.sources.scratch import new_folder_path
from bucketframe.sources.tables import read_table, stream_table, table_path
from bucketframe.streaming.activity import BucketActivity
from bucketframe.streaming.bursts import FailureBursts
from bucketframe.streaming.manifest import LiveManifest
from bucketframe.streaming.overdue import OverdueCopies
from bucketframe.streaming.progress import RunProgress
from bucketframe.streaming.sync import ContinuousSync


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync incoming origin objects and return each key's outcome and destination object."""
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    sync = ContinuousSync(
        table_path(data_dir, "origin_objects"),
        dest,
        new_folder_path(spark, "continuous-sync"),
    )
    sync.start().awaitTermination()
    dest_objects = dest.scan(*object_summary_columns())
    return (
        sync.ledger()
        .join(dest_objects, "object_key", "left")
        .select("object_key", "outcome", "body_md5", "meta")
    )


def stream_live_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current objects in each bucket, derived only from change events."""
    manifest = LiveManifest(spark, new_folder_path(spark, "live-manifest"))
    manifest.start(stream_table(spark, data_dir, "object_events")).awaitTermination()
    return manifest.objects()


def stream_bucket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate writes, deletes and bytes written by hour, to size syncs and find low-traffic periods."""
    activity = BucketActivity(spark, new_folder_path(spark, "bucket-activity"))
    activity.start(stream_table(spark, data_dir, "object_events")).awaitTermination()
    return activity.hourly_totals()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed objects, still-failing objects and bytes transferred per run and action."""
    progress = RunProgress(spark, new_folder_path(spark, "run-progress"))
    progress.start(stream_table(spark, data_dir, "transfer_log")).awaitTermination()
    return progress.totals()


def stream_overdue_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each written object that was not copied to a destination within an hour."""
    overdue = OverdueCopies(spark, new_folder_path(spark, "overdue-copies"))
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("object_events", "transfer_log")
    )
    static_tables = (
        read_table(spark, data_dir, name) for name in ("job_runs", "sync_rules")
    )
    overdue.start(*streams, *static_tables).awaitTermination()
    return overdue.alerts()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more failed requests to a bucket, each within a minute of the previous one."""
    bursts = FailureBursts(spark, new_folder_path(spark, "failure-bursts"))
    transfer_log = stream_table(spark, data_dir, "transfer_log")
    runs = read_table(spark, data_dir, "job_runs")
    bursts.start(transfer_log, runs).awaitTermination()
    return bursts.bursts()
