"""Queries that run bucket jobs on the saved buckets and read the results back from those buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    size,
    when,
)

from bucketframe.functions.objects import normalize_metadata, object_summary_columns
from bucketframe.functions.styles import key_prefix
from bucketframe.operators.inventory import style_coverage
from bucketframe.operators.parts import Splitting
from bucketframe.operators.skew import skew_safe_join
from bucketframe.plans import empty, export, fill, listing, objects, parts, sync
from bucketframe.plans.ledger import COPY, DELETE, PART, PUT, read_latest_attempts
from bucketframe.plans.run import JobOptions
from bucketframe.plans.write_log import WriteLogSync
from bucketframe.queries.saved_buckets import (
    clone_saved_bucket,
    flag_bucket_keys,
    flag_ledger_keys,
    describe_remaining_objects,
    open_saved_bucket,
    join_on_object_key,
)
from bucketframe.sources.bucket import CONFLICT, FAILED, OK, Bucket
from bucketframe.sources.catalog import open_folder_bucket
from bucketframe.sources.scratch import new_folder_path
from bucketframe.sources.tables import read_table

SAVED_BUCKETS = ("origin_objects", "dest_objects", "test_objects")


def _body_md5(name: str = "body_md5") -> Column:
    return md5("body").alias(name)


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key and size of every object in the saved buckets, across all prefixes, without reading bodies."""
    listings = (
        open_saved_bucket(spark, data_dir, table)
        .list(style=None)
        .select(lit(table).alias("bucket_name"), "*")
        for table in SAVED_BUCKETS
    )
    return reduce(DataFrame.union, listings).drop("version")


def list_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the origin objects covered by the default prefix style and return the saved manifest."""
    return listing.list_bucket(
        open_saved_bucket(spark, data_dir, "origin_objects")
    ).tables["manifest"]


def listing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key counts per prefix from the progress reports written while the origin is being listed."""
    return listing.list_with_progress(
        open_saved_bucket(spark, data_dir, "origin_objects")
    ).tables["progress"]


def list_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the origin objects that each prefix style covers and skips."""
    return style_coverage(
        open_saved_bucket(spark, data_dir, "origin_objects").list(style=None)
    )


def sync_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy missing objects to the destination and return its contents, flagging the copied objects."""
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = sync.sync_buckets(
        open_saved_bucket(spark, data_dir, "origin_objects"), dest
    )
    dest_objects = join_on_object_key(
        dest.scan(*object_summary_columns()),
        flag_ledger_keys(report.ledger, COPY, OK, "copied"),
        how="left",
    )
    return dest_objects.select(
        "object_key", isnotnull("copied").alias("copied"), "n_bytes", "body_md5", "meta"
    )


def sync_buckets_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a migration and return the planned copies, with each bucket's in-scope object count afterwards."""
    origin = clone_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = sync.sync_buckets(
        origin, dest, JobOptions(dry_run=True), delete=True, verbose=True
    )
    counts = {"n_origin": origin.list().count(), "n_dest": dest.list().count()}
    return report.ledger.drop("error_text").withColumns(
        {name: lit(n).cast("long") for name, n in counts.items()}
    )


def migrate_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a migration and return the outcome for each key in either bucket, with the final MD5 on each side."""
    origin = clone_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = sync.sync_buckets(origin, dest, delete=True)
    action = col("action_type")
    status = col("status")
    outcomes = report.ledger.groupBy("object_key").agg(
        when(bool_or(status == CONFLICT), "conflict")
        .when(bool_or(action == COPY), "moved")
        .otherwise("already_there")
        .alias("outcome")
    )
    default_outcome = when(isnull("origin_md5"), "dest_only").otherwise("out_of_scope")
    joined = join_on_object_key(
        outcomes, origin.scan(_body_md5("origin_md5")), dest.scan(_body_md5("dest_md5"))
    )
    return joined.withColumn("outcome", coalesce("outcome", default_outcome))


def migrate_bucket_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both buckets' objects after a migration that deletes on a key match without comparing contents."""
    origin = clone_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    sync.sync_buckets(origin, dest, delete=True, verify="key")
    return describe_remaining_objects(origin, dest)


def sync_from_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync, then daily incremental syncs from the write log, and return each day's change per written key."""
    origin = open_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    log_sync = WriteLogSync(origin, dest, new_folder_path(spark, "write-log-sync"))
    log_sync.catch_up(read_table(spark, data_dir, "origin_writes"))
    daily_changes = log_sync.ledger().where("pass_date IS NOT NULL")
    return daily_changes.select(
        "pass_date", "object_key", "write_id", "n_writes", "change", "body_md5", "meta"
    )


def copy_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy missing objects in 256-byte parts and return each part joined to its completed object."""
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = parts.copy_in_parts(
        open_saved_bucket(spark, data_dir, "origin_objects"), dest, part_bytes=256
    )
    uploaded_parts = report.tables["parts"].withColumnRenamed("size_bytes", "n_bytes")
    completed_parts = skew_safe_join(
        uploaded_parts,
        dest.scan(*object_summary_columns()).drop("n_bytes"),
        ["object_key"],
    )
    return completed_parts.select(
        "object_key", "part_no", "first_byte", "n_bytes", "part_md5", "body_md5", "meta"
    )


def mirror_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the origin to the destination and return the change for each destination key."""
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = sync.mirror_bucket(
        open_saved_bucket(spark, data_dir, "origin_objects"), dest
    )
    return _summarize_mirror_changes(
        open_saved_bucket(spark, data_dir, "dest_objects"), report.ledger, dest
    )


def mirror_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror only the requested keys, without a listing, and return the change for each destination key."""
    origin = open_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = sync.mirror_keys(read_table(spark, data_dir, "key_requests"), origin, dest)
    return _summarize_mirror_changes(
        open_saved_bucket(spark, data_dir, "dest_objects"), report.ledger, dest
    )


def _summarize_mirror_changes(
    dest_before: Bucket, ledger: DataFrame, dest: Bucket
) -> DataFrame:
    dest_objects = dest.scan(_body_md5(), size(normalize_metadata()).alias("n_meta"))
    change = (
        when(col("action_type") == DELETE, "deleted")
        .when(isnull("action_type"), "untouched")
        .when(col("held"), "replaced")
        .otherwise("copied")
    )
    joined = join_on_object_key(
        flag_bucket_keys(dest_before, "held"), ledger, dest_objects
    )
    return joined.select("object_key", change.alias("change"), "body_md5", "n_meta")


def mirror_large_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the origin, comparing and copying objects over 256 bytes in parts.

    Return each destination object with a `copied` flag and its part count.
    """
    origin = open_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = sync.mirror_bucket(
        origin, dest, JobOptions(split=Splitting(over_bytes=256, part_bytes=256))
    )
    action = col("action_type")
    attempts_by_key = read_latest_attempts(spark, report.folder).groupBy("object_key")
    attempts_by_key = attempts_by_key.agg(
        bool_or(action == COPY).alias("copied"),
        count_if(action == PART).alias("n_parts"),
    )
    return join_on_object_key(
        dest.scan(*object_summary_columns()), attempts_by_key, how="left"
    ).fillna({"copied": False, "n_parts": 0})


def empty_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the origin and return whether each object was deleted or kept, with the MD5 of any remaining body."""
    bucket = clone_saved_bucket(spark, data_dir, "origin_objects")
    report = empty.empty_bucket(bucket)
    joined = join_on_object_key(
        flag_ledger_keys(report.ledger, DELETE, OK, "deleted"), bucket.scan(_body_md5())
    )
    return joined.select(
        "object_key",
        when(col("deleted"), "deleted").otherwise("kept").alias("status"),
        "body_md5",
    )


def empty_bucket_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that emptying the test bucket with the `HEX` prefix style would delete."""
    bucket = clone_saved_bucket(spark, data_dir, "test_objects")
    report = empty.empty_bucket(bucket, JobOptions(style="HEX", dry_run=True))
    planned_deletes = join_on_object_key(
        report.ledger.drop("error_text"),
        flag_bucket_keys(bucket, "still_there"),
        how="left",
    )
    return planned_deletes.withColumn("still_there", isnotnull("still_there"))


def fill_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the test bucket with 1 KiB objects to twice its object count and summarize each `hex` prefix."""
    bucket = clone_saved_bucket(spark, data_dir, "test_objects")
    report = fill.fill_bucket(
        bucket, 1024, 2 * bucket.list(style=None).count(), JobOptions(style="hex")
    )
    created_md5 = when(col("created"), col("body_md5"))
    bucket_objects = join_on_object_key(
        bucket.scan(_body_md5()),
        flag_ledger_keys(report.ledger, PUT, OK, "created"),
        how="left",
    )
    prefix_stats = bucket_objects.groupBy(key_prefix().alias("key_prefix")).agg(
        count("created").alias("n_created"),
        count("*").alias("n_after"),
        when(F.min(created_md5) == F.max(created_md5), F.min(created_md5)).alias(
            "created_md5"
        ),
    )
    plan = report.tables["plan"].select(
        "key_prefix", "quota", col("n_existing").alias("n_before")
    )
    return plan.join(prefix_stats, "key_prefix", "left").fillna(
        0, ["n_created", "n_after"]
    )


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each requested key from the origin and return its object summary and request count."""
    requests = read_table(spark, data_dir, "key_requests").where(
        "object_key IS NOT NULL"
    )
    fetched = objects.read_objects(
        requests, open_saved_bucket(spark, data_dir, "origin_objects")
    )
    found = fetched.where("error_text IS NULL").select(
        "object_key", *object_summary_columns()
    )
    joined = join_on_object_key(
        requests.groupBy("object_key").agg(count("*").alias("n_requests")),
        found,
        how="left",
    )
    return joined.select(
        "object_key",
        "n_requests",
        isnotnull("n_bytes").alias("found"),
        "n_bytes",
        "body_md5",
        "meta",
    )


def write_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every origin object to the destination and return its contents with the change for each key."""
    bucket = clone_saved_bucket(spark, data_dir, "dest_objects")
    existing_keys = flag_bucket_keys(
        open_saved_bucket(spark, data_dir, "dest_objects"), "held"
    )
    report = objects.write_objects(
        read_table(spark, data_dir, "origin_objects"), bucket
    )
    written_keys = flag_ledger_keys(report.ledger, PUT, OK, "written")
    change = (
        when(isnull("written"), "untouched")
        .when(col("held"), "overwritten")
        .otherwise("created")
    )
    joined = join_on_object_key(
        bucket.scan(*object_summary_columns()), written_keys, existing_keys, how="left"
    )
    return joined.select(
        "object_key", change.alias("change"), "n_bytes", "body_md5", "meta"
    )


def copy_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the requested keys and return each key's status and resulting destination object."""
    origin = open_saved_bucket(spark, data_dir, "origin_objects")
    dest = clone_saved_bucket(spark, data_dir, "dest_objects")
    report = objects.copy_objects(
        read_table(spark, data_dir, "key_requests"), origin, dest
    )
    return join_on_object_key(
        report.ledger.select("object_key", "status"),
        dest.scan(*object_summary_columns()),
        how="left",
    )


def delete_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested keys from the destination and return the outcome for each requested or existing key."""
    bucket = clone_saved_bucket(spark, data_dir, "dest_objects")
    existing_keys = flag_bucket_keys(
        open_saved_bucket(spark, data_dir, "dest_objects"), "held"
    )
    report = objects.delete_objects(read_table(spark, data_dir, "key_requests"), bucket)
    outcome = (
        when(isnull("requested"), "kept")
        .when(col("held"), "deleted")
        .otherwise("absent")
    )
    joined = join_on_object_key(
        existing_keys,
        flag_ledger_keys(report.ledger, DELETE, OK, "requested"),
        bucket.scan(_body_md5()),
    )
    return joined.select("object_key", outcome.alias("outcome"), "body_md5")


def export_bucket_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the origin to a directory tree and return each object's file summary, or why its key was rejected."""
    folder_bucket = open_folder_bucket(
        spark, new_folder_path(spark, "export"), create=True
    )
    report = export.export_bucket(
        open_saved_bucket(spark, data_dir, "origin_objects"), folder_bucket
    )
    status = when(col("status") == FAILED, col("error_text")).otherwise(OK)
    files = folder_bucket.scan(*object_summary_columns()).drop("meta")
    return join_on_object_key(
        report.ledger.select("object_key", status.alias("status")), files
    )
