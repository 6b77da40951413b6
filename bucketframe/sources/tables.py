"""Schemas and readers for the Parquet tables that describe a fleet of buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketframe.sources import paths

OBJECTS_SCHEMA = "object_key string, size_bytes long, body binary, user_metadata map<string,string>, modified_at timestamp"

SCHEMAS = {
    "origin_objects": OBJECTS_SCHEMA,
    "dest_objects": OBJECTS_SCHEMA,
    "test_objects": OBJECTS_SCHEMA,
    "key_requests": "request_id long, object_key string, requested_at timestamp",
    "listings": (
        "bucket_name string, object_key string, size_bytes long, content_md5 string, modified_at timestamp"
    ),
    "list_pages": (
        "listing_id long, bucket_name string, key_prefix string, marker string, next_marker string, "
        "http_status int, payload string, fetched_at timestamp"
    ),
    "object_events": (
        "event_id long, bucket_name string, object_key string, event_type string, size_bytes long, "
        "content_md5 string, event_time timestamp, published_at timestamp"
    ),
    "job_runs": (
        "run_id long, job_name string, bucket_name string, dest_bucket string, prefix_style string, "
        "dry_run boolean, delete_origin boolean, n_tasks int, launched_at timestamp, ended_at timestamp"
    ),
    "transfer_log": (
        "entry_id long, run_id long, object_key string, action_type string, status string, attempt int, "
        "size_bytes long, error_text string, started_at timestamp, duration_ms long"
    ),
    "origin_writes": (
        "write_id long, object_key string, size_bytes long, body binary, user_metadata map<string,string>, "
        "written_at timestamp"
    ),
    "sync_samples": (
        "sample_id long, sync_id long, origin_bucket string, dest_bucket string, n_tasks int, "
        "started_at timestamp, duration_ms long, n_copied long, n_server_errors long"
    ),
    "bucket_configs": (
        "bucket_name string, cloud string, cloud_region string, endpoint_url string, account_name string"
    ),
    "sync_rules": (
        "rule_id long, origin_bucket string, dest_bucket string, prefix_style string, delete_origin boolean"
    ),
    "fill_requests": (
        "fill_id long, bucket_name string, prefix_style string, object_count long, object_size long"
    ),
}

# A micro-batch reads whole files up to this many bytes, which bounds the input of any single task.
BYTES_PER_MICRO_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a directory of them."""
    return paths.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a streaming DataFrame."""
    if paths.is_file(spark, path):
        # The file source requires a directory or a glob pattern, so turn the file name into a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    # Raise maxFileAge: by default the source skips files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )
    return reader.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a table as a streaming DataFrame with its declared schema."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], bytes_per_batch
    )
