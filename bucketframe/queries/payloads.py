"""Queries that plan, generate and audit checksummed test objects."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5

from bucketframe.functions.objects import body_length, object_summary_columns
from bucketframe.functions.payloads import CHECKSUM_BYTES, stored_checksum
from bucketframe.operators import fill
from bucketframe.operators.listings import distinct_keys
from bucketframe.operators.skew import skew_safe_join
from bucketframe.plans.audit import audit_bucket
from bucketframe.plans.fill import fill_like
from bucketframe.plans.run import JobOptions
from bucketframe.queries.saved_buckets import open_saved_bucket
from bucketframe.sources.scratch import (
    materialize,
    new_folder_path,
    report_metrics,
    save_with_metrics,
)
from bucketframe.sources.table_bucket import TableBucket
from bucketframe.sources.tables import read_table

log = logging.getLogger(__name__)

# Use a small part size because the saved objects are small.
PART_BYTES = 256


def fill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many objects each saved fill request still needs to create per prefix.

    Invalid requests are skipped and saved with their error reason.
    """
    requests = read_table(spark, data_dir, "fill_requests").withColumn(
        "problem", fill.fill_request_error()
    )
    folder = new_folder_path(spark, "skipped-fills")
    _, metrics = save_with_metrics(
        requests.where("problem IS NOT NULL"), folder, n_skipped=count("*")
    )
    log.info(
        "skipped %d fill requests; the reasons are in %s", metrics["n_skipped"], folder
    )

    valid_requests = requests.where("problem IS NULL")
    listings = skew_safe_join(
        read_table(spark, data_dir, "listings"),
        valid_requests,
        ["bucket_name"],
        "left_semi",
    )
    plan = fill.fill_plan(
        valid_requests, fill.summarize_prefix_keys(distinct_keys(listings))
    )
    return plan.select("fill_id", "key_prefix", "quota", "n_existing", "to_create")


def generate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate new keys for a `hex` fill of each listed bucket, using its current key count as the target."""
    prefix_stats = materialize(
        fill.summarize_prefix_keys(
            distinct_keys(read_table(spark, data_dir, "listings"))
        ),
        "prefixes",
    )
    requests = prefix_stats.groupBy("bucket_name").agg(
        F.sum("n_existing").alias("object_count")
    )
    plan = fill.fill_plan(requests.withColumn("prefix_style", lit("hex")), prefix_stats)
    return fill.generate_keys(plan).select(
        "bucket_name", "key_prefix", "ordinal", "object_key"
    )


def generate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic payloads with the origin's keys and sizes, to test a transfer without real data.

    Sizes too small to hold a checksum are rejected, and the rejected count is reported.
    """
    sizes = read_table(spark, data_dir, "origin_objects").select(
        "object_key", "size_bytes"
    )
    n_rejected = sizes.where(col("size_bytes") < CHECKSUM_BYTES).count()
    report_metrics(spark, "payload-sizes", {"n_rejected": n_rejected})
    return fill.generate_payloads(sizes).select(
        "object_key",
        body_length().alias("n_bytes"),
        md5("body").alias("body_md5"),
        stored_checksum("body").alias("crc"),
    )


def verify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each test object against the checksum in its last four bytes."""
    return fill.verify_payloads(read_table(spark, data_dir, "test_objects"))


def generate_payloads_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write test objects with the origin's keys and sizes to a new bucket in parts, then read them back."""
    bucket = TableBucket.create(spark, new_folder_path(spark, "bucket"))
    report = fill_like(
        read_table(spark, data_dir, "origin_objects"), bucket, part_bytes=PART_BYTES
    )
    part_counts = (
        report.tables["parts"].groupBy("object_key").agg(count("*").alias("n_parts"))
    )
    created_objects = bucket.scan(
        *object_summary_columns(), stored_checksum("body").alias("crc")
    ).drop("meta")
    return created_objects.join(part_counts, "object_key")


def verify_payloads_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `verify_payloads`, but combine the checksums of byte ranges, as required for very large objects."""
    report = audit_bucket(
        open_saved_bucket(spark, data_dir, "test_objects"),
        JobOptions(style=None),
        part_bytes=PART_BYTES,
    )
    return report.tables["checksums"].drop("error_text")


def diagnose_payload_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how and where each corrupt test object differs from the expected pattern."""
    return fill.diagnose_corruption(read_table(spark, data_dir, "test_objects"))
