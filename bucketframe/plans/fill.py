"""Fill a bucket with test objects."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from bucketframe.functions.payloads import CHECKSUM_BYTES
from bucketframe.operators.chunked_payloads import (
    generate_parts,
    compute_payload_checksums,
)
from bucketframe.operators.fill import (
    fill_plan,
    generate_keys,
    generate_payloads,
    summarize_prefix_keys,
)
from bucketframe.operators.listings import max_size_or_zero
from bucketframe.operators.parts import DEFAULT_PART_BYTES, MAX_PART_BYTES, PartLayout
from bucketframe.operators.skew import skew_safe_join
from bucketframe.plans.ledger import PUT
from bucketframe.plans.run import JobOptions, Report, Run, Workload
from bucketframe.plans.uploads import upload_multipart
from bucketframe.sources.bucket import OK, Bucket

CREATED_COUNTER = f"{PUT}_{OK}"


def fill_bucket(
    bucket: Bucket,
    size: int,
    count: int,
    options: JobOptions = JobOptions(),
    *,
    seed: str = "",
    part_bytes: int = DEFAULT_PART_BYTES,
) -> Report:
    """Add checksummed objects of `size` bytes until every prefix has its share of `count`.

    The per-prefix target is rounded up, so a count of 1,000 creates 4,900 objects with the default style.
    Rerunning the job creates only the missing objects. The per-prefix plan is saved as the table
    `plan` in the run folder. Objects larger than `part_bytes` are generated and uploaded in parts, so
    they can far exceed a task's memory. Raises `JobFailed` if any object could not be written.
    """
    layout = bucket.layout_for(part_bytes)
    if size is None or not CHECKSUM_BYTES <= size <= layout.max_parts * MAX_PART_BYTES:
        raise ValueError(
            f"size must be from {CHECKSUM_BYTES} to {layout.max_parts * MAX_PART_BYTES} bytes, not {size}"
        )
    if count is None or options.style is None:
        raise ValueError("a fill needs a count and a prefix style")
    bucket.check(write=not options.dry_run)
    run = Run(
        "fill",
        options,
        bucket,
        size=size,
        count=count,
        seed=seed,
        part_bytes=part_bytes,
    )

    bucket_name = lit(bucket.location)
    request_df = bucket.spark.range(1).select(
        bucket_name.alias("bucket_name"),
        lit(options.style).alias("prefix_style"),
        lit(count).cast("long").alias("object_count"),
        lit(size).cast("long").alias("size_bytes"),
    )

    def build_plan() -> DataFrame:
        listing_df = bucket.list(options.style, options.tasks)
        return fill_plan(
            request_df,
            summarize_prefix_keys(listing_df.withColumn("bucket_name", bucket_name)),
        )

    def create_objects(keys_df: DataFrame, tasks: int) -> DataFrame:
        # Generate payloads after the last shuffle, in the same tasks that upload them.
        return bucket.put(generate_payloads(keys_df.repartition(tasks, "object_key")))

    plan_df = run.snapshot_once(
        "plan", build_plan, n_existing=F.sum("n_existing"), n_new=F.sum("to_create")
    )
    n_new = run.counts["n_new"]
    workload = Workload(
        generate_keys(plan_df, seed, run.tasks_for(n_new)).select(
            "object_key", "size_bytes"
        ),
        n_new,
        n_new * size,
    )
    if size <= part_bytes or options.dry_run:
        run.apply(PUT, workload, create_objects)
    else:
        _create_in_parts(run, bucket, workload, layout)
    run.raise_on_failures(CREATED_COUNTER)
    return run.finish(CREATED_COUNTER)


def fill_like(
    manifest: DataFrame,
    bucket: Bucket,
    options: JobOptions = JobOptions(),
    *,
    part_bytes: int = DEFAULT_PART_BYTES,
) -> Report:
    """Create a test object for each `object_key` and `size_bytes` in a manifest, regardless of prefix.

    Use this to reproduce a real bucket's keys and sizes for a trial transfer. Objects are uploaded in parts.
    Duplicate keys use their largest size. Objects too small to hold a checksum are counted in
    `n_rejected`, and a key that already exists with different content is recorded as a conflict.
    """
    layout = bucket.layout_for(part_bytes)
    bucket.check(write=not options.dry_run)
    run = Run("fill-like", options, bucket, part_bytes=part_bytes)
    sizes_df = (
        manifest.where("object_key IS NOT NULL")
        .groupBy("object_key")
        .agg(max_size_or_zero().alias("size_bytes"))
    )
    is_valid_size = col("size_bytes") >= CHECKSUM_BYTES
    metric_exprs = {
        "n_new": count_if(is_valid_size),
        "n_rejected": count_if(~is_valid_size),
        "total_bytes": F.sum("size_bytes"),
    }
    sizes_df = run.snapshot_once("sizes", lambda: sizes_df, **metric_exprs)
    _create_in_parts(
        run,
        bucket,
        Workload(
            sizes_df.where(is_valid_size),
            run.counts["n_new"],
            run.counts["total_bytes"],
        ),
        layout,
    )
    run.raise_on_failures(CREATED_COUNTER)
    return run.finish(CREATED_COUNTER)


def _create_in_parts(
    run: Run, bucket: Bucket, workload: Workload, layout: PartLayout
) -> None:
    def generate_part_payloads(parts_df: DataFrame, tasks: int) -> DataFrame:
        payloads_df = generate_parts(
            parts_df.repartition(tasks, "object_key", "part_no")
        )
        return payloads_df.withColumn("error_text", lit(None).cast("string"))

    checksums_df = run.snapshot(
        "checksums",
        compute_payload_checksums(workload.rows, layout),
        n_sizes=F.count("*"),
    )
    objects_df = skew_safe_join(workload.rows, checksums_df, ["size_bytes"], "inner")
    objects_df = objects_df.withColumn(
        "user_metadata", lit(None).cast("map<string,string>")
    )
    upload_multipart(
        run,
        PUT,
        bucket,
        replace(workload, rows=objects_df),
        layout,
        generate_part_payloads,
    )
