"""Validate and benchmark an object store with test objects before migrating real data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull

from bucketframe.functions.numbers import sum_or_zero
from bucketframe.functions.objects import body_length
from bucketframe.functions.payloads import has_valid_checksum
from bucketframe.plans.empty import DELETED_COUNTER, empty_bucket
from bucketframe.plans.fill import CREATED_COUNTER, fill_bucket
from bucketframe.plans.listing import list_bucket
from bucketframe.plans.run import JobOptions
from bucketframe.plans.sync import COPIED_COUNTER, sync_buckets
from bucketframe.sources.bucket import Bucket
from bucketframe.sources.scratch import create_local_table


def rehearse_migration(
    origin: Bucket,
    dest: Bucket,
    size: int,
    count: int,
    fill_style: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Fill, sync and empty the origin, collecting stats for both buckets at the start and after each stage.

    Checksums are validated by reading the object bodies back from the destination.
    """
    stages = {
        "start": lambda: None,
        "fill": lambda: fill_bucket(
            origin, size, count, replace(options, style=fill_style)
        ),
        "sync": lambda: sync_buckets(origin, dest, options),
        "empty": lambda: empty_bucket(origin, options),
    }
    stage_stats = []
    for stage, run_stage in stages.items():
        run_stage()
        stage_stats.append((stage, *_collect_bucket_stats(origin, dest)))
    return create_local_table(
        origin.spark,
        stage_stats,
        "stage string, n_origin long, n_dest long, n_dest_valid long, dest_bytes long",
    )


def _collect_bucket_stats(origin: Bucket, dest: Bucket) -> tuple[int, int, int, int]:
    dest_df = dest.scan(
        has_valid_checksum("body").alias("valid"), body_length().alias("n_bytes")
    )
    combined_df = dest_df.unionByName(
        origin.list(style=None).select("object_key"), allowMissingColumns=True
    )
    n_origin = count_if(isnull("valid"))
    n_dest = F.count("valid")
    return combined_df.agg(
        n_origin, n_dest, count_if("valid"), sum_or_zero("n_bytes")
    ).first()


def benchmark_store(
    bucket_factory: Callable[[], Bucket],
    sizes: Sequence[int],
    task_counts: Sequence[int],
    count: int,
    options: JobOptions = JobOptions(style="hex"),
) -> DataFrame:
    """Time the fill, list, sync and empty jobs for every combination of object size and task count.

    `bucket_factory` must return an empty bucket in the store on each call. Each trial uses two
    buckets and empties them afterwards. Timings are end to end, including listing and ledger writes.
    """
    timings, spark = [], None
    for size, tasks in product(sizes, task_counts):
        origin = bucket_factory()
        dest = bucket_factory()
        trial_options = replace(options, tasks=tasks)
        spark = origin.spark
        reports = [
            (fill_bucket(origin, size, count, trial_options), CREATED_COUNTER),
            (list_bucket(origin, trial_options, summary=True), "n_objects"),
            (sync_buckets(origin, dest, trial_options), COPIED_COUNTER),
            (empty_bucket(origin, trial_options), DELETED_COUNTER),
        ]
        empty_bucket(dest, trial_options)
        timings += [
            (
                report.job,
                size,
                tasks,
                report.counts[counter_name],
                report.seconds,
                report.objects_per_sec,
            )
            for report, counter_name in reports
        ]
    if spark is None:
        raise ValueError("a benchmark needs at least one size and one task count")
    schema = "job_name string, object_size long, n_tasks int, n_objects long, seconds double, objects_per_sec long"
    return create_local_table(spark, timings, schema)
