"""Audit the checksums of a populated bucket."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from bucketframe.operators.chunked_payloads import verify_parts
from bucketframe.operators.parts import DEFAULT_PART_BYTES, PartLayout
from bucketframe.plans.run import JobOptions, Report, Run
from bucketframe.sources.bucket import Bucket


def audit_bucket(
    bucket: Bucket,
    options: JobOptions = JobOptions(),
    *,
    part_bytes: int = DEFAULT_PART_BYTES,
) -> Report:
    """Verify every in-scope object against the checksum stored in its last four bytes.

    Objects are read in parallel in ranges of `part_bytes`, so they can be any size. The `checksums` table
    in the run's folder has `object_key`, `stored_crc`, `actual_crc`, `valid` and, for objects that could
    not be fully read, `error_text`. The report counts `n_invalid` and its subset `n_unreadable`.
    """
    layout = PartLayout(part_bytes)
    bucket.check()
    run = Run("audit", options, bucket)
    listing_metrics = {"n_objects": count("*"), "total_bytes": F.sum("size_bytes")}
    objects = run.snapshot_once(
        "listing", lambda: bucket.list(options.style, options.tasks), **listing_metrics
    )
    n_objects, n_bytes = map(run.counts.get, listing_metrics)
    if not bucket.lists_true_sizes:
        with_actual_sizes = bucket.describe(objects, run.tasks_for(n_objects)).select(
            *objects.columns
        )
        objects = run.snapshot(
            "objects", with_actual_sizes, body_bytes=F.sum("size_bytes")
        )

    parts = bucket.read_parts(
        layout.cut(objects),
        layout,
        run.tasks_for(n_objects + n_bytes / part_bytes, n_bytes),
    )
    error_metrics = {
        "n_invalid": count_if(~col("valid")),
        "n_unreadable": count("error_text"),
    }
    run.snapshot("checksums", verify_parts(parts), **error_metrics)
    return run.finish("n_objects")
