"""Empty a bucket."""

from __future__ import annotations

from pyspark.sql.functions import count

from bucketframe.plans.ledger import DELETE
from bucketframe.plans.run import JobOptions, Report, Run, Workload
from bucketframe.sources.bucket import OK, Bucket

DELETED_COUNTER = f"{DELETE}_{OK}"


def empty_bucket(bucket: Bucket, options: JobOptions = JobOptions()) -> Report:
    """Delete every in-scope object without deleting the bucket itself.

    The listing is snapshotted first, so deletes are distributed evenly regardless of key skew, and a
    dry run can record exactly what a real run would delete. Raises `JobFailed` if any delete fails.
    """
    bucket.check(delete=not options.dry_run)
    run = Run("empty", options, bucket)
    listing = run.snapshot_once(
        "listing",
        lambda: bucket.list(options.style, options.tasks).drop("version"),
        n_objects=count("*"),
    )
    run.apply(DELETE, Workload(listing, run.counts["n_objects"]), bucket.delete)
    run.raise_on_failures(DELETED_COUNTER)
    return run.finish(DELETED_COUNTER)
