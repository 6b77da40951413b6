"""Sync buckets using ranged reads and multipart uploads for every object."""

from __future__ import annotations

from bucketframe.operators.parts import DEFAULT_PART_BYTES
from bucketframe.plans.run import JobOptions, Report, Run, validate_bucket_pair
from bucketframe.plans.sync import (
    COPIED_COUNTER,
    get_missing_workload,
    snapshot_listings,
)
from bucketframe.plans.uploads import copy_multipart
from bucketframe.sources.bucket import Bucket


def copy_in_parts(
    origin: Bucket,
    dest: Bucket,
    part_bytes: int = DEFAULT_PART_BYTES,
    options: JobOptions = JobOptions(),
) -> Report:
    """Copy objects whose keys are missing from the destination, like a sync, in parts of `part_bytes`.

    The part size is increased for objects that would exceed the destination's part limit. Retries repeat
    only the failed parts, and a resumed run copies only the parts not yet uploaded. An object that is
    overwritten in the origin mid-copy fails rather than mixing versions. An object written concurrently
    to the destination is left in place and recorded as a conflict.

    The report's ledger lists the objects, and its table `parts` lists their parts. Raises `JobFailed`
    if any object could not be completed.
    """
    validate_bucket_pair(origin, dest)
    layout = dest.layout_for(part_bytes)
    origin.check()
    dest.check(write=not options.dry_run)
    run = Run("copy-in-parts", options, origin, dest, part_bytes=part_bytes)

    copy_multipart(
        run,
        origin,
        dest,
        get_missing_workload(run, snapshot_listings(run, origin, dest)),
        layout,
        only_new=True,
    )
    run.raise_on_failures(COPIED_COUNTER)
    return run.finish(COPIED_COUNTER)
