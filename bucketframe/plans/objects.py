"""Read, write, copy or delete objects by key, regardless of prefix.

Keys come from the `object_key` column; nulls are skipped and duplicates count once. A failed object is
recorded in the ledger and does not stop the others, so check the report's `n_failed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from bucketframe.functions.numbers import sum_or_zero
from bucketframe.functions.objects import body_length
from bucketframe.plans.ledger import COPY, DELETE, PUT
from bucketframe.plans.run import (
    JobOptions,
    Report,
    Run,
    Workload,
    validate_bucket_pair,
)
from bucketframe.plans.uploads import copy_entries
from bucketframe.sources.bucket import OK, Bucket, prepare_put
from bucketframe.sources.places import fetch_rows_by_location, with_row_locations


def read_objects(
    keys: DataFrame, bucket: Bucket, options: JobOptions = JobOptions()
) -> DataFrame:
    """Return the body and user metadata for each key, or an `error_text` such as "no such key"."""
    bucket.check()
    run = Run("read", options, bucket)
    workload = _snapshot_entries_as_work(
        run, bucket.locate(_distinct_non_null_keys(keys))
    )
    return bucket.read(
        workload.rows, run.tasks_for(workload.n_objects, workload.n_bytes)
    )


def write_objects(
    objects: DataFrame, bucket: Bucket, options: JobOptions = JobOptions()
) -> Report:
    """Write each row's `body` and `user_metadata` to its key, overwriting any existing object.

    Large inputs are divided into waves of consecutive rows within a byte budget, using `size_bytes` if
    present. Each wave scans only its own files and uploads rows directly from their input splits, so
    bodies are never shuffled and completed waves survive an interruption. Input that is not read from
    Parquet is first staged in the run folder, unless it fits in a single wave.
    """
    bucket.check(write=not options.dry_run)
    run = Run("write", options, bucket)
    prepared_df = prepare_put(objects.where("object_key IS NOT NULL"))
    if "size_bytes" not in objects.columns:
        prepared_df = prepared_df.withColumn("size_bytes", body_length())
    totals = prepared_df.agg(count("*"), sum_or_zero("size_bytes")).first()
    if run.waves_for(*totals) <= 1 and not options.resume:
        run.apply(PUT, Workload(prepared_df, *totals), lambda df, _: bucket.put(df))
    else:
        located_df = with_row_locations(prepared_df, run.folder)
        workload = Workload(
            located_df.select("object_key", "size_bytes", "version"),
            *totals,
            consecutive=True,
        )
        run.apply(
            PUT,
            workload,
            lambda wave_df, _: bucket.put(
                fetch_rows_by_location(located_df, wave_df).found
            ),
        )
    return run.finish(f"{PUT}_{OK}")


def copy_objects(
    keys: DataFrame, origin: Bucket, dest: Bucket, options: JobOptions = JobOptions()
) -> Report:
    """Copy the object for each key, overwriting it in the destination. Keys missing from the origin fail."""
    validate_bucket_pair(origin, dest)
    origin.check()
    dest.check(write=not options.dry_run)
    run = Run("copy", options, origin, dest)
    lookup_entries = origin.measure if options.split else origin.locate
    copy_entries(
        run,
        origin,
        dest,
        _snapshot_entries_as_work(run, lookup_entries(_distinct_non_null_keys(keys))),
    )
    return run.finish(f"{COPY}_{OK}")


def delete_objects(
    keys: DataFrame, bucket: Bucket, options: JobOptions = JobOptions()
) -> Report:
    """Delete the object for each key. Keys are matched literally, and a missing key counts as a success."""
    bucket.check(delete=not options.dry_run)
    run = Run("delete", options, bucket)
    workload = _snapshot_entries_as_work(
        run,
        _distinct_non_null_keys(keys).withColumn("size_bytes", lit(None).cast("long")),
    )
    run.apply(DELETE, workload, bucket.delete)
    return run.finish(f"{DELETE}_{OK}")


def _distinct_non_null_keys(keys: DataFrame) -> DataFrame:
    return keys.select("object_key").where("object_key IS NOT NULL").distinct()


def _snapshot_entries_as_work(run: Run, entries: DataFrame) -> Workload:
    snapshot_df = run.snapshot(
        "keys", entries, n_keys=count("*"), known_bytes=F.sum("size_bytes")
    )
    return Workload(snapshot_df, run.counts["n_keys"], run.counts["known_bytes"])
