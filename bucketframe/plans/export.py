"""Export a bucket to a plain folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from bucketframe.functions.keys import parent_folder, invalid_path_reason, slash_count
from bucketframe.plans.ledger import COPY
from bucketframe.plans.run import (
    JobOptions,
    Report,
    Run,
    Workload,
    validate_bucket_pair,
)
from bucketframe.plans.uploads import copy_entries
from bucketframe.sources.bucket import FAILED, OK, Bucket


def export_bucket(
    bucket: Bucket, folder: Bucket, options: JobOptions = JobOptions(style=None)
) -> Report:
    """Write each object to a file whose path relative to the folder's root is exactly its key.

    Keys are never normalized or encoded. A key that is not a safe path is recorded in the ledger as
    failed, with the `refusal` from `with_rejection_reason` as its error, and the export continues.
    """
    validate_bucket_pair(bucket, folder)
    bucket.check()
    folder.check(write=not options.dry_run)
    run = Run("export", options, bucket, folder)

    is_accepted = isnull("refusal")
    listing = run.snapshot(
        "listing",
        with_rejection_reason(bucket.list(options.style, options.tasks)),
        n_accepted=count_if(is_accepted),
        n_refused=count_if(~is_accepted),
        accepted_bytes=F.sum(when(is_accepted, col("size_bytes"))),
    )
    if run.counts["n_refused"]:
        rejected = listing.where(~is_accepted).withColumnRenamed(
            "refusal", "error_text"
        )
        run.record(COPY, rejected.withColumn("status", lit(FAILED)))
    workload = Workload(
        listing.where(is_accepted).drop("refusal"),
        run.counts["n_accepted"],
        run.counts["accepted_bytes"],
    )
    copy_entries(run, bucket, folder, workload)
    return run.finish(f"{COPY}_{OK}")


def with_rejection_reason(entries: DataFrame) -> DataFrame:
    """Add `refusal`: `bad_segment`, `too_long`, `is_folder` if another key needs that path as a folder, or null."""
    validated = entries.withColumn("refusal", invalid_path_reason("object_key"))
    parent_folders = (
        validated.where("refusal IS NULL")
        .select(parent_folder("object_key").alias("leaf"))
        .distinct()
    )
    folder_depths = parent_folders.where("leaf != ''").withColumn(
        "depth", explode(sequence(lit(1), slash_count("leaf")))
    )
    ancestor_folders = folder_depths.selectExpr(
        "substring_index(leaf, '/', depth) AS object_key", "'is_folder' AS clash"
    ).distinct()
    joined = validated.join(ancestor_folders, "object_key", "left")
    return joined.withColumn("refusal", coalesce("refusal", "clash")).drop("clash")
