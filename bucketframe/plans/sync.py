"""Replicate, migrate or mirror one bucket to another.

Each bucket is listed once. The two listings are joined and persisted, and every later step works from
that snapshot, so an object created during a run is neither copied nor deleted by it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import count, product
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from bucketframe.operators.keyspace import filter_scope
from bucketframe.operators.parts import PartLayout
from bucketframe.plans.ledger import COPY, DELETE
from bucketframe.plans.run import (
    JobOptions,
    Report,
    Run,
    Workload,
    validate_bucket_pair,
)
from bucketframe.plans.uploads import copy_entries
from bucketframe.sources.bucket import (
    CHANGED_SINCE_LISTING,
    CONFLICT,
    FAILED,
    NO_SUCH_KEY,
    OK,
    Bucket,
)
from bucketframe.sources.digest_store import DigestStore
from bucketframe.sources.scratch import materialize, materialize_with_metrics

CONTENTS_DIFFER = "contents differ"
CHANGED_WHILE_COMPARED = "overwritten while it was compared"
DEST_OBJECT_MISSING = "the destination no longer holds the object"
COPIED_COUNTER = f"{COPY}_{OK}"


class MigrationUnfinished(RuntimeError):
    """Raised when a live migration reaches its pass limit with objects still left to migrate."""

    def __init__(self, reports: list[Report], n_left: int):
        super().__init__(
            f"{n_left} objects are left in the origin after {len(reports)} passes"
        )
        self.reports, self.n_left = reports, n_left


def sync_buckets(
    origin: Bucket,
    dest: Bucket,
    options: JobOptions = JobOptions(),
    *,
    delete: bool = False,
    verify: Literal["content", "key"] = "content",
    verbose: bool = False,
    outdated: DataFrame | None = None,
    digests: DigestStore | None = None,
) -> Report:
    """Copy the origin objects whose keys are missing from the destination, including their user metadata.

    Nothing at the destination is overwritten, except the keys in `outdated`. An object created there
    after the listing is also preserved, and its copy is recorded as a conflict. With `verbose`, the
    keys to copy are also written to the table `missing` in the run's folder.

    With `delete` this is a migration: once every copy has succeeded, the listed origin objects are
    deleted. An object that already existed at the destination is deleted only if the contents match,
    unless `verify` is "key"; otherwise it is retained and recorded as a conflict, as is one that was
    overwritten during the run. A dry run modifies neither bucket, even with `delete`. With `digests`,
    the comparison reads only the objects whose current version has no cached digest.

    Raises `JobFailed` if any operation fails. Nothing is deleted after a failed copy.
    """
    if verify not in ("content", "key"):
        raise ValueError(f"verify must be 'content' or 'key', not {verify!r}")
    validate_bucket_pair(origin, dest)
    origin.check(delete=delete and not options.dry_run)
    dest.check(write=not options.dry_run)
    run = Run("migrate" if delete else "sync", options, origin, dest)

    listing = snapshot_listings(run, origin, dest, outdated)
    missing = get_missing_workload(run, listing)
    if verbose:
        run.snapshot("missing", missing.rows.drop("version"), n_reported=F.count("*"))
    if outdated is not None:
        stale_df = missing.rows.join(outdated, "object_key", "left_semi")
        stale_df = run.snapshot("outdated", stale_df, n_outdated=F.count("*"))
        copy_entries(
            run,
            origin,
            dest,
            Workload(stale_df, run.counts["n_outdated"], missing.n_bytes),
        )
        new_df = missing.rows.join(stale_df, "object_key", "left_anti")
        missing = Workload(
            new_df, missing.n_objects - run.counts["n_outdated"], missing.n_bytes
        )
    copy_entries(run, origin, dest, missing, only_new=True)
    run.raise_on_failures(COPIED_COUNTER)

    if delete and not options.dry_run:
        deletable = _get_deletable_entries(
            run, origin, dest, run.unsettled(DELETE, listing), verify, digests
        )
        if options.resume:
            deletable = _recheck_dest_entries(run, dest, deletable)
        run.apply(DELETE, deletable, partial(origin.delete, if_unchanged=True))
        run.raise_on_failures(COPIED_COUNTER)
    return run.finish(COPIED_COUNTER)


def migrate_live_bucket(
    origin: Bucket,
    dest: Bucket,
    options: JobOptions = JobOptions(),
    max_passes: int | None = None,
    digests: DigestStore | None = None,
) -> list[Report]:
    """Migrate a bucket that is still receiving overwrites, running passes until one finds no work.

    A single migration never loses a newer version, but leaves it in the origin as a conflict. Here,
    later passes overwrite the destination's copy wherever an earlier pass established that it is an
    older version of the origin object. The destination must have no concurrent writers.

    Later passes list only the remaining origin objects and look up just those keys in the destination. With
    `digests`, they do not re-read unchanged conflicts. If a write log is available, use `WriteLogSync` instead.

    Returns only when the migration is complete. Raises `MigrationUnfinished` if `max_passes` is set
    and is reached first.
    """
    if max_passes is not None and max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    if options.resume:
        raise ValueError("a live migration cannot be resumed from one of its passes")
    reports, outdated = [], None
    for n_passes in count(1):
        report = sync_buckets(
            origin, dest, options, delete=True, outdated=outdated, digests=digests
        )
        reports.append(report)
        if options.dry_run or report.counts["n_different"] == report.counts["n_origin"]:
            break
        if n_passes == max_passes:
            n_remaining = origin.list(options.style, options.tasks).count()
            if n_remaining > report.counts["n_different"]:
                raise MigrationUnfinished(reports, n_remaining)
            break
        is_synced = (col("status") == OK) | (col("error_text") == CHANGED_SINCE_LISTING)
        synced_keys = report.ledger.where(
            (col("action_type") == DELETE) & is_synced
        ).select("object_key")
        outdated = (
            synced_keys
            if outdated is None
            else materialize(outdated.union(synced_keys).distinct(), "outdated")
        )
    return reports


def mirror_bucket(
    origin: Bucket,
    dest: Bucket,
    options: JobOptions = JobOptions(),
    digests: DigestStore | None = None,
) -> Report:
    """Make the destination's objects match the origin's, in both body and metadata.

    Missing objects are copied, differing ones are overwritten and identical ones are skipped. Objects
    that exist only in the destination are deleted last, and only if every copy succeeded.

    With `digests`, only versions with no cached digest are read; the report counts them as `n_read`.
    Digests of the copies are then cached too, so the next mirror reads only what has changed since.
    """
    run = _start_mirror_run("mirror", origin, dest, options)
    return _run_mirror(run, origin, dest, snapshot_listings(run, origin, dest), digests)


def mirror_keys(
    keys: DataFrame, origin: Bucket, dest: Bucket, options: JobOptions = JobOptions()
) -> Report:
    """Like `mirror_bucket`, but only for the keys in the `object_key` column, without listing either bucket.

    Each key's current state is looked up in both buckets, so keys taken from change notifications may be
    duplicated, out of order or stale. Null, empty and out-of-scope keys are skipped. An object deleted from
    the origin before it is copied is recorded as a conflict, and its key is left unchanged in the destination.
    """
    run = _start_mirror_run("mirror-keys", origin, dest, options)
    run.races = (NO_SUCH_KEY,)

    def look_up_entries() -> tuple[DataFrame, DataFrame]:
        in_scope_keys = filter_scope(
            keys.select("object_key").where("object_key != ''"), options.style
        )
        lookup_keys = run.snapshot(
            "keys", in_scope_keys.distinct(), n_keys=F.count("*")
        )
        n_tasks = run.tasks_for(run.counts["n_keys"])
        return origin.holding(lookup_keys, n_tasks), dest.holding(lookup_keys, n_tasks)

    return _run_mirror(run, origin, dest, _snapshot_entries(run, look_up_entries), None)


def _start_mirror_run(
    job: str, origin: Bucket, dest: Bucket, options: JobOptions
) -> Run:
    validate_bucket_pair(origin, dest)
    origin.check()
    dest.check(write=not options.dry_run, delete=not options.dry_run)
    return Run(job, options, origin, dest)


def _run_mirror(
    run: Run,
    origin: Bucket,
    dest: Bucket,
    listing: DataFrame,
    digests: DigestStore | None,
) -> Report:
    comparison_df = _compare_digests(
        run, origin, dest, listing, ["body_digest", "metadata_digest"], digests
    )
    stale_df = comparison_df.where("different").select(
        "object_key", "size_bytes", "version"
    )
    to_copy = Workload(
        _entries_for_side(listing.where("missing"), "origin").unionByName(stale_df),
        run.counts["n_missing"] + run.counts["n_different"],
        run.counts["missing_bytes"] + run.counts["different_bytes"],
    )
    copy_entries(run, origin, dest, to_copy)
    run.raise_on_failures(COPIED_COUNTER)
    if digests and to_copy.n_objects and not run.options.dry_run:
        n_tasks = run.tasks_for(to_copy.n_objects, to_copy.n_bytes)
        for copied_df, layout in _split_by_size(
            run, to_copy.rows, "size_bytes", to_copy.n_bytes
        ):
            digests.digests(origin, copied_df, n_tasks, layout)
            digests.digests(
                dest,
                dest.holding(copied_df.select("object_key"), n_tasks),
                n_tasks,
                layout,
            )

    n_common = run.counts["n_origin"] - run.counts["n_missing"]
    to_delete = Workload(
        _entries_for_side(listing.where("origin IS NULL"), "dest"),
        run.counts["n_dest"] - n_common,
    )
    run.apply(DELETE, to_delete, partial(dest.delete, if_unchanged=True))
    run.raise_on_failures(COPIED_COUNTER)
    return run.finish(COPIED_COUNTER)


def snapshot_listings(
    run: Run, origin: Bucket, dest: Bucket, outdated: DataFrame | None = None
) -> DataFrame:
    """Snapshot every listed key with its `origin` and `dest` entries (null if absent) and a `missing` flag.

    The keys in `outdated` are treated as missing. They come from an earlier migration pass, which leaves few
    objects in the origin, so the origin's keys are then looked up in the destination instead of listing it.
    """

    def list_buckets() -> tuple[DataFrame, DataFrame]:
        origin_df = origin.list(run.options.style, run.options.tasks)
        if outdated is None:
            return origin_df, dest.list(run.options.style, run.options.tasks)
        origin_df, metrics = materialize_with_metrics(
            origin_df, "left-in-origin", n=F.count("*")
        )
        lookup_keys = origin_df.select("object_key").join(
            outdated, "object_key", "left_anti"
        )
        return origin_df, dest.holding(lookup_keys, run.tasks_for(metrics["n"]))

    return _snapshot_entries(run, list_buckets)


def _snapshot_entries(
    run: Run, get_entries: Callable[[], tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Snapshot the full outer join of the origin and destination entries, or reuse a resumed run's snapshot."""

    def join_entries() -> DataFrame:
        origin_df, dest_df = (
            entries.select("object_key", struct("size_bytes", "version").alias(side))
            for side, entries in zip(("origin", "dest"), get_entries())
        )
        return origin_df.join(dest_df, "object_key", "full").withColumn(
            "missing", isnull("dest")
        )

    is_missing = col("missing")
    return run.snapshot_once(
        "listing",
        join_entries,
        n_origin=F.count("origin"),
        n_dest=F.count("dest"),
        n_missing=count_if(is_missing),
        origin_bytes=F.sum("origin.size_bytes"),
        missing_bytes=_sum_bytes_where(is_missing, "origin.size_bytes"),
    )


def get_missing_workload(run: Run, listing: DataFrame) -> Workload:
    """Return the origin entries missing from the destination, given the output of `snapshot_listings`."""
    return Workload(
        _entries_for_side(listing.where("missing"), "origin"),
        run.counts["n_missing"],
        run.counts["missing_bytes"],
    )


def _entries_for_side(listing: DataFrame, side: str) -> DataFrame:
    return listing.where(isnotnull(side)).select("object_key", f"{side}.*")


def _sum_bytes_where(condition: Column, size_col: str) -> Column:
    return F.sum(when(condition, col(size_col)))


def _split_by_size(
    run: Run, df: DataFrame, size_col: str, n_bytes: int
) -> list[tuple[DataFrame, PartLayout | None]]:
    """Split rows into objects to hash whole and, if there are any, large objects with their part layout."""
    split = run.options.split
    if (
        not split
        or n_bytes <= split.over_bytes
        or df.where(split.is_large(size_col)).isEmpty()
    ):
        return [(df, None)]
    return [
        (df.where(~split.is_large(size_col)), None),
        (df.where(split.is_large(size_col)), PartLayout(split.part_bytes)),
    ]


def _compare_digests(
    run: Run,
    origin: Bucket,
    dest: Bucket,
    listing: DataFrame,
    digests: list[str],
    digest_store: DigestStore | None,
) -> DataFrame:
    """Return the origin entries for keys in both buckets, flagged `different` if any given digest differs.

    Objects whose sizes are known to differ are not read. An unreadable object counts as different, with
    the reason in `error_text`. `origin_read` and `dest_read` indicate which bodies this run has read.
    """
    common_df = listing.where("origin IS NOT NULL AND dest IS NOT NULL")
    trust_sizes = origin.lists_true_sizes and dest.lists_true_sizes
    candidates_df = (
        common_df.where("origin.size_bytes = dest.size_bytes")
        if trust_sizes
        else common_df
    )
    n_bytes = run.counts["origin_bytes"] - run.counts["missing_bytes"]
    n_tasks = run.tasks_for(run.counts["n_origin"] - run.counts["n_missing"], n_bytes)
    combined_df = common_df.select("object_key", col("origin").alias("entry"))
    sides = (("origin", origin), ("dest", dest))
    size_groups = _split_by_size(run, candidates_df, "origin.size_bytes", n_bytes)
    for (side, bucket), (group_df, layout) in product(sides, size_groups):
        if digest_store:
            digests_df = digest_store.digests(
                bucket, _entries_for_side(group_df, side), n_tasks, layout
            )
        else:
            digests_df = bucket.digests_by(
                layout, _entries_for_side(group_df, side), n_tasks
            ).withColumn("was_read", lit(True))
        digests_df = digests_df.select(
            "object_key",
            struct(*digests).alias(f"{side}_digests"),
            col("error_text").alias(f"{side}_error"),
            col("was_read").alias(f"{side}_read"),
        )
        combined_df = combined_df.unionByName(digests_df, allowMissingColumns=True)
    # Each column is non-null in at most one row per key, so max() just picks that value.
    merged_df = combined_df.groupBy("object_key").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )

    error = coalesce("origin_error", "dest_error")
    is_same = coalesce(
        error.isNull() & (col("origin_digests") == col("dest_digests")), lit(False)
    )
    is_different = col("different")
    read_cols = ("origin_read", "dest_read")
    comparison_df = merged_df.select(
        "object_key",
        "entry.*",
        (~is_same).alias("different"),
        error.alias("error_text"),
        *read_cols,
    )
    return run.snapshot(
        "comparison",
        comparison_df.fillna(False, read_cols),
        n_read=sum(map(count_if, read_cols)),
        n_different=count_if(is_different),
        different_bytes=_sum_bytes_where(is_different, "size_bytes"),
    )


def _get_deletable_entries(
    run: Run,
    origin: Bucket,
    dest: Bucket,
    listing: DataFrame,
    verify: str,
    digest_store: DigestStore | None,
) -> Workload:
    """Return the origin entries that are safe to delete: copied per this run's ledger, or verified at the destination."""
    copied_keys = run.outcomes(COPY).where(col("status") == OK).select("object_key")
    copied_df = _entries_for_side(listing.where("missing"), "origin").join(
        copied_keys, "object_key", "left_semi"
    )
    if verify == "key":
        return Workload(
            copied_df.unionByName(
                _entries_for_side(listing.where("NOT missing"), "origin")
            ),
            run.counts["n_origin"],
        )

    comparison_df = _compare_digests(
        run, origin, dest, listing, ["body_digest"], digest_store
    )
    if run.counts["n_different"]:
        # An interrupted comparison must not look like a rejected conditional delete, which lets a later pass overwrite the copy.
        error = col("error_text")
        conflict_reason = when(error.isNull(), CONTENTS_DIFFER).when(
            error == CHANGED_SINCE_LISTING, CHANGED_WHILE_COMPARED
        )
        retained_df = comparison_df.where("different").select(
            "object_key",
            when(conflict_reason.isNull(), FAILED).otherwise(CONFLICT).alias("status"),
            coalesce(conflict_reason, error).alias("error_text"),
        )
        run.record(DELETE, retained_df)
    identical_df = comparison_df.where("NOT different").select(*copied_df.columns)
    return Workload(
        copied_df.unionByName(identical_df),
        run.counts["n_origin"] - run.counts["n_different"],
    )


def _recheck_dest_entries(run: Run, dest: Bucket, deletable: Workload) -> Workload:
    """Keep entries still in the destination and record the rest as conflicts, as a resumed run's state may be days old."""
    existing_df = dest.holding(
        deletable.rows.select("object_key"), run.tasks_for(deletable.n_objects)
    )
    flagged_df = deletable.rows.join(
        existing_df.select("object_key", lit(True).alias("held")), "object_key", "left"
    )
    flagged_df = run.snapshot("still_held", flagged_df, n_gone=count_if(isnull("held")))
    if run.counts["n_gone"]:
        conflict_cols = {
            "status": lit(CONFLICT),
            "error_text": lit(DEST_OBJECT_MISSING),
        }
        run.record(DELETE, flagged_df.where("held IS NULL").withColumns(conflict_cols))
    return replace(deletable, rows=flagged_df.where("held").drop("held"))
