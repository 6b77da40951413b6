"""Transfer objects with multipart uploads, so that a large object is not bottlenecked on a single stream.

An upload has three steps, each a set of rows that tasks process and the ledger records: initiate (one row
per object), upload parts (one row per part) and complete (one row per object). Parts are distributed across
tasks regardless of their object, and a key becomes visible only in the last step. An upload that can never
be completed is aborted, so that the object store does not retain its parts.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    ifnull,
    lit,
    sort_array,
    struct,
    when,
)

from bucketframe.functions.numbers import sum_or_zero
from bucketframe.operators.parts import PartLayout
from bucketframe.plans.ledger import ABORT, BEGIN, COPY, PART
from bucketframe.plans.run import ActionFn, Run, Workload
from bucketframe.sources.bucket import (
    CHANGED_SINCE_LISTING,
    FAILED,
    NO_SUCH_KEY,
    NO_SUCH_UPLOAD,
    OK,
    Bucket,
)

PARTS_MISSING = "not all parts were stored"

# Part errors after which neither a retry nor a resumed run can complete the upload.
FATAL_UPLOAD_ERRORS = (CHANGED_SINCE_LISTING, NO_SUCH_KEY, NO_SUCH_UPLOAD)


def copy_entries(
    run: Run, origin: Bucket, dest: Bucket, entries: Workload, only_new: bool = False
) -> None:
    """Copy listed objects: small ones whole, then those above the run's `split` threshold as multipart uploads.

    A large object that is overwritten between two parts, or whose upload expires, falls back to a single stream.
    A single read sees one consistent version, so even a continuously overwritten object gets copied.
    """
    split = run.options.split
    large = Workload(entries.rows, 0)
    layout = split and dest.layout_for(split.part_bytes)
    if split and entries.n_bytes > split.over_bytes and not run.options.dry_run:
        large = _build_workload(entries.rows.where(split.is_large()))
        small_df = entries.rows.where(~split.is_large())
        entries = Workload(
            small_df,
            entries.n_objects - large.n_objects,
            entries.n_bytes - large.n_bytes,
        )
    copy_single_part = partial(dest.copy_from, origin, only_new=only_new)
    run.apply(COPY, entries, copy_single_part)
    if large.n_objects:
        copy_multipart(
            run, origin, dest, large, layout, only_new, instead=copy_single_part
        )


def copy_multipart(
    run: Run,
    origin: Bucket,
    dest: Bucket,
    entries: Workload,
    layout: PartLayout,
    only_new: bool,
    instead: ActionFn | None = None,
) -> None:
    """Copy listed objects in parts, regardless of size. See `upload_multipart` for `only_new` and `instead`."""
    step_name = _step_name("objects", only_new)
    metrics = {"n_unreadable": count("error_text"), "body_bytes": F.sum("size_bytes")}
    objects_df = run.snapshot(
        step_name,
        _resolve_object_details(run, origin, entries, run.inherited(step_name)),
        **metrics,
    )
    if run.counts["n_unreadable"]:
        run.record(
            COPY,
            objects_df.where("error_text IS NOT NULL").withColumn(
                "status", lit(FAILED)
            ),
        )

    def fetch_parts(parts_df: DataFrame, n_tasks: int) -> DataFrame:
        return origin.read_parts(parts_df, layout, n_tasks)

    workload = Workload(
        objects_df.where("error_text IS NULL").drop("error_text"),
        entries.n_objects,
        run.counts["body_bytes"],
    )
    upload_multipart(run, COPY, dest, workload, layout, fetch_parts, only_new, instead)


def upload_multipart(
    run: Run,
    action: str,
    dest: Bucket,
    objects: Workload,
    layout: PartLayout,
    fetch_parts: ActionFn,
    only_new: bool = True,
    instead: ActionFn | None = None,
) -> None:
    """Upload objects described by `object_key`, `size_bytes` and `user_metadata`, and record them under `action`.

    `fetch_parts(parts, n_tasks)` distributes parts across tasks and adds each one's `body` or `error_text`. An
    object with a failed part is recorded with that part's error and does not block other objects. With `only_new`,
    an existing key is a conflict; otherwise its object is overwritten once all parts are uploaded. Objects whose
    upload was aborted are written by the fallback `instead(objects, n_tasks)`, or fail if none is given.
    """
    if run.options.dry_run:
        run.apply(action, objects, fetch_parts)
        return
    run.apply(BEGIN, replace(objects, n_bytes=0), dest.begin_uploads)
    initiated_df = run.outcomes(BEGIN).select(
        "object_key", "upload_id", col("error_text").alias("begin_error")
    )
    uploads_df = run.unsettled(action, objects.rows).join(initiated_df, "object_key")

    parts_df = layout.cut(
        uploads_df.where("begin_error IS NULL").drop("begin_error", "user_metadata")
    )
    parts_df = run.snapshot(
        _step_name("planned_parts", only_new), parts_df, n_parts=count("*")
    )
    run.apply(
        PART,
        Workload(parts_df, run.counts["n_parts"], objects.n_bytes),
        lambda batch_df, n_tasks: dest.put_parts(
            fetch_parts(batch_df, n_tasks), layout
        ),
    )

    run.tables["parts"] = run.outcomes(PART)
    uploaded_part = when(
        col("status") == OK, struct("part_no", "size_bytes", "part_md5", "receipt")
    )
    is_fatal = ifnull(col("error_text").isin(*FATAL_UPLOAD_ERRORS), lit(False))
    part_summary_df = (
        run.tables["parts"]
        .groupBy("object_key")
        .agg(
            sort_array(collect_list(uploaded_part)).alias("parts"),
            F.sum(uploaded_part["size_bytes"]).alias("stored_bytes"),
            coalesce(
                F.min(when(is_fatal, col("error_text"))), F.min("error_text")
            ).alias("part_error"),
        )
    )
    missing_parts_error = when(~equal_null("stored_bytes", "size_bytes"), PARTS_MISSING)
    uploads_df = uploads_df.join(part_summary_df, "object_key", "left").select(
        *(*objects.rows.columns, "upload_id", "parts"),
        coalesce("begin_error", "part_error", missing_parts_error).alias("error_text"),
    )
    metrics = {"n_incomplete": count("error_text"), "n_aborted": count_if(is_fatal)}
    uploads_df = run.snapshot(_step_name("uploads", only_new), uploads_df, **metrics)
    if run.counts["n_aborted"]:
        aborted = _build_workload(
            uploads_df.where(is_fatal).drop("parts", "error_text")
        )
        objects = Workload(
            objects.rows,
            objects.n_objects - aborted.n_objects,
            objects.n_bytes - aborted.n_bytes,
        )
        run.apply(ABORT, replace(aborted, n_bytes=0), dest.abort_uploads)
        if instead:
            run.apply(action, aborted, instead)
            uploads_df = uploads_df.where(~is_fatal)
    if run.counts["n_incomplete"]:
        run.record(
            action,
            uploads_df.where("error_text IS NOT NULL").withColumn(
                "status", lit(FAILED)
            ),
        )
    to_complete = replace(objects, rows=uploads_df.where("error_text IS NULL"))
    run.apply(action, to_complete, partial(dest.complete_uploads, only_new=only_new))


def _build_workload(df: DataFrame) -> Workload:
    return Workload(df, *df.agg(count("*"), sum_or_zero("size_bytes")).first())


def _step_name(name: str, only_new: bool) -> str:
    """Return a step's table name. One run may both create and overwrite objects, and needs separate tables for each."""
    return name if only_new else f"replacing_{name}"


def _resolve_object_details(
    run: Run, origin: Bucket, entries: Workload, previous_df: DataFrame | None
) -> DataFrame:
    """Return the objects with their actual body sizes. On resume, those already started keep their recorded version."""
    n_tasks = run.tasks_for(entries.n_objects)
    if previous_df is None:
        return origin.describe(entries.rows, n_tasks)
    started_df = previous_df.where("error_text IS NULL")
    return started_df.unionByName(
        origin.describe(
            entries.rows.join(started_df, "object_key", "left_anti"), n_tasks
        )
    )
