"""List a bucket."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    contains,
    count,
    count_if,
    lit,
    substring,
    when,
)

from bucketframe.functions.numbers import sum_or_zero
from bucketframe.functions.styles import get_alphabet, key_prefix
from bucketframe.operators.keyspace import prefix_table
from bucketframe.plans.run import JobOptions, Report, Run
from bucketframe.sources.bucket import Bucket, ListingPass
from bucketframe.sources.bucketed_manifests import save_bucketed_manifest
from bucketframe.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

PROGRESS_WAVES = 4


def list_bucket(
    bucket: Bucket, options: JobOptions = JobOptions(), *, summary: bool = False
) -> Report:
    """List the objects matching the prefix style and save them as the table `manifest` in the run folder.

    The manifest has the columns `object_key`, `key_prefix` and `size_bytes`. With `summary`, only
    the object and byte totals are computed and no manifest is written.
    """
    bucket.check()
    run = Run("list", options, bucket)
    listing_df = bucket.list(options.style, options.tasks).select(
        "object_key", key_prefix().alias("key_prefix"), "size_bytes"
    )
    metric_exprs = {"n_objects": count("*"), "total_bytes": sum_or_zero("size_bytes")}
    if summary:
        run.counts.update(
            listing_df.agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
            .first()
            .asDict()
        )
    else:
        run.snapshot("manifest", listing_df, **metric_exprs)
    return run.finish("n_objects")


def list_to_shards(
    bucket: Bucket, path: str, n_shards: int, options: JobOptions = JobOptions()
) -> Report:
    """List the objects matching the prefix style and save them as a bucketed manifest at a new path.

    The report exposes it as the table `manifest`. `missing_in_manifests` can repeatedly compare two
    manifests with the same `n_shards` without a shuffle. Use `choose_shard_count` on the larger of
    the two to pick `n_shards`.
    """
    bucket.check()
    run = Run("list", options, bucket)
    listing_df = bucket.list(options.style, options.tasks).select(
        "object_key", "size_bytes"
    )
    run.tables["manifest"] = save_bucketed_manifest(listing_df, path, n_shards)
    run.counts["n_objects"] = run.tables["manifest"].count()
    return run.finish("n_objects")


def list_with_progress(bucket: Bucket, options: JobOptions = JobOptions()) -> Report:
    """Save a manifest like `list_bucket`, reporting progress after each listing pass that completes a prefix.

    Prefixes are started in waves. A prefix that needs more passes is reported once they finish, and
    does not block the others.

    Each progress report is logged and saved as `progress/NUMBER` in the run folder. It has one row per
    newly completed prefix, including empty ones: `key_prefix`, `n_objects`, `report_no`, `n_listed` (the
    key count of all prefixes reported so far) and `n_open` (the number of prefixes remaining). The
    result exposes the union of all progress reports as the table `progress`.
    """
    if options.style is None:
        raise ValueError("progress is reported by prefix, and so needs a style")
    bucket.check()
    run = Run("list", options, bucket)
    alphabet = get_alphabet(options.style)
    waves = batched(
        sorted(alphabet), ceil(len(alphabet) / (options.waves or PROGRESS_WAVES))
    )

    pending_df = prefix_table(run.spark, options.style).select(
        "key_prefix", lit(0).alias("n_objects")
    )
    manifests = []
    reports = []
    n_listed = 0
    n_open = len(alphabet) ** 2
    for listing_pass in bucket.list_in_passes(
        options.style, options.tasks, ["".join(wave) for wave in waves]
    ):
        manifest_df = listing_pass.entries.select(
            "object_key", key_prefix().alias("key_prefix"), "size_bytes"
        )
        metric_exprs = {"n_objects": count("*"), "total_bytes": F.sum("size_bytes")}
        manifests.append(
            run.snapshot(f"manifest/{len(manifests) + 1}", manifest_df, **metric_exprs)
        )

        pass_metrics = {
            "n_prefixes": count_if("finished"),
            "n_keys": F.sum(when(col("finished"), col("n_objects"))),
        }
        prefix_counts_df, pass_metrics = materialize_with_metrics(
            _pending_prefix_progress(pending_df, manifests[-1], listing_pass),
            "prefix-counts",
            **pass_metrics,
        )
        pending_df = prefix_counts_df.where("NOT finished").drop("finished")
        if pass_metrics["n_prefixes"]:
            report_no = len(reports) + 1
            n_listed = n_listed + pass_metrics["n_keys"]
            n_open = n_open - pass_metrics["n_prefixes"]
            progress_exprs = (
                f"{report_no} AS report_no",
                f"{n_listed}L AS n_listed",
                f"{n_open}L AS n_open",
            )
            report_df = prefix_counts_df.where("finished").selectExpr(
                "key_prefix", "n_objects", *progress_exprs
            )
            reports.append(
                run.snapshot(f"progress/{report_no}", report_df, n_prefixes=count("*"))
            )
            log.info(
                "%s: report %d, %d keys listed, %d prefixes open",
                bucket.location,
                report_no,
                n_listed,
                n_open,
            )

    run.tables.update(
        manifest=reduce(DataFrame.union, manifests),
        progress=reduce(DataFrame.union, reports),
    )
    return run.finish("n_objects")


def _pending_prefix_progress(
    pending_df: DataFrame, manifest_df: DataFrame, listing_pass: ListingPass
) -> DataFrame:
    """Return each unreported prefix with its cumulative key count and whether this pass `finished` it."""
    combined_df = (
        pending_df.selectExpr(
            "key_prefix", "n_objects", "true AS waiting", "false AS busy"
        )
        .union(manifest_df.selectExpr("key_prefix", "1", "false", "false"))
        .union(
            listing_pass.open_prefixes.selectExpr("key_prefix", "0", "false", "true")
        )
    )
    totals_df = combined_df.groupBy("key_prefix").agg(
        F.sum("n_objects").alias("n_objects"),
        bool_or("waiting").alias("waiting"),
        bool_or("busy").alias("busy"),
    )
    is_started = contains(lit(listing_pass.begun), substring("key_prefix", 1, 1))
    return totals_df.where("waiting").select(
        "key_prefix", "n_objects", (is_started & ~col("busy")).alias("finished")
    )
