"""Analyze the transfer log of past runs: totals, unresolved failures, audits and load.

The log may contain exact duplicates of an entry. Operators that count deduplicate on just the
columns they need; those that take a minimum or maximum are unaffected by duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from bucketframe.functions.numbers import (
    MILLISECOND,
    SECOND,
    floor_div,
    epoch_period_index,
    sum_or_zero,
    utc_date,
)
from bucketframe.operators.ordered import running_min
from bucketframe.operators.rules import BUCKET_PAIR_COLUMNS, bucket_pairs
from bucketframe.operators.skew import skew_safe_join

# The concurrency sweep is partitioned into time slices of this length to spread a busy bucket over many tasks.
SWEEP_SLICE_DURATION = 60 * SECOND


def is_attempted_request() -> Column:
    """Return whether an entry records an attempted request, as opposed to planned work or a conflict."""
    return col("status").isin("ok", "failed")


def deduplicate_log_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `entry_id` and the given columns, dropping duplicate entries."""
    return log.select("entry_id", *columns).distinct()


def with_run_buckets(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run's `bucket_name` and `dest_bucket` to each entry, dropping entries of unknown runs."""
    return entries.join(runs.select("run_id", "bucket_name", "dest_bucket"), "run_id")


def with_target_bucket(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `target_bucket` to entries of known runs: the destination for copies, otherwise the run's own bucket."""
    copy_dest = when(col("action_type") == "copy", col("dest_bucket"))
    with_target = with_run_buckets(entries, runs).withColumn(
        "target_bucket", coalesce(copy_dest, "bucket_name")
    )
    return with_target.drop("bucket_name", "dest_bucket")


def successful_copies(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the successful copy entries of known runs, with `origin_bucket` and `dest_bucket`."""
    copies = log.where("action_type = 'copy' AND status = 'ok'")
    with_buckets = with_run_buckets(copies, runs.where("dest_bucket IS NOT NULL"))
    return with_buckets.withColumnRenamed("bucket_name", "origin_bucket")


def puts_to_replicate(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per put event and destination that its bucket is synced to."""
    puts = events.where("event_type = 'put'").select(
        "event_id",
        col("bucket_name").alias("origin_bucket"),
        "object_key",
        "event_time",
    )
    return puts.join(bucket_pairs(rules), "origin_bucket")


def run_summary(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return entry, object and byte totals and objects per second for each run, action and status."""
    group_cols = ["run_id", "action_type", "status"]
    totals = (
        deduplicate_log_entries(log, *group_cols, "object_key", "size_bytes")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_entries"),
            count_distinct("object_key").alias("n_objects"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )
    durations = runs.where("ended_at > launched_at").select(
        "run_id",
        (unix_micros("ended_at") - unix_micros("launched_at")).alias("run_micros"),
    )
    throughput = floor_div(col("n_objects") * SECOND, col("run_micros"))
    return (
        totals.join(durations, "run_id", "left")
        .withColumn("objects_per_sec", throughput)
        .drop("run_micros")
    )


def retry_list(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return operations whose latest attempt across all runs failed, with the failure count since the last success."""
    operation_cols = ["bucket_name", "dest_bucket", "action_type", "object_key"]
    sort_key = struct("started_at", "entry_id")
    successes = with_run_buckets(log.where("status = 'ok'"), runs)
    last_success = successes.groupBy(*operation_cols).agg(
        F.max(sort_key).alias("last_success")
    )
    failures = deduplicate_log_entries(
        log.where("status = 'failed'"),
        "run_id",
        "action_type",
        "object_key",
        "started_at",
        "error_text",
    )
    return (
        skew_safe_join(with_run_buckets(failures, runs), last_success, operation_cols)
        .where(isnull("last_success") | (sort_key > col("last_success")))
        .groupBy(*operation_cols)
        .agg(
            count("*").alias("n_failures"),
            F.max(struct("started_at", "entry_id", "error_text")).alias("last"),
        )
        .select("last.entry_id", *operation_cols, "n_failures", "last.error_text")
    )


def unsafe_deletes(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Find origin objects that a sync deleted during a dry run or before any copy of them had finished."""
    join_keys = [*BUCKET_PAIR_COLUMNS, "object_key"]
    finished_at = (
        unix_micros("started_at") + coalesce("duration_ms", lit(0)) * MILLISECOND
    )
    first_copies = (
        successful_copies(log, runs)
        .groupBy(*join_keys)
        .agg(F.min(finished_at).alias("copied_at"))
    )
    sync_runs = runs.where("job_name = 'sync'").select(
        "run_id", col("bucket_name").alias("origin_bucket"), "dest_bucket", "dry_run"
    )
    deletes = deduplicate_log_entries(
        log.where("action_type = 'delete' AND status = 'ok'"),
        "run_id",
        "object_key",
        "started_at",
    )
    not_yet_copied = isnull("copied_at") | (
        col("copied_at") > unix_micros("started_at")
    )
    reason = when(col("dry_run"), "dry_run").when(not_yet_copied, "no_copy")
    return (
        skew_safe_join(deletes.join(sync_runs, "run_id"), first_copies, join_keys)
        .select(
            "entry_id",
            "run_id",
            col("origin_bucket").alias("bucket_name"),
            "object_key",
            reason.alias("reason"),
        )
        .where("reason IS NOT NULL")
    )


def replication_lag(
    events: DataFrame, log: DataFrame, runs: DataFrame, rules: DataFrame
) -> DataFrame:
    """For each put and destination, return the time of the first successful copy at or after the put, and the lag.

    This is a forward as-of join: a key's puts and copies are unioned and scanned in reverse time order with a
    running minimum of the copy time. Each put matches at most one copy, however often the key is overwritten.
    """
    partition_cols = [*BUCKET_PAIR_COLUMNS, "object_key"]
    puts = puts_to_replicate(events, rules).select(
        *partition_cols, "event_id", col("event_time").alias("at")
    )
    copies = successful_copies(log, runs).select(
        *partition_cols, col("started_at").alias("at")
    )
    timeline = puts.unionByName(copies, allowMissingColumns=True).distinct()
    # Copies have a null event_id, so they sort before puts with the same timestamp and are matched to them.
    reverse_timeline = timeline.withColumns(
        {
            "time_left": -unix_micros("at"),
            "copy_time": when(isnull("event_id"), col("at")),
        }
    )
    matched = running_min(
        reverse_timeline,
        partition_cols,
        ["time_left", "event_id"],
        "copy_time",
        "copied_at",
    )
    lag_ms = floor_div(unix_micros("copied_at") - unix_micros("at"), MILLISECOND)
    return matched.where("event_id IS NOT NULL").select(
        "event_id", "dest_bucket", "copied_at", lag_ms.alias("lag_ms")
    )


def provider_traffic(log: DataFrame, runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return daily copy counts, bytes copied and failure rate for each pair of cloud providers."""
    copies = deduplicate_log_entries(
        log.where(is_attempted_request() & (col("action_type") == "copy")),
        "run_id",
        utc_date("started_at").alias("utc_date"),
        (col("status") == "ok").alias("ok"),
        "size_bytes",
    )
    is_ok = col("ok")
    daily_run_totals = copies.groupBy("run_id", "utc_date").agg(
        count_if(is_ok).alias("n_ok"),
        count_if(~is_ok).alias("n_failed"),
        sum_or_zero(when(is_ok, col("size_bytes"))).alias("ok_bytes"),
    )
    return (
        daily_run_totals.join(with_cloud_providers(runs, configs), "run_id", "left")
        .fillna("unknown", ["origin_cloud", "dest_cloud"])
        .groupBy("utc_date", "origin_cloud", "dest_cloud")
        .agg(*(F.sum(name).alias(name) for name in ("n_ok", "n_failed", "ok_bytes")))
        .withColumn("failure_rate", col("n_failed") / (col("n_ok") + col("n_failed")))
    )


def with_cloud_providers(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Add lowercase `origin_cloud` and `dest_cloud` columns to runs, with nulls where they are not configured."""
    for bucket_col, cloud_col in (
        ("bucket_name", "origin_cloud"),
        ("dest_bucket", "dest_cloud"),
    ):
        providers = configs.select(
            col("bucket_name").alias(bucket_col), lower("cloud").alias(cloud_col)
        )
        runs = runs.join(providers, bucket_col, "left")
    return runs


def peak_concurrency(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the peak number of concurrent requests for each bucket and the time it was first reached.

    Uses a sweep line over +1 (start) and -1 (end) deltas. Each time slice computes its local peak and net
    change; a second, much smaller running sum over the slices adds the concurrency at the start of each one.
    """
    requests = deduplicate_log_entries(
        log.where(is_attempted_request() & (col("duration_ms") > 0)),
        "run_id",
        "action_type",
        "started_at",
        "duration_ms",
    )
    start = unix_micros("started_at")
    deltas = stack(
        lit(2), start, lit(1), start + col("duration_ms") * MILLISECOND, lit(-1)
    )
    net_changes = (
        with_target_bucket(requests, runs)
        .select("target_bucket", deltas.alias("instant", "step"))
        .groupBy("target_bucket", "instant")
        .agg(
            F.sum("step").alias("change"), count_if(col("step") > 0).alias("n_requests")
        )
        .withColumn(
            "slice",
            epoch_period_index(timestamp_micros("instant"), SWEEP_SLICE_DURATION),
        )
    )
    slice_window = Window.partitionBy("target_bucket", "slice").orderBy("instant")
    peak_sort_key = struct("level", (-col("instant")).alias("earliness"))
    slices = (
        net_changes.withColumn("level", F.sum("change").over(slice_window))
        .groupBy("target_bucket", "slice")
        .agg(
            F.sum("change").alias("change"),
            F.sum("n_requests").alias("n_requests"),
            F.max(peak_sort_key).alias("top"),
        )
    )
    start_concurrency = F.sum("change").over(
        Window.partitionBy("target_bucket").orderBy("slice")
    ) - col("change")
    peaks = slices.select(
        "target_bucket",
        "n_requests",
        (start_concurrency + col("top.level")).alias("level"),
        "top.earliness",
    )
    return (
        peaks.groupBy("target_bucket")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.max(struct("level", "earliness")).alias("top"),
        )
        .select(
            "target_bucket",
            "n_requests",
            col("top.level").alias("peak"),
            timestamp_micros(-col("top.earliness")).alias("peak_at"),
        )
    )
