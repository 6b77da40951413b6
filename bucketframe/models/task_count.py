"""Recommend the task count that maximizes each bucket pair's throughput without causing server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    least,
    lit,
    log,
    row_number,
    unix_micros,
)

from bucketframe.functions.numbers import SECOND
from bucketframe.models.features import get_copy_attempts
from bucketframe.operators.rules import BUCKET_PAIR_COLUMNS
from bucketframe.sources.scratch import materialize

# Errors that indicate an overloaded object store, as opposed to a missing key or a denied request.
SERVER_ERROR_PATTERN = r"^(5\d\d\b|429\b|read timed out|connection reset)"

# Prior strengths: the counts at which a bucket pair's own data has the same weight as the provider-level prior.
PRIOR_RUNS = 3
PRIOR_ERRORS = 5

# A task count is acceptable if its error ratio is within this factor of the bucket pair's lowest.
ERROR_TOLERANCE = 1.25

_PROVIDER_COLUMNS = ["origin_cloud", "dest_cloud"]
_CANDIDATE_KEYS = [*BUCKET_PAIR_COLUMNS, *_PROVIDER_COLUMNS, "n_tasks"]


def recommend_task_count(
    transfers: DataFrame, runs: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return the fastest acceptable task count for each bucket pair, among the counts it has been run with.

    Each bucket pair and task count has few runs, so its throughput and error estimates are shrunk
    towards those of all pairs with the same providers and task count.
    """
    candidates = _aggregate_run_stats(transfers, runs, configs)
    pair_window = Window.partitionBy(*BUCKET_PAIR_COLUMNS)
    peer_window = Window.partitionBy(*_PROVIDER_COLUMNS, "n_tasks")

    mean_log_speed = F.sum("log_speed_sum").over(pair_window) / F.sum("n_runs").over(
        pair_window
    )
    candidates = candidates.withColumn("pair_speed", mean_log_speed).withColumn(
        "speed_gain", col("log_speed_sum") - col("n_runs") * col("pair_speed")
    )
    peer_gain = F.sum("speed_gain").over(peer_window) / (
        F.sum("n_runs").over(peer_window) + PRIOR_RUNS
    )
    smoothed_gain = (col("speed_gain") + PRIOR_RUNS * peer_gain) / (
        col("n_runs") + PRIOR_RUNS
    )
    peer_error_ratio = (F.sum("n_errors").over(peer_window) + PRIOR_ERRORS) / (
        F.sum("usual_errors").over(peer_window) + PRIOR_ERRORS
    )
    error_ratio = (col("n_errors") + PRIOR_ERRORS * peer_error_ratio) / (
        col("usual_errors") + PRIOR_ERRORS
    )
    scored = candidates.withColumns(
        {
            "objects_per_sec": exp(col("pair_speed") + smoothed_gain),
            "error_ratio": error_ratio,
        }
    )

    is_acceptable = col("error_ratio") <= ERROR_TOLERANCE * F.min("error_ratio").over(
        pair_window
    )
    baseline_rate = F.sum("usual_errors").over(pair_window) / F.sum("n_attempts").over(
        pair_window
    )
    scored = scored.withColumns(
        {
            "acceptable": is_acceptable,
            "server_error_rate": least(col("error_ratio") * baseline_rate, lit(1.0)),
            "n_counts_tried": count("*").over(pair_window),
        }
    )
    rank_window = pair_window.orderBy(
        desc("acceptable"), desc("objects_per_sec"), "n_tasks"
    )
    return (
        scored.withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .select(
            *_CANDIDATE_KEYS,
            "objects_per_sec",
            "server_error_rate",
            "n_runs",
            "n_counts_tried",
        )
    )


def _aggregate_run_stats(
    transfers: DataFrame, runs: DataFrame, configs: DataFrame
) -> DataFrame:
    """Aggregate finished runs that copied at least one object into one row per bucket pair and task count.

    Large objects fail more often regardless of task count, so errors are compared with `usual_errors`,
    the expected error count for objects of the same sizes copied to the same provider.
    """
    flagged_transfers = transfers.withColumn(
        "server_error",
        (col("status") == "failed") & col("error_text").rlike(SERVER_ERROR_PATTERN),
    )
    size_band = floor("size_power").alias("size_band")
    band_stats = (
        get_copy_attempts(flagged_transfers, runs, configs, "server_error")
        .where("dest_bucket IS NOT NULL AND n_tasks > 0")
        .withColumnRenamed("bucket_name", "origin_bucket")
        .fillna("unknown", _PROVIDER_COLUMNS)
        .groupBy("run_id", *_CANDIDATE_KEYS, size_band)
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("status") == "ok").alias("n_copied"),
            count_if("server_error").alias("n_errors"),
        )
    )
    band_stats = materialize(band_stats, "copies-by-size")
    baseline_rates = band_stats.groupBy("dest_cloud", "size_band").agg(
        (F.sum("n_errors") / F.sum("n_attempts")).alias("usual_rate")
    )
    run_stats = (
        band_stats.join(baseline_rates, ["dest_cloud", "size_band"])
        .withColumn("usual_errors", col("n_attempts") * col("usual_rate"))
        .groupBy("run_id", *_CANDIDATE_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_attempts", "n_copied", "n_errors", "usual_errors")
            )
        )
    )
    duration_seconds = (unix_micros("ended_at") - unix_micros("launched_at")) / SECOND
    durations = runs.select("run_id", duration_seconds.alias("seconds"))
    finished_runs = run_stats.join(durations, "run_id").where(
        "seconds > 0 AND n_copied > 0"
    )
    return finished_runs.groupBy(*_CANDIDATE_KEYS).agg(
        count("*").alias("n_runs"),
        F.sum(log(col("n_copied") / col("seconds"))).alias("log_speed_sum"),
        *(
            F.sum(name).alias(name)
            for name in ("n_attempts", "n_errors", "usual_errors")
        ),
    )
