"""Analyze how the throughput and error rate of large syncs vary with task count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, lit, row_number, try_divide, when

from bucketframe.operators.rules import BUCKET_PAIR_COLUMNS

_COUNTER_COLUMNS = ["n_tasks", "duration_ms", "n_copied", "n_server_errors"]


def task_count_curves(
    samples: DataFrame, error_budget: float = 0.01, min_throughput_ratio: float = 0.95
) -> DataFrame:
    """Return `n_intervals`, `objects_per_sec`, `error_rate` and `recommended` per bucket pair and task count.

    One task count is recommended per pair: among those with an error rate within `error_budget`, the
    smallest that reaches `min_throughput_ratio` of their peak throughput. If none is within budget, the
    one with the lowest error rate is recommended. Samples are deduplicated, and those with a null
    counter or without a positive duration are dropped.
    """
    valid_samples = (
        samples.select("sample_id", *BUCKET_PAIR_COLUMNS, *_COUNTER_COLUMNS)
        .dropna(subset=_COUNTER_COLUMNS)
        .where("duration_ms > 0")
        .distinct()
    )
    total_copied = F.sum("n_copied")
    total_errors = F.sum("n_server_errors")
    curves = valid_samples.groupBy(*BUCKET_PAIR_COLUMNS, "n_tasks").agg(
        count("*").alias("n_intervals"),
        (1000 * total_copied / F.sum("duration_ms")).alias("objects_per_sec"),
        ifnull(try_divide(total_errors, total_copied + total_errors), lit(0.0)).alias(
            "error_rate"
        ),
    )
    pair_window = Window.partitionBy(*BUCKET_PAIR_COLUMNS)
    within_budget = col("error_rate") <= error_budget
    peak_throughput = F.max(when(within_budget, col("objects_per_sec"))).over(
        pair_window
    )
    flagged = curves.withColumn(
        "good",
        within_budget
        & (col("objects_per_sec") >= min_throughput_ratio * peak_throughput),
    )
    rank_window = pair_window.orderBy(
        when(col("good"), -1).otherwise(col("error_rate")), "n_tasks"
    )
    return flagged.withColumn("recommended", row_number().over(rank_window) == 1).drop(
        "good"
    )
