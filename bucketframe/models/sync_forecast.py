"""Forecast the size, duration and failures of each saved sync's pending copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from bucketframe.models.copy_failure import CopyFailureModel
from bucketframe.models.copy_time import CopyTimeModel
from bucketframe.models.features import size_features
from bucketframe.operators.history import with_cloud_providers


def forecast_syncs(
    objects_to_copy: DataFrame,
    rules: DataFrame,
    configs: DataFrame,
    time_model: CopyTimeModel,
    failure_model: CopyFailureModel,
    n_tasks: int = 256,
    hour_of_day: int = 0,
) -> DataFrame:
    """Forecast total bytes, request time and first-attempt failures per rule from `find_objects_to_copy` output.

    `run_seconds` is the total request time divided across `n_tasks` concurrent requests, but no
    less than the longest single copy.
    """
    size_bins = objects_to_copy.groupBy("rule_id", *size_features()).agg(
        count("*").alias("n_objects"), F.sum("size_bytes").alias("total_bytes")
    )
    rule_providers = with_cloud_providers(
        rules.select(
            "rule_id", col("origin_bucket").alias("bucket_name"), "dest_bucket"
        ),
        configs,
    )
    planned_copies = size_bins.join(rule_providers, "rule_id").withColumns(
        {
            "n_tasks": lit(n_tasks),
            "is_retry": lit(False),
            "hour_of_day": lit(hour_of_day),
        }
    )
    predicted_seconds = col("predicted_ms") / 1000
    request_seconds = F.sum(col("n_objects") * predicted_seconds)
    return (
        failure_model.predict(time_model.predict(planned_copies))
        .groupBy("rule_id")
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum("total_bytes").alias("total_bytes"),
            request_seconds.alias("request_seconds"),
            greatest(request_seconds / n_tasks, F.max(predicted_seconds)).alias(
                "run_seconds"
            ),
            F.sum(col("n_objects") * col("risk")).alias("expected_failures"),
        )
    )
