"""Queries that train and apply models on the transfer log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bucketframe.models import copy_failure, copy_time, task_count
from bucketframe.models.features import get_copy_attempts
from bucketframe.models.sync_forecast import forecast_syncs
from bucketframe.operators import throughput
from bucketframe.operators.diff import find_objects_to_copy
from bucketframe.sources.tables import read_table

# Train/test cutoff: models are trained on copies that started before it and evaluated on the rest.
HOLDOUT_START = datetime(2025, 3, 11, tzinfo=UTC)


def copy_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each holdout copy, and report error metrics."""
    predictions, _ = copy_time.backtest(
        *_read_history_tables(spark, data_dir), HOLDOUT_START
    )
    return predictions


def copy_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and predicted failure risk of each holdout copy attempt, and report evaluation metrics."""
    predictions, _ = copy_failure.backtest(
        *_read_history_tables(spark, data_dir), HOLDOUT_START
    )
    return predictions


def recommend_task_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a task count for each bucket pair, with the expected throughput and error rate."""
    return task_count.recommend_task_count(*_read_history_tables(spark, data_dir))


def task_count_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured throughput and error rate of large syncs by task count, with the recommended count."""
    return throughput.task_count_curves(read_table(spark, data_dir, "sync_samples"))


def sync_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the duration and failure count of each rule's pending copies, training on the full history."""
    transfers, runs, configs = _read_history_tables(spark, data_dir)
    time_model = copy_time.CopyTimeModel.fit(
        copy_time.get_timed_copies(transfers, runs, configs)
    )
    failure_model = copy_failure.CopyFailureModel.fit(
        get_copy_attempts(transfers, runs, configs)
    )
    rules = read_table(spark, data_dir, "sync_rules")
    to_copy = find_objects_to_copy(read_table(spark, data_dir, "listings"), rules)
    return forecast_syncs(to_copy, rules, configs, time_model, failure_model)


def _read_history_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("transfer_log", "job_runs", "bucket_configs")
    ]
