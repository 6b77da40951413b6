"""Reports on past runs, built from the transfer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketframe.operators import history, lineage
from bucketframe.sources.tables import read_table


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transfer log by run, action and status, with throughput in objects per second."""
    return history.run_summary(*_read_log_and_runs(spark, data_dir))


def retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations whose latest attempt failed and that no later run has resolved."""
    return history.retry_list(*_read_log_and_runs(spark, data_dir))


def unsafe_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin objects that past migrations deleted during a dry run or without a completed copy."""
    return history.unsafe_deletes(*_read_log_and_runs(spark, data_dir))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each object write and its next copy to each destination."""
    events = read_table(spark, data_dir, "object_events")
    rules = read_table(spark, data_dir, "sync_rules")
    return history.replication_lag(events, *_read_log_and_runs(spark, data_dir), rules)


def provider_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily copy volume and failure rate for each pair of providers."""
    return history.provider_traffic(
        *_read_log_and_runs(spark, data_dir),
        read_table(spark, data_dir, "bucket_configs"),
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests per bucket, to help keep task counts within a store's limits."""
    return history.peak_concurrency(*_read_log_and_runs(spark, data_dir))


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copied object back through successive syncs to its original bucket."""
    return lineage.copy_lineage(*_read_log_and_runs(spark, data_dir))


def _read_log_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "transfer_log"), read_table(
        spark, data_dir, "job_runs"
    )
