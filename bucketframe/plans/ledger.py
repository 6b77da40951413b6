"""The run ledger, which records the outcome for each object.

The ledger is stored in segments named `NUMBER-ACTION-ATTEMPT`. Each retry of a segment contains exactly
the retryable failures of the previous attempt, so final outcomes can be read without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from bucketframe.functions.numbers import sum_or_zero
from bucketframe.sources import paths
from bucketframe.sources.bucket import is_retryable_failure
from bucketframe.sources.scratch import conform_to_schema, no_rows

COPY, PUT, DELETE = "copy", "put", "delete"

# Multipart uploads also record these intermediate steps, which have no visible effect on a bucket.
UPLOAD_STEPS = BEGIN, PART, ABORT = "begin", "part", "abort"

LEDGER_SCHEMA = "object_key string, action_type string, status string, size_bytes long, error_text string"
ATTEMPT_SCHEMA = (
    f"{LEDGER_SCHEMA}, attempt int, n_tasks int, "
    "upload_id string, part_no int, first_byte long, part_md5 string, receipt string"
)


def attempt_path(run_folder: str, segment_no: int, action: str, attempt: int) -> str:
    """Return the output path for one attempt of a ledger segment."""
    return paths.join(run_folder, "ledger", f"{segment_no:06d}-{action}-{attempt:04d}")


def read_attempts(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return every `attempt` of a finished or unfinished run, with its task count in `n_tasks`."""
    return _read(spark, _parts(spark, run_folder))


def read_latest_attempts(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return the latest attempt for each object, upload and part."""
    attempt_paths = _parts(spark, run_folder)
    latest_paths = set(
        {path.rpartition("-")[0]: path for path in attempt_paths}.values()
    )
    retried_paths = [path for path in attempt_paths if path not in latest_paths]
    return (
        _read(spark, latest_paths).union(
            _read(spark, retried_paths).where(~is_retryable_failure())
        )
        if retried_paths
        else _read(spark, latest_paths)
    )


def read_ledger(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return the ledger of a finished or unfinished run, with one row per object and action."""
    return conform_to_schema(
        read_latest_attempts(spark, run_folder).where(
            ~col("action_type").isin(*UPLOAD_STEPS)
        ),
        LEDGER_SCHEMA,
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger into `n_objects` and `total_bytes` by action and status."""
    return ledger.groupBy("action_type", "status").agg(
        count("*").alias("n_objects"), sum_or_zero("size_bytes").alias("total_bytes")
    )


def _parts(spark: SparkSession, run_folder: str) -> list[str]:
    ledger_folder = paths.join(run_folder, "ledger")
    return [
        paths.join(ledger_folder, name)
        for name in paths.list_completed_writes(spark, ledger_folder)
    ]


def _read(spark: SparkSession, attempt_paths: Iterable[str]) -> DataFrame:
    attempt_paths = sorted(attempt_paths)
    return (
        spark.read.schema(ATTEMPT_SCHEMA).parquet(*attempt_paths)
        if attempt_paths
        else no_rows(spark, ATTEMPT_SCHEMA)
    )
