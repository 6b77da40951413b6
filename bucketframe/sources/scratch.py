"""Materialize intermediate results.

Jobs truncate lineage by writing Parquet to the cluster's shared checkpoint directory. Unlike a cached
DataFrame, a materialized table survives executor loss, and its size is known when joins are planned.
Results read from these tables lazily, so this module never deletes them: set a lifecycle rule on the directory.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketframe.sources import paths

log = logging.getLogger(__name__)

MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to all executors."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bucketframe-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path, by default under the checkpoint directory."""
    parent = parent or paths.join(shared_folder(spark), "bucketframe")
    return paths.join(parent, f"{label}-{uuid.uuid4().hex}")


def save(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads from it."""
    writer = rows.write.option(MARK_SUCCESS_SETTING, True).options(**options or {})
    writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, *partition_by: str, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like `save`, but also compute aggregate metrics in the same pass. Null metrics are returned as zero."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    saved_df = save(observed_df, path, *partition_by)
    return saved_df, {name: value or 0 for name, value in observation.get.items()}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and store it in the checkpoint directory."""
    return save(rows, new_folder_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like `materialize`, but also compute aggregate metrics in the same pass."""
    return save_with_metrics(rows, new_folder_path(rows.sparkSession, label), **metrics)


def report_metrics(
    spark: SparkSession, label: str, metrics: dict[str, float | None]
) -> None:
    """Log a job's metrics and write them to a JSON file in the checkpoint directory."""
    path = f"{new_folder_path(spark, label)}.json"
    paths.write_json(spark, path, metrics)
    log.info(
        "%s: %s; see %s",
        label,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
        path,
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_local_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as job metrics. It is embedded in the plan and needs no tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a schema, filling missing columns with nulls."""
    return rows.to(StructType.fromDDL(schema))
