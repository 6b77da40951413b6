"""Append-only Parquet tables, partitioned as `batch=N/write=ID[/period=P]`.

A write is committed once its directory has a `_SUCCESS` marker, so partial writes are never read and need
no cleanup. Spark handles partition pruning, and readers merge batches with their own aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from bucketframe.sources import paths
from bucketframe.sources.scratch import MARK_SUCCESS_SETTING, conform_to_schema, no_rows


class BatchTable:
    """An append-only table with a fixed schema.

    `period` is an optional low-cardinality integer expression to partition by, such as a day number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column | None = None,
        options: dict[str, str] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._period = period
        self._options = options or {}

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no batches."""
        return max((batch_id for batch_id, _ in self._finished()), default=None)

    def rows(
        self,
        since: int | None = None,
        before: int | None = None,
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        """Read committed rows with their `batch` column, optionally filtered by batch range and period."""
        df = self._read(
            write_dir
            for batch_id, write_dir in self._finished()
            if (since is None or batch_id >= since)
            and (before is None or batch_id < before)
        )
        return df if periods is None else df.where(col("period").isin(list(periods)))

    def writes(self) -> set[str]:
        """Return the committed write directories. Unlike batch IDs, these distinguish concurrent writers."""
        return {write_dir for _, write_dir in self._finished()}

    def rows_in(self, write_dirs: Collection[str]) -> DataFrame:
        """Read the rows in the given write directories (see `writes`), with their `batch` column."""
        return self._read(sorted(write_dirs))

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch and return the stored rows. If a stream replays the last `batch_id`, nothing is written.

        Without an ID, the rows are written to a staging directory and then committed as the next batch,
        so concurrent writers are ordered by completion time.
        """
        write_partition = f"write={uuid.uuid4().hex}"
        if batch_id is None:
            staging_dir = paths.join(self._path, "_unnumbered", write_partition)
            self._write(df, staging_dir)
            write_dir = paths.join(
                self._path, f"batch={self._next_batch()}", write_partition
            )
            paths.rename(self._spark, staging_dir, write_dir)
        elif (last_batch_id := self.last_batch()) == batch_id:
            return self.rows(since=batch_id)
        elif last_batch_id is not None and last_batch_id > batch_id:
            raise ValueError(
                f"{self._path} is past batch {batch_id}; was the stream's checkpoint replaced?"
            )
        else:
            write_dir = paths.join(self._path, f"batch={batch_id}", write_partition)
            self._write(df, write_dir)
        paths.write_success_marker(self._spark, write_dir)
        return self._read([write_dir])

    def _next_batch(self) -> int:
        return (self.last_batch() or 0) + 1

    def _finished(self) -> list[tuple[int, str]]:
        subdirs = paths.list_completed_writes(
            self._spark, self._path, "batch=*/write=*"
        )
        return [
            (
                int(name.partition("/")[0].removeprefix("batch=")),
                paths.join(self._path, name),
            )
            for name in subdirs
        ]

    def _write(self, df: DataFrame, write_dir: str) -> None:
        df = conform_to_schema(df, self._schema)
        if self._period is None:
            writer = df.write
        else:
            writer = df.withColumn("period", self._period).write.partitionBy("period")
        writer.options(**self._options).option(MARK_SUCCESS_SETTING, False).parquet(
            write_dir
        )

    def _read(self, write_dirs: Iterable[str]) -> DataFrame:
        schema = f"{self._schema}, batch long, write string{'' if self._period is None else ', period long'}"
        if not (write_dirs := list(write_dirs)):
            return no_rows(self._spark, schema).drop("write")
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*write_dirs)
            .drop("write")
        )


def collect_periods(df: DataFrame, period: Column) -> list[int]:
    """Collect the sorted distinct periods in `df`. Filtering on them as literals enables partition pruning."""
    return sorted(
        row.period for row in df.select(period.alias("period")).distinct().collect()
    )
