"""Keep a destination in sync by copying objects as they arrive in an objects table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from bucketframe.functions.numbers import sum_or_zero
from bucketframe.functions.styles import is_in_scope
from bucketframe.operators.skew import skew_safe_join
from bucketframe.plans.ledger import COPY
from bucketframe.plans.run import JobOptions, Run, Workload, validate_bucket_pair
from bucketframe.plans.sync import COPIED_COUNTER
from bucketframe.plans.uploads import copy_entries
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import OK, Bucket
from bucketframe.sources.places import ROW_LOCATION_TYPE, row_location
from bucketframe.sources.table_bucket import TableBucket
from bucketframe.sources.tables import (
    BYTES_PER_MICRO_BATCH,
    OBJECTS_SCHEMA,
    stream_parquet,
)
from bucketframe.streaming.runner import start_stream

_LEDGER_SCHEMA = "object_key string, size_bytes long, outcome string"
_DECISIONS_SCHEMA = f"{_LEDGER_SCHEMA}, version {ROW_LOCATION_TYPE}"


class ContinuousSync:
    """Copies each incoming object that is in scope for the key style and missing from the destination.

    The stream carries only keys and row locations; bodies are copied directly from the source files.
    Each micro-batch looks up its own keys in the destination, so the destination is never listed.
    Copy decisions are persisted before any copy starts. A batch replayed after a restart therefore
    repeats the same copies instead of mistaking its earlier writes for pre-existing objects.
    An object is recorded as copied only if the copy reports success, since a concurrent writer may create the key first.
    """

    def __init__(
        self,
        arrivals_path: str,
        dest: Bucket,
        folder: str,
        options: JobOptions = JobOptions(),
    ):
        spark = dest.spark
        self._origin = TableBucket(spark, arrivals_path)
        self._dest = dest
        self._folder = folder
        self._options = options
        self._decisions = BatchTable(
            spark, paths.join(folder, "decisions"), _DECISIONS_SCHEMA
        )
        self._ledger = BatchTable(spark, paths.join(folder, "ledger"), _LEDGER_SCHEMA)

    def start(
        self,
        trigger_interval: str | None = None,
        bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
    ) -> StreamingQuery:
        """Start the streaming query. A failed copy stops the stream, and a restart retries that batch."""
        if self._options.dry_run:
            raise ValueError("a continuous sync has no dry run")
        validate_bucket_pair(self._origin, self._dest)
        self._origin.check()
        self._dest.check(write=True)
        objects = stream_parquet(
            self._dest.spark, self._origin.location, OBJECTS_SCHEMA, bytes_per_batch
        )
        arrivals = objects.select(
            "object_key", "size_bytes", row_location().alias("version")
        )
        return start_stream(arrivals, self._folder, self._handle, trigger_interval)

    def ledger(self) -> DataFrame:
        """Return one row per processed object, with its `outcome`: `out_of_scope`, `present` or `copied`."""
        return self._ledger.rows().drop("batch")

    def _handle(self, arrivals: DataFrame, batch_id: int) -> None:
        run = Run("sync-batch", self._options, self._origin, self._dest)
        arrivals = run.snapshot("arrivals", arrivals, n_arrivals=count("*"))
        decisions = self._decisions.append(
            self._decide(arrivals, run.tasks_for(run.counts["n_arrivals"])), batch_id
        )
        to_copy = decisions.where("outcome = 'copied'").select(
            "object_key", "size_bytes", "version"
        )
        n_objects, n_bytes = to_copy.agg(count("*"), sum_or_zero("size_bytes")).first()
        copy_entries(
            run,
            self._origin,
            self._dest,
            Workload(to_copy, n_objects, n_bytes),
            only_new=True,
        )
        run.raise_on_failures(COPIED_COUNTER)

        results = skew_safe_join(
            decisions, run.outcomes(COPY).select("object_key", "status"), ["object_key"]
        )
        has_write_conflict = (col("outcome") == "copied") & (col("status") != OK)
        outcome = when(has_write_conflict, "present").otherwise(col("outcome"))
        self._ledger.append(results.withColumn("outcome", outcome), batch_id)

    def _decide(self, arrivals: DataFrame, n_tasks: int) -> DataFrame:
        """Assign each row an outcome. If a new key has duplicates, the first is `copied` and the rest are `present`."""
        in_scope = is_in_scope(self._options.style)
        first_versions = (
            arrivals.where(in_scope)
            .groupBy("object_key")
            .agg(F.min("version").alias("first"))
        )
        new_keys = first_versions.join(
            self._dest.holding(first_versions.select("object_key"), n_tasks),
            "object_key",
            "left_anti",
        )
        is_first = col("version") == col("first")
        outcome = (
            when(~in_scope, "out_of_scope")
            .when(is_first, "copied")
            .otherwise("present")
        )
        return skew_safe_join(arrivals, new_keys, ["object_key"]).withColumn(
            "outcome", outcome
        )
