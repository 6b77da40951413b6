"""Hourly change event metrics per bucket."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from bucketframe.functions.numbers import MINUTE, sum_or_zero, truncate_to_utc_hour
from bucketframe.operators.listings import max_row_per_key
from bucketframe.operators.skew import deduplicate_within_batches
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable
from bucketframe.streaming.runner import start_stream

LATENESS_THRESHOLD = 10 * MINUTE

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_HOUR_KEY_COLUMNS = ["bucket_name", "hour_start"]
_SCHEMA = "bucket_name string, hour_start timestamp, n_puts long, n_deletes long, put_bytes long, n_late long"


class BucketActivity:
    """Aggregates puts, deletes, bytes written and late events per bucket and UTC hour of event time.

    Spark's state store holds the seen event IDs and running totals. Each micro-batch writes the hours it updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._hours = BatchTable(spark, paths.join(folder, "hours"), _SCHEMA)

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of change events."""
        is_put = col("is_put")
        changes = events.where(col("event_type").isin("put", "delete")).select(
            "event_id",
            "bucket_name",
            truncate_to_utc_hour("event_time").alias("hour_start"),
            (col("event_type") == "put").alias("is_put"),
            "size_bytes",
            (
                unix_micros("published_at") - unix_micros("event_time")
                > LATENESS_THRESHOLD
            ).alias("is_late"),
        )
        totals = (
            deduplicate_within_batches(changes)
            .dropDuplicates(["event_id"])
            .groupBy(*_HOUR_KEY_COLUMNS)
            .agg(
                count_if(is_put).alias("n_puts"),
                count_if(~is_put).alias("n_deletes"),
                sum_or_zero(when(is_put, col("size_bytes"))).alias("put_bytes"),
                count_if("is_late").alias("n_late"),
            )
        )
        with _default_to_rocksdb_state_store(events.sparkSession):
            return start_stream(totals, self._folder, self._store, trigger_interval)

    def hourly_totals(self) -> DataFrame:
        """Return the latest totals for each bucket and hour."""
        return max_row_per_key(self._hours.rows(), _HOUR_KEY_COLUMNS, ["batch"]).drop(
            "batch"
        )

    def _store(self, updated_totals: DataFrame, batch_id: int) -> None:
        # A replayed batch must be evaluated even if it was already written, or the state store would
        # miss it. Appending again forces evaluation, and is harmless because the totals are identical.
        self._hours.append(updated_totals)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session configures a state store, since state without a watermark outgrows the heap."""
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
