"""Detect bursts of failed requests against a bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from bucketframe.functions.numbers import DAY, HOUR, SECOND, floor_div
from bucketframe.operators.history import with_target_bucket
from bucketframe.operators.listings import max_row_per_key
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable, collect_periods
from bucketframe.sources.scratch import materialize
from bucketframe.streaming.runner import start_stream

MAX_GAP = 60 * SECOND
MIN_FAILURES = 3

_FAILURE_COLUMNS = ["target_bucket", "entry_id", "object_key", "at"]
_FAILURES_SCHEMA = "target_bucket string, entry_id long, object_key string, at long"
_BURSTS_SCHEMA = (
    "target_bucket string, first_at long, last_at long, n_failures long, n_objects long"
)
_BURST_KEY_COLUMNS = ["target_bucket", "first_at"]
_HOUR_KEY_COLUMNS = ["target_bucket", "hour"]


class FailureBursts:
    """Sessionizes each target bucket's failures into bursts with gaps of at most `max_gap` microseconds.

    A late failure can extend a burst backwards or merge two bursts, so failures are persisted and each
    micro-batch recomputes only the bursts that reach into the hours of its failures. Both tables are
    partitioned by day, and a burst is written to every day partition in which a failure could extend it.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = MAX_GAP):
        self._folder = folder
        self._max_gap = max_gap
        failures_path, bursts_path = (
            paths.join(folder, name) for name in ("failures", "bursts")
        )
        self._failures = BatchTable(
            spark, failures_path, _FAILURES_SCHEMA, floor_div(col("at"), DAY)
        )
        self._bursts = BatchTable(
            spark, bursts_path, _BURSTS_SCHEMA, _explode_time_units(DAY, margin=max_gap)
        )

    def start(
        self, log: DataFrame, runs: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of transfer log entries; `runs` is a static table."""
        failures = with_target_bucket(log.where("status = 'failed'"), runs).withColumn(
            "at", unix_micros("started_at")
        )
        return start_stream(
            failures.select(*_FAILURE_COLUMNS),
            self._folder,
            self._handle,
            trigger_interval,
        )

    def bursts(self, min_failures: int = MIN_FAILURES) -> DataFrame:
        """Return the bursts with at least `min_failures` failures, including those that may still be ongoing."""
        bursts = _latest_bursts(self._bursts.rows()).where(
            col("n_failures") >= max(min_failures, 1)
        )
        timestamp_columns = (
            timestamp_micros(name).alias(name) for name in ("first_at", "last_at")
        )
        return bursts.select(
            "target_bucket", *timestamp_columns, "n_failures", "n_objects"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        new_failures = self._failures.append(batch.distinct(), batch_id)
        new_ranges = new_failures.groupBy(
            "target_bucket", floor_div(col("at"), HOUR).alias("hour")
        )
        new_ranges = new_ranges.agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at")
        )
        # A burst's later rows cover at least the range of its earlier ones, so pruning never skips a superseding row.
        candidates = _latest_bursts(
            self._bursts.rows(
                before=batch_id, periods=collect_periods(new_failures, col("period"))
            )
        )
        candidates = candidates.where("n_failures > 0").withColumn(
            "hour", _explode_time_units(HOUR, margin=self._max_gap)
        )
        affected_bursts = (
            candidates.join(new_ranges, _HOUR_KEY_COLUMNS, "left_semi")
            .select(*_BURST_KEY_COLUMNS, "last_at")
            .distinct()
        )

        recompute_ranges = new_ranges.unionByName(
            affected_bursts.withColumn("hour", _explode_time_units(HOUR))
        ).groupBy(*_HOUR_KEY_COLUMNS)
        recompute_ranges = recompute_ranges.agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )
        recompute_ranges = materialize(recompute_ranges, "stretches")
        stored_failures = self._failures.rows(
            periods=collect_periods(
                recompute_ranges, floor_div(col("hour"), DAY // HOUR)
            )
        )
        failures = skew_safe_join(
            stored_failures.withColumn("hour", floor_div(col("at"), HOUR)),
            recompute_ranges,
            _HOUR_KEY_COLUMNS,
            "inner",
        )
        recomputed_bursts = find_bursts(
            failures.where("at BETWEEN since AND until")
            .select(*_FAILURE_COLUMNS)
            .distinct(),
            self._max_gap,
        )
        # Retract each affected burst with a zero-count tombstone. A recomputed burst with the same start overrides it.
        tombstones = affected_bursts.withColumns(
            {"n_failures": lit(0), "n_objects": lit(0)}
        )
        self._bursts.append(recomputed_bursts.unionByName(tombstones), batch_id)


def find_bursts(failures: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Sessionize deduplicated failures, with columns `target_bucket`, `object_key` and `at`, into bursts.

    Failures in the same period of length `max_gap` always belong to the same burst. The window
    therefore sorts at most one row per period, however many failures an outage produces.
    """
    period_keys = ["target_bucket", "period"]
    per_key = (
        failures.withColumn("period", floor_div(col("at"), max_gap))
        .groupBy(*period_keys, "object_key")
        .agg(
            F.min("at").alias("earliest"),
            F.max("at").alias("latest"),
            count("*").alias("n_failures"),
        )
    )
    periods = per_key.groupBy(*period_keys).agg(
        F.min("earliest").alias("first_at"), F.max("latest").alias("last_at")
    )
    window = Window.partitionBy("target_bucket").orderBy("period")
    continues_burst = col("first_at") - lag("last_at").over(window) <= max_gap
    burst_starts = periods.withColumn(
        "start", when(continues_burst, None).otherwise(col("first_at"))
    )
    period_to_burst = burst_starts.select(
        *period_keys, F.max("start").over(window).alias("first_at")
    )
    return (
        skew_safe_join(per_key, period_to_burst, period_keys, "inner")
        .groupBy("target_bucket", "first_at")
        .agg(
            F.max("latest").alias("last_at"),
            F.sum("n_failures").alias("n_failures"),
            count_distinct("object_key").alias("n_objects"),
        )
    )


def _latest_bursts(bursts: DataFrame) -> DataFrame:
    return max_row_per_key(
        bursts.drop("period"), _BURST_KEY_COLUMNS, ["batch", "n_failures"]
    )


def _explode_time_units(unit: int, margin: int = 0) -> Column:
    """Explode a burst into one row per hour or day that it spans, padded by `margin` on both sides."""
    start = col("first_at") - margin
    end = col("last_at") + margin
    return explode(sequence(floor_div(start, unit), floor_div(end, unit)))
