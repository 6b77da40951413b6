"""Alerts for written objects that were not copied to a destination in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from bucketframe.functions.numbers import HOUR, floor_div
from bucketframe.operators.history import puts_to_replicate, successful_copies
from bucketframe.operators.rules import BUCKET_PAIR_COLUMNS
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable, collect_periods
from bucketframe.sources.scratch import materialize
from bucketframe.streaming.runner import start_stream

# Both tables are partitioned into periods of this many time slots (one day with the default `max_lag`).
SLOTS_PER_PERIOD = 24

_ROUTE_COLUMNS = [*BUCKET_PAIR_COLUMNS, "object_key"]
_PUT_COLUMNS = [*_ROUTE_COLUMNS, "event_id", "at"]
_ROUTE_SCHEMA = "origin_bucket string, dest_bucket string, object_key string"
_COPIES_SCHEMA = f"{_ROUTE_SCHEMA}, slot long, first_at long, last_at long"
_ALERTS_SCHEMA = f"{_ROUTE_SCHEMA}, event_id long, at long, served boolean"


class OverdueCopies:
    """Tracks puts that were not replicated within `max_lag` microseconds.

    A put is `served` if a successful copy of its key starts at most `max_lag` after it. An unserved put
    is stored as an alert, which a matching copy retracts no matter how late its log entry arrives.
    Only the first and last copy times are stored for each key and time slot of length `max_lag`.
    A put's replication window spans two slots, so two lookups replace a range join of puts and copies.
    """

    def __init__(self, spark: SparkSession, folder: str, max_lag: int = HOUR):
        self._folder = folder
        self._allowance = max_lag
        copies_path, alerts_path = (
            paths.join(folder, name) for name in ("copies", "alerts")
        )
        self._copies = BatchTable(
            spark, copies_path, _COPIES_SCHEMA, _period(col("slot"))
        )
        self._alerts = BatchTable(
            spark, alerts_path, _ALERTS_SCHEMA, _period(floor_div(col("at"), max_lag))
        )

    def start(
        self,
        events: DataFrame,
        log: DataFrame,
        runs: DataFrame,
        rules: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on streams of change events and log entries; `runs` and `rules` are static tables."""
        puts = puts_to_replicate(events, rules).select(
            *_ROUTE_COLUMNS, "event_id", unix_micros("event_time").alias("at")
        )
        copies = successful_copies(log, runs).select(
            *_ROUTE_COLUMNS, unix_micros("started_at").alias("at")
        )
        return start_stream(
            puts.unionByName(copies, allowMissingColumns=True),
            self._folder,
            self._handle,
            trigger_interval,
        )

    def alerts(self, as_of: datetime | None = None) -> DataFrame:
        """Return the unserved puts due before `as_of`. If it is omitted, assume input has ended and return all."""
        alerts = (
            _aggregate_served_status(self._alerts.rows())
            .where("NOT served")
            .select(
                "event_id",
                "dest_bucket",
                col("origin_bucket").alias("bucket_name"),
                "object_key",
                timestamp_micros(col("at") + self._allowance).alias("due_at"),
            )
        )
        return alerts if as_of is None else alerts.where(col("due_at") < as_of)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        event_time = col("at")
        slot = floor_div(col("at"), self._allowance)
        copies = batch.where("event_id IS NULL").withColumns(
            {"slot": slot, "first_at": event_time, "last_at": event_time}
        )
        new_copies = self._copies.append(_aggregate_copy_times(copies), batch_id)

        # A copy can only match puts in its own slot or the previous one, so prune all other alert partitions.
        stored_alerts = self._alerts.rows(
            before=batch_id, periods=_affected_periods(new_copies, -1)
        )
        open_alerts = _aggregate_served_status(
            stored_alerts.join(new_copies, _ROUTE_COLUMNS, "left_semi")
        ).where("NOT served")
        puts = batch.where("event_id IS NOT NULL").select(*_PUT_COLUMNS).distinct()
        candidates = puts.withColumn("is_new", lit(True)).unionByName(
            open_alerts.select(*_PUT_COLUMNS, lit(False).alias("is_new"))
        )
        candidates = materialize(candidates.withColumn("slot", slot), "waits")
        joined = skew_safe_join(
            candidates, self._copies_around(candidates), [*_ROUTE_COLUMNS, "slot"]
        )
        is_served = coalesce(
            (col("last_at") >= event_time)
            | (col("next_at") <= event_time + self._allowance),
            lit(False),
        )
        # Write only status changes: new puts that are unserved, and open alerts that are now served.
        self._alerts.append(
            joined.withColumn("served", is_served).where("served != is_new"), batch_id
        )

    def _copies_around(self, puts: DataFrame) -> DataFrame:
        """Return, per key and slot, the last copy time in that slot and the first copy time in the next."""
        unpivoted_times = expr(
            "stack(2, slot, last_at, NULL, slot - 1, NULL, first_at)"
        )
        return (
            self._copies.rows(periods=_affected_periods(puts, 1))
            .select(
                *_ROUTE_COLUMNS, unpivoted_times.alias("slot", "last_at", "next_at")
            )
            .groupBy(*_ROUTE_COLUMNS, "slot")
            .agg(F.max("last_at").alias("last_at"), F.min("next_at").alias("next_at"))
        )


def _period(slot: Column) -> Column:
    return floor_div(slot, SLOTS_PER_PERIOD)


def _affected_periods(df: DataFrame, slot_offset: int) -> list[int]:
    """Collect the periods that contain each row's `slot` and `slot + slot_offset`."""
    return collect_periods(
        df, explode(array(_period(col("slot")), _period(col("slot") + slot_offset)))
    )


def _aggregate_copy_times(copies: DataFrame) -> DataFrame:
    return copies.groupBy(*_ROUTE_COLUMNS, "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _aggregate_served_status(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_PUT_COLUMNS).agg(bool_or("served").alias("served"))
