"""Track the progress of running jobs from their transfer log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery

from bucketframe.functions.numbers import floor_div, sum_or_zero
from bucketframe.operators.history import is_attempted_request
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable, collect_periods
from bucketframe.sources.scratch import materialize
from bucketframe.streaming.runner import start_stream

# Runs start and finish in ID order, so each micro-batch touches only a few partitions of the state table.
RUNS_PER_PERIOD = 4096
N_PERIODS = 256

_ACTION_KEY_COLUMNS = ["run_id", "action_type"]
_OBJECT_KEY_COLUMNS = [*_ACTION_KEY_COLUMNS, "object_key"]
_STATE_TYPE = (
    "struct<started_at: timestamp, entry_id: long, ok: boolean, size_bytes: long>"
)
_STATES_SCHEMA = f"run_id long, action_type string, object_key string, state {_STATE_TYPE}, previous {_STATE_TYPE}"
_TOTALS_SCHEMA = "run_id long, action_type string, n_done long, n_failing long, done_bytes long, last_started_at timestamp"


class RunProgress:
    """Tracks completed objects, still-failing objects and bytes transferred per run and action.

    An object's state is its latest attempt. Each micro-batch stores the changed states with their previous
    values and appends only the deltas to the totals, so a long run is never re-aggregated from scratch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._states = BatchTable(
            spark, paths.join(folder, "states"), _STATES_SCHEMA, _period()
        )
        self._totals = BatchTable(spark, paths.join(folder, "totals"), _TOTALS_SCHEMA)

    def start(
        self, log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of transfer log entries."""
        state = struct(
            "started_at", "entry_id", (col("status") == "ok").alias("ok"), "size_bytes"
        )
        attempts = log.where(is_attempted_request()).select(
            *_OBJECT_KEY_COLUMNS, state.alias("state")
        )
        return start_stream(attempts, self._folder, self._handle, trigger_interval)

    def totals(self) -> DataFrame:
        """Return the current totals for each run and action."""
        return _aggregate_totals(self._totals.rows())

    def _handle(self, attempts: DataFrame, batch_id: int) -> None:
        latest = materialize(
            attempts.groupBy(*_OBJECT_KEY_COLUMNS).agg(F.max("state").alias("state")),
            "latest-attempts",
        )
        stored = self._states.rows(
            before=batch_id, periods=collect_periods(latest, _period())
        )
        previous = (
            stored.join(latest, _OBJECT_KEY_COLUMNS, "left_semi")
            .groupBy(*_OBJECT_KEY_COLUMNS)
            .agg(F.max("state").alias("previous"))
        )
        changed = latest.join(previous, _OBJECT_KEY_COLUMNS, "left").where(
            "previous IS NULL OR state > previous"
        )

        new_metrics = _state_contributions("state")
        old_metrics = _state_contributions("previous")
        deltas = self._states.append(changed, batch_id).select(
            *_ACTION_KEY_COLUMNS,
            *(
                (new_metrics[name] - old_metrics[name]).alias(name)
                for name in new_metrics
            ),
            col("state.started_at").alias("last_started_at"),
        )
        self._totals.append(_aggregate_totals(deltas), batch_id)


def _period() -> Column:
    return pmod(floor_div(col("run_id"), RUNS_PER_PERIOD), lit(N_PERIODS))


def _state_contributions(state_column: str) -> dict[str, Column]:
    """Return the contribution of an object's state to each total, or zero if the state is null."""
    is_ok = col(f"{state_column}.ok")
    return {
        "n_done": when(is_ok, 1).otherwise(0),
        "n_failing": when(~is_ok, 1).otherwise(0),
        "done_bytes": coalesce(when(is_ok, col(f"{state_column}.size_bytes")), lit(0)),
    }


def _aggregate_totals(df: DataFrame) -> DataFrame:
    sums = (
        sum_or_zero(name).alias(name) for name in ("n_done", "n_failing", "done_bytes")
    )
    return df.groupBy(*_ACTION_KEY_COLUMNS).agg(
        *sums, F.max("last_started_at").alias("last_started_at")
    )
