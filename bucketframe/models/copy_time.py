"""Predict per-object copy time, to estimate the duration of a planned migration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import product
from math import log

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from bucketframe.models.features import (
    RUN_TERMS,
    SIZE_TERMS,
    FEATURE_COLUMNS,
    LinearPredictor,
    get_copy_attempts,
    provider_terms,
)
from bucketframe.sources.scratch import materialize_with_metrics, report_metrics

RIDGE_PENALTY = 1e-3
DEFAULT_DURATION_MS = 1000
MAX_DURATION_MS = 365 * 24 * 3600 * 1000

# Bandwidth varies by destination, so interaction terms give each one its own size curve.
_INTERACTION_TERMS = [
    f"{dest} * {size}" for dest, size in product(provider_terms("dest"), SIZE_TERMS)
]
_FEATURE_TERMS = (
    SIZE_TERMS
    + provider_terms("origin")
    + provider_terms("dest")
    + _INTERACTION_TERMS
    + RUN_TERMS
)


@dataclass(frozen=True)
class CopyTimeModel:
    """A ridge regression of log duration on size, retry status, task count and providers."""

    log_ms: LinearPredictor

    @classmethod
    def fit(cls, copies: DataFrame) -> CopyTimeModel:
        """Fit on `get_timed_copies` output, in a single pass over the data."""
        aggregated = copies.groupBy(*FEATURE_COLUMNS).agg(
            count("*").alias("weight"), avg(F.log("duration_ms")).alias("log_ms")
        )
        aggregated, totals = materialize_with_metrics(
            aggregated, "copy-time-cells", n_cells=count("*")
        )
        if not totals["n_cells"]:
            return cls(LinearPredictor(log(DEFAULT_DURATION_MS), {}))
        return cls(
            LinearPredictor.fit(
                LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
                aggregated,
                _FEATURE_TERMS,
                col("log_ms"),
            )
        )

    def predict(self, copies: DataFrame) -> DataFrame:
        """Add `predicted_ms`, clamped between one millisecond and one year regardless of object size."""
        clamped_log_ms = least(
            greatest(self.log_ms.column(), lit(0.0)), lit(log(MAX_DURATION_MS))
        )
        return copies.withColumn("predicted_ms", exp(clamped_log_ms))


def get_timed_copies(
    transfers: DataFrame, runs: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return the successful copy attempts (see `get_copy_attempts`) with a known size and duration."""
    timed_transfers = transfers.where(
        "status = 'ok' AND size_bytes IS NOT NULL AND duration_ms > 0"
    )
    return get_copy_attempts(timed_transfers, runs, configs, "duration_ms")


def backtest(
    transfers: DataFrame, runs: DataFrame, configs: DataFrame, cutoff: datetime
) -> tuple[DataFrame, dict]:
    """Train on the copies before `cutoff` and evaluate on the rest.

    Returns the predictions and evaluation metrics, including the mean absolute error of log duration
    for both the model and a baseline that always predicts the training median.
    """
    is_training = col("started_at") < cutoff
    copies, training_stats = materialize_with_metrics(
        get_timed_copies(transfers, runs, configs),
        "copies",
        n_training=count_if(is_training),
        median_ms=percentile_approx(when(is_training, col("duration_ms")), 0.5),
    )
    predictions = CopyTimeModel.fit(copies.where(is_training)).predict(
        copies.where(~is_training)
    )
    actual_log_ms = F.log("actual_ms")
    predictions, metrics = materialize_with_metrics(
        predictions.select(
            "entry_id", col("duration_ms").alias("actual_ms"), "predicted_ms"
        ),
        "copy-time-predictions",
        n_held_out=count("*"),
        error=avg(F.abs(F.log("predicted_ms") - actual_log_ms)),
        baseline_error=avg(
            F.abs(F.log(lit(max(training_stats["median_ms"], 1))) - actual_log_ms)
        ),
    )
    metrics["n_training"] = training_stats["n_training"]
    report_metrics(transfers.sparkSession, "copy-time-quality", metrics)
    return predictions, metrics
