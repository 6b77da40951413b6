"""Predict copy failures, so that risky transfers can be throttled or scheduled separately."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, when

from bucketframe.models.features import (
    HOUR_TERMS,
    RUN_TERMS,
    SIZE_TERMS,
    FEATURE_COLUMNS,
    LinearPredictor,
    get_copy_attempts,
    provider_terms,
)
from bucketframe.sources.scratch import materialize_with_metrics, report_metrics

# Regularization strength as an equivalent number of examples, so it only matters with little training data.
PRIOR_EXAMPLES = 5
MAX_ITERATIONS = 25

_FEATURE_TERMS = (
    SIZE_TERMS
    + provider_terms("origin")
    + provider_terms("dest")
    + RUN_TERMS
    + HOUR_TERMS
)


@dataclass(frozen=True)
class CopyFailureModel:
    """A logistic regression on size, retry status, time of day, task count and providers."""

    log_odds: LinearPredictor

    @classmethod
    def fit(cls, attempts: DataFrame) -> CopyFailureModel:
        """Fit on `get_copy_attempts` output. If none or all failed, the model predicts the smoothed failure rate."""
        aggregated = attempts.groupBy(*FEATURE_COLUMNS, "hour_of_day", "status").agg(
            count("*").alias("weight")
        )
        aggregated, totals = materialize_with_metrics(
            aggregated,
            "copy-failure-cells",
            n_all=F.sum("weight"),
            n_failed=F.sum(when(_is_failed(), col("weight"))),
        )
        n_failed = totals["n_failed"]
        n_ok = totals["n_all"] - totals["n_failed"]
        if not n_failed or not n_ok:
            return cls(LinearPredictor(log((n_failed + 1) / (n_ok + 1)), {}))
        estimator = LogisticRegression(
            regParam=PRIOR_EXAMPLES / totals["n_all"], maxIter=MAX_ITERATIONS, tol=1e-4
        )
        return cls(
            LinearPredictor.fit(estimator, aggregated, _FEATURE_TERMS, _is_failed())
        )

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add `risk`, the probability that the attempt fails."""
        return attempts.withColumn("risk", 1 / (1 + exp(-self.log_odds.column())))


def _is_failed() -> Column:
    return col("status") == "failed"


def backtest(
    transfers: DataFrame, runs: DataFrame, configs: DataFrame, cutoff: datetime
) -> tuple[DataFrame, dict]:
    """Train on the attempts before `cutoff` and evaluate on the rest.

    Returns the predicted risks and evaluation metrics. The area under the ROC curve is None unless
    the held-out set contains both failed and successful attempts.
    """
    attempts = get_copy_attempts(transfers, runs, configs)
    is_training = col("started_at") < cutoff
    predictions = CopyFailureModel.fit(attempts.where(is_training)).predict(
        attempts.where(~is_training)
    )
    predictions, metrics = materialize_with_metrics(
        predictions.select("entry_id", _is_failed().alias("failed"), "risk"),
        "copy-failure-risks",
        n_held_out=count("*"),
        n_failed=count_if("failed"),
    )
    metrics["area_under_roc"] = None
    if 0 < metrics["n_failed"] < metrics["n_held_out"]:
        labelled = predictions.withColumn("label", col("failed").cast("double"))
        metrics["area_under_roc"] = BinaryClassificationEvaluator(
            rawPredictionCol="risk"
        ).evaluate(labelled)
    report_metrics(transfers.sparkSession, "copy-failure-quality", metrics)
    return predictions, metrics
