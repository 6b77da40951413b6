"""Features available before a copy starts, defined as named terms for linear models.

A term is a SQL expression over the output of `get_copy_attempts`. A fitted model is one weight per term,
so it can be inspected, serialized as JSON and applied as a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    log10,
    pmod,
)

from bucketframe.functions.numbers import HOUR, epoch_period_index
from bucketframe.functions.styles import style_alphabet
from bucketframe.operators.history import is_attempted_request, with_cloud_providers
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.endpoints import REQUIRED_SETTING_BY_CLOUD

# Small objects are latency-bound and large ones are bandwidth-bound. A piecewise linear spline
# with knots at these values of log10(size) lets a linear model capture that transition.
SIZE_KNOTS = (4, 5, 5.5, 6, 6.5, 7, 8)
DEFAULT_SIZE_BYTES = 10**6

# Input columns for the terms. log10(size) is rounded to the nearest 1/20, so attempts aggregate into
# a bounded number of groups and the cost of a training pass does not grow with the transfer log.
FEATURE_COLUMNS = [
    "origin_cloud",
    "dest_cloud",
    "size_power",
    "size_known",
    "n_tasks",
    "is_retry",
]
SIZE_STEPS = 20

SIZE_TERMS = [f"greatest(size_power - {knot}, 0)" for knot in SIZE_KNOTS] + [
    "int(size_known)"
]
RUN_TERMS = [
    "ln(1 + greatest(n_tasks, 0))",
    "int(coalesce(n_tasks, 0) >= 1000)",
    "int(is_retry)",
]
HOUR_TERMS = [f"{trig_fn}(2 * pi() * hour_of_day / 24)" for trig_fn in ("sin", "cos")]


def provider_terms(side: str) -> list[str]:
    """Return one-hot terms for the `origin` or `dest` provider, plus an indicator for an unconfigured side."""
    return [f"int({side}_cloud <=> '{name}')" for name in REQUIRED_SETTING_BY_CLOUD] + [
        f"int({side}_cloud IS NULL)"
    ]


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model with an intercept and one weight per term."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        aggregated: DataFrame,
        terms: list[str],
        label: Column,
    ) -> LinearPredictor:
        """Fit an MLlib linear estimator on aggregated attempts, weighted by the `weight` column."""
        features = array_to_vector(
            expr(f"CAST(array({', '.join(terms)}) AS array<double>)")
        )
        examples = aggregated.select(
            features.alias("features"), label.cast("double").alias("label"), "weight"
        )
        model = estimator.fit(examples, {estimator.weightCol: "weight"})
        return cls(
            model.intercept, dict(zip(terms, model.coefficients.toArray().tolist()))
        )

    def column(self) -> Column:
        """Return a column expression for each row's linear score."""
        weighted_terms = (
            f"{weight!r}D * ({term})" for term, weight in self.weights.items() if weight
        )
        return expr(" + ".join([f"{self.intercept!r}D", *weighted_terms]))


def size_features() -> list[Column]:
    """Derive the `size_power` and `size_known` columns from `size_bytes`."""
    log_size = log10(greatest(coalesce("size_bytes", lit(DEFAULT_SIZE_BYTES)), lit(1)))
    return [
        (F.round(log_size * SIZE_STEPS) / SIZE_STEPS).alias("size_power"),
        isnotnull("size_bytes").alias("size_known"),
    ]


def get_copy_attempts(
    transfers: DataFrame, runs: DataFrame, configs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return deduplicated copy attempts with their run's settings and any `extra_columns` from the transfer log.

    Attempts with no matching run are kept, with null run settings. A run with no explicit task
    count defaults to one task per prefix of its prefix style.
    """
    default_n_tasks = F.pow(length(style_alphabet("prefix_style")), 2).cast("int")
    run_settings = with_cloud_providers(runs, configs).select(
        "run_id",
        "bucket_name",
        "dest_bucket",
        "origin_cloud",
        "dest_cloud",
        coalesce("n_tasks", default_n_tasks).alias("n_tasks"),
    )
    copies = transfers.where(
        is_attempted_request() & (col("action_type") == "copy")
    ).select(
        "entry_id",
        "run_id",
        "status",
        "started_at",
        *extra_columns,
        *size_features(),
        (col("attempt") > 1).alias("is_retry"),
        pmod(epoch_period_index("started_at", HOUR), lit(24)).alias("hour_of_day"),
    )
    return skew_safe_join(copies, run_settings, ["run_id"]).distinct()
