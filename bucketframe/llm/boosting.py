"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    percentile_approx,
    posexplode,
)

from bucketframe.sources.scratch import materialize_with_metrics

# L2 regularization strength for leaf values.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """Splits (feature, inclusive left threshold) and leaf values by node ID. Node n has children 2n and 2n + 1."""

    splits: dict[int, tuple[str, float]]
    values: dict[int, float]

    def sql(self, node: int = 1, numbers: bool = False) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf node ID if `numbers` is true."""
        if node not in self.splits:
            return str(node) if numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold!r}D, {self.sql(2 * node, numbers)}, {self.sql(2 * node + 1, numbers)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: tuple[Tree, ...]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class. Input columns must match the feature names."""
        return 1 / (1 + exp(-expr(" + ".join(tree.sql() for tree in self.trees))))


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    n_trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
    n_bins: int = 32,
) -> BoostedTrees:
    """Fit a binary classifier using Newton boosting on the logistic loss.

    `train_df` must be materialized, with non-null features and a `label` of 0 or 1. Features are binned
    by quantile and identical rows are collapsed into counts. Each tree level then needs one aggregation,
    which returns at most one row per node, feature and bin. Training stops early when a tree finds no
    split. With no training rows, the model favours the negative class.
    """
    quantiles = [i / n_bins for i in range(1, n_bins + 1)]
    edges = train_df.agg(
        *(percentile_approx(col(name).cast("double"), quantiles) for name in features)
    ).first()
    bin_cols = [
        _round_up_to_bin_edge(name, sorted(set(values or ())))
        for name, values in zip(features, edges)
    ]
    binned_df = train_df.groupBy(*bin_cols, "label").agg(count("*").alias("n"))
    binned_df, metrics = materialize_with_metrics(
        binned_df, "binned-examples", n=F.sum("n"), ones=expr("sum(n * label)")
    )

    model = BoostedTrees(
        (
            Tree(
                {},
                {
                    1: log(
                        (metrics["ones"] + 0.5) / (metrics["n"] - metrics["ones"] + 1)
                    )
                },
            ),
        )
    )
    for _ in range(n_trees):
        tree = _fit_tree(
            binned_df.withColumn("chance", model.probability()),
            features,
            depth,
            learning_rate,
        )
        if not tree.splits:
            break
        model = BoostedTrees((*model.trees, tree))
    return model


def _round_up_to_bin_edge(feature: str, edges: list[float]) -> Column:
    cases = " ".join(f"WHEN {feature} <= {edge!r}D THEN {edge!r}D" for edge in edges)
    return expr(f"CASE {cases} ELSE double('inf') END" if edges else "0D").alias(
        feature
    )


def _fit_tree(
    df: DataFrame, features: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    tree = Tree({}, {1: 0.0})
    # Sum as decimals so that the result is independent of row order and training is deterministic.
    gradient = "n * (chance - label)"
    hessian = "n * chance * (1 - chance)"
    sums = [
        expr(f"double(sum(CAST({term} AS decimal(28, 12))))")
        for term in (gradient, hessian)
    ]
    for level in range(depth):
        frontier_df = df.withColumn("node", expr(tree.sql(numbers=True))).where(
            col("node") >= 2**level
        )
        exploded_df = frontier_df.select(
            "node", "n", "chance", "label", posexplode(array(*features))
        )
        histograms = defaultdict(list)
        for node, feature_index, *bin_stats in (
            exploded_df.groupBy("node", "pos", "col").agg(*sums).collect()
        ):
            histograms[node, features[feature_index]].append(tuple(bin_stats))
        best_splits = {}
        for (node, feature), bins in sorted(histograms.items()):
            for gain, threshold, child_sums in _iter_candidate_splits(sorted(bins)):
                if gain > best_splits.get(node, (1e-3,))[0]:
                    best_splits[node] = gain, (feature, threshold), child_sums
        for node, (_, split, child_sums) in best_splits.items():
            tree.splits[node] = split
            tree.values.update(
                {
                    2 * node + i: -learning_rate * g / (h + L2_PENALTY)
                    for i, (g, h) in enumerate(child_sums)
                }
            )
        if not best_splits:
            break
    return tree


def _iter_candidate_splits(
    bins: list[tuple[float, float, float]],
) -> Iterable[tuple[float, float, tuple]]:
    """Yield the gain, threshold and left/right sums for each split of a histogram of (edge, gradient, hessian)."""
    sum_g = sum(stats[1] for stats in bins)
    sum_h = sum(stats[2] for stats in bins)
    g = 0.0
    h = 0.0
    for threshold, gradient, hessian in bins[:-1]:
        g, h = g + gradient, h + hessian
        gain = (
            g**2 / (h + L2_PENALTY)
            + (sum_g - g) ** 2 / (sum_h - h + L2_PENALTY)
            - sum_g**2 / (sum_h + L2_PENALTY)
        )
        yield gain, threshold, ((g, h), (sum_g - g, sum_h - h))
