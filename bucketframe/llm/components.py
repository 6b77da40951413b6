"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    greatest,
    ifnull,
    inline,
    least,
    struct,
)

from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize, materialize_with_metrics


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to its `component_id`, the smallest ID in its component.

    The smallest ID of a component has no row of its own. The number of iterations is logarithmic in the
    longest path, each iteration is materialized, and no node's adjacency list is collected in a single task.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges_df = materialize(
        edges_df.where(col("high") != col("low")).distinct(), "edges"
    )
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        # Reconnect each node's larger neighbours (large-star), then smaller ones (small-star), to its minimum neighbour.
        joined_df = skew_safe_join(edges_df, parents_df.toDF("low", "above"), ["low"])
        joined_df = skew_safe_join(joined_df, parents_df, ["high"], "inner")
        low = ifnull("above", "low")
        min_id = least(low, "parent").alias("low")
        new_edges = array(
            struct("high", min_id),
            struct(greatest(low, "parent").alias("high"), min_id),
        )
        changed = col("above").isNotNull() | (col("low") != col("parent"))
        candidate_df = joined_df.select(
            inline(new_edges), changed.alias("moved")
        ).where(col("high") != col("low"))
        deduped_df = candidate_df.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        edges_df, metrics = materialize_with_metrics(
            deduped_df, "edges", moved=count_if("moved")
        )
        edges_df = edges_df.drop("moved")
        if not metrics["moved"]:
            return edges_df.toDF("doc_id", "component_id")
