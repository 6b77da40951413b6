"""Running aggregates over groups that may be too large for one task.

A window partitioned by group would sort an entire skewed group in one task. Instead, rows are range
partitioned into slices, each slice is aggregated independently, and only the totals of groups that
cross a slice boundary are carried forward. `order_cols` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    ifnull,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
)

from bucketframe.operators.skew import get_shuffle_partitions
from bucketframe.sources.scratch import materialize


def with_range_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range partition by `order_cols` and add `slice`, the index of each consecutive task-sized range.

    The result is partitioned by `slice`, so windows that partition by it need no further shuffle.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "slice", spark_partition_id()
    )
    return partitioned.repartitionById(get_shuffle_partitions(df.sparkSession), "slice")


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum of the non-null `value_col` up to and including each row."""
    return _running_aggregate(
        df,
        group_cols,
        order_cols,
        value_col,
        output_col,
        F.sum,
        lambda local, carry: local + ifnull(carry, lit(0)),
    )


def running_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the minimum of `value_col` up to and including each row, ignoring nulls."""
    return _running_aggregate(
        df, group_cols, order_cols, value_col, output_col, F.min, least
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy("slice", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Slice boundaries come from sampling, so materialize to give both consumers below the same slices.
    sliced = materialize(
        with_range_slices(df, *group_cols, *order_cols).withColumn(
            output_col, aggregate(value_col).over(running_window)
        ),
        "slices",
    )

    # Only a slice's last group can produce a carry, and only its first group can receive one.
    boundaries = sliced.groupBy("slice").agg(
        F.min(struct(*group_cols)).alias("first"),
        F.max(struct(*group_cols, *order_cols, output_col)).alias("last"),
    )
    first_group = struct(
        *(col(f"first.{column}") for column in group_cols), lit(None).alias(output_col)
    )
    last_group = struct(
        *(col(f"last.{column}") for column in [*group_cols, output_col])
    )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        boundaries.select("slice", inline(array(first_group, last_group)))
        .select(
            "slice",
            *group_cols,
            aggregate(output_col).over(preceding_slices).alias("carried"),
        )
        .where(col("carried").isNotNull())
        .distinct()
    )

    # Safe to broadcast: there is at most one carry per slice, regardless of the row count.
    joined = sliced.join(broadcast(carries), ["slice", *group_cols], "left")
    return joined.select(
        *df.columns, combine(col(output_col), col("carried")).alias(output_col)
    )
