"""Joins and row expansions that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from bucketframe.sources.scratch import materialize

ROWS_PER_BLOCK = 50_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose cost Spark cannot estimate from data size."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per join key.

    Adaptive query execution only splits a skewed partition if the join does not share its partitioning
    with an upstream or downstream aggregation. Adding a hash of the join keys to the condition prevents
    that sharing and provides a numeric sort key. Join keys are compared with null-safe equality.
    """
    lookup_cols = {name: f"lookup_{name}" for name in on}
    join_conditions = [xxhash64(*on) == xxhash64(*lookup_cols.values())]
    join_conditions += [
        equal_null(name, lookup_name) for name, lookup_name in lookup_cols.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(lookup_cols), join_conditions, how
    ).drop(*lookup_cols.values())


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no partial aggregation and shuffles every duplicate of a row to
    one task. This function provides that map-side step.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def split_by_group_size(
    df: DataFrame, group_col: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `max_rows` rows, and the rows of larger groups (None if there are none)."""
    large_groups = (
        df.groupBy(group_col).count().where(col("count") > max_rows).select(group_col)
    )
    if large_groups.isEmpty():
        return df, None
    large_groups = materialize(large_groups, "large-groups")
    return skew_safe_join(df, large_groups, [group_col], "left_anti"), skew_safe_join(
        df, large_groups, [group_col], "left_semi"
    )


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, stored in `output_col`.

    Ranges are split into blocks and repartitioned before they are expanded, so a very large range
    neither builds a huge array nor creates a straggler task.
    """
    block_start = col("block_start")
    blocks = df.where(first <= last).withColumn(
        "block_start", explode(sequence(first, last, lit(ROWS_PER_BLOCK)))
    )
    repartitioned = blocks.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    block_values = sequence(
        block_start, least(block_start + (ROWS_PER_BLOCK - 1), last)
    )
    return repartitioned.withColumn(output_col, explode(block_values)).drop(
        "block_start"
    )
