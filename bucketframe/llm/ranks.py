"""Distributed row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from bucketframe.operators.ordered import running_sum
from bucketframe.sources.scratch import materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number within each group, ordered by `order_cols` with nulls first.

    Null keys form their own group. Tied rows get consecutive numbers and are also distributed across tasks.
    """
    materialized = materialize(
        df.withColumn("rank_tie", monotonically_increasing_id()), "unranked"
    )
    keyed = materialized.withColumns(
        {"rank_group": struct(lit(0), *group_cols), "rank_one": lit(1)}
    )
    numbered = running_sum(
        keyed, ["rank_group"], [*order_cols, "rank_tie"], "rank_one", output_col
    )
    return numbered.select(*df.columns, (col(output_col) - 1).alias(output_col))
