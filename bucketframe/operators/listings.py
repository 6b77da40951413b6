"""Deduplicate saved listings to one row per object.

Each operator is a plain aggregation, so duplicates of a hot key are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]


def distinct_keys(listings: DataFrame) -> DataFrame:
    """Return the distinct `bucket_name` and `object_key` pairs."""
    return listings.select(*OBJECT_KEY_COLUMNS).distinct()


def max_size_or_zero(size: Column | str = "size_bytes") -> Column:
    """Return the size to use for planning when entries conflict: the maximum, or zero if all are null."""
    return coalesce(F.max(size), lit(0))


def objects_with_max_size(listings: DataFrame) -> DataFrame:
    """Return each object with its largest listed `size_bytes` and its entry count, `n_entries`."""
    return listings.groupBy(*OBJECT_KEY_COLUMNS).agg(
        max_size_or_zero().alias("size_bytes"), count("*").alias("n_entries")
    )


def latest_entries(listings: DataFrame) -> DataFrame:
    """Return each object's most recently modified entry, breaking ties by greatest size, then digest."""
    latest = F.max(struct("modified_at", "size_bytes", "content_md5"))
    return (
        listings.groupBy(*OBJECT_KEY_COLUMNS)
        .agg(latest.alias("latest"))
        .select(*OBJECT_KEY_COLUMNS, "latest.*")
    )


def max_row_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the maximum row for each key, ordered by `order_cols` with nulls lowest."""
    other_cols = [name for name in df.columns if name not in key_cols + order_cols]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("row"))
        .select(*key_cols, "row.*")
    )
