"""Split buckets into listing shards of bounded size, even when keys are skewed across prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    lit,
    sequence,
    when,
)

from bucketframe.functions.keys import common_prefix_length
from bucketframe.functions.numbers import ceil_div
from bucketframe.functions.styles import PREFIX_LENGTH
from bucketframe.operators.listings import OBJECT_KEY_COLUMNS, distinct_keys
from bucketframe.operators.ordered import with_range_slices
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize


def adaptive_prefix_shards(
    listings: DataFrame, shards_per_bucket: int = 500, min_limit: int = 10
) -> DataFrame:
    """Assign each key to its shortest prefix that is not oversized, and count the keys per shard.

    A prefix is oversized if it matches more keys than the bucket's limit, which is the bucket's key
    count divided by `shards_per_bucket`, but at least `min_limit`. A key too short to have a prefix
    within the limit gets its own shard, flagged as `exact_key`.
    """
    keys = distinct_keys(listings)
    limit = greatest(ceil_div(count("*"), shards_per_bucket), lit(min_limit))
    limits = keys.groupBy("bucket_name").agg(limit.alias("limit"))
    prefixes = materialize(
        _count_prefixes(_stems(skew_safe_join(keys, limits, ["bucket_name"], "inner"))),
        "prefixes",
    )

    is_oversized = col("n_objects") > col("limit")
    length = F.length("shard")
    parents = prefixes.where(is_oversized).select(
        "bucket_name", col("shard").alias("parent"), is_oversized.alias("divided")
    )
    is_exact_key = is_oversized | (length < PREFIX_LENGTH)
    return (
        prefixes.withColumn("parent", left("shard", length - 1))
        .join(parents, ["bucket_name", "parent"], "left")
        .where(col("divided") | (length <= PREFIX_LENGTH))
        .where(~is_exact_key | (col("n_whole") > 0))
        .select(
            "bucket_name",
            "shard",
            when(is_exact_key, col("n_whole"))
            .otherwise(col("n_objects"))
            .alias("n_objects"),
            is_exact_key.alias("exact_key"),
        )
    )


def _stems(keys: DataFrame) -> DataFrame:
    """Truncate keys past their longest oversized prefix, and count all (`n_objects`) and untruncated (`n_whole`) keys per stem.

    Sorted keys are grouped into blocks no larger than the limit. Keys with an oversized prefix are
    contiguous and outnumber a block, so they include the first or last key of every block they overlap.
    A key's common prefix with those two keys is therefore an upper bound on its oversized prefixes,
    and each block reduces to a few stems regardless of its key count.
    """
    row_number = F.row_number().over(
        Window.partitionBy("slice", "bucket_name").orderBy("object_key")
    )
    blocks = with_range_slices(keys, *OBJECT_KEY_COLUMNS).withColumn(
        "block", ceil_div(row_number, col("limit"))
    )
    block_window = Window.partitionBy("slice", "bucket_name", "block")
    with_bounds = blocks.withColumns(
        {
            "first": F.min("object_key").over(block_window),
            "last": F.max("object_key").over(block_window),
        }
    )
    common_length = greatest(
        *(common_prefix_length("object_key", bound) for bound in ("first", "last"))
    )
    truncated = with_bounds.withColumn(
        "stem", left("object_key", greatest(common_length + 1, lit(PREFIX_LENGTH)))
    )
    return truncated.groupBy("bucket_name", "limit", "stem").agg(
        count("*").alias("n_objects"),
        count_if(col("stem") == col("object_key")).alias("n_whole"),
    )


def _count_prefixes(stems: DataFrame) -> DataFrame:
    """Count the keys under each prefix of a stem. Counts are exact for oversized prefixes and their children."""
    stem_length = F.length("stem")
    lengths = sequence(least(stem_length, lit(PREFIX_LENGTH)), stem_length)
    return (
        stems.withColumn("length", explode(lengths))
        .groupBy("bucket_name", "limit", left("stem", "length").alias("shard"))
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum(
                when(col("length") == stem_length, col("n_whole")).otherwise(0)
            ).alias("n_whole"),
        )
    )
