"""Approximate statistics computed from sketches and samples.

Every row is read, but only summaries and samples are shuffled. The exception is `estimate_request_latency`,
which first shuffles a few columns of each log entry to deduplicate the log.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from bucketframe.functions.numbers import floor_div, sum_or_zero
from bucketframe.functions.styles import key_prefix
from bucketframe.operators.history import deduplicate_log_entries, with_target_bucket
from bucketframe.operators.skew import skew_safe_join, get_shuffle_partitions
from bucketframe.sources.scratch import materialize, materialize_with_metrics

# Base-2 logarithms of the sketch sizes, with the resulting standard errors.
COUNT_SKETCH_BITS = 14  # 0.8%
TRAFFIC_SKETCH_BITS = 20  # 0.1%
OVERLAP_SKETCH_BITS = 12  # 0.008 in Jaccard similarity

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATENCY_ACCURACY = 2_000

SKETCHES_PER_BLOCK = 32

# At this sample size, the probability that a split point is off by 1% of a bucket's keys is below 1e-7.
KEY_SAMPLE_SIZE = 100_000


def estimate_object_counts(listings: DataFrame) -> DataFrame:
    """Return exact entry counts and approximate distinct key and content counts, per bucket and overall."""
    # HLL sketches ignore empty strings, so hash the values first.
    key_hash = xxhash64("object_key")
    content_hash = when(isnotnull("content_md5"), xxhash64("content_md5"))
    bucket_sketches = listings.groupBy("bucket_name").agg(
        count("*").alias("n_entries"),
        hll_sketch_agg(key_hash, COUNT_SKETCH_BITS).alias("keys"),
        hll_sketch_agg(content_hash, COUNT_SKETCH_BITS).alias("contents"),
    )
    total = bucket_sketches.agg(
        sum_or_zero("n_entries").alias("n_entries"),
        hll_union_agg("keys").alias("keys"),
        hll_union_agg("contents").alias("contents"),
    )
    rollup = bucket_sketches.withColumn("level", lit("bucket")).unionByName(
        total.withColumns({"level": lit("total"), "bucket_name": lit("")})
    )
    return rollup.select(
        "level",
        "bucket_name",
        "n_entries",
        hll_sketch_estimate("keys").alias("approx_keys"),
        hll_sketch_estimate("contents").alias("approx_contents"),
    )


def estimate_bucket_overlap(listings: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the key sets of every pair of buckets.

    Keys are never joined: each bucket is aggregated to one theta sketch, and the result has one row per
    pair of sketches. The self-join is blocked, so a sketch is shuffled once per block, not once per pair.
    """
    sketches = listings.groupBy("bucket_name").agg(
        theta_sketch_agg(xxhash64("object_key"), OVERLAP_SKETCH_BITS).alias("sketch")
    )
    sketches, metrics = materialize_with_metrics(
        sketches, "bucket-sketches", n=count("*")
    )
    last_block = lit(max(ceil(metrics["n"] / SKETCHES_PER_BLOCK) - 1, 0))
    block = pmod(xxhash64("bucket_name"), last_block + 1).cast("int")

    def replicate(side: str, block_col: str, replica_col: str) -> DataFrame:
        df = sketches.withColumn(block_col, block).withColumn(
            replica_col, explode(sequence(lit(0), last_block))
        )
        df = df.withColumnsRenamed(
            {"bucket_name": f"bucket_{side}", "sketch": f"sketch_{side}"}
        )
        return df.repartition(
            get_shuffle_partitions(listings.sparkSession), "row", "column"
        )

    joined = replicate("a", "row", "column").join(
        replicate("b", "column", "row").hint("merge"), ["row", "column"]
    )
    pairs = joined.where("bucket_a < bucket_b")

    # Restrict the intersection to the union's sample so that identical key sets give exactly 1.
    union = theta_union("sketch_a", "sketch_b", OVERLAP_SKETCH_BITS)
    intersection = theta_intersection(theta_intersection("sketch_a", "sketch_b"), union)
    overlap = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return pairs.select("bucket_a", "bucket_b", overlap.alias("overlap"))


def estimate_key_ranges(
    listings: DataFrame, n_ranges: int = 16, sample_size: int = KEY_SAMPLE_SIZE
) -> DataFrame:
    """Estimate split points that divide each bucket with at least `n_ranges` keys into roughly equal ranges.

    The first pass estimates each bucket's distinct key count. The second samples about `sample_size` keys
    with the lowest hashes, so duplicates do not bias the result and only the sample is shuffled and sorted.
    Buckets smaller than the sample size are kept in full and split exactly.
    """
    n_keys = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("object_key"), COUNT_SKETCH_BITS)
    )
    rates = materialize(
        listings.groupBy("bucket_name").agg((sample_size / n_keys).alias("share")),
        "sampled-shares",
    )
    normalized_hash = shiftrightunsigned(xxhash64("object_key"), 11) / float(2**53)
    sample = skew_safe_join(
        listings.select("bucket_name", "object_key"), rates, ["bucket_name"], "inner"
    )
    sample = sample.where(normalized_hash < col("share")).drop("share").distinct()

    window = Window.partitionBy("bucket_name").orderBy("object_key")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sample.withColumns(
        {
            "rank": row_number().over(window).cast("long"),
            "n_keys": count("*").over(unbounded),
        }
    )
    first_split = _count_splits_up_to_rank(col("rank") - 1, n_ranges) + 1
    last_split = least(
        _count_splits_up_to_rank(col("rank"), n_ranges), lit(n_ranges - 1)
    )
    return ranked.where(
        (col("n_keys") >= n_ranges) & (first_split <= last_split)
    ).select(
        "bucket_name",
        explode(sequence(first_split, last_split)).alias("split_no"),
        col("object_key").alias("split_key"),
    )


def _count_splits_up_to_rank(rank: Column, n_ranges: int) -> Column:
    return floor_div(rank * n_ranges, col("n_keys")).cast("int")


def estimate_request_latency(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the count and approximate latency percentiles of successful requests, per bucket and action."""
    requests = deduplicate_log_entries(
        log.where("status = 'ok' AND duration_ms IS NOT NULL"),
        "run_id",
        "action_type",
        "duration_ms",
    )
    quantiles = percentile_approx(
        "duration_ms", list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    return (
        with_target_bucket(requests, runs)
        .groupBy("target_bucket", "action_type")
        .agg(
            count("*").alias("n_requests"),
            *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )


def estimate_hot_prefixes(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the prefixes with more than about `min_share` of all distinct events, with their estimated counts.

    A cheap row count, duplicates included, prunes all but a few prefixes. Event IDs are sketched only for
    the remaining candidates, which avoids shuffling the events to deduplicate them.
    """
    prefix_cols = ["bucket_name", "key_prefix"]
    events = events.select("event_id", "bucket_name", key_prefix().alias("key_prefix"))
    n_events = hll_sketch_estimate(hll_sketch_agg("event_id", TRAFFIC_SKETCH_BITS))
    threshold = min_share * events.agg(n_events).first()[0]
    candidates = events.groupBy(*prefix_cols).count().where(col("count") > threshold)
    return (
        skew_safe_join(events, candidates, prefix_cols, "left_semi")
        .groupBy(*prefix_cols)
        .agg(n_events.alias("approx_events"))
        .where(col("approx_events") > threshold)
    )
