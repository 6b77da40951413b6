"""Bucket inventory: counts by bucket, prefix, style and folder, plus key collisions and unreplicated objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    conv,
    count,
    count_if,
    desc,
    element_at,
    explode,
    inline,
    lit,
    md5,
    row_number,
    sequence,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from bucketframe.functions import keys
from bucketframe.functions.numbers import sum_or_zero
from bucketframe.functions.styles import (
    ALPHABETS,
    DEFAULT_STYLE,
    get_alphabet,
    is_in_scope,
    key_prefix,
    count_prefixes,
)
from bucketframe.operators.keyspace import filter_scope, with_prefixes
from bucketframe.operators.listings import (
    OBJECT_KEY_COLUMNS,
    distinct_keys,
    latest_entries,
    objects_with_max_size,
)
from bucketframe.sources.scratch import materialize


def count_objects(
    listings: DataFrame, known_buckets: DataFrame, style: str = DEFAULT_STYLE
) -> DataFrame:
    """Count the entries, objects, in-scope objects and bytes of every listed or known bucket."""
    objects = objects_with_max_size(listings).unionByName(
        known_buckets.select("bucket_name"), allowMissingColumns=True
    )
    return objects.groupBy("bucket_name").agg(
        sum_or_zero("n_entries").alias("n_entries"),
        count("object_key").alias("n_objects"),
        count_if(is_in_scope(style)).alias("n_in_scope"),
        sum_or_zero("size_bytes").alias("total_bytes"),
    )


def count_objects_by_prefix(listings: DataFrame) -> DataFrame:
    """Return `n_objects` for each bucket and observed `key_prefix`, whether or not a style covers the prefix."""
    by_prefix = distinct_keys(listings).groupBy(
        "bucket_name", key_prefix().alias("key_prefix")
    )
    return by_prefix.agg(count("*").alias("n_objects"))


def prefix_counts(listings: DataFrame, style: str = DEFAULT_STYLE) -> DataFrame:
    """Return `n_objects` for each listed bucket and every prefix of a style, including empty prefixes."""
    buckets = (
        listings.select("bucket_name")
        .distinct()
        .withColumn("alphabet", lit(get_alphabet(style)))
    )
    counts = count_objects_by_prefix(filter_scope(listings, style))
    return (
        with_prefixes(buckets)
        .join(counts, ["bucket_name", "key_prefix"], "left")
        .select(
            "bucket_name",
            "key_prefix",
            coalesce("n_objects", lit(0)).alias("n_objects"),
        )
    )


def style_coverage(objects: DataFrame) -> DataFrame:
    """Count how many of a single bucket's objects each style covers and how many it skips."""
    by_prefix = objects.groupBy(key_prefix().alias("key_prefix")).agg(
        count("*").alias("n_objects")
    )
    per_style = by_prefix.agg(*_style_coverage_aggregates()).select(
        "n_all_keys", inline("styles")
    )
    return per_style.select(
        "prefix_style",
        "n_prefixes",
        col("n_covered").alias("n_objects"),
        (col("n_all_keys") - col("n_covered")).alias("n_skipped"),
    )


def narrowest_style(listings: DataFrame) -> DataFrame:
    """For each bucket, return the style with the fewest prefixes that covers as many keys as the widest style."""
    coverage = (
        count_objects_by_prefix(listings)
        .groupBy("bucket_name")
        .agg(*_style_coverage_aggregates())
    )
    max_covered = element_at("styles", -1).n_covered
    narrowest = F.filter("styles", lambda style: style.n_covered == max_covered)[0]
    return coverage.select(
        "bucket_name", "n_all_keys", narrowest.alias("style")
    ).select(
        "bucket_name",
        "style.*",
        (col("n_all_keys") - col("style.n_covered")).alias("n_unreachable"),
    )


def _style_coverage_aggregates() -> list[Column]:
    """Build aggregates over prefix counts: `n_all_keys` and a `styles` array ordered from narrowest to widest."""
    styles = [
        struct(
            lit(style).alias("prefix_style"),
            lit(count_prefixes(style)).cast("long").alias("n_prefixes"),
            sum_or_zero(when(is_in_scope(style, "key_prefix"), col("n_objects"))).alias(
                "n_covered"
            ),
        )
        for style in ALPHABETS
    ]
    return [
        sum_or_zero("n_objects").alias("n_all_keys"),
        array(*styles).alias("styles"),
    ]


def prefix_skew(
    listings: DataFrame, style: str = DEFAULT_STYLE, top_n: int = 5
) -> DataFrame:
    """Return each bucket's `top_n` prefixes by object count, with their share of its in-scope objects."""
    prefix_totals = (
        objects_with_max_size(filter_scope(listings, style))
        .groupBy("bucket_name", key_prefix().alias("key_prefix"))
        .agg(count("*").alias("n_objects"), F.sum("size_bytes").alias("total_bytes"))
    )
    # Each bucket has at most one row per prefix of the style here, so the window partitions are small.
    bucket_window = Window.partitionBy("bucket_name")
    ranked = prefix_totals.select(
        "bucket_name",
        row_number()
        .over(bucket_window.orderBy(desc("n_objects"), "key_prefix"))
        .alias("place"),
        "key_prefix",
        "n_objects",
        "total_bytes",
        (col("n_objects") / F.sum("n_objects").over(bucket_window)).alias("share"),
        count("*").over(bucket_window).alias("n_prefixes_used"),
    )
    return ranked.where(col("place") <= top_n)


def prefix_fingerprints(listings: DataFrame) -> DataFrame:
    """Compute a 60-bit fingerprint of the keys under each prefix. Equal key sets have equal fingerprints."""
    key_hash = conv(substring(md5("object_key"), 1, 15), 16, 10).cast("long")
    by_prefix = distinct_keys(listings).groupBy(
        "bucket_name", key_prefix().alias("key_prefix")
    )
    return by_prefix.agg(
        count("*").alias("n_objects"), bit_xor(key_hash).alias("fingerprint")
    )


def folder_usage(listings: DataFrame) -> DataFrame:
    """Return recursive object and byte totals for every folder of every bucket. The root is the empty string.

    Objects are pre-aggregated by parent folder, so only folder rows are exploded for each ancestor.
    """
    leaf_totals = (
        objects_with_max_size(listings)
        .groupBy("bucket_name", keys.parent_folder("object_key").alias("leaf"))
        .agg(count("*").alias("n_objects"), F.sum("size_bytes").alias("total_bytes"))
    )
    ancestors = leaf_totals.withColumn(
        "depth", explode(sequence(lit(0), keys.slash_count("leaf")))
    )
    folders = ancestors.withColumn("folder", keys.folder_at_depth("leaf", "depth"))
    return folders.groupBy("bucket_name", "folder", "depth").agg(
        F.sum("n_objects").alias("n_objects"),
        F.sum("total_bytes").alias("total_bytes"),
        sum_or_zero(when(col("folder") == col("leaf"), col("n_objects"))).alias(
            "n_direct"
        ),
    )


def key_collisions(listings: DataFrame) -> DataFrame:
    """Find keys within a bucket that collide after case folding, Unicode normalization or path flattening."""
    group_cols = ["bucket_name", "fold", "folded_key"]
    # Collisions are rare. Counting hashes finds the candidates without sorting any strings.
    hashes = (
        _with_folded_keys(distinct_keys(listings))
        .groupBy(xxhash64(*group_cols).alias("shared_hash"))
        .count()
    )
    duplicates = materialize(
        hashes.where(col("count") > 1).drop("count"), "shared-folds"
    )
    entries = listings.select(*OBJECT_KEY_COLUMNS)
    candidates = _with_folded_keys(entries).join(
        duplicates, xxhash64(*group_cols) == col("shared_hash"), "left_semi"
    )
    # Only the few keys that normalization can affect are sent to Python.
    normalized = distinct_keys(
        entries.where(keys.may_change_under_nfc("object_key"))
    ).withColumns(
        {"fold": lit("unicode"), "folded_key": keys.normalize_nfc("object_key")}
    )
    return (
        candidates.distinct()
        .unionByName(normalized)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_keys"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
        .where(col("n_keys") > 1)
    )


def _with_folded_keys(entries: DataFrame) -> DataFrame:
    folded_keys = stack(
        lit(2),
        lit("case"),
        keys.fold_ascii_case("object_key"),
        lit("last_segment"),
        keys.last_segment("object_key"),
    )
    return entries.select("*", folded_keys.alias("fold", "folded_key")).where(
        col("folded_key") != ""
    )


def sole_copies(listings: DataFrame) -> DataFrame:
    """Count each bucket's objects that exist elsewhere with a matching digest, without one, or not at all."""
    # After deduplication a key has one row per bucket, however often it was listed.
    objects = latest_entries(listings).withColumn(
        "n_holders", count("*").over(Window.partitionBy("object_key"))
    )
    n_same_digest = count("content_md5").over(
        Window.partitionBy("object_key", "content_md5")
    )
    is_replicated = col("safe")
    is_only_copy = col("n_holders") == 1
    return (
        objects.withColumn("safe", n_same_digest > 1)
        .groupBy("bucket_name")
        .agg(
            count_if(is_replicated).alias("n_safe"),
            count_if(~is_replicated & ~is_only_copy).alias("n_unconfirmed"),
            count_if(is_only_copy).alias("n_sole"),
            sum_or_zero(when(~is_replicated, col("size_bytes"))).alias("bytes_at_risk"),
        )
    )
