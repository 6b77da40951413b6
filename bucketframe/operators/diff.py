"""Diff bucket listings to find objects that are missing from destinations.

A sync compares keys only: a key listed in the destination is never considered missing. The
`*_by_rule` operators evaluate all saved rules in one pass over the listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    ifnull,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from bucketframe.functions.numbers import floor_div, sum_or_zero
from bucketframe.functions.styles import has_prefix_in_alphabet
from bucketframe.operators.keyspace import filter_scope
from bucketframe.operators.listings import max_size_or_zero, latest_entries
from bucketframe.operators.ordered import running_sum
from bucketframe.operators.rules import (
    BUCKET_PAIR_COLUMNS,
    bucket_pairs,
    filter_valid_rules,
)
from bucketframe.operators.skew import (
    ROWS_PER_BLOCK,
    skew_safe_join,
    get_shuffle_partitions,
)

GIBIBYTE = 2**30


def missing_objects(origin: DataFrame, dest: DataFrame) -> DataFrame:
    """Return the origin entries whose `object_key` is not in the destination, preserving duplicates."""
    return skew_safe_join(
        origin, dest.select("object_key").distinct(), ["object_key"], "left_anti"
    )


def sync_summary(origin: DataFrame, dest: DataFrame) -> DataFrame:
    """Return one row with counts of origin entries, destination entries, missing entries and distinct missing keys."""
    tagged = origin.select("object_key", lit(True).alias("is_origin")).unionByName(
        dest.select("object_key", lit(False).alias("is_origin"))
    )
    return _summarize_key_counts(
        _count_by_side(tagged.withColumn("size_bytes", lit(0)), []), []
    )


def get_in_scope_origin_entries(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every origin entry in scope for a valid rule, with that rule's ID and buckets."""
    entries = listings.withColumnRenamed("bucket_name", "origin_bucket")
    return (
        entries.join(filter_valid_rules(rules), "origin_bucket")
        .where(has_prefix_in_alphabet("alphabet"))
        .drop("alphabet")
    )


def missing_objects_by_rule(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, return the in-scope origin entries whose key is not in its destination."""
    in_scope = get_in_scope_origin_entries(listings, rules).select(
        "rule_id", "dest_bucket", "object_key", "size_bytes"
    )
    entries = filter_scope(listings).select(
        col("bucket_name").alias("dest_bucket"), "object_key"
    )
    dest_keys = skew_safe_join(
        entries, filter_valid_rules(rules), ["dest_bucket"], "left_semi"
    ).distinct()
    return skew_safe_join(
        in_scope, dest_keys, ["dest_bucket", "object_key"], "left_anti"
    ).drop("dest_bucket")


def missing_in_manifests(origin: DataFrame, dest: DataFrame) -> DataFrame:
    """Compute `missing_objects` for two bucketed manifests, using a shuffle-free sort-merge join."""
    return _expand_by_count(origin.join(dest.hint("merge"), "object_key", "left_anti"))


def missing_in_manifest_by_rule(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute `missing_objects_by_rule` from one bucketed manifest of all buckets, without shuffling its entries.

    All entries for a key are co-located in one shard, so the buckets that contain it can be collected locally.
    """
    entries = filter_scope(manifest)
    buckets_by_key = entries.groupBy("object_key").agg(
        collect_set("bucket_name").alias("holders")
    )
    in_scope = get_in_scope_origin_entries(
        entries.join(buckets_by_key.hint("merge"), "object_key", "left"), rules
    )
    missing = in_scope.where(
        ~ifnull(array_contains("holders", col("dest_bucket")), lit(False))
    )
    return _expand_by_count(
        missing.select("rule_id", "object_key", "size_bytes", "n_entries")
    )


def sync_summary_by_rule(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `sync_summary` counts for each rule, with zeros if neither bucket has any entries."""
    rule_ids = filter_valid_rules(rules).select("rule_id")
    key_counts = _compare_by_rule(listings, rules).unionByName(
        rule_ids, allowMissingColumns=True
    )
    return _summarize_key_counts(key_counts, ["rule_id"])


def find_objects_to_copy(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, return the distinct missing keys with their largest listed `size_bytes`."""
    return (
        _compare_by_rule(listings, rules)
        .where("n_dest = 0")
        .select("rule_id", "object_key", "size_bytes")
    )


def stale_copies(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, find the in-scope keys whose latest origin and destination entries have different digests.

    A sync never refreshes these, and a migration that compares only keys would delete the origin's version.
    """
    entry = struct("modified_at", "size_bytes", "content_md5")
    is_origin = col("is_origin")
    latest_by_side = (
        _tag_entries_by_side(listings, filter_valid_rules(rules))
        .where(has_prefix_in_alphabet("alphabet"))
        .groupBy("rule_id", "object_key")
        .agg(
            F.max(when(is_origin, entry)).alias("origin"),
            F.max(when(~is_origin, entry)).alias("dest"),
        )
    )
    return latest_by_side.where("origin.content_md5 != dest.content_md5").selectExpr(
        "rule_id",
        "object_key",
        "origin.content_md5 AS origin_md5",
        "dest.content_md5 AS dest_md5",
        "origin.modified_at > dest.modified_at AS origin_is_newer",
    )


def differing_prefixes(fingerprints: DataFrame, rules: DataFrame) -> DataFrame:
    """For each bucket pair, return the prefixes whose `prefix_fingerprints` differ, with both object counts."""
    is_origin = col("is_origin")
    prefixes = (
        _tag_entries_by_side(fingerprints, bucket_pairs(rules))
        .groupBy(*BUCKET_PAIR_COLUMNS, "key_prefix")
        .agg(
            sum_or_zero(when(is_origin, col("n_objects"))).alias("n_origin"),
            sum_or_zero(when(~is_origin, col("n_objects"))).alias("n_dest"),
            bit_xor("fingerprint").alias("difference"),
        )
    )
    return prefixes.where("n_origin != n_dest OR difference != 0").drop("difference")


def copy_batches(
    listings: DataFrame, rules: DataFrame, batch_bytes: int = GIBIBYTE
) -> DataFrame:
    """Split each rule's missing objects into contiguous key ranges of about `batch_bytes`."""
    totals = running_sum(
        find_objects_to_copy(listings, rules),
        ["rule_id"],
        ["object_key"],
        "size_bytes",
        "bytes_so_far",
    )
    batch_no = floor_div(col("bytes_so_far") - col("size_bytes"), batch_bytes)
    return totals.groupBy("rule_id", batch_no.alias("batch_no")).agg(
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
        count("*").alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def spot_check_sample(
    listings: DataFrame, rules: DataFrame, size: int = 100
) -> DataFrame:
    """For each bucket pair, sample the `size` common keys with the lowest MD5.

    Ranking by hash makes the sample deterministic. The top `size` keys per salt are selected first,
    so the final window ranks only those candidates instead of every key in a bucket pair.
    """
    key_counts = _count_by_side(
        _tag_entries_by_side(listings, bucket_pairs(rules)), BUCKET_PAIR_COLUMNS
    )
    common_keys = key_counts.where("n_origin > 0 AND n_dest > 0")
    pair_window = Window.partitionBy(*BUCKET_PAIR_COLUMNS).orderBy(
        md5("object_key"), "object_key"
    )
    salt = pmod(
        xxhash64("object_key"), lit(get_shuffle_partitions(listings.sparkSession))
    )
    salted_window = Window.partitionBy(*BUCKET_PAIR_COLUMNS, salt).orderBy(
        md5("object_key"), "object_key"
    )
    top_per_salt = common_keys.withColumn(
        "place", row_number().over(salted_window)
    ).where(col("place") <= size)
    ranked = top_per_salt.select(
        *BUCKET_PAIR_COLUMNS, "object_key", row_number().over(pair_window).alias("pick")
    )
    totals = common_keys.groupBy(*BUCKET_PAIR_COLUMNS).agg(
        count("*").alias("n_candidates")
    )
    return ranked.where(col("pick") <= size).join(totals, BUCKET_PAIR_COLUMNS)


def fan_in_conflicts(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find keys that multiple origins would sync to the same destination with different digests."""
    pairs = (
        filter_valid_rules(rules)
        .groupBy(*BUCKET_PAIR_COLUMNS)
        .agg(collect_set("alphabet").alias("alphabets"))
    )
    fan_ins = pairs.withColumn(
        "n_links", count("*").over(Window.partitionBy("dest_bucket"))
    ).where("n_links > 1")
    origins = fan_ins.withColumnRenamed("origin_bucket", "bucket_name")
    objects = latest_entries(
        skew_safe_join(listings, origins, ["bucket_name"], "left_semi")
    ).where("content_md5 IS NOT NULL")
    in_scope = exists("alphabets", lambda alphabet: has_prefix_in_alphabet(alphabet))
    candidates = skew_safe_join(objects, origins, ["bucket_name"], "inner").where(
        in_scope
    )
    conflicts = (
        candidates.groupBy("dest_bucket", "object_key")
        .agg(
            count("*").alias("n_origins"),
            count_distinct("content_md5").alias("n_contents"),
        )
        .where("n_contents > 1")
    )
    entries = listings.select(col("bucket_name").alias("dest_bucket"), "object_key")
    dest_keys = (
        skew_safe_join(entries, fan_ins, ["dest_bucket"], "left_semi")
        .distinct()
        .withColumn("in_dest", lit(True))
    )
    return conflicts.join(dest_keys, ["dest_bucket", "object_key"], "left").fillna(
        {"in_dest": False}
    )


def _tag_entries_by_side(listings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each entry to every bucket pair that includes its bucket, marking the side with `is_origin`."""
    sides = stack(lit(2), "origin_bucket", lit(True), "dest_bucket", lit(False))
    return listings.join(
        pairs.select("*", sides.alias("bucket_name", "is_origin")), "bucket_name"
    )


def _compare_by_rule(listings: DataFrame, rules: DataFrame) -> DataFrame:
    in_scope = _tag_entries_by_side(listings, filter_valid_rules(rules)).where(
        has_prefix_in_alphabet("alphabet")
    )
    return _count_by_side(in_scope, ["rule_id"])


def _count_by_side(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each key's entries per side. Unlike a full outer join, this combines hot keys before the shuffle."""
    is_origin = col("is_origin")
    return entries.groupBy(*group_cols, "object_key").agg(
        count_if(is_origin).alias("n_origin"),
        count_if(~is_origin).alias("n_dest"),
        max_size_or_zero(when(is_origin, col("size_bytes"))).alias("size_bytes"),
    )


def _summarize_key_counts(
    key_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    is_missing = col("n_dest") == 0
    return key_counts.groupBy(*group_cols).agg(
        sum_or_zero("n_origin").alias("n_origin"),
        sum_or_zero("n_dest").alias("n_dest"),
        sum_or_zero(when(is_missing, col("n_origin"))).alias("n_missing"),
        count_if(is_missing).alias("n_to_copy"),
    )


def _expand_by_count(df: DataFrame) -> DataFrame:
    """Repeat each row `n_entries` times, exploding in blocks to keep the arrays small for large counts."""
    n = col("n_entries")
    blocks = df.withColumn(
        "n_entries", explode(sequence(n, lit(1), lit(-ROWS_PER_BLOCK)))
    )
    copies = array_repeat(lit(0), least(n, lit(ROWS_PER_BLOCK)).cast("int"))
    return blocks.withColumn("n_entries", explode(copies)).drop("n_entries")
