"""Exact prefix and positional filters for the Jaccard similarity of shingle sets (Xiao et al., 2008).

Within each block (`place`), shingles are sorted by ascending frequency. The overlap of two documents is bounded
by the number of shingles each has from their first shared one onward, so a matching pair must share a shingle
in both prefixes. Pages that only share a template have their unique shingles first and are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bucketframe.functions.numbers import ceil_div
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize

# Approximate cost of shuffling a document to one more group, measured in pairwise comparisons.
SHUFFLE_COST = 20

_SHINGLE_KEYS = ["place", "shingle"]
_GROUP_KEYS = ["place", "by_shingle", "group"]


def shared_prefixes(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each document's prefix shingles: those that could be the first one shared by a matching pair.

    `members` has `place`, `doc_id`, `size` and `shingles`. The smaller document of a pair must have the shingle
    in an even shorter prefix, which `may_be_smaller` flags. A document with no output rows has no match in its block.
    """
    shingles = members.select(
        "place", "doc_id", "size", explode("shingles").alias("shingle")
    )
    repeated = materialize(
        shingles.groupBy(*_SHINGLE_KEYS).count().where("count > 1"), "repeated-shingles"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ordered = skew_safe_join(shingles, repeated, _SHINGLE_KEYS, "inner").groupBy(
        "place", "doc_id", "size"
    )
    ordered = ordered.agg(rarest_first.alias("shared")).withColumn(
        "n_shared", F.size("shared")
    )

    size, n_shared = col("size"), col("n_shared")
    prefix_length = greatest(
        n_shared - ceil_div(threshold_pct * size, 100) + 1, lit(0)
    ).cast("int")
    prefixes = ordered.select(
        "*", posexplode(F.slice("shared", 1, prefix_length)).alias("at", "shingle")
    )
    # A match requires (100 + threshold_pct) * overlap >= threshold_pct * (size + partner's size).
    max_partner_size = (
        (100 + threshold_pct) * (n_shared - col("at")).cast("long")
        - threshold_pct * size
    ) / threshold_pct
    prefixes = materialize(
        prefixes.select(
            *_SHINGLE_KEYS, "doc_id", "size", max_partner_size.alias("largest_partner")
        ),
        "prefixes",
    )

    prefixes = prefixes.withColumn("may_be_smaller", col("largest_partner") >= size)
    min_sizes = (
        prefixes.where("may_be_smaller")
        .groupBy(*_SHINGLE_KEYS)
        .agg(F.min("size").alias("smallest"))
    )
    candidates = skew_safe_join(prefixes, min_sizes, _SHINGLE_KEYS, "inner").where(
        "largest_partner >= smallest"
    )
    return materialize(
        candidates.select(*_SHINGLE_KEYS, "doc_id", "may_be_smaller"), "shared-prefixes"
    )


def open_groups(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Build comparison groups that cover every matching pair spanning two known connected components.

    Returns `place`, `doc_id`, `component_id` and `probes`. Every such pair has a document outside its group's
    largest component and a document flagged `may_be_smaller`; whichever set is smaller becomes the probe side.
    A block is split into one group per shingle, unless repeated comparisons make it cheaper to keep it whole.
    """
    labelled = prefixes.join(components, "doc_id", "left")
    labelled = labelled.withColumn("component_id", ifnull("component_id", "doc_id"))
    per_shingle = labelled.withColumns(
        {"by_shingle": lit(True), "group": col("shingle")}
    ).drop("shingle")
    per_block = labelled.groupBy("place", "doc_id", "component_id").agg(
        bool_or("may_be_smaller").alias("may_be_smaller")
    )
    per_block = per_block.withColumns({"by_shingle": lit(False), "group": col("place")})
    members = materialize(per_shingle.unionByName(per_block), "prefix-groups")

    groups = materialize(_deduplicate_unresolved_groups(members), "open-groups")
    cost = col("n").cast("double") * (col("n_probes") + SHUFFLE_COST)
    by_shingle = col("by_shingle")
    cost_delta = F.sum(when(by_shingle, cost).otherwise(-cost))
    strategies = groups.groupBy("place").agg((cost_delta < 0).alias("by_shingle"))
    selected = skew_safe_join(
        members,
        skew_safe_join(groups, strategies, ["place", "by_shingle"], "left_semi"),
        _GROUP_KEYS,
        "inner",
    )

    is_outside_largest = col("component_id") != col("largest")
    is_probe = when(col("smaller_probe"), col("may_be_smaller")).otherwise(
        is_outside_largest
    )
    return selected.select(
        xxhash64(*_GROUP_KEYS).alias("place"),
        "doc_id",
        "component_id",
        is_probe.alias("probes"),
    )


def _deduplicate_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that may still contain a new match, deduplicated by their members and probes."""
    component_stats = members.groupBy(*_GROUP_KEYS, "component_id").agg(
        count("*").alias("n"),
        count_if("may_be_smaller").alias("n_smaller"),
        bit_xor(xxhash64("doc_id")).alias("members"),
        bit_xor(xxhash64("doc_id", "may_be_smaller")).alias("marked_members"),
    )
    largest_component = F.max(struct("n", "component_id"))
    n_outside = F.sum("n") - largest_component["n"]
    n_smaller = F.sum("n_smaller")
    groups = component_stats.groupBy(*_GROUP_KEYS).agg(
        F.sum("n").alias("n"),
        least(n_outside, n_smaller).alias("n_probes"),
        (n_smaller < n_outside).alias("smaller_probe"),
        largest_component["component_id"].alias("largest"),
        when(n_smaller < n_outside, bit_xor("marked_members"))
        .otherwise(bit_xor("members"))
        .alias("members"),
    )
    dedup_keys = [name for name in groups.columns if name != "group"]
    return (
        groups.where("n_probes > 0")
        .groupBy(*dedup_keys)
        .agg(F.min("group").alias("group"))
    )
