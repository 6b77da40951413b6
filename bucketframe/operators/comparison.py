"""Compare two buckets by content and metadata to find differences that a key-based sync misses.

The inputs are DataFrames of objects. Bodies are hashed map-side, so they are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    equal_null,
    explode,
    isnull,
    map_keys,
    try_element_at,
    when,
)

from bucketframe.functions.objects import (
    body_digest,
    body_length,
    normalize_metadata,
    metadata_digest,
)
from bucketframe.operators.skew import skew_safe_join


def reconcile(origin: DataFrame, dest: DataFrame) -> DataFrame:
    """Return a comparison `verdict` and the body length on each side for every key in either bucket."""
    origin_digests, dest_digests = (
        objects.select(
            "object_key",
            body_length().alias(f"{side}_bytes"),
            body_digest().alias(f"{side}_body"),
            metadata_digest().alias(f"{side}_metadata"),
        )
        for side, objects in (("origin", origin), ("dest", dest))
    )
    verdict = (
        when(isnull("dest_bytes"), "origin_only")
        .when(isnull("origin_bytes"), "dest_only")
        .when(col("origin_bytes") != col("dest_bytes"), "size_differs")
        .when(col("origin_body") != col("dest_body"), "content_differs")
        .when(col("origin_metadata") != col("dest_metadata"), "metadata_differs")
        .otherwise("same")
    )
    joined = origin_digests.join(dest_digests, "object_key", "full")
    return joined.select(
        "object_key", verdict.alias("verdict"), "origin_bytes", "dest_bytes"
    )


def metadata_drift(origin: DataFrame, dest: DataFrame) -> DataFrame:
    """Return every metadata entry that was lost, added or changed between an object and its copy."""
    joined = origin.select(
        "object_key", normalize_metadata().alias("origin_metadata")
    ).join(
        dest.select("object_key", normalize_metadata().alias("dest_metadata")),
        "object_key",
    )
    metadata_keys = array_union(map_keys("origin_metadata"), map_keys("dest_metadata"))
    metadata_entries = joined.withColumn(
        "meta_name", explode(metadata_keys)
    ).withColumns(
        {
            "origin_value": try_element_at("origin_metadata", "meta_name"),
            "dest_value": try_element_at("dest_metadata", "meta_name"),
        }
    )
    drift = (
        when(isnull("dest_value"), "lost")
        .when(isnull("origin_value"), "added")
        .otherwise("changed")
    )
    return metadata_entries.where(~equal_null("origin_value", "dest_value")).select(
        "object_key", "meta_name", drift.alias("drift"), "origin_value", "dest_value"
    )


def renamed_objects(origin: DataFrame, dest: DataFrame) -> DataFrame:
    """Find missing, non-empty objects whose content exists in the destination under other keys.

    The destination is aggregated to one row per digest first, so duplicate content cannot fan out the join.
    """
    dest_digests = dest.groupBy(body_digest().alias("digest")).agg(
        count("*").alias("n_matches"), F.min("object_key").alias("dest_key")
    )
    candidates = origin.select(
        "object_key", body_length().alias("n_bytes"), body_digest().alias("digest")
    )
    missing = candidates.where("n_bytes > 0").join(
        dest.select("object_key"), "object_key", "left_anti"
    )
    return skew_safe_join(missing, dest_digests, ["digest"], "inner").drop("digest")
