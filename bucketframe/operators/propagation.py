"""Simulate how objects propagate when chained and cyclic syncs are repeated until convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    md5,
    min_by,
    rank,
    sort_array,
    struct,
    to_json,
    unhex,
)

from bucketframe.functions.styles import (
    has_prefix_in_alphabet,
    key_class,
    get_representative_prefixes,
)
from bucketframe.operators.rules import filter_valid_rules
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize, materialize_with_metrics


def simulate_sync_propagation(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the new keys each bucket receives, with `round_no` and `via_rule`, the lowest rule ID that copies the key.

    All rules run concurrently in each round, so a key reaches a bucket along the shortest path of
    rules that cover it. Only the rules are iterated over, and the listings are read once. Keys with
    the same class and the same set of buckets propagate identically, so each such group (`kind`)
    is computed once.
    """
    routes = shortest_routes(rules)
    # Zero-length self-routes outrank every rule, which excludes keys that a bucket already contains.
    self_routes = routes.select("key_class", "dest_bucket").distinct()
    self_routes = self_routes.withColumns(
        {"origin_bucket": col("dest_bucket"), "round_no": lit(0)}
    )
    rank_window = Window.partitionBy("key_class", "dest_bucket").orderBy(
        "round_no", "via_rule"
    )
    ranked_routes = routes.unionByName(
        self_routes, allowMissingColumns=True
    ).withColumn("rank", rank().over(rank_window))

    buckets_per_key = listings.groupBy("object_key").agg(
        sort_array(collect_set("bucket_name")).alias("holders")
    )
    group_hash = unhex(md5(to_json(struct("key_class", "holders"))))
    keys = materialize(
        buckets_per_key.withColumn("key_class", key_class()).withColumn(
            "kind", group_hash
        ),
        "holders",
    )

    key_groups = keys.select("kind", "key_class", "holders").distinct()
    group_arrivals = (
        key_groups.select(
            "kind", "key_class", explode("holders").alias("origin_bucket")
        )
        .join(materialize(ranked_routes, "routes"), ["origin_bucket", "key_class"])
        .groupBy("kind", col("dest_bucket").alias("bucket_name"))
        .agg(
            F.min("round_no").alias("round_no"),
            min_by("via_rule", "rank").alias("via_rule"),
        )
        .where("round_no > 0")
    )
    key_arrivals = skew_safe_join(
        keys.select("object_key", "kind"),
        materialize(group_arrivals, "gains"),
        ["kind"],
        "inner",
    )
    return key_arrivals.select("bucket_name", "object_key", "round_no", "via_rule")


def shortest_routes(rules: DataFrame) -> DataFrame:
    """Return the length and last rule of the shortest path for each key class and bucket pair.

    Each self-join doubles the maximum path length covered. A shortest path contains shortest paths
    of every smaller length, so the search stops once no path reaches the current maximum.
    """
    route_key_cols = ["key_class", "origin_bucket", "dest_bucket"]
    rule_prefixes = filter_valid_rules(rules).withColumn(
        "example", explode(lit(get_representative_prefixes()))
    )
    routes = rule_prefixes.where(has_prefix_in_alphabet("alphabet", "example")).select(
        key_class("example").alias("key_class"),
        "origin_bucket",
        "dest_bucket",
        lit(1).alias("round_no"),
        col("rule_id").alias("via_rule"),
    )
    max_length = 1
    while True:
        frontier = routes.where(col("round_no") == max_length).selectExpr(
            "key_class", "origin_bucket AS start_bucket", "dest_bucket AS origin_bucket"
        )
        extended = frontier.join(routes, ["key_class", "origin_bucket"]).selectExpr(
            "key_class",
            "start_bucket AS origin_bucket",
            "dest_bucket",
            f"round_no + {max_length} AS round_no",
            "via_rule",
        )
        shortest = (
            routes.unionByName(extended.where("origin_bucket != dest_bucket"))
            .groupBy(*route_key_cols)
            .agg(F.min(struct("round_no", "via_rule")).alias("best"))
        )
        max_length *= 2
        routes, metrics = materialize_with_metrics(
            shortest.select(*route_key_cols, "best.*"),
            "routes",
            longest=F.max("round_no"),
        )
        if metrics["longest"] < max_length:
            return routes
