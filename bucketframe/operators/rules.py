"""Validate and filter saved sync rules, and list the bucket pairs they connect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, lower, when

from bucketframe.functions.styles import style_alphabet
from bucketframe.sources.endpoints import REQUIRED_SETTING_BY_CLOUD

BUCKET_PAIR_COLUMNS = ["origin_bucket", "dest_bucket"]


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with a known style and two different buckets, each with its `alphabet`."""
    with_alphabet = rules.select(
        "rule_id",
        *BUCKET_PAIR_COLUMNS,
        style_alphabet("prefix_style").alias("alphabet"),
    )
    return with_alphabet.where("alphabet IS NOT NULL AND origin_bucket != dest_bucket")


def bucket_pairs(rules: DataFrame) -> DataFrame:
    """Return the distinct pairs of different buckets connected by a rule, regardless of style."""
    return (
        rules.where("origin_bucket != dest_bucket")
        .select(*BUCKET_PAIR_COLUMNS)
        .distinct()
    )


def select_non_conflicting_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that have the lowest ID for both of their buckets, so no two share a bucket."""
    rule_buckets = rules.select(
        "rule_id", explode(array(*BUCKET_PAIR_COLUMNS)).alias("bucket_name")
    )
    min_rule_per_bucket = rule_buckets.groupBy("bucket_name").agg(
        F.min("rule_id").alias("rule_id")
    )
    return rules.join(
        min_rule_per_bucket.groupBy("rule_id").count().where("count = 2"),
        "rule_id",
        "left_semi",
    )


def validate_rules(rules: DataFrame, configs: DataFrame) -> DataFrame:
    """Add each rule's first validation error as `problem` (null if valid), and the `side` it applies to."""
    joined = rules
    for side in ("origin", "dest"):
        endpoints = configs.select(
            col("bucket_name").alias(f"{side}_bucket"),
            lit(True).alias(f"{side}_known"),
            _endpoint_config_error().alias(f"{side}_problem"),
        )
        joined = joined.join(endpoints, f"{side}_bucket", "left")

    argument_error = when(
        col("origin_bucket") == col("dest_bucket"), "same_bucket"
    ).when(style_alphabet("prefix_style").isNull(), "unknown_style")
    origin_error, dest_error = (
        when(col(f"{side}_known"), col(f"{side}_problem")).otherwise("no_config")
        for side in ("origin", "dest")
    )
    side = (
        when(argument_error.isNotNull(), None)
        .when(origin_error.isNotNull(), "origin")
        .when(dest_error.isNotNull(), "dest")
    )
    first_error = coalesce(argument_error, origin_error, dest_error)
    return joined.select(
        *rules.columns, first_error.alias("problem"), side.alias("side")
    )


def _endpoint_config_error() -> Column:
    cloud = lower(coalesce("cloud", lit("")))
    error = when(~cloud.isin(*REQUIRED_SETTING_BY_CLOUD), "unknown_cloud")
    for cloud_name, setting, error_code in (
        ("s3", "cloud_region", "no_region"),
        ("grid", "endpoint_url", "no_endpoint"),
    ):
        error = error.when(
            (cloud == cloud_name) & (coalesce(setting, lit("")) == ""), error_code
        )
    return error.when(col("account_name").isNull(), "no_account")
