"""Test physical plans and the code paths that only run on large or skewed input."""

import re
from itertools import accumulate
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
)

from bucketframe.operators.lineage import copy_lineage
from bucketframe.operators.ordered import running_min, running_sum
from bucketframe.operators.pages import trace_page_chains
from bucketframe.operators.propagation import simulate_sync_propagation
from bucketframe.operators.skew import (
    ROWS_PER_BLOCK,
    explode_range,
    skew_safe_join,
    deduplicate_within_batches,
)
from bucketframe.queries import all_queries, sql_specifications
from bucketframe.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
    spark_settings,
    table,
)

QUERIES = all_queries()
SPECIFICATIONS = sql_specifications()

# Simulate large input by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        *[
            "missing_objects",
            "sync_summary",
            "prefix_counts",
            "prefix_table",
            "fill_plan",
            "generate_keys",
            "folder_usage",
        ],
        *[
            "generate_payloads",
            "verify_payloads",
            "reconcile_buckets",
            "renamed_objects",
            "approx_bucket_overlap",
        ],
        *[
            "run_summary",
            "retry_list",
            "unsafe_deletes",
            "peak_concurrency",
            "spot_check_sample",
            "sync_buckets",
        ],
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_shuffling_bodies(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))

    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert not any(re.search(r"\bbody#", columns) for columns in shuffle_inputs)


def test_prefix_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["filter_prefix"](spark, awkward_dir))
    assert "StringStartsWith(object_key,_t)" in plan and "content_md5" not in plan


def test_sample_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(QUERIES["spot_check_sample"](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("how", "n_rows"), [("left", 30_000), ("inner", 30_000), ("left_anti", 0)]
)
def test_skew_safe_join_splits_skewed_partition(spark, how, n_rows):
    df = spark.range(0, 30_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), md5(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with spark_settings(spark, LARGE_SCALE_CONF | skew_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"], how)
        assert len(joined_df.collect()) == n_rows
        assert "skew=true" in get_physical_plan(joined_df)


def test_aggregation_after_skew_safe_join_does_not_inherit_skew(spark):
    df = spark.range(0, 8000, 1, 8).withColumn("key", least("id", lit(1)))
    with spark_settings(spark, LARGE_SCALE_CONF):
        distinct_df = skew_safe_join(
            df, spark.range(5).toDF("key"), ["key"], "inner"
        ).distinct()
        partition_sizes = [
            size
            for _, size in collect_rows(
                distinct_df.groupBy(spark_partition_id()).count()
            )
        ]

    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_deduplicate_within_batches_reduces_duplicates_without_shuffle(spark):
    df = spark.range(0, 30_000, 1, 2).select(
        when(col("id") % 1000 == 0, col("id")).alias("event_id")
    )
    deduplicated_df = deduplicate_within_batches(df)

    deduplicated_rows = collect_rows(deduplicated_df)
    assert (
        set(deduplicated_rows) == set(collect_rows(df)) and len(deduplicated_rows) < 40
    )
    assert "Exchange" not in get_physical_plan(deduplicated_df)


def test_explode_range_distributes_large_range_across_tasks(spark):
    last = 8 * ROWS_PER_BLOCK + 3
    ranges_df = spark.createDataFrame(
        [("huge", 3, last), ("none", 1, 0), ("one", 5, 5)],
        "name string, first long, last long",
    )
    exploded_df = explode_range(
        ranges_df, col("first"), col("last"), "number"
    ).withColumn("task", spark_partition_id())

    totals_df = exploded_df.groupBy("name").agg(
        count("*"), F.sum("number"), count_distinct("task") > 2
    )
    assert_same_rows(
        totals_df,
        [("huge", last - 2, sum(range(3, last + 1)), True), ("one", 1, 5, False)],
    )


def test_running_aggregates_accumulate_across_partitions(spark):
    rng = Random(4)
    group_sizes = {"hot": 700, "a": 1, "m": 150, "z": 3}
    values = {
        group: [rng.randint(-9, 99) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, position, value, value if position % 90 == 5 else None)
        for group in group_sizes
        for position, value in enumerate(values[group])
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, place int, value long, rare long"
    )
    with spark_settings(spark, LARGE_SCALE_CONF):
        sum_df = running_sum(df, ["name"], ["place"], "value", "total").select(
            "name", "place", "total"
        )
        min_df = running_min(df, ["name"], ["place"], "rare", "least").select(
            "name", "place", "least"
        )

    assert_same_rows(
        sum_df,
        [
            (group, *total)
            for group in group_sizes
            for total in enumerate(accumulate(values[group]))
        ],
    )
    assert_same_rows(
        min_df,
        [
            (group, position, min(values[group][5 : position + 1 : 90], default=None))
            for group, position, *_ in rows
        ],
    )


@pytest.mark.parametrize("max_in_row", [0, 3])
def test_join_fallback_for_large_groups_matches_sql_specification(
    spark, awkward_dir, max_in_row
):
    pages_df, log_df, runs_df = (
        read_table(spark, awkward_dir, name)
        for name in ("list_pages", "transfer_log", "job_runs")
    )

    assert_same_rows(
        trace_page_chains(pages_df, max_in_row),
        run_sql(awkward_dir, SPECIFICATIONS["listing_page_chains"]),
    )
    assert_same_rows(
        copy_lineage(log_df, runs_df, max_in_row),
        run_sql(awkward_dir, SPECIFICATIONS["copy_lineage"]),
    )


def test_trace_page_chains_handles_long_chains(spark):
    final_markers = {1: None, 2: "lost", 3: "m7"}
    markers = [None, *(f"m{number}" for number in range(1, 300))]
    page_rows = [
        (listing_id, "b", "ab", *marker_pair, 200, None, at(0))
        for listing_id, final_marker in final_markers.items()
        for marker_pair in zip(markers, [*markers[1:], final_marker])
    ]
    page_rows.append((1, "b", "ab", "stray", "m5", 200, None, at(0)))

    expected = [
        (1, "complete", 300, 1, None),
        (2, "broken", 300, 0, "lost"),
        (3, "loop", 300, 0, None),
    ]
    assert_same_rows(trace_page_chains(table(spark, "list_pages", page_rows)), expected)


def test_sync_propagation_handles_long_cycle(spark):
    rules_df = table(
        spark,
        "sync_rules",
        [(number, f"b{number}", f"b{(number + 1) % 20}") for number in range(20)],
    )
    propagated_df = simulate_sync_propagation(
        table(spark, "listings", [("b0", "key"), ("b12", "key")]), rules_df
    )

    assert_same_rows(
        propagated_df,
        [
            (f"b{number}", "key", number % 12, number - 1)
            for number in range(20)
            if number % 12
        ],
    )


def test_sync_propagation_is_computed_once_for_keys_shared_across_cycle(spark):
    rules_df = table(
        spark,
        "sync_rules",
        [
            (number, f"b{number}", f"b{(number + 1) % 300}", "numeric")
            for number in range(300)
        ],
    )
    listings_df = spark.range(300 * 1000).selectExpr(
        "'b' || id % 300 AS bucket_name", "string(1000 + id DIV 300) AS object_key"
    )

    # Propagating each row along every route would produce 90 million rows.
    propagated_df = simulate_sync_propagation(
        listings_df.where("bucket_name != 'b7' OR object_key != '1000'"), rules_df
    )
    assert_same_rows(propagated_df, [("b7", "1000", 1, 6)])
    assert (
        sum(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in propagated_df.inputFiles()
        )
        == 1000 + 1
    )
