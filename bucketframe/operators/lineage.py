"""Trace the lineage of copied objects through successive syncs back to their original bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from bucketframe.operators.history import successful_copies
from bucketframe.operators.skew import split_by_group_size
from bucketframe.sources.scratch import materialize, materialize_with_metrics

# Keys that arrived in at most this many buckets are traced with array functions in a single row.
MAX_ARRIVALS_PER_ARRAY = 256

_TRACE_TYPE = "array<struct<bucket_name:string,arrived_at:timestamp,source_bucket:string,hops:int>>"


def copy_lineage(
    log: DataFrame, runs: DataFrame, max_array_size: int = MAX_ARRIVALS_PER_ARRAY
) -> DataFrame:
    """Return each key's first arrival in each bucket, with its original `source_bucket` and number of `hops`.

    A trace follows each arrival back to the key's arrival in the upstream bucket, as long as that
    arrival is strictly earlier. Nearly all keys have few arrivals and are traced in a single pass.
    The rest use iterative self-joins, which give the same result for any number of arrivals.
    """
    first_copy = F.min(struct("started_at", "entry_id", "origin_bucket"))
    arrivals = (
        successful_copies(log, runs)
        .where("origin_bucket != dest_bucket")
        .groupBy(col("dest_bucket").alias("bucket_name"), "object_key")
        .agg(first_copy.alias("first"))
        .selectExpr(
            "bucket_name",
            "object_key",
            "first.started_at AS arrived_at",
            "first.origin_bucket AS source_bucket",
        )
    )
    arrivals = materialize(arrivals, "arrivals")
    small_groups, large_groups = split_by_group_size(
        arrivals, "object_key", max_array_size
    )
    traces = _trace_with_arrays(small_groups)
    return (
        traces
        if large_groups is None
        else traces.unionByName(_trace_with_joins(large_groups))
    )


def _trace_with_arrays(arrivals: DataFrame) -> DataFrame:
    def append_trace(acc: Column, arrival: Column) -> Column:
        upstream = get(
            F.filter(
                acc,
                lambda candidate: (candidate.bucket_name == arrival.source_bucket)
                & (candidate.arrived_at < arrival.arrived_at),
            ),
            0,
        )
        trace = struct(
            arrival.bucket_name.alias("bucket_name"),
            arrival.arrived_at.alias("arrived_at"),
            coalesce(upstream.source_bucket, arrival.source_bucket).alias(
                "source_bucket"
            ),
            (coalesce(upstream.hops, lit(0)) + 1).alias("hops"),
        )
        return array_append(acc, trace)

    sorted_arrivals = sort_array(
        collect_list(struct("arrived_at", "bucket_name", "source_bucket"))
    )
    traces = aggregate("arrivals", array().cast(_TRACE_TYPE), append_trace)
    per_key = arrivals.groupBy("object_key").agg(sorted_arrivals.alias("arrivals"))
    return per_key.select("object_key", inline(traces)).select(
        "bucket_name", "object_key", "arrived_at", "source_bucket", "hops"
    )


def _trace_with_joins(arrivals: DataFrame) -> DataFrame:
    """Trace lineage by pointer doubling: each iteration joins a trace to its source's, doubling the hops covered."""
    traces = arrivals.withColumns({"hops": lit(1), "left_source_at": col("arrived_at")})
    while True:
        upstream = traces.selectExpr(
            "object_key",
            "bucket_name AS source_bucket",
            "struct(arrived_at, source_bucket, hops, left_source_at) AS earlier",
        )
        can_extend = coalesce(
            col("earlier.arrived_at") < col("left_source_at"), lit(False)
        )
        extended = traces.join(
            upstream, ["object_key", "source_bucket"], "left"
        ).select(
            "bucket_name",
            "object_key",
            "arrived_at",
            *(
                when(can_extend, col(f"earlier.{name}"))
                .otherwise(col(name))
                .alias(name)
                for name in ("source_bucket", "left_source_at")
            ),
            (col("hops") + when(can_extend, col("earlier.hops")).otherwise(0)).alias(
                "hops"
            ),
            can_extend.alias("spliced"),
        )
        traces, metrics = materialize_with_metrics(
            extended, "traces", n_spliced=count_if("spliced")
        )
        if not metrics["n_spliced"]:
            return traces.drop("left_source_at", "spliced")
