"""Utilities for half-open `[start, end)` ranges of words, characters or bytes within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    get,
    ifnull,
    lit,
    sort_array,
    struct,
    when,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def assign_run_ids(ranges: DataFrame, join_touching: bool) -> DataFrame:
    """Add a `run` ID shared by ranges in a document that overlap, directly or transitively."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (
        col("start") <= max_previous_end
        if join_touching
        else col("start") < max_previous_end
    )
    flagged_df = ranges.withColumn("run", when(continues_run, 0).otherwise(1))
    return flagged_df.withColumn(
        "run", F.sum("run").over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
    )


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted `spans` array per `doc_id`, using a single shuffle."""
    runs = assign_run_ids(ranges.select("doc_id", "start", "end"), join_touching=True)
    merged = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = sort_array(collect_list(struct("start", "end"))).cast(SPANS_TYPE)
    return merged.groupBy("doc_id").agg(spans.alias("spans"))


def spans_or_empty(spans: str = "spans") -> Column:
    """Return the spans column with nulls replaced by an empty array."""
    return ifnull(col(spans), array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def previous_span_end(spans: Column, index: Column) -> Column:
    """Return the end of the span before the zero-based `index`, or 0 if there is none."""
    return ifnull(get(spans, index - 1)["end"], lit(0))
