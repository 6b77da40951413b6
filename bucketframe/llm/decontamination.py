"""Find documents that overlap a benchmark, to keep evaluation data out of the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    greatest,
    ifnull,
    lit,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from bucketframe.llm.phrase_index import PhraseIndex, extract_terms
from bucketframe.llm.spans import total_span_length, merge_spans, spans_or_empty
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize


def build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return `item_id`, `phrase_id` and `terms` per sliding window of `width` words; a shorter item is one window."""
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("terms")
    ).where(size("terms") > 0)
    start_positions = sequence(lit(1), greatest(size("terms") - width + 1, lit(1)))
    windows = items.select("item_id", "terms", explode(start_positions).alias("first"))
    terms = F.slice("terms", col("first"), width)
    return windows.select(
        "item_id", xxhash64(terms).alias("phrase_id"), terms.alias("terms")
    ).distinct()


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document matches word windows from a benchmark (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `spans` (the matched word ranges), `n_hit`, `item_ids` (sorted as strings)
    and `contaminated`, which is true if at least one word and at least `min_percent` percent of all words
    match. A positive `slop` also matches windows with inserted or reordered words.

    Items with null text or no words match nothing. Items that share an ID count as one, and items with a
    null ID produce matches but are omitted from `item_ids`. Windows are deduplicated across items before the
    search. Texts are never truncated. An empty benchmark matches nothing, and an empty index returns no rows.
    """
    windows = materialize(build_benchmark_windows(benchmark, width), "windows")
    matches = index.search(windows.select("phrase_id", "terms").distinct(), slop)

    item_matches = skew_safe_join(
        matches.select("doc_id", "phrase_id"),
        windows.drop("terms"),
        ["phrase_id"],
        "inner",
    )
    items_by_doc = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids")
    )
    hits = index.lengths().join(
        merge_spans(matches).join(items_by_doc, "doc_id"), "doc_id", "left"
    )

    overlap_stats = hits.select(
        "doc_id",
        "n_words",
        spans_or_empty().alias("spans"),
        total_span_length(spans_or_empty()).alias("n_hit"),
        ifnull("item_ids", array().cast("array<string>")).alias("item_ids"),
    )
    n_hit = col("n_hit")
    return overlap_stats.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )
