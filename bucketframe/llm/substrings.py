"""Exact deduplication of word sequences by counting windows in buckets of super-k-mers.

Minimisers are counted first. A super-k-mer that would be alone in its bucket contains no repeats and is not
shuffled. The rest are shuffled as packed strings, with duplicates aggregated, and each bucket sorts its
windows to count them. Hashes are only used for bucketing; equality is checked on the words themselves.

Buckets emit the windows to retain rather than those to remove. A passage with a billion duplicates therefore
takes one row in its bucket, and the duplicates never need to be looked up again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    ifnull,
    inline,
    struct,
)

from bucketframe.llm.corpus import text_bytes, deduplicate_texts
from bucketframe.llm.joins import bloom_left_join, bloom_prefilter
from bucketframe.llm.spans import SPANS_TYPE
from bucketframe.llm.super_kmers import MinimiserWindows
from bucketframe.llm.tasks import map_groups, map_partitions
from bucketframe.operators.skew import skew_safe_join, split_by_group_size
from bucketframe.sources.scratch import materialize

# Approximate number of parts each super-k-mer in an oversized bucket is split into per iteration.
PARTS_PER_SPLIT = 4

TEXTS_PER_BATCH = 512

# Matches a word and its trailing whitespace, plus any leading whitespace at the start of the text.
_PADDED_WORD_PATTERN = re.compile(rb"\s*\S+\s*")

# Each row represents `n` identical super-k-mers; the earliest starts at window `first` of document `doc_id`.
_PACKED_SCHEMA = "bucket long, lead int, packed binary, n long, doc_id long, first int"


def remove_repeated_windows(
    docs: DataFrame,
    length: int = 35,
    keep_first: bool = False,
    minimiser_length: int = 8,
    bucket_strings: int = 1_000,
    keep_spacing: bool = False,
) -> DataFrame:
    """Remove repeated windows of `length` words from a corpus of `doc_id`, `text` rows.

    Text is tokenized on ASCII whitespace. A word is removed if it is part of a window that also occurs
    elsewhere in the input, including in the same document or at an overlapping position. With `keep_first`,
    the earliest occurrence by ID and position is retained. With `keep_spacing`, each retained word keeps its
    trailing whitespace, so lines and paragraphs are preserved and text without repeats is unchanged.
    `minimiser_length` and `bucket_strings` only affect performance: a bucket with more than `bucket_strings`
    distinct super-k-mers is split until it fits.

    Returns `doc_id`, `n_words`, `spans` (the removed ranges as word offsets) and `kept` (the remaining words,
    joined by spaces by default). Null text has no words, and nothing is removed from text shorter than a
    window. Each text is processed whole, regardless of length, and must fit in task memory. Rows with a null
    ID are dropped, and rows with the same ID are deduplicated by keeping the maximum text. Empty input
    returns no rows.
    """
    windows = MinimiserWindows(length, min(minimiser_length, length))
    texts = deduplicate_texts(docs).select("doc_id", text_bytes())
    candidates = materialize(_find_candidate_super_kmers(texts, windows), "travellers")
    packed = _pack_super_kmers(
        bloom_prefilter(texts, candidates).join(candidates.hint("merge"), "doc_id"),
        windows,
    )
    retained = _find_retained_windows(
        _rebalance_buckets(packed, windows, bucket_strings), windows, keep_first
    )

    # Candidate windows are removed unless retained, so subtract each retained run by swapping its start and end.
    retained_bounds = collect_list("first").alias("stops"), collect_list("end").alias(
        "resumes"
    )
    retained = retained.groupBy("doc_id").agg(*retained_bounds)
    removal_bounds = candidates.join(
        retained.hint("merge"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "concat(firsts, ifnull(resumes, array())) AS opens",
        "concat(ends, ifnull(stops, array())) AS closes",
    )
    return _remove_marked_windows(
        bloom_left_join(texts, materialize(removal_bounds, "repeated-windows")),
        length,
        keep_spacing,
    )


def _find_candidate_super_kmers(
    texts: DataFrame, windows: MinimiserWindows
) -> DataFrame:
    """Return the super-k-mers that share a minimiser with another, as parallel arrays per document."""

    def extract_super_kmers(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data in rows:
            if len(words := data.split()) >= windows.length:
                yield doc_id, *windows.cut(words)

    schema = "doc_id long, bucket array<long>, first array<int>, end array<int>, lead array<int>"
    minimisers = materialize(
        map_partitions(texts, extract_super_kmers, schema, TEXTS_PER_BATCH),
        "minimisers",
    )
    fields = minimisers.columns[1:]
    shared_buckets = (
        minimisers.select(explode("bucket").alias("bucket"))
        .groupBy("bucket")
        .count()
        .where("count > 1")
    )
    super_kmers = minimisers.select("doc_id", inline(arrays_zip(*fields)))
    super_kmers = skew_safe_join(
        super_kmers, shared_buckets.hint("merge"), ["bucket"], "left_semi"
    )
    candidates_by_doc = super_kmers.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("all")
    )
    return candidates_by_doc.select(
        "doc_id", *(col("all")[name].alias(f"{name}s") for name in fields)
    )


def _pack_super_kmers(
    candidate_texts: DataFrame, windows: MinimiserWindows
) -> DataFrame:
    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, *arrays in rows:
            words = data.split()
            for bucket, first, end, lead in zip(
                *(values.tolist() for values in arrays)
            ):
                yield bucket, lead, windows.pack(words, first, end), 1, doc_id, first

    return map_partitions(candidate_texts, pack_partition, _PACKED_SCHEMA)


def _rebalance_buckets(
    super_kmers: DataFrame, windows: MinimiserWindows, max_bucket_size: int
) -> DataFrame:
    """Aggregate duplicate super-k-mers and split oversized buckets until none exceeds `max_bucket_size`."""
    balanced_dfs, leads_per_part = [], windows.n_leads
    while True:
        earliest = F.min(struct("doc_id", "first")).alias("earliest")
        merged = super_kmers.groupBy("bucket", "lead", "packed").agg(
            F.sum("n").alias("n"), earliest
        )
        merged = materialize(
            merged.select("bucket", "lead", "packed", "n", "earliest.*"), "super-kmers"
        )
        within_limit, oversized = (
            split_by_group_size(merged, "bucket", max_bucket_size)
            if leads_per_part > 1
            else (merged, None)
        )
        balanced_dfs.append(within_limit)
        if oversized is None:
            return reduce(DataFrame.unionByName, balanced_dfs)
        leads_per_part = ceil(leads_per_part / PARTS_PER_SPLIT)
        super_kmers = _split_super_kmers(oversized, windows, leads_per_part)


def _split_super_kmers(
    super_kmers: DataFrame, windows: MinimiserWindows, leads_per_part: int
) -> DataFrame:
    def split_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, lead, packed, n, doc_id, first in rows:
            for *part, window_offset in windows.divide(packed, lead, leads_per_part):
                yield *part, n, doc_id, first + window_offset

    return map_partitions(super_kmers, split_rows, _PACKED_SCHEMA)


def _find_retained_windows(
    super_kmers: DataFrame, windows: MinimiserWindows, keep_first: bool
) -> DataFrame:
    """Return `doc_id`, `first`, `end` runs of unique windows, including first occurrences if `keep_first` is set."""

    def find_retained_runs(bucket_rows: list[tuple]) -> Iterator[tuple]:
        occurrences = sorted(
            (window, doc_id, start, n)
            for _, _, packed, n, doc_id, first in bucket_rows
            for start, window in enumerate(windows.unpack(packed), first)
        )
        retained = []
        for _, group in groupby(occurrences, key=itemgetter(0)):
            (_, doc_id, start, n), *duplicates = group
            if keep_first or (n == 1 and not duplicates):
                retained.append((doc_id, start))
        return _merge_consecutive_starts(sorted(retained))

    return map_groups(
        super_kmers, ["bucket"], find_retained_runs, "doc_id long, first int, end int"
    )


def _merge_consecutive_starts(
    positions: list[tuple[int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Merge sorted `(doc_id, start)` pairs into runs of consecutive start positions."""
    for (doc_id, offset), run in groupby(
        range(len(positions)), key=lambda i: (positions[i][0], positions[i][1] - i)
    ):
        indices = list(run)
        yield doc_id, indices[0] + offset, indices[-1] + offset + 1


def _remove_marked_windows(
    marked_texts: DataFrame, length: int, keep_spacing: bool
) -> DataFrame:
    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, run_starts, run_ends in rows:
            words = data.split()
            boundaries = (
                _removed_span_boundaries(run_starts, run_ends, len(words), length)
                if len(run_starts)
                else []
            )
            retained_ranges = zip(
                [0, *boundaries[1::2]], [*boundaries[::2], len(words)]
            )
            if not keep_spacing:
                retained_text = b" ".join(
                    b" ".join(words[start:end])
                    for start, end in retained_ranges
                    if start < end
                )
            elif boundaries:
                padded_words = _PADDED_WORD_PATTERN.findall(data)
                retained_text = b"".join(
                    b"".join(padded_words[start:end]) for start, end in retained_ranges
                )
            else:
                retained_text = data
            yield doc_id, len(words), list(
                zip(boundaries[::2], boundaries[1::2])
            ), retained_text

    boundary_cols = (ifnull(name, array()).alias(name) for name in ("opens", "closes"))
    input_df = marked_texts.select("doc_id", "data", *boundary_cols)
    result = map_partitions(
        input_df,
        remove_spans,
        f"doc_id long, n_words long, spans {SPANS_TYPE}, kept binary",
        TEXTS_PER_BATCH,
    )
    return result.withColumn("kept", col("kept").cast("string"))


def _removed_span_boundaries(
    run_starts: np.ndarray, run_ends: np.ndarray, n_words: int, length: int
) -> list[int]:
    """Return alternating start and end offsets of the word spans covered by windows marked for removal."""
    repeat_flags = np.cumsum(
        np.bincount(run_starts, minlength=n_words + 1)
        - np.bincount(run_ends, minlength=n_words + 1)
    )
    cumulative_repeats = np.cumsum(repeat_flags)
    is_covered = cumulative_repeats > np.concatenate(
        [np.zeros(length, np.int64), cumulative_repeats[:-length]]
    )
    return np.flatnonzero(np.diff(is_covered, prepend=False)).tolist()
