"""Removes long repeated passages, byte for byte, with sharded suffix arrays.

One suffix array of a whole corpus would shuffle many times its size. Here suffixes are sharded by the
anchor of their first `length` bytes, so all that share so long a prefix meet in one shard, where the
longest-previous-factor array tells which of them have an earlier match. Suffixes travel as segments of
text, and only if their anchor occurs again; of equal segments, only the first travels.
An anchor that is too common for one shard has its segments cut again, with longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    get,
    ifnull,
    inline,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from bucketframe.llm.corpus import text_bytes, deduplicate_texts
from bucketframe.llm.joins import bloom_left_join, bloom_prefilter
from bucketframe.llm.spans import previous_span_end, merge_spans, spans_or_empty
from bucketframe.llm.suffixes import (
    Segmenter,
    longest_previous_factors,
    build_suffix_array,
)
from bucketframe.llm.tasks import cluster_by_keys, map_partitions
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize, materialize_with_metrics

# Small shards are sorted together until they hold this many suffixes.
SUFFIXES_PER_BATCH = 2048

_RANGE_COLUMNS = ["doc_id", "start", "end"]


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    shard_suffixes: int = 40_000,
) -> DataFrame:
    """Cut from `doc_id`, `text` every byte of a string of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller id or further up in the same one; strings may overlap
    but never cross documents, and are judged on the input. Without `keep_first` the first occurrence
    goes as well. `shard_suffixes` is the most suffixes that a task sorts for one anchor.

    Returns `doc_id`, `n_bytes`, `spans` (the maximal removed runs) and `kept`, the remaining UTF-8 bytes,
    which may be cut inside a character. A null text is empty. Rows without an id are left out, and rows
    that share one are one document with the greatest of their texts. A text of any length is taken
    whole, and must fit into a task's memory. An empty table gives no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = deduplicate_texts(docs).select("doc_id", text_bytes())
    pieces = texts.withColumn("base", lit(0))
    found = []
    for gram in sorted({max(1, length // 3), length - length // 20, length}):
        segments = _find_recurring_segments(pieces, length, gram)
        kinds = segments.groupBy("digest", "anchor", "weight")
        kinds = materialize(
            kinds.agg(count("*").alias("n"), F.min(_segment_location()).alias("first")),
            "distinct-segments",
        )
        copies = skew_safe_join(
            segments,
            kinds.where("n > 1").select("digest", "first"),
            ["digest"],
            "inner",
        )
        found.append(
            (
                copies.where(_segment_location() != col("first"))
                if keep_first
                else copies
            ).select(*_RANGE_COLUMNS)
        )

        # An anchor as long as the windows has few distinct segments, and so is never too common.
        shards, n_crowded = _build_shards(
            pieces, kinds, length, shard_suffixes if gram < length else None
        )
        found.append(
            _find_repeats_in_shards(shards.where("NOT crowded"), length, keep_first)
        )
        if not n_crowded:
            break
        pieces = shards.where("crowded").select(
            "doc_id", "data", col("start").alias("base")
        )

    marked = bloom_left_join(
        texts,
        materialize(merge_spans(reduce(DataFrame.union, found)), "repeated-spans"),
    )
    n_bytes = F.length("data").cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans_or_empty().alias("spans"),
        _bytes_outside_spans().alias("kept"),
    )


def _segment_location() -> Column:
    return struct(*_RANGE_COLUMNS, "base")


def _find_recurring_segments(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Where the segments lie whose anchor may occur again, in pieces of text that start at byte `base`.

    A segment that holds its anchor twice may repeat within itself, and so weighs two.
    """

    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        segmenter = Segmenter(length, gram)
        for doc_id, data, base in rows:
            for start, end, anchor, recurs in segmenter.segments(data):
                yield doc_id, base, base + start, base + end, anchor, 1 + recurs, xxh3_128_digest(
                    data[start:end]
                )

    schema = "doc_id long, base int, start int, end int, anchor long, weight int, digest binary"
    segments = materialize(map_partitions(pieces, step, schema), "segments")
    recurring = (
        segments.groupBy("anchor").agg(F.sum("weight").alias("n")).where("n > 1")
    )
    return materialize(
        bloom_prefilter(segments, recurring, ["anchor"]), "recurring-segments"
    )


def _build_shards(
    pieces: DataFrame, kinds: DataFrame, length: int, limit: int | None
) -> tuple[DataFrame, int]:
    """The bytes of the distinct segments that may share a window, and how many have a `crowded` anchor."""
    segments = kinds.select("anchor", "weight", "first.*")
    crowded = (
        F.sum(col("end") - col("start") - length + 1) > limit if limit else lit(False)
    )
    anchors = segments.groupBy("anchor").agg(
        F.sum("weight").alias("n"), crowded.alias("crowded")
    )
    contested = skew_safe_join(
        segments, anchors.where("n > 1"), ["anchor"], "inner"
    ).groupBy("doc_id", "base")
    wanted = contested.agg(
        collect_list(struct("anchor", "crowded", "start", "end")).alias("wanted")
    )
    wanted = materialize(wanted, "wanted-segments")

    def cut(segment: Column) -> Column:
        data = substring(
            "data",
            segment["start"] - col("base") + 1,
            segment["end"] - segment["start"],
        )
        return segment.withField("data", data)

    shards = bloom_prefilter(pieces, wanted, ["doc_id", "base"]).join(
        wanted.hint("merge"), ["doc_id", "base"]
    )
    shards = shards.select("doc_id", inline(transform("wanted", cut)))
    shards, totals = materialize_with_metrics(
        shards, "shards", crowded=count_if("crowded")
    )
    return shards, totals["crowded"]


def _find_repeats_in_shards(
    shards: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """The ranges that repeat within their shard."""

    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch, n_suffixes = [], 0
        for _, shard in groupby(rows, key=lambda row: row[0]):
            for _, doc_id, start, data in shard:
                batch.append((doc_id, start, data))
                n_suffixes += len(data) - length + 1
            if n_suffixes >= SUFFIXES_PER_BATCH:
                yield from _search(batch, length, keep_first)
                batch, n_suffixes = [], 0
        if batch:
            yield from _search(batch, length, keep_first)

    rows = cluster_by_keys(
        shards.select("anchor", "doc_id", "start", "data"), ["anchor"]
    )
    return map_partitions(rows, step, "doc_id long, start int, end int")


def _search(segments: list[tuple], length: int, keep_first: bool) -> Iterator[tuple]:
    doc_ids, starts, pieces = zip(*sorted(segments))
    counts = np.array([len(piece) - length + 1 for piece in pieces])
    owner = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    suffixes = sliding_window_view(text, length)[
        np.arange(len(owner)) + owner * (length - 1)
    ]

    matched, sources = longest_previous_factors(*build_suffix_array(suffixes))
    removed = matched >= length
    if not keep_first:
        removed[sources[removed]] = True

    docs = np.array(doc_ids)[owner]
    positions = np.array(starts)[owner] + offset
    joins_previous = np.concatenate(
        [[False], removed[1:] & removed[:-1] & (offset[1:] > 0), [False]]
    )
    firsts = np.flatnonzero(removed & ~joins_previous[:-1])
    lasts = np.flatnonzero(removed & ~joins_previous[1:])
    return zip(
        docs[firsts].tolist(),
        positions[firsts].tolist(),
        (positions[lasts] + length).tolist(),
    )


def _bytes_outside_spans() -> Column:
    """The bytes between the spans. They pass through the string type, which joins bytes without decoding."""
    spans, data = col("spans"), col("data")

    def gap(at: Column) -> Column:
        start = previous_span_end(spans, at)
        end = ifnull(get(spans, at)["start"], F.length(data))
        return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    gaps = transform(sequence(lit(0), size(spans)), gap)
    return when(spans.isNull(), data).otherwise(array_join(gaps, "").cast("binary"))
