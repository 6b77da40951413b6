"""Tests for shared steps: Bloom filter joins, deduplication by ID, span merging and connected components."""

import random

import pytest

from bucketframe.llm import joins
from bucketframe.llm.components import connected_components
from bucketframe.llm.corpus import deduplicate_by_key
from bucketframe.llm.spans import merge_spans
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("filter_bits", [1, joins.FILTER_BITS])
def test_joins_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(joins, "FILTER_BITS", filter_bits)
    docs_df = documents(spark, [(n, "text") for n in range(600)] + [(None, "no id")])
    lookup_df = spark.createDataFrame(
        [(n, -n) for n in range(0, 900, 3)], "doc_id long, extra long"
    )

    assert_same_rows(
        joins.bloom_anti_join(docs_df, lookup_df).select("doc_id"),
        [(n,) for n in range(600) if n % 3] + [(None,)],
    )
    expected = [(n, None if n % 3 else -n) for n in range(600)] + [(None, None)]
    assert_same_rows(
        joins.bloom_left_join(docs_df, lookup_df).select("doc_id", "extra"), expected
    )


def test_deduplication_keeps_row_with_max_text_per_id(spark):
    docs_df = documents(
        spark,
        [
            (1, "a", "en"),
            (1, "b", "de"),
            (1, None),
            (2, "c"),
            (2, "c"),
            (3, None),
            (None, "d"),
        ],
    )
    deduplicated_df = deduplicate_by_key(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(1, "b", "de"), (2, "c", None), (3, None, None)],
    )


def test_adjacent_and_nested_spans_are_merged(spark):
    spans_df = spark.createDataFrame(
        [(1, 0, 9), (1, 2, 3), (1, 9, 10), (1, 11, 12), (1, 11, 12)],
        "doc_id long, start int, end int",
    )
    assert collect_rows(merge_spans(spans_df)) == [
        (1, [{"start": 0, "end": 10}, {"start": 11, "end": 12}])
    ]


def test_connected_components_handles_paths_stars_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1100), 100)
    groups = [list(range(100)), shuffled_nodes]
    edges = [edge for path in groups for edge in zip(path, path[1:])]
    edges += [(5999, leaf) for leaf in range(5000, 5200)] + [
        (-1, -1),
        (-2, -3),
        (-3, -2),
    ]
    groups += [[5999, *range(5000, 5200)], [-2, -3]]

    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(group))
            for group in groups
            for node in group
            if node != min(group)
        ],
    )
