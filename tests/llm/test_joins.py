"""Tests for the Bloom filter semi join, which avoids shuffling matching rows."""

import pytest

from bucketframe.llm import joins
from tests.llm.corpora import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize("filter_bits", [joins.FILTER_BITS, 2])
def test_bloom_semi_join_is_exact_despite_false_positives(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(joins, "FILTER_BITS", filter_bits)
    rows = [(n, f"text {n}") for n in range(600)] + [
        (3, "again"),
        (6, None),
        (None, "no id"),
    ]
    keys_df = documents(spark, [(n, None) for n in [*range(0, 900, 3), 3, None]])

    expected = [row for row in rows if row[0] is not None and row[0] % 3 == 0]
    assert_same_rows(
        joins.bloom_semi_join(documents(spark, rows), keys_df).select("doc_id", "text"),
        expected,
    )


def test_bloom_semi_join_with_empty_keys_returns_no_rows(spark):
    assert joins.bloom_semi_join(
        documents(spark, [(1, "some words")]), documents(spark, [])
    ).isEmpty()
