"""Tests that batched n-gram hashing matches hashing each text individually."""

import random
import re
from itertools import pairwise
from string import punctuation

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from bucketframe.llm import quality
from bucketframe.llm.quality import ImportanceModel, hash_ngrams
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

PUNCTUATION_PATTERN = re.escape(punctuation).encode()


def reference_hashed_ngrams(data, n_buckets):
    unigram_hashes = [
        xxh3_64_intdigest(token)
        for token in re.findall(
            rb"[%s]|[^\s%s]+" % (PUNCTUATION_PATTERN, PUNCTUATION_PATTERN), data
        )
    ]
    bigram_hashes = [
        (first * 0x9E3779B97F4A7C15 + second) % 2**64
        for first, second in pairwise(unigram_hashes)
    ]
    return [(value >> 32) % n_buckets for value in unigram_hashes + bigram_hashes]


@pytest.mark.parametrize("n_buckets", [1000, 2**14])
def test_batched_hashing_matches_per_text_reference(n_buckets):
    rng = random.Random(1)
    # Synthetic edge cases: blank texts, control characters and invalid UTF-8.
    edge_cases = [
        b"",
        b" a\v\fb\x1c\0c ",
        b"\t\r\n",
        b"one",
        b"?!",
        b"\xff\xc3 \xa0\x85.",
        "É x, 𝔘".encode(),
        b"",
    ]
    for texts in (
        [],
        [b""],
        [b" ", b""],
        edge_cases,
        [rng.randbytes(rng.randint(0, 60)) for _ in range(500)],
    ):
        actual = [buckets.tolist() for buckets in hash_ngrams(texts, n_buckets)]
        assert actual == [reference_hashed_ngrams(data, n_buckets) for data in texts]


def test_repeated_tokens_are_hashed_once(monkeypatch):
    hashed_tokens = []
    monkeypatch.setattr(
        quality,
        "xxh3_64_intdigest",
        lambda token: hashed_tokens.append(token) or xxh3_64_intdigest(token),
    )
    hash_ngrams([b"to be, or not to be", b"not to, or"], 16)
    assert sorted(hashed_tokens) == [b",", b"be", b"not", b"or", b"to"]


def test_batches_split_at_byte_or_row_limit():
    long_row = (b"x" * quality.BYTES_PER_BATCH,)
    empty_row = (b"",)
    rows = [long_row, long_row, *[empty_row] * (quality.TEXTS_PER_BATCH + 1)]
    assert [len(batch) for batch in quality._iter_batches(iter(rows))] == [
        1,
        1,
        quality.TEXTS_PER_BATCH,
        1,
    ]


def test_importance_weights_cover_edge_case_and_duplicate_rows(spark):
    rng = random.Random(2)
    docs = [
        *((n % 900, generate_text(rng, n % 7)) for n in range(2000)),
        (1, generate_text(rng, 100_000)),
        *EDGE_CASE_TEXTS,
    ]
    model = ImportanceModel(np.random.default_rng(2).normal(size=1000))

    doc_ratios = [
        (doc_id, model.log_ratios[reference_hashed_ngrams((text or "").encode(), 1000)])
        for doc_id, text in docs
    ]
    expected = [
        (doc_id, len(ratios), float(ratios.sum()) if len(ratios) else None)
        for doc_id, ratios in doc_ratios
    ]
    assert_same_rows(model.weigh(documents(spark, docs)), expected)
    assert model.weigh(documents(spark, [])).isEmpty()
