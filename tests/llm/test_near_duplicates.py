"""Tests for HyperMinHash sketches and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bucketframe.llm import queries
from bucketframe.llm.hyperminhash import (
    estimate_jaccard,
    min_candidate_estimate,
    hash_shingles,
    sketch,
)
from bucketframe.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from bucketframe.llm.prefix_filter import open_groups, shared_prefixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_texts_by_id,
    documents,
    generate_text,
    run_sql,
    words,
)
from tests.support import make_arrow_table, assert_same_rows


def brute_force_near_duplicates(docs):
    shingles = {}
    for doc_id, text in get_texts_by_id(docs).items():
        tokens = text.encode().lower().split()
        shingles[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        n_common = len(shingles[left] & shingles[right])
        if n_common and 100 * n_common >= 75 * (
            len(shingles[left]) + len(shingles[right]) - n_common
        ):
            low, high = sorted([component[left], component[right]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in shingles
    ]


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = words(rng, 1)[0]
    return " ".join(tokens)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_estimates_are_unbiased_for_small_and_large_sets(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        subset = np.sort(hashes[: 3 * size // 4])
        estimates += [
            *estimate_jaccard(
                sketch(np.sort(hashes)),
                size,
                sketch(subset)[None],
                np.array([len(subset)]),
            )
        ]
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.01)
        and np.std(estimates) < 0.045
    )


@pytest.mark.parametrize("size", [20, 200, 2000])
def test_bands_and_estimates_have_no_false_negatives_just_above_threshold(size):
    rng = np.random.default_rng(size)
    for _ in range(2000):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        n_common = rng.integers(0.75 * size, 0.8 * size, endpoint=True)
        offset = rng.integers(size - n_common, endpoint=True)
        left = np.sort(hashes[: offset + n_common])
        right = np.sort(hashes[offset:])
        assert (sketch(left).view(np.int64) == sketch(right).view(np.int64)).any()
        estimate = estimate_jaccard(
            sketch(left), len(left), sketch(right)[None], np.array([len(right)])
        )
        assert estimate >= min_candidate_estimate(0.75)


def test_prefix_filter_skips_pages_sharing_only_a_template(spark):
    rng = random.Random(3)
    template = generate_text(rng, 164)
    pages = [f"{template} {generate_text(rng, 40)}" for _ in range(200)]
    near_duplicates = [f"{page} twin" for page in pages[:50]]
    shingle_sets = [
        hash_shingles(text.encode(), 5).view(np.int64).tolist()
        for text in pages + near_duplicates
    ]
    rows = [
        (0, doc_id, len(shingles), shingles)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df = spark.createDataFrame(
        make_arrow_table(
            rows, "place long, doc_id long, size long, shingles array<long>"
        )
    )
    components_df = spark.range(10).selectExpr(
        "200 + id AS doc_id", "id AS component_id"
    )

    groups = open_groups(shared_prefixes(members_df, 75), components_df).groupBy(
        "place"
    )
    group_stats_df = groups.agg(F.min("doc_id"), F.max("doc_id"), count("*")).drop(
        "place"
    )
    assert_same_rows(group_stats_df, [(n, 200 + n, 2) for n in range(10, 50)])


def test_shingles_normalize_only_ascii_case_and_whitespace():
    assert list(hash_shingles(b"A\tb\x0bc", 5)) == list(hash_shingles(b" a b\nC ", 5))
    assert (
        len(
            {
                hash_shingles(text.encode(), 5)[0]
                for text in ("é b", "É b", "é\u00a0b", "b é")
            }
        )
        == 4
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    base = words(rng, 104)
    long_text = words(rng, 200_000)
    chain = words(rng, 300)
    texts = [
        " ".join(base),
        " ".join(base).upper(),
        " ".join(base[:79]),
        " ".join(base[26:]),
        "one two",
        "One  two",
        "one",
    ]
    texts += [
        " ".join(long_text),
        apply_random_edits(rng, long_text, 50),
        "x " * 9,
        "x " * 5,
    ]
    texts += [" ".join(chain[start : start + 104]) for start in range(190, -1, -10)]
    docs = [*enumerate(texts), (0, "a lesser text"), *EDGE_CASE_TEXTS]

    expected = brute_force_near_duplicates(docs)
    assert [row[2] for row in expected[:4]] == [0, 0, 0, 3]
    assert_same_rows(find_near_duplicate_groups(documents(spark, docs)), expected)


def test_groups_spanning_many_blocks_match_brute_force(spark):
    rng = random.Random(2)
    base = words(rng, 120)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)] + [
        " ".join(base)
    ] * 40
    pages = [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)
    ]
    texts += pages + [f"{page} twin" for page in pages[:30]]
    rng.shuffle(texts)
    docs = list(enumerate(texts))

    groups_df = find_near_duplicate_groups(
        documents(spark, docs), SimilarityConfig(block_docs=8)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(docs))


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries.get_reference_sql("near_duplicates"))
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
