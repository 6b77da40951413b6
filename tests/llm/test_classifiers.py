"""Tests for the language, toxicity and quality models. The languages and insults are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, log

from bucketframe.llm import queries, toxicity
from bucketframe.llm.block_max import BlockMaxIndex, SparseVectors
from bucketframe.llm.corpus import read_table, uniform
from bucketframe.llm.language import SpectrumKernel, fit_language_model
from bucketframe.llm.quality import fit_importance_model, gumbel_top_k
from bucketframe.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_corpus_df,
    generate_text,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows, collect_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "cc": "абвгдеab"}


def test_kernel_counts_shared_ngrams():
    def get_ngrams(text):
        return {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }

    left, right = SpectrumKernel(longest=3, bits=22).presence(
        ["Banana, bänd!".encode(), b"ban  nan"]
    )
    assert (left & right).sum() == len(
        get_ngrams(" banana bänd ") & get_ngrams(" ban nan ")
    )
    assert left.sum() == len(get_ngrams(" banana bänd "))


def test_predicts_language_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(1)
    train_rows = [
        (n, generate_text(rng, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 60)
    ]
    model = fit_language_model(
        documents(
            spark,
            [
                *train_rows,
                train_rows[0],
                (500, "abc", None),
                (501, "123", "dd"),
                (502, None, "dd"),
            ],
        ),
        n_landmarks=60,
    )
    test_rows = [
        (n, generate_text(rng, 8, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 20)
    ]
    test_rows += [
        test_rows[0],
        (None, generate_text(rng, 400_000, ALPHABETS["cc"]), "cc"),
        *((*row, "und") for row in EDGE_CASE_TEXTS[:4]),
    ]

    predictions = model.predict(
        documents(
            spark, [(doc_id, text, "misleading") for doc_id, text, _ in test_rows]
        )
    )
    assert model.languages == sorted(ALPHABETS)
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in test_rows],
    )
    assert predictions.where(
        "score NOT BETWEEN 0 AND 1 OR (lang_pred = 'und') != (score = 0)"
    ).isEmpty()


def test_language_scores_match_kernel_ridge_regression_when_every_example_is_a_landmark(
    spark,
):
    rng = random.Random(9)
    kernel = SpectrumKernel(longest=3)
    train_rows = [
        (n, generate_text(rng, 12, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 8)
    ]
    test_texts = [
        generate_text(rng, 6, "".join(rng.sample(list(ALPHABETS.values()), 2)))
        for _ in range(30)
    ]
    model = fit_language_model(
        documents(spark, train_rows), kernel, n_landmarks=len(train_rows), ridge=0.5
    )

    features = kernel.presence(
        [text.encode() for text in [*(row[1] for row in train_rows), *test_texts]]
    ).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    train_kernel, test_kernel = np.split(
        features @ features[: len(train_rows)].T, [len(train_rows)]
    )
    expected_scores = test_kernel @ np.linalg.solve(
        train_kernel + 0.5 * np.eye(len(train_rows)), np.tile(np.eye(3), (8, 1))
    )

    _, languages, scores = zip(
        *sorted(collect_rows(model.predict(documents(spark, enumerate(test_texts)))))
    )
    assert list(languages) == [
        model.languages[best] for best in expected_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(expected_scores.max(axis=1), abs=1e-4)
    tied_model = replace(model, weights=np.ones_like(model.weights))
    assert collect_rows(tied_model.predict(documents(spark, [(1, "где")]))) == [
        (1, "aa", 1.0)
    ]


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_rows(fit_language_model(docs).predict(docs)) == [(1, "und", 0.0)]


def test_language_report_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def to_sparse_vectors(dense):
    return SparseVectors(len(dense), *np.nonzero(dense), dense[dense > 0])


@pytest.mark.parametrize(("k", "dense_lists"), [(1, 0), (7, 10), (500, 99)])
def test_block_max_search_is_exact(k, dense_lists):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (402, 30)) * (rng.random((402, 30)) < 0.1) / 4
    index = BlockMaxIndex(
        to_sparse_vectors(dense), 30, block_size=4, dense_lists=dense_lists
    )
    for query, (actual_ids, actual_scores) in zip(
        dense[:100], index.nearest(to_sparse_vectors(dense[:100]), k), strict=True
    ):
        scores = dense @ query
        expected_ids = [
            vector_id
            for vector_id in np.argsort(-scores, kind="stable")[:k]
            if scores[vector_id]
        ]
        assert (
            actual_ids.tolist() == expected_ids
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )

    n_scored = np.count_nonzero(
        index.score_blocks(to_sparse_vectors(dense[:100]), 1)[0]
    )
    assert n_scored < 0.25 * np.count_nonzero(dense[:100] @ dense.T)


def test_toxicity_scores_match_brute_force_end_to_end(spark):
    rng = random.Random(7)
    vocabulary = words(rng, 80)
    texts = [
        rng.choices(vocabulary, k=5 + n % 35) + ["zorgish"] * (n % 4 == 0) * (1 + n % 3)
        for n in range(90)
    ]
    is_toxic = np.arange(60) % 4 == 0
    docs = documents(spark, enumerate(map(" ".join, texts)))
    model = fit_toxicity_model(
        docs,
        make_corpus_df(
            spark, "labels", [(n, None, int(label)) for n, label in enumerate(is_toxic)]
        ),
        k=5,
    )

    stems = [
        [word[:n] for word in text for n in (4, 5, 6) if len(word) >= n]
        for text in texts
    ]
    counts = [
        Counter([f"{word} " for word in text] + doc_stems)
        for text, doc_stems in zip(texts, stems)
    ]
    terms = sorted(set().union(*counts[:60]))
    counts = np.array([[doc_counts[term] for term in terms] for doc_counts in counts])
    n = np.minimum(counts[:60], 4).sum(axis=0)
    n_toxic = np.minimum(counts[:60][is_toxic], 4).sum(axis=0)
    relevance = (
        (n_toxic + 4.5 - 3 * np.sqrt(n_toxic * (n - n_toxic) / n + 2.25)) / (n + 9)
        - 0.25
    ) / 0.75
    is_boosted = relevance >= toxicity.MIN_RELEVANCE
    is_word = np.char.endswith(terms, " ")
    idf = 1 + np.log(91 / (1 + np.count_nonzero(counts, axis=0)))
    term_weights = (
        np.sqrt(counts)
        * idf
        * (
            toxicity.UNBOOSTED_TERM_FACTOR * (is_word | is_boosted)
            + is_boosted * relevance**2
        )
    )
    vectors = np.column_stack(
        [
            term_weights,
            toxicity.LENGTH_WEIGHT * np.sqrt([len(" ".join(text)) for text in texts]),
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    (slope, intercept), prior = model.calibration, 0.1 / (45 + 1.1)
    for doc_id, score, evidence in collect_rows(model.score(docs)):
        cosines = vectors[:60] @ vectors[doc_id]
        nearest = np.argsort(-cosines)[:5]
        vote_share = (cosines[nearest] ** 2 @ is_toxic[nearest] + 0.5 * prior) / (
            (cosines[nearest] ** 2).sum() + 0.5
        )
        assert [example["doc_id"] for example in evidence] == nearest.tolist()
        assert [example["similarity"] for example in evidence] == pytest.approx(
            cosines[nearest], abs=1e-5
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-intercept) * (1 / vote_share - 1) ** slope), abs=1e-5
        )


def test_example_index_respects_count_and_size_limits(spark):
    rng = random.Random(8)
    texts = [
        generate_text(rng, 20) + " zorg" * 30 if n % 2 else generate_text(rng, 3)
        for n in range(100)
    ] + [generate_text(rng, 900)]
    labels = make_corpus_df(spark, "labels", [(n, None, n % 2) for n in range(101)])
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)),
        labels,
        max_indexed=40,
        max_indexed_bytes=4000,
    )

    toxic_lengths = [len(texts[doc_id]) for doc_id in model.example_ids if doc_id % 2]
    assert (
        2000 - max(toxic_lengths) < sum(toxic_lengths) <= 2000
        and len(model.example_ids) - len(toxic_lengths) == 20
    )
    assert 100 not in model.example_ids


def test_scores_toxicity_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(2)
    vocabulary = words(rng, 300)

    def make_text(is_toxic, n_words=40):
        insults = [
            rng.choice(["Zorg", "wuxl", "ÿqrt"]) + rng.choice(["", "s!", "ish", "er"])
            for _ in range(2 * is_toxic)
        ]
        return " ".join(rng.choices(vocabulary, k=n_words) + insults)

    labels = [(n, None, int(n % 6 == 0)) for n in range(300)]
    train_rows = [(n, make_text(is_toxic)) for n, _, is_toxic in labels]
    edge_case_labels = [
        labels[0],
        (0, None, 0),
        (1, None, None),
        (None, None, 1),
        (777, None, 1),
        (9001, None, 0),
    ]
    model = fit_toxicity_model(
        documents(spark, [*train_rows, train_rows[0], *EDGE_CASE_TEXTS]),
        make_corpus_df(spark, "labels", labels + edge_case_labels),
    )

    test_rows = [(n, make_text(n % 2)) for n in range(40)] + [
        (41, f"{make_text(1)} " * 5000),
        (42, make_text(0, 200_000)),
    ]
    test_rows += [(43, "zorgling wuxled")] * 2
    scored = collect_rows(model.score(documents(spark, test_rows + EDGE_CASE_TEXTS)))
    assert len(scored) == len(test_rows + EDGE_CASE_TEXTS)
    for doc_id, score, evidence in scored:
        is_toxic = doc_id is not None and doc_id < 100 and doc_id % 2
        assert 0.9 < score <= 1 if is_toxic else 0 <= score < 0.1
        assert len(evidence) == (0 if doc_id in (9001, 9002) else model.k)
        assert all(
            (example["doc_id"] % 6 == 0) == bool(is_toxic) for example in evidence
        )


def test_few_toxic_examples_outweigh_incidental_mentions_in_long_texts(spark):
    rng = random.Random(4)
    vocabulary = words(rng, 300)

    def make_text(n_words, n_insults):
        return " ".join(
            rng.choices(vocabulary, k=n_words)
            + ["zorg" + suffix for suffix in words(rng, n_insults)]
        )

    train_texts = (
        [make_text(40, 4) for _ in range(4)]
        + [make_text(8000, 1) for _ in range(6)]
        + [make_text(40, 0) for _ in range(90)]
    )
    labels = make_corpus_df(
        spark, "labels", [(n, None, int(n < 4)) for n in range(len(train_texts))]
    )
    model = fit_toxicity_model(documents(spark, enumerate(train_texts)), labels)

    scored = model.score(
        documents(
            spark, enumerate([make_text(40, 3), make_text(8000, 1), make_text(40, 0)])
        )
    )
    assert_same_rows(
        scored.select("doc_id", col("score") >= 0.5),
        [(0, True), (1, False), (2, False)],
    )


@pytest.mark.parametrize("insults_in_copies", [125, 0])
def test_near_duplicates_of_a_long_toxic_text_count_as_one_example(
    spark, insults_in_copies
):
    rng = random.Random(5)
    vocabulary = words(rng, 300)
    insults = [letter + "zorgwux" for letter in "qrstuvwxyz"]
    neutral_words = words(rng, 2500)
    original = neutral_words + insults[:1] * insults_in_copies
    rng.shuffle(original)

    def make_text(extra_words):
        return " ".join(rng.choices(vocabulary, k=40) + extra_words)

    def make_near_duplicate():
        return " ".join(
            rng.choice(vocabulary) if rng.random() < 0.004 else word
            for word in original
        )

    train_examples = [(make_text([insults[n % 10]] * 2), 1) for n in range(100)] + [
        (make_text([]), 0) for _ in range(500)
    ]
    train_examples += [(make_near_duplicate(), 1) for _ in range(300)]
    labels = make_corpus_df(
        spark,
        "labels",
        [(n, None, label) for n, (_, label) in enumerate(train_examples)],
    )
    model = fit_toxicity_model(
        documents(spark, [(n, text) for n, (text, _) in enumerate(train_examples)]),
        labels,
    )

    toxic_texts = [make_text([insult] * 2) for insult in insults] + [
        make_near_duplicate()
    ] * bool(insults_in_copies)
    clean_texts = [make_text([]), " ".join(neutral_words[:40]), " ".join(neutral_words)]
    scores = dict(
        collect_rows(
            model.score(documents(spark, enumerate(toxic_texts + clean_texts))).select(
                "doc_id", "score"
            )
        )
    )
    assert [n for n in sorted(scores) if scores[n] > 0.9] == list(
        range(len(toxic_texts))
    )
    assert all(scores[len(toxic_texts) + n] < 0.1 for n in range(len(clean_texts)))
    assert len(model.example_ids) == 600 + 1


def test_vocabulary_retains_all_relevant_terms(spark):
    rng = random.Random(6)
    vocabulary = words(rng, 300)
    insults = ["".join(rng.choices("qrstuvwxyz", k=9)) for _ in range(2000)]
    toxic_texts = [
        " ".join(rng.sample(insults[start : start + 100] * 4, 400))
        for start in [*range(0, 2000, 100)] * 3
    ]
    train_texts = toxic_texts + [
        " ".join(rng.choices(vocabulary, k=40)) for _ in range(240)
    ]
    labels = make_corpus_df(
        spark,
        "labels",
        [(n, None, int(n < len(toxic_texts))) for n in range(len(train_texts))],
    )
    model = fit_toxicity_model(documents(spark, enumerate(train_texts)), labels)

    terms = {
        term
        for word in insults
        for term in (f" {word} ", f" {word[:4]}", f" {word[:5]}", f" {word[:6]}")
    }
    assert (
        len(terms) > 7000
        and len(model.vocabulary.weights) == len(terms) + len(set(vocabulary)) + 1
    )
    assert (
        model.score(documents(spark, enumerate(insults)))
        .where("evidence[0].label = 0")
        .isEmpty()
    )


def test_no_documents_are_toxic_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert [
        row[1] < 0.5
        for row in collect_rows(
            fit_toxicity_model(docs, make_corpus_df(spark, "labels", [])).score(docs)
        )
    ] == [True, True]


def test_toxicity_report_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_rows(predictions.where("held_out").select("toxic", "predicted"))
    )
    assert (
        confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_resampling_prefers_text_similar_to_the_target(spark):
    rng = random.Random(3)
    vocabulary = words(rng, 50)
    good_texts = [" ".join(rng.choices(vocabulary, k=n)) for n in [30] * 99 + [200_000]]
    rows = [
        *enumerate(good_texts[50:]),
        *(
            (100 + n, text.replace(" ", " | "))
            for n, text in enumerate(good_texts[50:99])
        ),
        (0, good_texts[50]),
    ]
    docs = documents(spark, rows + EDGE_CASE_TEXTS[:3] + EDGE_CASE_TEXTS[-1:])
    weights = fit_importance_model(
        documents(spark, enumerate(good_texts[:50])), docs.where("length(text) < 1000")
    ).weigh(docs)

    ranked = sorted(
        collect_rows(gumbel_top_k(weights, 50).select("rank", "doc_id", "selected"))
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 103))
    assert {doc_id for _, doc_id, selected in ranked if selected} == set(range(50))
    assert [doc_id for _, doc_id, _ in ranked[-3:]] == [9001, 9002, 9003]
    assert gumbel_top_k(weights, 1000).where("selected").count() == 99


def test_gumbel_keys_sample_in_proportion_to_the_weights(spark):
    weights = spark.range(40_000).select(
        col("id").alias("doc_id"), log(1 + 2 * (col("id") % 2)).alias("log_weight")
    )
    high_weight_fraction = (
        gumbel_top_k(weights, 1000)
        .where("selected")
        .agg(avg(col("doc_id") % 2))
        .first()[0]
    )
    assert high_weight_fraction == pytest.approx(0.75, abs=0.04)


def test_weights_keys_and_ranks_match_brute_force(spark):
    rng, n_buckets = random.Random(10), 2**20
    texts = [
        rng.choices(["a", "b", "C", "|"], [4, 3, 2, 1 + 5 * (n % 2)], k=1 + n)
        for n in range(40)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    weights = fit_importance_model(docs.where("doc_id % 2 = 0"), docs, n_buckets).weigh(
        docs
    )
    passthrough_columns = {
        name: lit("own") for name in ("all", "one", "order", "row", "n")
    }
    sample = gumbel_top_k(weights.withColumns(passthrough_columns), 7)
    ranked = sorted(
        collect_rows(
            sample.select("rank", "doc_id", "key", "selected", *passthrough_columns)
        )
    )

    ngrams = [[*text, *pairwise(text)] for text in texts]
    raw, target = Counter(sum(ngrams, [])), Counter(sum(ngrams[::2], []))
    raw = {ngram: (n + 1) / (raw.total() + n_buckets) for ngram, n in raw.items()}
    ratios = {
        ngram: (target[ngram] / raw[ngram] + n_buckets) / (target.total() + n_buckets)
        for ngram in raw
    }
    draws = dict(collect_rows(docs.select("doc_id", uniform("doc_id", seed=0))))
    keys = {
        n: np.log([ratios[ngram] for ngram in ngrams[n]]).sum()
        - np.log(-np.log(draws[n]))
        for n in draws
    }
    expected_order = sorted(keys, key=keys.get, reverse=True)
    assert ranked == [
        (rank, n, pytest.approx(keys[n]), rank <= 7, *["own"] * 5)
        for rank, n in enumerate(expected_order, 1)
    ]

    tied_weights = spark.range(5).selectExpr(
        "4 - id AS doc_id", "double('inf') AS log_weight"
    )
    assert_same_rows(
        gumbel_top_k(tied_weights, 2).where("selected").select("doc_id", "rank"),
        [(0, 1), (1, 2)],
    )


def test_quality_report_agrees_with_held_out_labels(spark, data_dir, tmp_path):
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    half_labelled_dir = write_corpus(
        tmp_path, documents=docs, labels=[row for row in labels if row[0] % 2 == 0]
    )
    selected = dict(
        collect_rows(
            queries.quality_sample(spark, half_labelled_dir).select(
                "doc_id", "selected"
            )
        )
    )
    assert (
        np.mean([selected[doc_id] == label for doc_id, label in labels if doc_id % 2])
        > 0.95
    )
