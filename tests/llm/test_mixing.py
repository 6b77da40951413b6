"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

import random
from collections import defaultdict
from math import inf, log

import pytest
from pyspark.sql.functions import avg, col, lit, when

from bucketframe.llm import queries
from bucketframe.llm.corpus import uniform
from bucketframe.llm.mixing import compute_document_sizes, mix_sources, repeat_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_corpus_df
from tests.support import make_arrow_table, assert_same_rows, read_rows, collect_rows


def reference_mix_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in shares if shares[name] > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_valid_mix(mix_df, docs):
    sizes_by_source = defaultdict(dict)
    for doc_id, text, source in docs:
        sizes_by_source[source][doc_id] = len((text or "").encode().split())
    targets = reference_mix_targets(
        {name: sum(sizes.values()) for name, sizes in sizes_by_source.items()}
    )
    rows = {
        row[0]: row[1:]
        for row in collect_rows(
            mix_df.select("doc_id", "size", "source_size", "target", "taken")
        )
    }

    assert len(rows) == mix_df.count() == len(docs)
    for name, sizes in sizes_by_source.items():
        total = sum(sizes.values())
        for doc_id, size in sizes.items():
            assert rows[doc_id][:3] == (size, total, pytest.approx(targets[name]))
            epochs = int(targets[name] // max(total, 1))
            assert rows[doc_id][3] in (epochs * size, min(epochs + 1, 2) * size)
        assert (
            abs(sum(rows[doc_id][3] for doc_id in sizes) - targets[name])
            <= max(sizes.values()) / 2
        )


def test_mix_meets_targets_for_edge_case_sources(spark):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["Z", "a", "é", "𝔘", "\uffee", "", None] * 20 + ["tiny"]
    docs = [
        (n, "w\u00a0x\t" * rng.randint(0, 40), source)
        for n, source in enumerate(sources)
    ]
    docs += [
        (800, "long " * 200_000, "huge"),
        (801, None, "wordless"),
        (802, " ", "wordless"),
    ]
    docs_df = documents(
        spark,
        [
            (n, text, None, source)
            for n, text, source in [*docs, docs[0], (None, "a", "b")]
        ],
    )
    labels_df = make_corpus_df(
        spark, "labels", [(1, 1), (800, 0), (801, 1), (None, 1), (2, None)]
    )

    mix_df = queries.plan_mix(docs_df, labels_df)
    assert_valid_mix(mix_df, docs)
    assert_same_rows(queries.plan_mix(docs_df.repartition(7), labels_df), mix_df)
    expected_epochs = [
        (doc_id, epoch + 1, size)
        for doc_id, size, copies in collect_rows(
            mix_df.select("doc_id", "size", "copies")
        )
        for epoch in range(copies)
    ]
    assert_same_rows(
        repeat_documents(docs_df, mix_df).select("doc_id", "epoch", "taken"),
        expected_epochs,
    )
    conflicting_cols = {name: lit("own") for name in ("Epoch", "taken", "mix_taken")}
    repeated_df = repeat_documents(
        docs_df.withColumns(conflicting_cols), mix_df
    ).select("doc_id", "mix_epoch", "mix_mix_taken", *conflicting_cols)
    assert_same_rows(
        repeated_df, [(*row, "own", "own", "own") for row in expected_epochs]
    )


def test_sampled_documents_match_brute_force(spark):
    rng = random.Random(2)
    # Infinite quality gives a sampling key of 0, so all documents in that source tie.
    docs = [
        (
            n,
            rng.randint(1, 30),
            "tied" if n % 3 else "web",
            inf if n % 3 else rng.random() * 5,
        )
        for n in range(300)
    ]
    docs_df = documents(
        spark, [(n, "w " * size, None, source) for n, size, source, _ in docs]
    )
    quality_df = spark.createDataFrame(
        make_arrow_table(docs, "doc_id long, size int, source string, quality double")
    )
    weights_df = spark.sql(
        "SELECT * FROM VALUES ('web', 3), ('tied', 2) AS given(source, weight)"
    )
    draws = dict(collect_rows(docs_df.select("doc_id", uniform("doc_id", seed=0))))
    total = sum(row[1] for row in docs)

    expected = []
    for name, share in (("web", 0.6), ("tied", 0.4)):
        ranked = sorted(
            (-log(draws[n]) / max(q, 0.01), n, size)
            for n, size, source, q in docs
            if source == name
        )
        epochs, remainder = divmod(share * total, sum(size for *_, size in ranked))
        n_extra = min(
            range(len(ranked) + 1),
            key=lambda n: abs(sum(size for *_, size in ranked[:n]) - remainder),
        )
        expected += [
            (n, int(epochs) + (rank < n_extra)) for rank, (_, n, _) in enumerate(ranked)
        ]
    assert_same_rows(
        mix_sources(compute_document_sizes(docs_df, quality_df), weights_df).select(
            "doc_id", "copies"
        ),
        expected,
    )


def test_sample_follows_quality_weights(spark):
    docs_df = documents(
        spark, [(n, "word", None, "web") for n in range(20_000)] + EDGE_CASE_TEXTS
    )
    quality = when(col("doc_id") > 9000, lit(float("nan"))).otherwise(
        1 + 2 * (col("doc_id") % 2)
    )
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("absent", 5.0), (None, None)], "source string, weight double"
    )

    sizes_df = compute_document_sizes(docs_df, docs_df.withColumn("quality", quality))
    sampled_df = mix_sources(sizes_df, weights_df, budget=0.03).where("copies > 0")
    assert sampled_df.agg(avg(col("doc_id") % 2)).first()[0] == pytest.approx(
        0.75, abs=0.06
    )
    assert sampled_df.where("source IS NULL").isEmpty()


def test_report_meets_source_targets(spark, data_dir):
    assert_valid_mix(
        queries.source_mix(spark, data_dir),
        read_rows(data_dir, "documents", "doc_id", "text", "source"),
    )
