"""Tests for the positional index and the benchmark contamination report."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array_join, col, lit

from bucketframe.llm import joins, phrase_index, queries
from bucketframe.llm.decontamination import find_contamination
from bucketframe.llm.phrase_index import PhraseIndex, extract_terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_texts_by_id,
    documents,
    make_corpus_df,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, get_physical_plan


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(docs, items):
    for doc_id, text in get_texts_by_id(docs).items():
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in items:
            item = tokenize(item)
            windows = (
                {tuple(item[i : i + 13]) for i in range(max(len(item) - 12, 1))}
                if item
                else ()
            )
            width = min(len(item), 13)
            for i in range(len(words)):
                if tuple(words[i : i + width]) in windows:
                    hit_positions.update(range(i, i + width))
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), ",".join(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    long_item = generate_text(rng, 30)
    short_item = generate_text(rng, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (2, short_item),
        (2, short_item),
        (3, "Élan vital"),
        (4, "solo"),
        (5, None),
        (6, "..."),
    ]
    items += [(None, "no name here"), (7, "ab " * 14)]
    docs = [
        (1, f"{generate_text(rng, 5)} {long_item.upper().replace(' ', ', ')}"),
        (2, " ".join(long_item.split()[:12])),
        (3, f"{generate_text(rng, 247)} {short_item}"),
        (4, f"{generate_text(rng, 248)} {short_item}"),
        (5, "Élan VITAL, élan vital. Solo_solo: no name here"),
        (6, "ab " * 40),
        (7, f"{generate_text(rng, 100_000)} {short_item}"),
        (8, short_item),
        (8, short_item),
        (9, " ".join(reversed(short_item.split()))),
        *EDGE_CASE_TEXTS,
    ]
    contamination_df = find_contamination(
        PhraseIndex.build(documents(spark, docs)),
        make_corpus_df(spark, "benchmark", items),
    )

    result_df = contamination_df.select(
        "doc_id", "n_words", "n_hit", array_join("item_ids", ","), "contaminated"
    )
    assert_same_rows(result_df, brute_force_contamination(docs, items))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(contamination_df))


def test_saved_index_supports_exact_and_proximity_search(spark, tmp_path):
    docs = [
        (1, "a red fox ran a red fox ran"),
        (2, "a red old fox ran"),
        (3, "a red big old fox ran"),
        (4, "ran ran a a red"),
    ]
    PhraseIndex.build(documents(spark, docs), str(tmp_path / "index"))
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases_df = spark.range(1).select(
        lit(7).alias("phrase_id"), extract_terms(lit("Red fox ran")).alias("terms")
    )

    exact_matches = [(7, 1, 1, 4), (7, 1, 5, 8)]
    assert_same_rows(index.search(phrases_df), exact_matches)
    assert_same_rows(index.search(phrases_df, slop=1), [*exact_matches, (7, 2, 1, 5)])


@pytest.mark.parametrize("slop", [0, 1])
def test_search_scans_postings_twice(spark, tmp_path, monkeypatch, slop):
    index = PhraseIndex.build(
        documents(spark, [(1, "a red fox ran a red")]), str(tmp_path / "index")
    )
    phrases_df = spark.range(1).select(
        lit(7).alias("phrase_id"), extract_terms(lit("red fox ran")).alias("terms")
    )
    materialized_dfs = []
    original_materialize = phrase_index.materialize
    monkeypatch.setattr(
        phrase_index,
        "materialize",
        lambda df, label: materialized_dfs.append(df)
        or original_materialize(df, label),
    )
    matches_df = index.search(phrases_df, slop)

    assert_same_rows(matches_df, [(7, 1, 1, 4)])
    assert (
        sum(
            any("/postings/" in file for file in df.inputFiles())
            for df in [*materialized_dfs, matches_df]
        )
        == 2
    )


def test_build_avoids_sort_and_lengths_avoid_postings_scan(
    spark, tmp_path, monkeypatch
):
    plans, original_save = [], phrase_index.save

    def spy_save(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_save(df, *args, **kwargs)

    monkeypatch.setattr(phrase_index, "save", spy_save)
    index = PhraseIndex.build(
        documents(spark, [(1, "a red fox"), (2, "a")]), str(tmp_path / "index")
    )

    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)
    assert not any("/postings/" in file for file in index.lengths().inputFiles())


def test_postings_and_lengths_handle_edge_case_rows(spark):
    docs = [
        (0, "a red fox"),
        (-1, "a"),
        (1, "a b"),
        (1, "the greater text"),
        (2, "twice"),
        (2, "twice"),
        *EDGE_CASE_TEXTS,
    ]
    lengths = [
        (doc_id, len(tokenize(text))) for doc_id, text in get_texts_by_id(docs).items()
    ]
    index = PhraseIndex.build(documents(spark, docs))
    legacy_index = PhraseIndex(index.postings, index.postings.groupBy("term").count())

    positions = [
        (doc_id, position)
        for doc_id, n_words in lengths
        for position in range(n_words + 1)
    ]
    assert_same_rows(index.postings.select("doc_id", "position"), positions)
    assert_same_rows(index.lengths(), lengths)
    assert_same_rows(legacy_index.lengths(), index.lengths())
    assert PhraseIndex.build(documents(spark, [])).lengths().isEmpty()


def brute_force_proximity_matches(texts, phrases, slop):
    """Yield matches by trying every assignment of terms to distinct word positions, earliest first."""
    counts = Counter(word for text in texts for word in text)
    for (phrase_id, phrase), (doc_id, text) in product(
        enumerate(phrases), enumerate(texts)
    ):
        rarest_idx = min(range(len(phrase)), key=lambda i: counts[phrase[i]])
        for start in range(-rarest_idx, len(text) - rarest_idx):
            candidates = [
                [
                    pos
                    for pos, word in enumerate(text)
                    if word == term and abs(pos - start - i) <= max_distance
                ]
                for i, term in enumerate(phrase)
                for max_distance in [slop * (i != rarest_idx)]
            ]
            if positions := next(
                (
                    combo
                    for combo in product(*candidates)
                    if len(set(combo)) == len(combo)
                ),
                None,
            ):
                yield phrase_id, doc_id, min(positions), max(positions) + 1


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [
        "ab",
        "ba",
        "b",
        *("".join(rng.choices("aaabbc", k=rng.randint(1, 12))) for _ in range(60)),
    ]
    phrases = ["aab", "c", "bb", "abca", "aaaa", "cac", "abd"]
    index = PhraseIndex.build(documents(spark, enumerate(map(" ".join, texts))))
    items_df = make_corpus_df(spark, "benchmark", enumerate(map(" ".join, phrases)))

    matches_df = index.search(
        items_df.select("item_id", extract_terms(col("text"))).toDF(
            "phrase_id", "terms"
        ),
        slop,
    )
    assert_same_rows(
        matches_df, set(brute_force_proximity_matches(texts, phrases, slop))
    )


def test_empty_benchmark_reports_no_contamination(spark):
    contamination_df = find_contamination(
        PhraseIndex.build(documents(spark, [(1, "two words")])),
        make_corpus_df(spark, "benchmark", []),
    )
    assert_same_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "contaminated"),
        [(1, 2, 0, False)],
    )


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries.get_reference_sql("benchmark_contamination"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
