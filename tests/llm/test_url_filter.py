"""Tests for URL filtering with rules and boosted trees. All sites are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, concat, crc32, lit

from bucketframe.llm import queries
from bucketframe.llm.boosting import fit_boosted_trees
from bucketframe.llm.corpus import read_table
from bucketframe.llm.url_filter import (
    ABUSE_WORDS,
    Rule,
    fit_url_classifier,
    extract_host,
    label_by_keywords,
)
from tests.llm.corpora import make_corpus_df, words
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_boosted_trees_learn_feature_interaction(spark):
    rng = random.Random(1)
    points = [
        (rng.randrange(10) / 1, rng.randrange(10) / 1, rng.random())
        for _ in range(1500)
    ]
    df = spark.createDataFrame(
        [(x, y, z, int((x > 2) != (y > 6))) for x, y, z in points],
        "x double, y double, z double, label int",
    )
    model = fit_boosted_trees(df.where("z < 0.7"), ["x", "y"], n_trees=4, depth=2)
    assert (
        df.where("z >= 0.7")
        .where((model.probability() >= 0.5) != (col("label") == 1))
        .isEmpty()
    )


def test_rules_take_precedence_over_model(spark):
    cases = [
        ("http://Shop.NET/a?b=/c", "shop.net", "/a", "net/", "block"),
        (
            "https://m.example.net/en/1#x",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("x://org/fr/a://b\nc", "org", "/fr/a://b\nc", "org/fr/", "allow"),
        ("http://ÉA.net?x=/", "Éa.net", "", None, "allow"),
        (
            "http://internet/" + "a" * 200_000,
            "internet",
            "/" + "a" * 200_000,
            None,
            "allow",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [
        *((page_id, *case) for page_id, case in enumerate(cases)),
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    pages_df = make_corpus_df(spark, "pages", [row[:2] for row in rows])
    classified_df = fit_url_classifier(
        label_by_keywords(pages_df).limit(0), pages_df
    ).judge(pages_df, queries.URL_RULES)

    assert_same_rows(
        classified_df.drop("score"),
        [(page_id, *expected) for page_id, _, *expected in rows],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "c", "/x/"),
        Rule("allow", "b.c", "/"),
        Rule("allow", "d", "/"),
        Rule("block", "d", "/"),
    ]
    pages_df = make_corpus_df(spark, "pages", [(1, "http://b.c/x/"), (2, "http://d/")])
    model = fit_url_classifier(label_by_keywords(pages_df).limit(0), pages_df)

    for ordered_rules in (rules, rules[::-1]):
        assert_same_rows(
            model.judge(pages_df, ordered_rules).select("rule", "verdict"),
            [("b.c/", "allow"), ("d/", "block")],
        )


def test_lexical_features_classify_unseen_sites(spark):
    rng = random.Random(2)

    def generate_url(is_abusive):
        name, path_segment = words(rng, 2)
        if is_abusive:
            host = f"{name}{rng.randrange(10**6)}.{rng.choice(['test', 'example'])}"
            return f"http://{host}/{path_segment}?id={rng.randrange(999)}&a=1"
        return f"https://www.{name}.example/{path_segment}/{rng.randrange(99)}"

    training_rows = [
        (generate_url(n % 4 == 0), int(n % 4 == 0)) for n in range(400)
    ] + [(None, 0), ("http://a/", None)]
    pages_df = make_corpus_df(
        spark, "pages", [(n, generate_url(n % 2)) for n in range(100)]
    )
    classified_df = fit_url_classifier(
        spark.createDataFrame(training_rows, "url string, label int"), pages_df
    ).judge(pages_df)
    assert_same_rows(
        classified_df.select("page_id", "verdict"),
        [(n, "block" if n % 2 else "allow") for n in range(100)],
    )


def test_report_blocks_abusive_sites_without_matching_rule(spark, data_dir):
    unmatched_df = queries.url_verdicts(spark, data_dir).where("rule IS NULL")
    labelled_df = label_by_keywords(
        unmatched_df.select(
            concat(lit("http://"), "host", lit("#"), "verdict").alias("url")
        )
    )
    accuracy = labelled_df.agg(
        avg((col("url").endswith("block") == (col("label") == 1)).cast("int"))
    ).first()[0]
    assert accuracy == pytest.approx(1, abs=0.02)


def test_classifier_generalises_to_held_out_hosts(spark, data_root):
    pages_df = read_table(spark, f"{data_root}/sf0.1", "pages")
    is_held_out = crc32(extract_host(col("url"))) % 3 == 0
    classified_df = fit_url_classifier(
        label_by_keywords(pages_df.where(~is_held_out)), pages_df
    ).judge(pages_df.where(is_held_out))

    confusion_matrix = Counter(
        (not set(re.split("[^a-z]+", host)).isdisjoint(ABUSE_WORDS), verdict)
        for host, verdict in collect_rows(classified_df.select("host", "verdict"))
    )
    assert confusion_matrix[True, "block"] > 9 * confusion_matrix[True, "allow"]
    assert confusion_matrix[False, "allow"] > 50 * confusion_matrix[False, "block"]
