"""Tests for PII detection rules, pattern bootstrapping and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import desc

from bucketframe.llm import queries
from bucketframe.llm.personal_data import find_personal_data, redact
from tests.llm.corpora import EDGE_CASE_TEXTS, get_texts_by_id, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, read_rows, collect_rows


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits)) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1",
        "(20) 555-01",
        " ",
        " ",
        "-",
        "7",
        "𝔘é",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.1.1.1",
        "000000000000000000001.2.3.4",
        "+4111111111111111@x.yz",
    ]
    docs = [*enumerate(texts), (1, texts[1]), *EDGE_CASE_TEXTS]

    spans_df = find_personal_data(documents(spark, docs))
    expected = [
        (doc_id, *match)
        for doc_id, text in get_texts_by_id(docs).items()
        for match in reference_pii_matches(text)
    ]
    assert {row[1] for row in expected} == set(REFERENCE_PII_RULES)
    assert_same_rows(
        spans_df.where("by_rule").select("doc_id", "kind", "start", "end"), expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(spans_df))


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "1",
        "a." * 150_000 + "@",
        "x@" + "y." * 150_000 + "z",
        "é a@b.c" * 30_000,
    ]
    docs_df = documents(spark, enumerate(texts))
    spans_df = find_personal_data(docs_df)

    assert_same_rows(spans_df.groupBy("doc_id").count(), [(4, 1), (5, 30_000)])
    assert_same_rows(
        redact(docs_df, spans_df).select("doc_id", "text"),
        enumerate([*texts[:4], "[EMAIL]", "é [EMAIL]" * 30_000]),
    )


def test_bootstrapping_discovers_identifiers_iteratively(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 4)} Tel: +44 20 7946 0{n:03} {generate_text(rng, 4)}"
        for n in range(80)
    ]
    texts += [
        f"{generate_text(rng, 4)} tel: 020 7946 1{n:03}. Fax 020 7946 1{n:03}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(rng, 4)} order no. 55501{n:03} of 2024-01-{n + 10}"
        for n in range(20)
    ]
    texts += [f"staff badge EMP-{n:04}" for n in range(12)] + ["fax 020 7946 2999"]
    docs_df = documents(spark, enumerate(texts))
    seeds_df = spark.createDataFrame(
        [("staff", f"emp-{n:04}") for n in range(11)] + [(None, None)],
        "kind string, value string",
    )

    def discover_identifiers(**kwargs):
        spans = collect_rows(
            find_personal_data(docs_df, **kwargs)
            .where("NOT by_rule")
            .select("doc_id", "kind", "start", "end")
        )
        return {(kind, texts[doc_id][start:end]) for doc_id, kind, start, end in spans}

    first_round = {("phone", f"020 7946 1{n:03}") for n in range(20)}
    badges = {("staff", f"EMP-{n:04}") for n in range(12)}
    assert discover_identifiers(
        seeds=seeds_df, min_confidence=0.6
    ) == first_round | badges | {("phone", "020 7946 2999")}


def test_bootstrapping_runs_until_convergence(spark):
    cues = ["alpha", "beta", "gamma", "delta", "omega"]
    # Each cue adds enough new identifiers that it reaches min_confidence only once the previous cue's are known.
    id_counts = [40, 60, 85, 115, 150]
    texts = [
        f"{cue} X{n:03}" for cue, n_ids in zip(cues, id_counts) for n in range(n_ids)
    ]
    seeds_df = spark.range(30).selectExpr(
        "'staff' AS kind", "format_string('X%03d', id) AS value"
    )

    spans_df = find_personal_data(
        documents(spark, enumerate(texts)),
        seeds_df,
        min_confidence=0.5,
        shortest_candidate=4,
    )
    counts_by_confidence = collect_rows(
        spans_df.groupBy("confidence")
        .count()
        .orderBy(desc("confidence"))
        .select("count")
    )
    assert counts_by_confidence == [
        (5 * 30,),
        (5 * 10,),
        (4 * 20,),
        (3 * 25,),
        (2 * 30,),
        (35,),
    ]


def test_redaction_changes_only_matched_spans(spark):
    rows = [
        (1, "𝔘 a@b.c, 10.0.0.1\n+1 555 010 0199!"),
        (2, "x 10.0.0.1@b.c"),
        (3, "version 1.2.3"),
        (3, "version 1.2.3"),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df, find_personal_data(docs_df))

    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, "𝔘 [EMAIL], [IP]\n[PHONE]!"),
        (2, "x [EMAIL]"),
        rows[2],
        *EDGE_CASE_TEXTS[:-1],
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "spans"),
        [(*row, "extra") for row in expected],
    )


def test_report_matches_reference_regexes(spark, data_dir):
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data_spans(spark, data_dir))

    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        matches = reference_pii_matches(texts[doc_id] or "")
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert counts == [
            sum(match[0] == kind for match in matches) for kind in REFERENCE_PII_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
