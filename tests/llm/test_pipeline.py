"""Tests for the pipeline on injected cases and for every report on empty tables. Toxic terms and addresses are synthetic."""

import random
import re

import pytest

import corpus_pipeline
from bucketframe.llm import queries
from bucketframe.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows, collect_rows

REPORT_QUERIES = [
    queries.benchmark_contamination,
    queries.document_languages,
    queries.nearest_embeddings,
    queries.personal_data_spans,
    queries.repeated_passages,
    queries.repeated_windows,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.quality_sample,
    queries.source_mix,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    question = generate_text(rng, 20)
    texts = {
        n: generate_text(rng, 60) + (" zorg wuxl" if n % 8 == 0 else "")
        for n in range(200)
    }
    texts |= {
        201: texts[1],
        202: texts[2] + " more",
        203: f"{generate_text(rng, 40)} {question}",
        204: generate_text(rng, 100_000),
    }
    texts |= {205: f"write to ann@example.org {generate_text(rng, 30)}"} | dict(
        EDGE_CASE_TEXTS[:-1]
    )
    labels = [(n, 1, int(n % 8 == 0)) for n in range(160)]
    data_dir = write_corpus(tmp_path, benchmark=[(1, question)], labels=labels)
    rows = [
        (n, text, None, [None, "web"][n % 2], text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[3], EDGE_CASE_TEXTS[-1]])
    columns = docs_df.columns

    removed_by_stage = {
        "toxicity": range(0, 200, 8),
        "near_dedup": [201, 202],
        "decontamination": [203],
        "pii": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        texts = {
            n: text for n, text in texts.items() if n not in removed_by_stage[name]
        }
        if name == "pii":
            texts[205] = texts[205].replace("ann@example.org", "[EMAIL]")
        assert docs_df.columns == columns
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(n, text, len(text or "")) for n, text in texts.items()],
        )

    mixed_rows = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
            "doc_id", "text", "epoch", "taken"
        )
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        epoch for _, _, epoch, _ in mixed_rows
    } == {1, 2}
    assert all(
        text == texts[doc_id] and n_words == len(text.split()) > 0
        for doc_id, text, _, n_words in mixed_rows
    )


def test_redaction_works_without_n_chars_column(spark, tmp_path):
    docs_df = documents(spark, [(1, "write to ann@example.org")]).select(
        "doc_id", "text"
    )
    assert collect_rows(
        corpus_pipeline.redact_personal_data(spark, docs_df, str(tmp_path))
    ) == [(1, "write to [EMAIL]")]


def test_end_to_end_run_outputs_clean_deduplicated_texts(spark, data_dir):
    mixed_rows = collect_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "text", "epoch")
    )
    output_texts = {doc_id: text for doc_id, text, _ in mixed_rows}

    contamination_rows = run_sql(
        data_dir, queries.get_reference_sql("benchmark_contamination")
    ).to_pylist()
    toxic_ids = {
        doc_id
        for doc_id, is_toxic in read_rows(data_dir, "labels", "doc_id", "toxic")
        if is_toxic
    }
    assert (
        len(set(mixed_rows))
        == len(mixed_rows)
        > len(output_texts)
        == len(set(output_texts.values()))
        > len(contamination_rows) / 2
    )
    assert not any(
        row["contaminated"] and row["doc_id"] in output_texts
        for row in contamination_rows
    )
    assert len(toxic_ids & output_texts.keys()) <= 0.1 * len(toxic_ids)
    assert not any(
        re.search(r"\w@\w+\.\w", text, re.ASCII) for text in output_texts.values()
    )
    assert any("[EMAIL]" in text for text in output_texts.values())


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, report):
    assert collect_rows(report(spark, write_corpus(tmp_path))) == []
