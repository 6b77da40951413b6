"""Report queries that run each operator with its production settings on the stored tables of a corpus.

Texts and spans are returned as digests so that runs can be compared cheaply. Reports that can be expressed
in plain SQL have a reference query in `sql/NAME.sql`, which the tests validate them against.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    greatest,
    ifnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from bucketframe.llm.corpus import to_binary_labels, read_table, deduplicate_texts
from bucketframe.llm.decontamination import find_contamination
from bucketframe.llm.joins import bloom_semi_join
from bucketframe.llm.language import fit_language_model
from bucketframe.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    assign_weights_round_robin,
)
from bucketframe.llm.near_duplicates import find_near_duplicate_groups
from bucketframe.llm.neighbours import VantagePointIndex
from bucketframe.llm.personal_data import PII_PATTERNS, find_personal_data
from bucketframe.llm.phrase_index import PhraseIndex
from bucketframe.llm.quality import (
    fit_importance_model,
    gumbel_top_k,
    mean_likelihood_ratio,
)
from bucketframe.llm.repeats import remove_repeats
from bucketframe.llm.spans import total_span_length
from bucketframe.llm.substrings import remove_repeated_windows
from bucketframe.llm.toxicity import fit_toxicity_model
from bucketframe.llm.url_filter import Rule, fit_url_classifier, label_by_keywords
from bucketframe.sources.scratch import materialize_with_metrics

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Weights are assigned to sources round-robin. The budget is a multiple of the total word count, subject to the epoch cap.
SOURCE_WEIGHTS = (3, 1, 2)
WORD_BUDGET = 1.5
MAX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.5
NEIGHBOUR_RELAXATION = 2.0


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    return find_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions = fit_language_model(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VantagePointIndex.build(vectors).search(
        vectors.where("vec_id % 100 = 0"), 10, NEIGHBOUR_RELAXATION
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule-based PII matches, along with all of its spans, including bootstrapped ones."""
    docs = read_table(spark, data_dir, "documents")
    kind_order = array_position(lit(list(PII_PATTERNS)), col("kind"))
    span = struct(kind_order.alias("order"), "start", "end", "kind", "by_rule")
    doc_spans = (
        find_personal_data(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    rule_matches = F.filter("found", lambda span: span["by_rule"])

    def count_matches(kind: str) -> Column:
        return ifnull(
            array_size(F.filter(rule_matches, lambda span: span["kind"] == kind)),
            lit(0),
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(doc_spans, "doc_id", "left").select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 400-byte substrings, including the first."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), length=400, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return _with_removed_ratio(deduplicated, "n_bytes")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 35-word windows, including the first."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), length=35
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return _with_removed_ratio(deduplicated, "n_words")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page. The crawl is unlabelled, so abusive hostname keywords serve as weak labels."""
    pages = read_table(spark, data_dir, "pages")
    return fit_url_classifier(label_by_keywords(pages), pages).judge(pages, URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (75% similarity of five-word shingles) and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting evidence. A fifth of the labels are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    scored = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality, and flag a sample sized by the positive label rate."""
    docs = deduplicate_texts(read_table(spark, data_dir, "documents"))
    weights, positive_rate = _compute_importance_weights(
        docs, read_table(spark, data_dir, "labels")
    )
    return gumbel_top_k(weights, round(positive_rate * docs.count()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    mix = plan_mix(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def plan_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `mix_sources` with production weights and budget. Quality is similarity to documents labelled high quality."""
    weights, _ = _compute_importance_weights(deduplicate_texts(docs), labels)
    sizes = compute_document_sizes(
        docs, weights.select("doc_id", mean_likelihood_ratio().alias("quality"))
    )
    return mix_sources(
        sizes,
        assign_weights_round_robin(sizes, SOURCE_WEIGHTS),
        WORD_BUDGET,
        MAX_EPOCHS,
    )


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for a report. It expects views named after the tables."""
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def _compute_importance_weights(
    texts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, float]:
    """Return importance weights targeting the texts labelled high quality, and the fraction of positive labels."""
    labels = to_binary_labels(labels, "quality")
    labels, metrics = materialize_with_metrics(
        labels, "quality-labels", n=count("*"), good=F.sum("label")
    )
    model = fit_importance_model(
        bloom_semi_join(texts, labels.where("label = 1")), texts
    )
    return model.weigh(texts), metrics["good"] / metrics["n"] if metrics["n"] else 1.0


def _with_removed_ratio(df: DataFrame, size_col: str) -> DataFrame:
    n_removed = col("n_removed")
    return df.withColumns(
        {
            "removed_share": n_removed / greatest(size_col, lit(1)),
            "has_repeats": n_removed > 0,
        }
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
