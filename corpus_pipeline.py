"""Build a training corpus from raw documents in five stages, materializing the output of each.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages pass through
their input columns, regardless of name, and accept empty tables and null, empty or arbitrarily long text.
Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the maximum `text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, length

from bucketframe.llm.corpus import deduplicate_by_key, read_table
from bucketframe.llm.decontamination import find_contamination
from bucketframe.llm.joins import bloom_anti_join
from bucketframe.llm.mixing import repeat_documents
from bucketframe.llm.near_duplicates import find_near_duplicate_groups
from bucketframe.llm.personal_data import find_personal_data, redact
from bucketframe.llm.phrase_index import PhraseIndex
from bucketframe.llm.queries import TOXICITY_THRESHOLD, plan_mix
from bucketframe.llm.toxicity import fit_toxicity_model
from bucketframe.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the k-nearest-neighbor model classifies as toxic. Without toxic labels, none are dropped."""
    docs = deduplicate_by_key(docs)
    scores = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return _drop_rejected(docs, scores.where(col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Documents with no words are always kept."""
    docs = deduplicate_by_key(docs)
    return _drop_rejected(docs, find_near_duplicate_groups(docs).where(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark. Documents with no words are kept."""
    docs = deduplicate_by_key(docs)
    matches = find_contamination(
        PhraseIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _drop_rejected(docs, matches.where("contaminated"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` if the column exists. Null text stays null."""
    redacted = redact(docs, find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", ifnull(length("text").cast("long"), "n_chars")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Documents with no words are dropped.

    Partial epochs favor documents similar to those labelled high quality. Returns one row per copy, with
    its `epoch` and its word count as `taken`; either name is prefixed with `mix_` if the column already exists.
    """
    docs = deduplicate_by_key(docs)
    return repeat_documents(docs, plan_mix(docs, read_table(spark, sf_dir, "labels")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return bloom_anti_join(docs, materialize(rejected.select("doc_id"), "rejected"))
