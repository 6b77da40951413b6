"""Mix sources to target weights using full epochs, followed by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from bucketframe.llm.corpus import deduplicate_by_key, text_or_empty, uniform
from bucketframe.operators.ordered import running_sum
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MIN_QUALITY = 0.01


def compute_document_sizes(docs: DataFrame, qualities: DataFrame) -> DataFrame:
    """Return `doc_id`, `source`, `size` (word count) and `quality`, a positive weight joined from `qualities`.

    Null texts have size 0, and texts are never truncated. A missing, null, NaN or too low quality becomes
    `MIN_QUALITY`; if an id has several qualities, the maximum is used. Rows with a null id are dropped,
    and duplicate ids keep the row with the largest size.
    """
    doc_id = col("doc_id").cast("long")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    max_quality = F.max(nanvl(col("quality").cast("double"), lit(0.0))).alias("quality")
    sizes = docs.select(doc_id, col("source").cast("string"), size.alias("size"))
    with_quality = sizes.join(
        qualities.groupBy(doc_id.alias("doc_id")).agg(max_quality), "doc_id", "left"
    )
    with_quality = with_quality.withColumn(
        "quality", greatest("quality", lit(MIN_QUALITY))
    )
    return deduplicate_by_key(materialize(with_quality, "sizes"), greatest="size")


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning weights round-robin to sources in code point order, nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumns({"unnamed": isnull("source"), "one": lit(1)})
    )
    # running_sum needs a non-null group key, so use a constant to put all sources in one group.
    ranked = running_sum(
        sources.withColumn("all", lit(0)), ["all"], ["unnamed", "source"], "one", "rank"
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return `source`, `source_size` and `target`, allocating `budget` times the total size by weight.

    Each target is capped at `max_epochs` times its source size, and the excess is redistributed until all
    caps hold. Sources without a positive weight get a target of 0. If a source has several weights, the
    maximum is used.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    )
    sources = materialize(
        skew_safe_join(source_sizes, source_weights, ["source"]).fillna(
            {"weight": 0.0}
        ),
        "sources",
    )

    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    # Water-filling: words per unit of weight never decreases, so the loop ends once no new source hits its cap.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_words_per_weight = sources.agg(
            count_if(is_capped),
            try_divide(remaining_budget, F.sum(when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.select(
                "source",
                "source_size",
                least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document from `compute_document_sizes` to include, given per-source weights.

    Every document is included once per full epoch in its source's target. The remainder is sampled in
    ascending order of Efraimidis-Spirakis key (an exponential variate divided by the quality), as long as
    the next document brings the total closer to the target. Each source therefore misses its target by
    at most half a document. The random draws depend only on the id and seed, and ties go to the smaller id.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (total words across
    copies). A null source is treated like any other, and documents without words get no copies. Running
    sums are computed in slices, so a large source does not overload one task. Empty input returns no rows.
    """
    keyed = sizes.withColumns(
        {
            "key": -log(uniform("doc_id", seed=seed)) / col("quality"),
            "unnamed": isnull("source"),
            "name": ifnull("source", lit("")),
        }
    )
    cumulative = running_sum(
        keyed, ["unnamed", "name"], ["key", "doc_id"], "size", "so_far"
    )
    with_targets = skew_safe_join(
        cumulative,
        compute_source_targets(sizes, weights, budget, max_epochs),
        ["source"],
        "inner",
    )

    epochs = floor(try_divide("target", "source_size"))
    is_sampled = col("so_far") - col("size") / 2 < col("target") - epochs * col(
        "source_size"
    )
    copies = when(col("size") > 0, epochs + is_sampled.cast("long")).otherwise(0)
    mix = with_targets.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
    return mix.withColumn("taken", col("copies") * col("size"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document once per copy assigned by `mix_sources`.

    Adds `epoch` (1-based) and `taken` (the row's word count). If either name collides with a column of
    `docs`, the existing column is preserved and the new one is prefixed with `mix_`.
    """
    docs, existing_cols = deduplicate_by_key(docs), {
        name.lower() for name in docs.columns
    }

    def make_unique_name(name: str) -> str:
        return make_unique_name(f"mix_{name}") if name in existing_cols else name

    epoch_col = make_unique_name("epoch")
    taken_col = make_unique_name("taken")
    selected = mix.where(col("copies") > 0).select(
        "doc_id", struct("copies", "size").alias(taken_col)
    )
    epochs = sequence(lit(1), col(f"{taken_col}.copies").cast("int"))
    return (
        docs.join(selected, "doc_id")
        .withColumn(epoch_col, explode(epochs))
        .withColumn(taken_col, col(f"{taken_col}.size"))
    )
