"""A distributed positional inverted index with exact phrase and proximity search. No Python runs on executors."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_min,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    explode,
    expr,
    ifnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from bucketframe.llm.corpus import deduplicate_texts
from bucketframe.llm.joins import broadcast_if_small, bloom_prefilter
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources import paths
from bucketframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_folder_path,
    save,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term appended to every document, so its position equals the document's length in words.
END_OF_TEXT = ""

POSTING_COLUMNS = ["term", "doc_id", "position"]

# Hashes only compress with dictionary encoding. This page size fits a million terms, eight times Parquet's default.
POSTING_OPTIONS = {"parquet.dictionary.page.size": str(8 * 2**20)}


def extract_terms(text: Column) -> Column:
    """Return the hashed terms of a text in order, or an empty array for null."""
    return transform(_split_words(text), _hash_term)


def _split_words(text: Column) -> Column:
    return regexp_extract_all(ifnull(text, lit("")), lit(WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    """Hash a word to a 64-bit id, lowercasing only A-Z. `lower` is much faster, but only equivalent for ASCII."""
    is_ascii = octet_length(word) == length(word)
    return xxhash64(
        when(is_ascii, lower(word)).otherwise(
            translate(word, ascii_uppercase, ascii_lowercase)
        )
    )


def _is_end_of_text() -> Column:
    return col("term") == _hash_term(lit(END_OF_TEXT))


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index of postings (`term`, `doc_id`, `position`), stored in segments.

    Each segment holds the documents of one input partition, so postings are never shuffled and a frequent
    term's posting list is spread across all segments. Searches select posting lists with a join, which needs
    no sort order, so postings are streamed to storage and no task buffers a segment in memory.

    `frequencies` holds the `count` of each `term`; its `END_OF_TEXT` rows hold the word count of each `doc_id`.
    """

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index every word of `docs` (`doc_id`, `text`), writing to a new `path` or the shared scratch directory.

        Null texts are treated as empty. Rows with a null id are dropped, and duplicate ids are
        deduplicated by keeping the maximum text.
        """
        words = concat(_split_words(col("text")), array(lit(END_OF_TEXT)))
        tokens = deduplicate_texts(docs).select(
            "doc_id", posexplode_outer(words).alias("position", "word")
        )
        postings = tokens.select(
            _hash_term(col("word")).alias("term"), "doc_id", "position"
        )
        path = path or new_folder_path(docs.sparkSession, "phrase-index")
        postings = save(postings, paths.join(path, "postings"), options=POSTING_OPTIONS)
        return cls(
            postings,
            save(_count_frequencies(postings), paths.join(path, "frequencies")),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index from `path`."""
        return cls(
            *(
                spark.read.parquet(paths.join(path, name))
                for name in ("postings", "frequencies")
            )
        )

    def lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` per document, falling back to the postings for older index versions."""
        if "doc_id" in self.frequencies.columns:
            return self.frequencies.where(_is_end_of_text()).select(
                "doc_id", col("count").alias("n_words")
            )
        return self.postings.where(_is_end_of_text()).select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, given as a unique `phrase_id` and its `terms` (see `extract_terms`).

        Returns `phrase_id`, `doc_id`, `start` and `end`, with offsets in words. A `slop` of zero requires an
        exact match. Otherwise the rarest term anchors the match, and every other term may be up to `slop`
        words from its expected position. Each term is greedily assigned the first unused matching word, and
        the span covers the first to the last assigned word. Ties for the rarest term go to the earliest
        in the phrase. An empty phrase matches nothing.

        Candidates come from the posting list of each phrase's rarest term, shifted by that term's offset. They
        are intersected with the second rarest term's list, and the few that remain with all other lists. The
        postings are therefore scanned twice: once for the two short lists and once to verify the candidates.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_terms = phrases.select(
            "phrase_id",
            size("terms").alias("n_terms"),
            posexplode("terms").alias("at", "term"),
        )
        query_terms, metrics = materialize_with_metrics(
            query_terms, "phrase-terms", n=F.count("*")
        )
        n_query_terms = metrics["n"]

        def filter_by_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
            return df.join(
                broadcast_if_small(terms.select("term").distinct(), n_query_terms),
                "term",
                "left_semi",
            )

        def build_lookups(candidates: DataFrame, terms: DataFrame) -> DataFrame:
            lookups = candidates.join(
                broadcast_if_small(terms.drop("n_terms"), n_query_terms), "phrase_id"
            )
            return lookups.withColumn("position", col("start") + col("at"))

        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "at"
        )
        frequencies = self.frequencies.where(~_is_end_of_text()).select("term", "count")
        ranked = skew_safe_join(
            query_terms, filter_by_terms(frequencies, query_terms), ["term"]
        )
        ranked = materialize(
            ranked.withColumn("rarity", row_number().over(rarity_window)).drop("count"),
            "ranked-terms",
        )

        rare_postings = materialize(
            filter_by_terms(self.postings, ranked.where("rarity <= 2")), "short-lists"
        )
        anchors = skew_safe_join(
            rare_postings,
            broadcast_if_small(ranked.where("rarity = 1"), n_query_terms),
            ["term"],
            "inner",
        )
        candidates = anchors.select(
            "phrase_id",
            "n_terms",
            "doc_id",
            (col("position") - col("at")).alias("start"),
        )
        lookups = build_lookups(candidates, ranked.where("rarity = 2"))
        candidates = _intersect_postings(
            candidates,
            lookups,
            _expand_postings_by_slop(rare_postings, slop),
            expr("least(n_terms - 1, 1)"),
        )

        terms_to_verify = ranked if slop else ranked.where("rarity > 2")
        lookups = build_lookups(candidates, terms_to_verify)
        # Candidates have far fewer distinct documents than lookups, so the `doc_id` Bloom filter saturates much later.
        term_postings = filter_by_terms(
            bloom_prefilter(self.postings, candidates), terms_to_verify
        )
        expanded_postings = bloom_prefilter(
            _expand_postings_by_slop(term_postings, slop), lookups, POSTING_COLUMNS
        )
        if slop:
            return _match_term_positions(candidates, lookups, expanded_postings)
        candidates = _intersect_postings(
            candidates, lookups, expanded_postings, col("n_terms") - 2
        )
        return candidates.select(
            "phrase_id", "doc_id", "start", (col("start") + col("n_terms")).alias("end")
        )


def _count_frequencies(postings: DataFrame) -> DataFrame:
    """Compute term frequencies and document lengths in one scan. Term frequency rows have `doc_id` 0."""
    doc_id = when(_is_end_of_text(), col("doc_id")).otherwise(0).alias("doc_id")
    count = when(_is_end_of_text(), col("position")).otherwise(1)
    return postings.groupBy("term", doc_id).agg(F.sum(count).alias("count"))


def _expand_postings_by_slop(postings: DataFrame, slop: int) -> DataFrame:
    """Explode each posting to every position within `slop`, keeping its original position in `actual`."""
    with_actual = postings.withColumn("actual", col("position"))
    if not slop:
        return with_actual
    return with_actual.withColumn(
        "position", explode(sequence(col("actual") - slop, col("actual") + slop))
    )


def _intersect_postings(
    candidates: DataFrame, asked: DataFrame, postings: DataFrame, n_required: Column
) -> DataFrame:
    """Keep the candidates for which all `n_required` of their lookups in `asked` match a posting."""
    hits = asked.join(postings.hint("merge"), POSTING_COLUMNS, "left_semi")
    fully_matched = (
        hits.groupBy(*candidates.columns)
        .count()
        .where(col("count") == n_required)
        .drop("count")
    )
    return materialize(
        fully_matched.unionByName(candidates.where(n_required <= 0)), "candidates"
    )


def _match_term_positions(
    candidates: DataFrame, asked: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the spans of candidates whose terms can all be assigned distinct word positions.

    Repeated terms have the same slop, so greedily taking the first unused position finds an assignment if one exists.
    """

    def assign_position(acc: Column, term: Column) -> Column:
        return array_append(acc, array_min(array_except(term["choices"], acc)))

    choices = asked.join(postings, POSTING_COLUMNS).where(
        "rarity > 1 OR actual = position"
    )
    choices = choices.groupBy(
        *candidates.columns, (col("rarity") > 1).alias("free"), "at"
    )
    choices = choices.agg(collect_list("actual").alias("choices"))
    ordered_terms = sort_array(collect_list(struct("free", "at", "choices")))
    positions = aggregate(ordered_terms, array().cast("array<int>"), assign_position)
    assignments = choices.groupBy(*candidates.columns).agg(positions.alias("taken"))
    fully_matched = assignments.where(size(array_compact("taken")) == col("n_terms"))
    span = array_min("taken").alias("start"), (array_max("taken") + 1).alias("end")
    return fully_matched.select("phrase_id", "doc_id", *span).distinct()
