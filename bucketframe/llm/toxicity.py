"""Toxicity scoring by k-nearest neighbours, returning the nearest labelled examples as evidence.

Toxic language is often only a few words of a long text, so plain TF-IDF neighbours would match on topic alone.
Every word in the examples is a term, but words significantly more frequent in toxic texts get an IDF boost
based on that association, and their stems are added as terms. Every text is searched, and the search is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, min_by, sqrt, try_divide, when
from xxhash import xxh3_64_intdigest

from bucketframe.llm.block_max import BlockMaxIndex, SparseVectors, stack_vectors
from bucketframe.llm.corpus import (
    to_binary_labels,
    text_bytes,
    uniform,
    deduplicate_texts,
)
from bucketframe.llm.joins import broadcast_if_small, bloom_prefilter
from bucketframe.llm.near_duplicates import find_near_duplicate_groups
from bucketframe.llm.tasks import cluster_by_keys, map_partitions, normalize_text
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_local_table,
)

# Word prefixes of these lengths serve as stems, a language-independent approximation of stemming.
STEM_LENGTHS = (4, 5, 6)

# A term is boosted only if the Wilson lower bound of its toxic rate, at this z-score, covers at least
# MIN_RELEVANCE of the gap between the overall toxic rate and 1.
WILSON_Z_SCORE = 3.0
MIN_RELEVANCE = 0.3

# Base multiplier for every term's IDF. Boosted terms add their squared relevance to it.
UNBOOSTED_TERM_FACTOR = 0.01

# Term counts in long examples are normalized to PASSAGE_WORDS words, and all are capped at MAX_MENTIONS. Long
# texts contain most words by chance, whereas repeated use in a few short texts is sufficient evidence.
PASSAGE_WORDS = 400
MAX_MENTIONS = 4

# Mentions are fixed-point integers, so their sums do not depend on aggregation order.
_MENTION_SCALE = 1000

# Fixed-point weight of one example. A near-duplicate group splits this weight among its members.
_GROUP_WEIGHT_SCALE = 10**8

# Weight of an extra length term, counted once per byte, which makes cosine similarity reflect term density.
LENGTH_WEIGHT = 0.02

# Weight of the prior (the toxic rate of examples with no boosted term) in the neighbour vote.
PRIOR_VOTE = 0.5

# Weights are quantized to this step so that dot products are exact, and therefore independent of batching.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24

EXAMPLES_PER_COUNT_BATCH = 2000
TERMS_PER_ROW = 1024
TEXTS_PER_SEARCH_BATCH = 96
BYTES_PER_SEARCH_BATCH = 2**20


class Vocabulary:
    """Weighted terms. Every term starts with a space; whole words also end with one. The length weight comes last."""

    def __init__(self, terms: Sequence[str], weights: np.ndarray):
        self.weights = np.append(weights, LENGTH_WEIGHT)
        self._stems = ahocorasick.Automaton()
        term_id_by_hash = {}
        for term_id, term in enumerate(terms):
            if term.endswith(" "):
                term_id_by_hash[xxh3_64_intdigest(term[1:-1])] = term_id
            else:
                self._stems.add_word(term, term_id)
        self._stems.make_automaton()
        # get_indexer returns -1 for an unknown word, which selects the trailing -1 sentinel.
        self._hashes = pd.Index(np.fromiter(term_id_by_hash, np.uint64))
        self._numbers = np.array([*term_id_by_hash.values(), -1], np.int32)

    def counts(self, texts: Sequence[bytes]) -> SparseVectors:
        """Return term counts per text. Out-of-vocabulary words match no example and contribute only to length."""
        normalized = [normalize_text(data) for data in texts]
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in normalized
        ]
        stem_ids = [
            (
                [term_id for _, term_id in self._stems.iter(text.decode())]
                if self._stems
                else []
            )
            for text in normalized
        ]
        word_ids = self._numbers[self._hashes.get_indexer(np.concatenate(hashes))]

        term_ids = np.concatenate(
            [word_ids, np.fromiter(chain.from_iterable(stem_ids), np.int32)]
        )
        row_indices = np.repeat(
            np.tile(np.arange(len(texts)), 2), [*map(len, hashes), *map(len, stem_ids)]
        )
        flat_indices, counts = np.unique(
            (row_indices * len(self.weights) + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        return SparseVectors(
            len(texts), *np.divmod(flat_indices, len(self.weights)), counts
        )

    def vectors(self, texts: Sequence[bytes]) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors with square-root term frequencies. Empty texts get empty vectors."""
        sizes = np.array([len(data) for data in texts])
        length_terms = SparseVectors(
            len(texts),
            np.arange(len(texts)),
            np.full(len(texts), len(self.weights) - 1),
            sizes,
        )
        row_indices, term_ids, counts = map(
            np.concatenate,
            zip(self.counts(texts)[1:], length_terms.where(sizes > 0)[1:]),
        )
        weights = np.sqrt(counts) * self.weights[term_ids]
        weights /= np.sqrt(np.bincount(row_indices, weights**2, len(texts)))[
            row_indices
        ]
        return SparseVectors(
            len(texts),
            row_indices,
            term_ids,
            (
                np.ceil(weights / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP
            ).astype(np.float32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: indexed examples, plus the slope and intercept that calibrate their vote to a probability."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    prior: float
    k: int
    calibration: tuple[float, float] = (1.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each (`doc_id`, `text`) row without a shuffle, returning `doc_id`, `score` (0 to 1) and `evidence`.

        `evidence` lists the nearest examples (`doc_id`, `similarity`, `label`); ties prefer toxic examples, then
        the smaller id. A null or empty text has no evidence and is scored from the prior. Texts are never
        truncated. Rows are scored independently, so duplicate rows and null ids are preserved, and empty
        input gives empty output.
        """

        def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for (_, doc_id), neighbours, similarities in self._search(rows, self.k):
                margin = (
                    self.calibration[0] * self._vote(neighbours, similarities)
                    + self.calibration[1]
                )
                evidence = (
                    self.example_ids[neighbours],
                    similarities,
                    self.example_labels[neighbours],
                )
                yield doc_id, float(_sigmoid(margin)), list(
                    zip(*(column.tolist() for column in evidence))
                )

        schema = "doc_id long, score double, evidence array<struct<doc_id: long, similarity: double, label: int>>"
        return map_partitions(
            docs.select(text_bytes(), col("doc_id").cast("long")),
            score_partition,
            schema,
            batch_rows=1024,
        )

    def _search(
        self, rows: Iterable[tuple], k: int
    ) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Yield each row (text first) with the indices and similarities of its `k` nearest examples."""
        for batch in _iter_batches(rows):
            results = self.index.nearest(
                self.vocabulary.vectors([row[0] for row in batch]), k
            )
            yield from ((row, *result) for row, result in zip(batch, results))

    def _vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the log odds of the neighbour vote, weighting each neighbour by its squared similarity."""
        weights = similarities**2
        toxic_weight = (
            weights @ self.example_labels[neighbours] + PRIOR_VOTE * self.prior
        )
        return float(np.log(toxic_weight / (weights.sum() + PRIOR_VOTE - toxic_weight)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    *,
    max_indexed: int = 2_048,
    max_indexed_bytes: int = 32 * 2**20,
    k: int = 15,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents (`doc_id`, `text`) that have a label (`doc_id`, `toxic`).

    Term boosts are learned from at most `max_examples` documents, sampled by a hash of the id. Full texts from
    that sample are indexed up to `max_indexed` and `max_indexed_bytes`, with at most half of each limit per label.
    This bounds both the search cost and the size of the model, which is sent to every task. Document frequencies
    are computed over all documents. Scores are calibrated by Platt scaling on the leave-one-out votes of the
    indexed examples, with labels reweighted to their true proportions.

    A near-duplicate group counts as one example and has one representative in the index. Otherwise,
    ordinary words in a heavily duplicated toxic text would be learned as toxic terms.

    Null labels and labels with no matching document are ignored. Identical texts are deduplicated, and
    conflicting labels resolve to toxic. If there are no toxic examples, every text gets a low score.
    """
    texts = deduplicate_texts(docs).select("doc_id", text_bytes())
    matched_labels = to_binary_labels(labels, "toxic").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(uniform("doc_id", seed=seed), "doc_id").limit(
            max_examples
        ),
        "drawn-labels",
    )
    examples = (
        bloom_prefilter(texts, sampled_labels)
        .join(sampled_labels, "doc_id")
        .groupBy("data")
    )
    examples = examples.agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    examples, totals = _with_group_weights(materialize(examples, "examples"))

    selected_ids = _select_examples_to_index(
        examples, max_indexed // 2, max_indexed_bytes // 2, seed
    )
    flagged_examples = examples.join(
        broadcast_if_small(selected_ids, max_indexed), "doc_id", "left"
    )
    flagged_examples = flagged_examples.select(
        "data", "doc_id", "label", "shares", "indexed"
    )
    indexed_examples = materialize(
        flagged_examples.where("indexed").select("data", "doc_id", "label"),
        "indexed-examples",
    )

    terms, relevance = _score_term_relevance(
        flagged_examples, totals["toxic"] / max(totals["shares"], 1)
    )
    idf = _compute_idf(texts, Vocabulary(terms, relevance))
    vocabulary = Vocabulary(terms, (UNBOOSTED_TERM_FACTOR + relevance**2) * idf)

    # Sort toxic and non-toxic examples into separate index blocks, so a search can skip the other class.
    rows = sorted(
        indexed_examples.toLocalIterator(), key=lambda row: (-row.label, row.doc_id)
    )
    example_ids, example_labels = (
        np.array([row[name] for row in rows], np.int64) for name in ("doc_id", "label")
    )
    vectors = stack_vectors(
        vocabulary.vectors([bytes(row.data) for row in batch])
        for batch in _iter_batches(rows)
    )
    n_groups = (
        np.array([totals["shares"] - totals["toxic"], totals["toxic"]])
        / _GROUP_WEIGHT_SCALE
    )
    label_weights = n_groups / np.maximum(np.bincount(example_labels, minlength=2), 1)

    # Pseudocounts of 1 non-toxic and 0.1 toxic examples keep the prior strictly between 0 and 1.
    unboosted_labels = np.delete(
        example_labels, vectors.holders[np.append(relevance, 0)[vectors.terms] > 0]
    )
    prior = (label_weights[unboosted_labels] @ unboosted_labels + 0.1) / (
        label_weights[unboosted_labels].sum() + 1.1
    )
    model = ToxicityModel(
        vocabulary,
        BlockMaxIndex(vectors, len(terms) + 1),
        example_ids,
        example_labels,
        prior,
        k,
    )
    return replace(
        model, calibration=_calibrate(model, indexed_examples, label_weights)
    )


def _iter_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows (text first), flushing when the row count or total text size reaches its limit."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row[0])
        if len(batch) == TEXTS_PER_SEARCH_BATCH or n_bytes >= BYTES_PER_SEARCH_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _with_group_weights(examples: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Add each example's near-duplicate group and weight (`shares`), and return the overall and toxic weight totals."""
    groups = find_near_duplicate_groups(
        examples.select("doc_id", col("data").cast("string").alias("text"))
    )
    groups = materialize(groups.select("doc_id", "component_id"), "example-groups")
    member_weights = groups.groupBy("component_id").agg(
        ceil(_GROUP_WEIGHT_SCALE / count("*")).alias("shares")
    )
    example_weights = skew_safe_join(
        groups, member_weights, ["component_id"], "inner"
    ).join(examples.select("doc_id", "label"), "doc_id")
    metrics = {
        "n": count("*"),
        "shares": F.sum("shares"),
        "toxic": F.sum(col("shares") * col("label")),
    }
    example_weights, totals = materialize_with_metrics(
        example_weights, "example-shares", **metrics
    )
    return (
        examples.join(
            broadcast_if_small(example_weights.drop("label"), totals["n"]), "doc_id"
        ),
        totals,
    )


def _select_examples_to_index(
    examples: DataFrame, n_per_label: int, bytes_per_label: int, seed: int
) -> DataFrame:
    """Sample `doc_id`s to index within the per-label limits, using the lowest id per near-duplicate group and label."""
    candidates = examples.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id"),
        min_by(F.length("data"), "doc_id").alias("n_bytes"),
    )
    candidates = materialize(
        candidates.where(col("n_bytes") <= bytes_per_label), "example-sizes"
    )
    selected = []
    for label in (0, 1):
        sample = (
            candidates.where(col("label") == label)
            .orderBy(uniform("doc_id", seed=seed), "doc_id")
            .take(n_per_label)
        )
        cumulative_bytes = accumulate(row.n_bytes for row in sample)
        selected += [
            (row.doc_id, True)
            for row, n_bytes in zip(sample, cumulative_bytes)
            if n_bytes <= bytes_per_label
        ]
    return create_local_table(
        examples.sparkSession, selected, "doc_id long, indexed boolean"
    )


def _score_term_relevance(
    examples: DataFrame, toxic_rate: float
) -> tuple[list[str], np.ndarray]:
    """Return all words and boosted stems of the indexed examples, with their relevance (0 if not boosted).

    Relevance is based on the Wilson lower bound of the toxic fraction of a term's mentions across all examples.
    """

    def count_mentions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(rows, EXAMPLES_PER_COUNT_BATCH):
            total_counts, toxic_counts, indexed_terms = Counter(), Counter(), set()
            for data, _, label, example_weight, is_indexed in batch:
                mentions = _count_weighted_mentions(data, example_weight)
                total_counts.update(mentions)
                toxic_counts.update(mentions if label else ())
                indexed_terms.update(mentions if is_indexed else ())
            yield from (
                (term, n, toxic_counts[term], int(term in indexed_terms))
                for term, n in total_counts.items()
            )

    counts = (
        map_partitions(
            examples, count_mentions, "term string, n long, toxic long, indexed int"
        )
        .groupBy("term")
        .sum()
    )
    n = col("sum(n)") / (_MENTION_SCALE * _GROUP_WEIGHT_SCALE)
    n_toxic = col("sum(toxic)") / (_MENTION_SCALE * _GROUP_WEIGHT_SCALE)
    z = WILSON_Z_SCORE
    lower_bound = (
        n_toxic + z**2 / 2 - z * sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    relevance = try_divide(lower_bound - toxic_rate, lit(1 - toxic_rate))
    thresholded_relevance = when(relevance >= MIN_RELEVANCE, relevance).otherwise(0.0)
    scored_terms = counts.where(col("sum(indexed)") > 0).select(
        "term", thresholded_relevance.alias("relevance")
    )
    table = (
        scored_terms.where("endswith(term, ' ') OR relevance > 0")
        .toArrow()
        .sort_by("term")
    )
    return table["term"].to_pylist(), table["relevance"].to_numpy()


def _count_weighted_mentions(data: bytes, example_weight: int) -> dict[str, int]:
    """Return the fixed-point mention count of each word and stem, multiplied by `example_weight` and never zero."""
    words = [word for word in normalize_text(data).decode().split(" ") if word]
    counts = Counter([f" {word} " for word in words])
    counts.update(
        [
            f" {word[:length]}"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
    )
    mention_weight = max(
        1, _MENTION_SCALE * PASSAGE_WORDS // max(len(words), PASSAGE_WORDS)
    )
    max_weight = _MENTION_SCALE * MAX_MENTIONS
    return {
        term: example_weight * min(n * mention_weight, max_weight)
        for term, n in counts.items()
    }


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute smoothed IDF over all texts, using the length term's slot to hold the total document count."""
    n_slots = len(vocabulary.weights)

    def count_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_counts = np.zeros(n_slots, np.int64)
        for batch in _iter_batches(rows):
            np.add.at(
                doc_counts, vocabulary.counts([data for (data,) in batch]).terms, 1
            )
            doc_counts[-1] += len(batch)
        return (
            (start, doc_counts[start : start + TERMS_PER_ROW])
            for start in range(0, n_slots, TERMS_PER_ROW)
        )

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (start, sum(counts for _, counts in partials))
            for start, partials in groupby(rows, key=itemgetter(0))
        )

    schema = "start int, counts array<long>"
    merged_counts = map_partitions(
        cluster_by_keys(
            map_partitions(texts.select("data"), count_documents, schema, 16), ["start"]
        ),
        merge_counts,
        schema,
    )
    doc_frequencies = np.zeros(n_slots)
    for start, counts in merged_counts.collect():
        doc_frequencies[start : start + len(counts)] = counts
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))


def _calibrate(
    model: ToxicityModel, indexed_examples: DataFrame, label_weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on leave-one-out votes, regularized towards the raw vote when examples are few."""

    def compute_votes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, doc_id, label), neighbours, similarities in model._search(
            rows, model.k + 1
        ):
            other_indices = np.flatnonzero(model.example_ids[neighbours] != doc_id)[
                : model.k
            ]
            yield doc_id, model._vote(
                neighbours[other_indices], similarities[other_indices]
            ), label

    table = map_partitions(
        indexed_examples, compute_votes, "doc_id long, vote double, label int"
    ).toArrow()
    _, votes, labels = (column.to_numpy() for column in table.sort_by("doc_id").columns)
    return _fit_logistic(votes, labels, label_weights[labels])


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    features = np.column_stack([votes, np.ones(len(votes))])
    prior_coefs = np.array([1.0, 0.0])
    coefs = prior_coefs.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probabilities - labels)) + (
            coefs - prior_coefs
        )
        step = np.linalg.solve(
            (features.T * (weights * probabilities * (1 - probabilities))) @ features
            + np.eye(2),
            gradient,
        )
        coefs -= step / max(1.0, 2 * np.abs(step).max())
    return max(float(coefs[0]), 0.0), float(coefs[1])


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
