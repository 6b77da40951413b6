"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, ifnull, lit, log, struct, try_divide
from xxhash import xxh3_64_intdigest

from bucketframe.llm.corpus import deduplicate_by_key, text_bytes, uniform
from bucketframe.llm.tasks import map_partitions
from bucketframe.operators.ordered import running_sum
from bucketframe.sources.scratch import materialize

# A batch is flushed when it reaches either limit, which bounds memory use on long texts.
TEXTS_PER_BATCH = 512
BYTES_PER_BATCH = 2**17

# Punctuation marks are separate tokens because they help distinguish prose from menus and spam.
_NON_PUNCTUATION_BYTES = bytes(
    code for code in range(256) if chr(code) not in punctuation
)


def hash_ngrams(texts: Iterable[bytes], n_buckets: int) -> list[np.ndarray]:
    """Return the hash buckets of each text's unigrams followed by its bigrams. Hashing is case-sensitive.

    Python call overhead far exceeds the cost of the hash itself, so each distinct token is hashed only once.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) % n_buckets

    # Arrow's default pool would retain several times the memory that a batch needs.
    pool = pa.system_memory_pool()
    tokens = _tokenize(texts, pool)
    encoded = pc.dictionary_encode(
        tokens.flatten().cast(pa.large_binary()), memory_pool=pool
    )
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    indices = encoded.indices.to_numpy()
    vocab_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    hashes = vocab_hashes.take(indices)
    unigrams = to_buckets(vocab_hashes).take(indices)
    bigrams = to_buckets(hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -1))
    # Drop the bigram starting at each text's last token, since it crosses a text boundary.
    ranges = pairwise(tokens.offsets.to_pylist())
    return [
        np.concatenate([unigrams[start:end], bigrams[start:end][:-1]])
        for start, end in ranges
    ]


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_ngrams` and `log_weight` for each row of `docs` (`doc_id`, `text`), without a shuffle.

        The weight is the likelihood ratio of the whole text and is not normalized by length, so long texts get
        more extreme weights than similar short ones. Null or empty texts get a null weight.
        """

        def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for batch in _iter_batches(rows):
                doc_ids, texts = zip(*batch)
                for doc_id, buckets in zip(
                    doc_ids, hash_ngrams(texts, len(self.log_ratios))
                ):
                    log_ratios = self.log_ratios[buckets]
                    yield doc_id, len(log_ratios), (
                        float(log_ratios.sum()) if len(log_ratios) else None
                    )

        rows = docs.select(col("doc_id").cast("long"), text_bytes())
        return map_partitions(
            rows, score_partition, "doc_id long, n_ngrams long, log_weight double"
        )


def fit_importance_model(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**14
) -> ImportanceModel:
    """Fit hashed bag-of-n-grams models to the `text` column of the target and raw corpora.

    The target model is smoothed towards the raw one, so an empty target gives all texts the same weight.
    """
    raw_counts = _count_ngram_buckets(raw, n_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = _count_ngram_buckets(target, n_buckets) + n_buckets * raw_probs
    return ImportanceModel(np.log(target_counts / target_counts.sum() / raw_probs))


def mean_likelihood_ratio() -> Column:
    """Return the geometric mean likelihood ratio per n-gram for a row from `ImportanceModel.weigh`."""
    return exp(try_divide("log_weight", "n_ngrams"))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample k documents without replacement, in proportion to the weights from `ImportanceModel.weigh`.

    Adds `key` (the log weight plus Gumbel noise derived from the id and seed), its 1-based `rank`, and `selected`.
    Ties go to the smaller id. Documents with a null weight rank last and are never selected. Rows with a null id
    are dropped, and duplicate ids keep the highest weight. Ranking is distributed, so k can be as large as
    the corpus. Other columns are unchanged, and empty input returns no rows.
    """
    weights = deduplicate_by_key(
        materialize(weights, "importance-weights"), greatest="log_weight"
    )
    keyed = weights.withColumn(
        "key", col("log_weight") - log(-log(uniform("doc_id", seed=seed)))
    )
    sort_key = ifnull(-col("key"), lit(float("inf")))
    packed = keyed.select(sort_key.alias("order"), "doc_id", struct("*").alias("row"))
    ranked = running_sum(
        packed.selectExpr("*", "0 AS all", "1 AS one"),
        ["all"],
        ["order", "doc_id"],
        "one",
        "n",
    )
    ranked = ranked.select(col("row").withField("rank", col("n")).alias("row")).select(
        "row.*"
    )
    return ranked.withColumn("selected", col("key").isNotNull() & (col("rank") <= k))


def _tokenize(texts: Iterable[bytes], pool: pa.MemoryPool) -> pa.ListArray:
    """Tokenize each text, returning null for blank ones. Texts are stripped so that Arrow emits no empty tokens."""
    padded = pa.array(
        [_pad_punctuation(data).strip() or None for data in texts],
        pa.large_binary(),
        memory_pool=pool,
    )
    return pc.ascii_split_whitespace(
        padded.cast(pa.large_string(), safe=False), memory_pool=pool
    )


def _pad_punctuation(data: bytes) -> bytes:
    for mark in set(data.translate(None, _NON_PUNCTUATION_BYTES)):
        data = data.replace(bytes([mark]), b" %c " % mark)
    return data


def _iter_batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Yield batches limited by row count and text size. The text must be the last column of each row."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row[-1])
        if len(batch) >= TEXTS_PER_BATCH or n_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in _iter_batches(rows):
            buckets = np.concatenate(
                hash_ngrams((data for (data,) in batch), n_buckets)
            )
            counts += np.bincount(buckets, minlength=n_buckets)
        return zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())

    partial_counts = map_partitions(
        docs.select(text_bytes()), count_partition, "bucket int, n long"
    )
    totals = np.zeros(n_buckets)
    for bucket, n in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = n
    return totals
