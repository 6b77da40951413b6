"""Language identification using a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts
share, normalized so that a text's similarity to itself is 1. The Nystrom method approximates the
classifier with a few landmark texts, which keeps the linear system small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, col, get, lit, row_number

from bucketframe.llm.corpus import text_bytes, text_or_empty, uniform
from bucketframe.llm.tasks import map_partitions, normalize_text
from bucketframe.sources.scratch import materialize

UNDETERMINED = "und"

PREDICT_BATCH_SIZE = 32
CHARS_PER_CHUNK = 1 << 20
TRAINING_TASKS = 8


@dataclass(frozen=True)
class SpectrumKernel:
    """The kernel's feature map: n-grams of 1 to `longest` characters, hashed into 2 ** `bits` buckets."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a boolean n-gram presence matrix with one row per text, after normalizing case and whitespace."""
        present = np.zeros((len(texts), 2**self.bits), bool)
        for row, data in zip(present, texts):
            text = (b" %b " % b" ".join(normalize_text(data).split())).decode()
            for start in range(0, len(text), CHARS_PER_CHUNK):
                chunk = text[start : start + CHARS_PER_CHUNK + self.longest - 1]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(min(self.longest, len(code_points))):
                    hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(
                        0x9E3779B1
                    )
                    hashes ^= hashes >> np.uint32(15)
                    row[
                        (hashes * np.uint32(0x85EBCA6B)) >> np.uint32(32 - self.bits)
                    ] = True
        return present

    def products(self, texts: Sequence[bytes], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized feature vectors by a matrix with one row per hash bucket."""
        present = self.presence(texts)
        norms = np.sqrt([np.count_nonzero(row) for row in present])
        return (present.astype(np.float32) @ matrix) / norms[:, None]

    def landmark_matrix(self, packed_bits: np.ndarray) -> np.ndarray:
        """Unpack rows of presence bits into a matrix with one L2-normalized feature vector per column."""
        features = np.unpackbits(packed_bits, axis=1).astype(np.float32)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features.T


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier. `weights` is the landmark feature matrix times the regression coefficients."""

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` for each row of `doc_id`, `text`, without a shuffle.

        The score is the highest regression output, clipped to [0, 1]; ties go to the first language in
        alphabetical order. A text that is null or has no letters is `und` with score 0, as is every text if
        the model has no languages. Duplicate rows and null IDs are preserved, and empty input returns no
        rows. Texts are never truncated. A text with more distinct n-grams than there are hash buckets
        saturates the features and resembles every language, so increase the kernel's `bits` for whole books.
        """

        def predict_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for batch in batched(rows, PREDICT_BATCH_SIZE):
                ids, texts, has_letter_flags = zip(*batch)
                for doc_id, scores, has_letter in zip(
                    ids, self.kernel.products(texts, self.weights), has_letter_flags
                ):
                    if has_letter and self.languages:
                        yield doc_id, self.languages[scores.argmax()], min(
                            max(float(scores.max()), 0.0), 1.0
                        )
                    else:
                        yield doc_id, UNDETERMINED, 0.0

        input_df = docs.select(col("doc_id").cast("long"), text_bytes(), _has_letter())
        return map_partitions(
            input_df, predict_partition, "doc_id long, lang_pred string, score double"
        )


def fit_language_model(
    docs: DataFrame,
    kernel: SpectrumKernel = SpectrumKernel(),
    examples_per_language: int = 2_500,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the rows of `doc_id`, `text`, `lang` that have a language label and at least one letter.

    About `examples_per_language` rows per language are sampled by hashing the ID and text. Up to `n_landmarks`
    of them become landmarks, split evenly across languages. Raises ValueError if there are more languages than
    landmarks. Only the landmarks and partial sums of size O(`n_landmarks` ** 2) are collected to the driver.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        col("lang").isNotNull() & _has_letter()
    )
    counts = dict(labelled.groupBy("lang").count().limit(n_landmarks + 1).collect())
    if len(counts) > n_landmarks:
        raise ValueError(f"there are more languages than the {n_landmarks} landmarks")
    languages = sorted(counts)
    if not languages:
        return LanguageModel(kernel, [], np.zeros((2**kernel.bits, 1), np.float32))

    lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
    sample_rate = get(
        lit([examples_per_language / counts[lang] for lang in languages]), lang_index
    )
    random_value = uniform("doc_id", "text", seed=seed)
    examples = labelled.where(random_value < sample_rate).select(
        lang_index.alias("language"), random_value.alias("draw"), text_bytes()
    )
    examples = materialize(examples.repartition(TRAINING_TASKS), "language-examples")

    packed_landmarks = _select_landmarks(
        examples, kernel, n_landmarks // len(languages)
    )
    gram, moments = _compute_normal_equations(
        examples, kernel, packed_landmarks, len(languages)
    )
    landmarks = kernel.landmark_matrix(packed_landmarks)
    penalty = ridge * (landmarks.T @ landmarks).astype(float) + 1e-6 * np.eye(
        len(packed_landmarks)
    )
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageModel(kernel, languages, landmarks @ coefficients.astype(np.float32))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _select_landmarks(
    examples: DataFrame, kernel: SpectrumKernel, landmarks_per_language: int
) -> np.ndarray:
    def pack_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((np.packbits(kernel.presence(row)).tobytes(),) for row in rows)

    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    landmarks_df = (
        examples.withColumn("rank", rank)
        .where(col("rank") <= landmarks_per_language)
        .select("data")
    )
    packed_rows = sorted(
        {
            bytes(row.bits)
            for row in map_partitions(
                landmarks_df, pack_features, "bits binary"
            ).collect()
        }
    )
    return np.frombuffer(b"".join(packed_rows), np.uint8).reshape(
        len(packed_rows), 2**kernel.bits // 8
    )


def _compute_normal_equations(
    examples: DataFrame,
    kernel: SpectrumKernel,
    packed_landmarks: np.ndarray,
    n_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return K'K and K'Y, where K is the example-by-landmark kernel matrix and Y holds the one-hot language labels."""
    shape = (len(packed_landmarks), len(packed_landmarks) + n_languages)

    def accumulate(rows: Iterator[tuple]) -> Iterator[tuple]:
        landmarks = kernel.landmark_matrix(packed_landmarks)
        sums = np.zeros(shape)
        for batch in batched(rows, 2 * PREDICT_BATCH_SIZE):
            lang_indices, _, texts = zip(*batch)
            kernel_values = kernel.products(texts, landmarks)
            sums += kernel_values.T @ np.hstack(
                [kernel_values, np.eye(n_languages)[list(lang_indices)]]
            )
        yield (sums.tobytes(),)

    partial_sums = map_partitions(
        examples.coalesce(TRAINING_TASKS), accumulate, "sums binary"
    ).collect()
    sums = sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )
    return sums[:, : len(packed_landmarks)], sums[:, len(packed_landmarks) :]
