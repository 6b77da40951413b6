"""Exact top-k dot-product search over a small block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Posting lists for the most frequent terms are stored densely and scored with a single matrix multiplication.
MAX_DENSE_POSTING_LISTS = 384


class SparseVectors(NamedTuple):
    """`n` sparse vectors in COO format: vector indices (`holders`), term IDs and non-negative weights."""

    n: int
    holders: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> SparseVectors:
        """Keep only the entries selected by `mask`. The number of vectors is unchanged."""
        return SparseVectors(
            self.n, self.holders[mask], self.terms[mask], self.weights[mask]
        )


def stack_vectors(batches: Iterable[SparseVectors]) -> SparseVectors:
    """Concatenate batches of vectors, reindexing them consecutively and casting weights to float32."""
    n = 0
    columns = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
    for batch in batches:
        columns.append(
            (
                (batch.holders + n).astype(np.int32),
                batch.terms.astype(np.int32),
                np.float32(batch.weights),
            )
        )
        n += batch.n
    return SparseVectors(n, *map(np.concatenate, zip(*columns)))


class BlockMaxIndex:
    """Inverted index whose posting lists share block boundaries, so block maxima can be summed across query terms.

    The weighted sum is an upper bound on every score in a block. A query scores the block with the highest bound
    first, then skips blocks whose bound is below its k-th best score (Ding and Suel, 2011; Mallia et al., 2024).
    """

    def __init__(
        self,
        vectors: SparseVectors,
        n_terms: int,
        block_size: int = 512,
        dense_lists: int = MAX_DENSE_POSTING_LISTS,
    ):
        self.block_size = block_size
        self.n_blocks = max(1, -(-vectors.n // block_size))
        self.block_max = np.zeros((self.n_blocks, n_terms), vectors.weights.dtype)
        np.maximum.at(
            self.block_max,
            (vectors.holders // block_size, vectors.terms),
            vectors.weights,
        )

        dense_terms = np.argsort(
            -np.bincount(vectors.terms, minlength=n_terms), kind="stable"
        )[:dense_lists]
        self.dense_place = np.full(n_terms, -1, np.int16)
        self.n_dense = len(dense_terms)
        self.dense_place[dense_terms] = np.arange(self.n_dense)
        self.dense, sparse = self._split(vectors._replace(n=self.n_blocks * block_size))

        list_ids = (
            sparse.holders.astype(np.int64) // block_size * n_terms + sparse.terms
        )
        order = np.argsort(list_ids, kind="stable")
        self.slots = (sparse.holders[order] % block_size).astype(np.int32)
        self.weights = sparse.weights[order]
        self.list_edges = np.searchsorted(
            list_ids[order], np.arange(self.n_blocks * n_terms + 1)
        ).astype(np.int32)

    def nearest(
        self, queries: SparseVectors, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top-k vector indices and scores, excluding zero scores. Ties go to the lowest index."""
        scores, thresholds = self.score_blocks(queries, k)
        query_ids, vector_ids = np.nonzero(
            (scores >= thresholds[:, None]) & (scores > 0)
        )
        order = np.lexsort((vector_ids, -scores[query_ids, vector_ids], query_ids))
        for query_id, (start, end) in enumerate(
            pairwise(np.searchsorted(query_ids, np.arange(queries.n + 1)))
        ):
            top_ids = vector_ids[order[start:end][:k]]
            yield top_ids, scores[query_id, top_ids]

    def score_blocks(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score matrix and each query's k-th best score. Scores in pruned blocks stay zero."""
        term_bounds = (
            queries.weights.astype(float) * maxima[queries.terms]
            for maxima in self.block_max
        )
        bounds = np.array(
            [
                np.bincount(queries.holders, weights, queries.n)
                for weights in term_bounds
            ]
        )
        is_best_block = np.arange(self.n_blocks)[:, None] == bounds.argmax(axis=0)
        dense, sparse = self._split(queries)

        scores = np.zeros((queries.n, self.n_blocks, self.block_size))
        top_k = np.zeros((queries.n, k))
        for pass_mask in (is_best_block, ~is_best_block):
            for block in range(self.n_blocks):
                if (
                    query_mask := pass_mask[block]
                    & (bounds[block] > 0)
                    & (bounds[block] >= top_k[:, 0])
                ).any():
                    block_scores = scores[query_mask, block] = self._score(
                        block, query_mask, dense, sparse
                    )
                    top_k[query_mask] = np.partition(
                        np.hstack([top_k[query_mask], block_scores]), -k, axis=1
                    )[:, -k:]
        return scores.reshape(queries.n, self.n_blocks * self.block_size), top_k[:, 0]

    def _score(
        self,
        block: int,
        query_mask: np.ndarray,
        dense: np.ndarray,
        sparse: SparseVectors,
    ) -> np.ndarray:
        """Score the queries selected by `query_mask` against every vector in a block."""
        scores = (
            dense[query_mask]
            @ self.dense[block * self.block_size : (block + 1) * self.block_size].T
        )
        sparse = sparse.where(query_mask[sparse.holders])
        offsets = self.list_edges[block * self.block_max.shape[1] :]
        starts = offsets[sparse.terms]
        lengths = offsets[sparse.terms + 1] - starts
        entry_ids = np.repeat(np.arange(len(lengths)), lengths)
        postings = (starts - np.cumsum(lengths) + lengths)[entry_ids] + np.arange(
            len(entry_ids)
        )

        flat_indices = (np.cumsum(query_mask) - 1)[
            sparse.holders[entry_ids]
        ] * self.block_size + self.slots[postings]
        products = sparse.weights[entry_ids].astype(float) * self.weights[postings]
        return scores + np.bincount(flat_indices, products, scores.size).reshape(
            scores.shape
        )

    def _split(self, vectors: SparseVectors) -> tuple[np.ndarray, SparseVectors]:
        """Split vectors into a dense matrix for the frequent terms and sparse vectors for the rest."""
        dense_columns = self.dense_place[vectors.terms]
        dense = np.zeros((vectors.n, self.n_dense))
        is_dense = dense_columns >= 0
        dense[vectors.holders[is_dense], dense_columns[is_dense]] = vectors.weights[
            is_dense
        ]
        return dense, vectors.where(~is_dense)
