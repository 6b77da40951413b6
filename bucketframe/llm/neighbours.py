"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

Top-level vantage points (pivots) partition the space into cells, and each cell is split into shards.
Queries are broadcast in bounded blocks, so the trees are never shuffled. Each query searches its home
cell first, then uses the k-th distance found there to prune other cells and branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    forall,
    ifnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from bucketframe.llm.corpus import deduplicate_by_key, uniform
from bucketframe.llm.tasks import map_groups, map_partitions
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_folder_path,
    no_rows,
    save,
)

LEAF_SIZE = 32

# Maximum total number of vector components across all pivots, since they are sent to every task.
MAX_PIVOT_VALUES = 2**20

# Relative tolerance for floating-point error, which can push a lower bound above the true distance.
_ROUNDING_TOLERANCE = 1e-9


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `embedding` for each valid vector.

    Drops rows with a null id, and vectors that are null, empty, all zeros or contain a null or non-finite
    value. Duplicate ids keep the maximum valid vector.
    """
    vectors = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: ifnull(F.abs(value) < float("inf"), lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return deduplicate_by_key(
        vectors.where(is_finite & is_nonzero), "vec_id", "embedding"
    )


class _QueryBlock(NamedTuple):
    """Queries of equal dimension, each with its `home` cell, distance to that pivot and search radius (`reach`)."""

    ids: np.ndarray
    targets: np.ndarray
    home: np.ndarray
    home_distance: np.ndarray
    reach: np.ndarray


@dataclass(frozen=True)
class VantagePointIndex:
    """An index of persisted `trees`, one per row, and cell `pivots` keyed by vector dimension.

    Each tree orders its vectors so that every node is a contiguous range: the vantage point, then the
    nearer half of the remaining vectors, then the farther half. `radii` stores each node's split distance
    at the index of its vantage point, and `extent` is the maximum distance from the cell's pivot.
    """

    trees: DataFrame
    pivots: dict[int, np.ndarray]

    @classmethod
    def build(
        cls, rows: DataFrame, shard_size: int = 4096, path: str | None = None
    ) -> VantagePointIndex:
        """Index the vectors from `filter_valid_vectors`, assigning each to the cell of its nearest pivot.

        Pivots are sampled by hash. Large cells are sharded by id hash, so frequent vectors do not cause skew.
        """
        vectors = filter_valid_vectors(rows)
        n_vectors, max_dimensions = vectors.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        n_pivots = min(
            ceil(n_vectors / shard_size), MAX_PIVOT_VALUES // (max_dimensions or 1)
        )
        sampled = [
            row.embedding
            for row in vectors.orderBy(uniform("vec_id", seed=0)).take(n_pivots)
        ]
        pivots = {
            dim: np.array([pivot for pivot in sampled if len(pivot) == dim])
            for dim in set(map(len, sampled))
        }

        def assign_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
            for vec_id, vector in rows:
                yield len(vector), *_find_nearest_pivot(pivots, vector), vec_id, vector

        schema = "dimensions int, cell int, distance double, vec_id long, embedding array<double>"
        with_cells = materialize(map_partitions(vectors, assign_cells, schema), "cells")
        cell_keys = ["dimensions", "cell"]
        shard_counts = with_cells.groupBy(*cell_keys).agg(
            F.ceil(count("*") / shard_size).alias("shard")
        )
        sharded = skew_safe_join(
            with_cells, shard_counts, cell_keys, "inner"
        ).withColumn("shard", pmod(xxhash64("vec_id"), "shard"))
        schema = "dimensions int, cell int, shard long, extent double, ids array<long>, points array<double>"
        trees = map_groups(
            sharded,
            [*cell_keys, "shard"],
            _build_tree,
            f"{schema}, radii array<double>",
            batch_rows=1,
        )
        return cls(
            save(
                trees, path or new_folder_path(rows.sparkSession, "vantage-point-trees")
            ),
            pivots,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relax: float = 1.0,
        block_values: int = 2**22,
    ) -> DataFrame:
        """Return the k nearest neighbours of each valid query as `query_id`, `rank` (1-based), `vec_id`, `score`.

        A cell or branch is pruned if its triangle-inequality lower bound exceeds the k-th distance divided
        by `relax`. The search is exact when `relax` is 1; otherwise each distance is at most `relax` times
        the true distance at that rank. The score is the exact distance, and ties go to the smaller id. A
        query only matches vectors of the same dimension, excluding the one with its own id. The result is
        empty if either input is empty.

        Queries are broadcast in blocks of about `block_values` vector components. Only candidates within
        the home cell's k-th distance are shuffled, at most k per query per task.
        """
        if relax < 1:
            raise ValueError("relax must be at least 1")
        queries, metrics = materialize_with_metrics(
            filter_valid_vectors(queries), "query-vectors", n=F.sum(size("embedding"))
        )
        n_blocks = ceil(metrics["n"] / block_values)
        queries = queries.withColumn(
            "block", pmod(xxhash64("vec_id"), max(n_blocks, 1))
        )
        if n_blocks > 1:
            queries = save(
                queries.repartition("block"),
                new_folder_path(queries.sparkSession, "query-blocks"),
                "block",
            )

        results = [
            no_rows(
                queries.sparkSession,
                "query_id long, rank int, vec_id long, score double",
            )
        ]
        for block_id in range(n_blocks):
            for block in self._blocks(queries.where(col("block") == block_id)):
                results.append(self._search_block(block, k, relax))
        return reduce(DataFrame.union, results)

    def _blocks(self, queries: DataFrame) -> Iterator[_QueryBlock]:
        table = queries.toArrow().sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        vectors = table["embedding"].to_numpy()
        dims = np.array([len(vector) for vector in vectors])
        for dim in np.unique(dims):
            targets = np.stack(vectors[dims == dim])
            nearest_pivots = map(
                np.array,
                zip(*(_find_nearest_pivot(self.pivots, target) for target in targets)),
            )
            yield _QueryBlock(
                ids[dims == dim],
                targets,
                *nearest_pivots,
                np.full(len(targets), np.inf),
            )

    def _search_block(self, block: _QueryBlock, k: int, relax: float) -> DataFrame:
        home_candidates = materialize(
            self._visit(block, k, relax, at_home=True), "home-neighbours"
        )
        kth_distances = home_candidates.groupBy("query_id").agg(
            F.max("score").alias("reach"), count("*").alias("n")
        )
        kth_distances = kth_distances.where(col("n") >= k).toArrow()
        search_radii = block.reach.copy()
        search_radii[
            np.searchsorted(block.ids, kth_distances["query_id"].to_numpy())
        ] = kth_distances["reach"].to_numpy()

        candidates = home_candidates.union(
            self._visit(block._replace(reach=search_radii), k, relax, at_home=False)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked.where(col("rank") <= k), "neighbours")

    def _visit(
        self, block: _QueryBlock, k: int, relax: float, at_home: bool
    ) -> DataFrame:
        """Return each task's top k candidates from shard 0 of the home cell if `at_home`, else from all other shards."""
        pivots = _get_pivots(self.pivots, block.targets.shape[1])

        def search_partition(trees: Iterator[tuple]) -> Iterator[tuple]:
            top_k = _TopKNeighbours(block, k, relax)
            for cell, shard, extent, ids, points, radii in trees:
                query_indices = np.flatnonzero(
                    ((block.home == cell) & (shard == 0)) == at_home
                )
                distances = _distances(block.targets[query_indices], pivots[cell])
                # A cell's vectors lie within its extent, and are no farther from its pivot than from any other pivot.
                lower_bounds = np.maximum(
                    distances - extent,
                    (distances - block.home_distance[query_indices]) / 2,
                )
                query_indices = query_indices[
                    top_k.within_reach(
                        query_indices,
                        lower_bounds - _ROUNDING_TOLERANCE * (distances + extent),
                    )
                ]
                top_k.search_tree(
                    query_indices, ids, points.reshape(len(ids), -1), radii
                )
            return top_k.found()

        trees = self.trees.where(col("dimensions") == block.targets.shape[1]).drop(
            "dimensions"
        )
        trees = trees.where("shard = 0") if at_home else trees
        return map_partitions(
            trees, search_partition, "query_id long, vec_id long, score double"
        )


def _get_pivots(pivots: dict[int, np.ndarray], dimensions: int) -> np.ndarray:
    """Return the pivots for a vector dimension, falling back to a single pivot at the origin."""
    return pivots[dimensions] if dimensions in pivots else np.zeros((1, dimensions))


def _find_nearest_pivot(
    pivots: dict[int, np.ndarray], vector: np.ndarray
) -> tuple[int, float]:
    distances = _distances(_get_pivots(pivots, len(vector)), vector)
    return int(distances.argmin()), float(distances.min())


def _distances(targets: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(targets - point).sum(axis=-1))


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _build_tree(shard: list[tuple]) -> Iterator[tuple]:
    *_, pivot_distances, ids, points = zip(*sorted(shard, key=lambda row: row[4]))
    ids, points = np.array(ids), np.stack(points)
    radii, stack = np.zeros(len(ids)), [(0, len(ids))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_SIZE:
            # Use the point farthest from the centroid as the vantage point, to get the widest spread of distances.
            vantage_index = (
                low
                + _distances(points[low:high], points[low:high].mean(axis=0)).argmax()
            )
            distances = _distances(points[low:high], points[vantage_index])
            distances[vantage_index - low] = -1
            order = np.argsort(distances, kind="stable")
            ids[low:high], points[low:high] = (
                ids[low:high][order],
                points[low:high][order],
            )
            radii[low] = distances[order[_split_index(low, high) - low]]
            stack += [
                (low + 1, _split_index(low, high)),
                (_split_index(low, high), high),
            ]
    yield *shard[0][:3], max(pivot_distances), ids, points.ravel(), radii


class _TopKNeighbours:
    """Tracks the top k candidates that one task has found for each query in a block."""

    def __init__(self, block: _QueryBlock, k: int, relax: float):
        self._block, self._relax = block, relax
        self._scores = np.full((len(block.ids), k), np.inf)
        self._ids = np.zeros((len(block.ids), k), np.int64)

    def within_reach(
        self, query_indices: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the queries that cannot prune a region, given their lower bounds on its distance."""
        return lower_bounds * self._relax <= self._kth(query_indices)

    def search_tree(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
    ) -> None:
        """Traverse one tree for a batch of queries, visiting each query's nearer subtree first."""

        def visit(query_indices: np.ndarray, low: int, high: int) -> None:
            if not len(query_indices):
                return
            if high - low <= LEAF_SIZE:
                self._offer(query_indices, ids[low:high], points[low:high])
                return
            distances = self._offer(
                query_indices, ids[low : low + 1], points[low : low + 1]
            )[:, 0]
            inside = distances < radii[low]
            lower_bounds = np.abs(distances - radii[low]) - _ROUNDING_TOLERANCE * (
                distances + radii[low]
            )
            visit(query_indices[inside], low + 1, _split_index(low, high))
            visit(
                query_indices[~inside | self.within_reach(query_indices, lower_bounds)],
                _split_index(low, high),
                high,
            )
            visit(
                query_indices[~inside & self.within_reach(query_indices, lower_bounds)],
                low + 1,
                _split_index(low, high),
            )

        visit(query_indices, 0, len(ids))

    def found(self) -> Iterator[tuple]:
        """Return (query id, vector id, distance) for each candidate within its query's search radius."""
        in_range = np.isfinite(self._scores) & (
            self._scores <= self._block.reach[:, None]
        )
        return zip(
            self._block.ids[np.nonzero(in_range)[0]].tolist(),
            self._ids[in_range].tolist(),
            self._scores[in_range].tolist(),
        )

    def _kth(self, query_indices: np.ndarray) -> np.ndarray:
        return np.minimum(
            self._scores[query_indices, -1], self._block.reach[query_indices]
        )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        distances = _distances(self._block.targets[query_indices, None], points)
        new_scores = np.where(
            self._block.ids[query_indices, None] == ids, np.inf, distances
        )
        can_improve = new_scores.min(axis=1) <= self._kth(query_indices)
        query_indices = query_indices[can_improve]
        new_scores = new_scores[can_improve]
        scores = np.hstack([self._scores[query_indices], new_scores])
        candidate_ids = np.hstack(
            [self._ids[query_indices], np.broadcast_to(ids, new_scores.shape)]
        )
        top_indices = np.lexsort((candidate_ids, scores))[:, : self._ids.shape[1]]
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(values, top_indices, 1)
            for values in (scores, candidate_ids)
        )
        return distances
