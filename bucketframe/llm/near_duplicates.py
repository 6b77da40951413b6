"""Cluster near-duplicate documents using HyperMinHash LSH, verified by exact Jaccard similarity on shingle sets.

No step materializes all pairs in a group. Documents with identical shingle sets are deduplicated first.
Those that share an LSH band and have a high enough estimated similarity form candidate clusters. Each
text is shuffled to its cluster once, and tasks emit only the links needed to preserve connectivity.
In large clusters, an exact prefix filter first prunes documents that only share boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from bucketframe.llm.components import connected_components
from bucketframe.llm.corpus import text_bytes, deduplicate_texts
from bucketframe.llm.hyperminhash import (
    estimate_jaccard,
    min_candidate_estimate,
    hash_shingles,
    sketch,
)
from bucketframe.llm.joins import bloom_prefilter
from bucketframe.llm.prefix_filter import open_groups, shared_prefixes
from bucketframe.llm.tasks import map_groups, map_partitions
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize, materialize_with_metrics

LINK_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity settings and the block size limits for each comparison task.

    The LSH bands are tuned for a `percent` of 75 or more; lower thresholds may miss links.
    """

    shingle_words: int = 5
    percent: int = 75
    block_docs: int = 500
    block_shingles: int = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents (`doc_id`, `text`), returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the minimum id in the connected component, and only that document is marked `kept`.
    Null texts and texts without words are never linked, even to each other. Rows with a null id are
    dropped, and duplicate ids keep the maximum text. Texts are never truncated. Empty input returns no rows.
    """
    texts = deduplicate_texts(docs).select("doc_id", text_bytes())
    sketches = materialize(_compute_sketches(texts, config.shingle_words), "sketches")

    non_empty = sketches.where("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = skew_safe_join(
        sketches.select("doc_id", "digest"),
        digest_groups.where("n > 1"),
        ["digest"],
        "inner",
    )
    duplicates = materialize(
        duplicates.where("doc_id != first").select("doc_id", "first"), "copies"
    )
    deduplicated = non_empty.drop("digest").join(duplicates, "doc_id", "left_anti")

    candidate_clusters = _add_root_rows(
        connected_components(_find_candidate_links(deduplicated, config))
    )
    components = _verify_candidates(
        texts, candidate_clusters.toDF("doc_id", "place"), config
    )

    with_canonical_id = sketches.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    with_canonical_id = with_canonical_id.withColumn("first", ifnull("first", "doc_id"))
    grouped = skew_safe_join(
        with_canonical_id, components.toDF("first", "least"), ["first"]
    )
    grouped = grouped.select(
        "doc_id", "n_shingles", ifnull("least", "first").alias("component_id")
    )
    return grouped.withColumn("kept", col("component_id") == col("doc_id"))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data in rows:
            shingles = hash_shingles(data, shingle_words)
            bands = sketch(shingles).view(np.int64) if len(shingles) else None
            yield doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()), bands

    return map_partitions(
        texts,
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, bands array<long>",
    )


def _find_candidate_links(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return links that connect at least every pair that shares an LSH band and passes the candidate filter."""
    banded = sketches.select("doc_id", posexplode("bands").alias("band", "registers"))
    banded = banded.select("doc_id", xxhash64("band", "registers").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(count("*").alias("n"), F.min("doc_id").alias("first"))
        .where("n > 1")
    )
    shared_buckets = materialize(shared_buckets, "buckets")
    members = materialize(
        skew_safe_join(
            bloom_prefilter(banded, shared_buckets, ["bucket"]),
            shared_buckets,
            ["bucket"],
            "inner",
        ),
        "bucket-members",
    )

    def link_candidates(bucket: list[tuple]) -> Iterator[tuple]:
        _, ids, sizes, bands = zip(*bucket)
        filter_candidates = _build_candidate_filter(
            np.stack(bands).view(np.uint16), np.array(sizes), config.percent
        )
        return _iter_spanning_links(
            ids, np.arange(len(ids)), len(ids), filter_candidates
        )

    fits_in_task = col("n") <= config.block_docs
    small_buckets = (
        members.where(fits_in_task).select("bucket", "doc_id").join(sketches, "doc_id")
    )
    # A bucket too large for one task skips filtering and becomes a single cluster, so no candidates are lost.
    return map_groups(small_buckets, ["bucket"], link_candidates, LINK_SCHEMA).union(
        members.where(~fits_in_task).select("doc_id", "first")
    )


def _verify_candidates(
    texts: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components of verified links within candidate clusters (`doc_id`, cluster id `place`)."""

    def shingle_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, cluster_id in rows:
            shingles = hash_shingles(data, config.shingle_words)
            yield doc_id, cluster_id, len(shingles), sketch(
                shingles
            ).tobytes(), shingles.view(np.int64)

    candidate_texts = bloom_prefilter(texts, clusters).join(clusters, "doc_id")
    schema = (
        "doc_id long, place long, size long, registers binary, shingles array<long>"
    )
    members = materialize(
        map_partitions(candidate_texts, shingle_partition, schema, batch_rows=256),
        "shingle-sets",
    )
    large_clusters = _count_blocks(members, config, "blocks").where("blocks > 1")
    large_clusters, metrics = materialize_with_metrics(
        large_clusters, "large-places", n=count("*")
    )
    if metrics["n"]:
        return _verify_candidates_in_blocks(members, large_clusters, config)
    tiles = members.withColumn("tile", lit(0))
    return connected_components(
        _find_links_in_tiles(tiles, col("doc_id"), lit(True), config)
    )


def _verify_candidates_in_blocks(
    members: DataFrame, large_clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates block by block when some clusters are too large for one task."""
    large_cluster_members = skew_safe_join(
        members, large_clusters, ["place"], "left_semi"
    )
    prefixes = shared_prefixes(large_cluster_members, config.percent)
    singletons = materialize(
        large_cluster_members.select("doc_id").join(prefixes, "doc_id", "left_anti"),
        "loners",
    )
    members = members.join(singletons, "doc_id", "left_anti")
    block_counts, metrics = materialize_with_metrics(
        _count_blocks(members, config, "blocks"), "places", most=F.max("blocks")
    )
    with_blocks = skew_safe_join(members, block_counts, ["place"], "inner").withColumn(
        "block", _assign_block("blocks")
    )

    # Compare each block with its cluster's first block. This resolves small clusters and most of a large one.
    first_block_tiles = when(
        col("block") == 0, sequence(lit(1), greatest(col("blocks") - 1, lit(1)))
    )
    tiles = with_blocks.withColumn(
        "tile", explode(ifnull(first_block_tiles, array("block")))
    )
    components = connected_components(
        _find_links_in_tiles(tiles, col("doc_id"), lit(True), config)
    )
    if metrics["most"] <= 2:
        return components

    label = ifnull("component_id", "doc_id")
    labelled = with_blocks.where("blocks > 2").join(components, "doc_id", "left")
    split_clusters = (
        labelled.groupBy("place")
        .agg((F.min(label) < F.max(label)).alias("divided"))
        .where("divided")
    )
    split_clusters, metrics = materialize_with_metrics(
        split_clusters, "divided-places", n=count("*")
    )
    if not metrics["n"]:
        return components
    groups = open_groups(
        skew_safe_join(prefixes, split_clusters, ["place"], "left_semi"), components
    )
    groups, metrics = materialize_with_metrics(groups, "open-groups", n=count("*"))
    if not metrics["n"]:
        return components
    links = _find_probe_links(groups.join(members.drop("place"), "doc_id"), config)
    return connected_components(components.union(links))


def _find_probe_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare each probe document with all members of its group, block by block."""
    block_counts = _count_blocks(members, config, "blocks")
    block_counts = block_counts.join(
        _count_blocks(members.where("probes"), config, "probe_blocks"), "place"
    )
    members = skew_safe_join(
        members, materialize(block_counts, "open-blocks"), ["place"], "inner"
    )

    def assign_tiles(
        df: DataFrame, tile_row: Column, tile_column: Column, is_probe: bool
    ) -> DataFrame:
        with_coordinates = df.withColumn("row", tile_row).withColumn(
            "column", tile_column
        )
        return with_coordinates.withColumns(
            {
                "tile": col("row") * col("blocks") + col("column"),
                "probes": lit(is_probe),
            }
        )

    def explode_blocks(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    probe_side = assign_tiles(
        members.where("probes"),
        _assign_block("probe_blocks"),
        explode_blocks("blocks"),
        True,
    )
    target_side = assign_tiles(
        members, explode_blocks("probe_blocks"), _assign_block("blocks"), False
    )
    return _find_links_in_tiles(
        probe_side.unionByName(target_side), col("component_id"), col("probes"), config
    )


def _count_blocks(
    members: DataFrame, config: SimilarityConfig, output_col: str
) -> DataFrame:
    required_blocks = greatest(
        count("*") / config.block_docs, F.sum("size") / config.block_shingles
    )
    return members.groupBy("place").agg(
        least(ceil(required_blocks), count("*")).alias(output_col)
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _find_links_in_tiles(
    tiles: DataFrame, component: Column, is_probe: Column, config: SimilarityConfig
) -> DataFrame:
    """Return verified links from each tile's probe documents to members that are not yet in the same component."""

    def verify_tile(tile: list[tuple]) -> Iterator[tuple]:
        _, _, probe_flags, ids, labels, registers, shingle_sets = zip(
            *sorted(tile, key=lambda row: (not row[2], row[3]))
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = np.frombuffer(b"".join(registers), np.uint16).reshape(len(ids), -1)
        filter_candidates = _build_candidate_filter(sketches, sizes, config.percent)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, probe_mask = np.split(
            shingle_ids, np.cumsum(sizes)[:-1]
        ), np.zeros(len(unique_shingles), bool)

        def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
            candidates = filter_candidates(probe, candidates)
            probe_mask[shingle_sets[probe]] = True
            overlap = np.array(
                [
                    np.count_nonzero(probe_mask[shingle_sets[candidate]])
                    for candidate in candidates
                ],
                np.int64,
            )
            probe_mask[shingle_sets[probe]] = False
            return candidates[
                100 * overlap
                >= config.percent * (sizes[probe] + sizes[candidates] - overlap)
            ]

        return _iter_spanning_links(
            ids, np.array(labels), sum(probe_flags), find_matches
        )

    rows = tiles.withColumns({"probes": is_probe, "label": component})
    rows = rows.select(
        "place", "tile", "probes", "doc_id", "label", "registers", "shingles"
    )
    return map_groups(rows, ["place", "tile"], verify_tile, LINK_SCHEMA)


def _build_candidate_filter(
    sketches: np.ndarray, sizes: np.ndarray, percent: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that filters a probe's candidates by set size ratio and estimated Jaccard similarity."""
    min_estimate = min_candidate_estimate(percent / 100)

    def filter_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_size = sizes[probe]
        candidate_sizes = sizes[candidates]
        has_similar_size = 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= percent * np.maximum(probe_size, candidate_sizes)
        return candidates[
            has_similar_size
            & (
                estimate_jaccard(
                    sketches[probe], probe_size, sketches[candidates], candidate_sizes
                )
                >= min_estimate
            )
        ]

    return filter_candidates


def _iter_spanning_links(
    ids: tuple[int, ...],
    labels: np.ndarray,
    n_probes: int,
    find_matches: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Compare the first `n_probes` members with later members of other components, merging on each match.

    Yields one link per merged label to the minimum id of its component, which keeps paths short.
    """
    components = labels.copy()
    for probe in range(min(n_probes, len(ids) - 1)):
        candidates = (
            probe + 1 + np.flatnonzero(components[probe + 1 :] != components[probe])
        )
        if len(candidates) and len(matches := find_matches(probe, candidates)):
            components[
                (components[:, None] == np.unique(components[matches])).any(axis=1)
            ] = components[probe]
    roots, seen_labels = {}, set()
    for doc_id, label, component in sorted(
        zip(ids, labels.tolist(), components.tolist())
    ):
        root = roots.setdefault(component, doc_id)
        if label not in seen_labels and root != doc_id:
            yield doc_id, root
        seen_labels.add(label)


def _add_root_rows(components: DataFrame) -> DataFrame:
    """Add a row mapping each component's root (its minimum id) to itself."""
    roots = (
        components.select("component_id")
        .distinct()
        .select(col("component_id").alias("doc_id"), "component_id")
    )
    return materialize(components.union(roots), "neighbourhoods")
