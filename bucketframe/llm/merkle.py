"""Merkle manifest for dataset integrity: one root hash covers all rows, and each row has a short inclusion proof.

Each source has a tree over its rows, and a top-level tree combines the source subroots. Trees are stored as
aligned blocks of bounded height in van Emde Boas order. The block roots of one tier are the leaves of the
next, so a source of any size is built in parallel with one step per tier (three for ten billion rows).
Texts are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    ifnull,
    isnull,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from bucketframe.functions.numbers import floor_div
from bucketframe.llm.ranks import with_row_number
from bucketframe.llm.tasks import map_groups
from bucketframe.llm.van_emde_boas import MerkleBlock, min_tree_height
from bucketframe.operators.skew import skew_safe_join, get_shuffle_partitions
from bucketframe.sources import paths
from bucketframe.sources.scratch import (
    materialize,
    new_folder_path,
    save,
    save_with_metrics,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level from leaf to root, holding the hex digests of the path node's left and right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"

_BLOCK_SCHEMA = "tree long, block long, n_blocks long, height int, n_leaves int, root binary, nodes binary"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's hex SHA-256. Fields are encoded as `BYTES:VALUE`, or `-` if null, to avoid ambiguity."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(ifnull(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf's hex digest and its proof. No other data is needed to verify a row."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def format_proof(proof: Column) -> Column:
    """Concatenate a proof's digests into one string, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["before"], step["after"])), ""
    )


class MerkleManifest:
    """A Merkle manifest loaded from a folder. `root` is the hex root hash, or `None` for an empty dataset."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = paths.read_json(spark, paths.join(folder, "manifest.json"))
        self.spark = spark
        self.folder = folder
        self.root = metadata["root"]
        self._fields = metadata["fields"]
        self._n_tiers = metadata["n_tiers"]
        self._arity = metadata["arity"]
        self._block_leaves = metadata["arity"] ** metadata["block_height"]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        fields: Sequence[str] = FIELDS,
        arity: int = 3,
        block_height: int = 7,
    ) -> MerkleManifest:
        """Build a manifest over `fields` and write it to a new `folder`, by default under the shared scratch folder.

        `docs` must have `doc_id` and `source` columns. Leaves are sorted by id, then digest, within each
        source. Each group of `arity` nodes, including a final partial group, is hashed into a parent until
        one node remains. Sources are sorted by their UTF-8 bytes. Nulls sort first.

        Every row becomes a leaf, including duplicates and rows with a null id, and texts are never truncated.
        Null and empty values hash differently. Other columns are ignored. `block_height` does not affect digests.
        """
        if arity < 2 or block_height < 1:
            raise ValueError(
                "the arity must be at least 2, and the block height at least 1"
            )
        spark = docs.sparkSession
        folder = folder or new_folder_path(spark, "merkle-manifest")
        rows = with_row_number(
            _compute_leaf_digests(docs, fields),
            ["source"],
            ["doc_id", "digest"],
            "index",
        )
        trees = with_row_number(
            rows.groupBy("source").agg(count("*").alias("width")),
            [],
            ["source"],
            "tree",
        )
        leaves = save(
            skew_safe_join(rows, trees, ["source"], "inner"),
            paths.join(folder, "leaves"),
        )

        subroots, n_lower = _write_tiers(
            leaves, paths.join(folder, "lower"), arity, block_height
        )
        sources, metrics = save_with_metrics(
            trees.join(subroots, "tree"), paths.join(folder, "sources"), n=count("*")
        )
        upper_leaves = sources.selectExpr(
            "tree AS index", "root AS digest", "0L AS tree", f"{metrics['n']}L AS width"
        )
        roots, n_upper = _write_tiers(
            upper_leaves, paths.join(folder, "upper"), arity, block_height
        )

        root = roots.first()
        layout = {
            "arity": arity,
            "block_height": block_height,
            "n_tiers": {"lower": n_lower, "upper": n_upper},
        }
        metadata = {
            "root": root and root["root"].hex(),
            "fields": list(fields),
            **layout,
        }
        paths.write_json(spark, paths.join(folder, "manifest.json"), metadata)
        return cls(spark, folder)

    def sources(self) -> DataFrame:
        """Return `source`, `n_rows` and `subroot`. Compare subroots to find which sources differ between manifests."""
        return self._table("sources").select(
            "source", col("width").alias("n_rows"), _to_hex("root").alias("subroot")
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `source`, `leaf`, `subroot` and `proof` for all recorded rows, or only those in `ids`."""
        leaves = self._table("leaves")
        requested = (
            leaves
            if ids is None
            else skew_safe_join(
                leaves, ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
            )
        )
        return self._prove(requested).select(
            "doc_id", "source", _to_hex("digest").alias("leaf"), "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify the current rows of a dataset against the manifest.

        Returns the columns of `proofs`, plus `root`, `folded_root` (the root recomputed from the row's current
        digest and recorded proof), `verified` (whether the two roots match) and `status`: `intact`, `changed`,
        `missing` for a recorded row that no longer exists, or `unknown` for a row that was never recorded.

        Rows are matched by id, with null-safe equality. Rows with duplicate ids are paired in order of source
        and digest, so changing one may flag the others too.
        """
        current = _compute_leaf_digests(docs, self._fields).withColumn(
            "recorded", lit(False)
        )
        recorded = self._table("leaves").drop("width").withColumn("recorded", lit(True))
        combined = recorded.unionByName(current, allowMissingColumns=True)
        combined = with_row_number(
            combined, ["recorded", "doc_id"], ["source", "digest", "index"], "copy"
        )
        # Use a struct as the join key so that null ids also match.
        combined = combined.withColumn("key", struct("doc_id", "copy"))
        current_digests = combined.where("NOT recorded").selectExpr(
            "key", "digest AS seen"
        )
        pairs = combined.where("recorded").join(current_digests, "key", "full")
        pairs = pairs.select("key.doc_id", "source", "tree", "index", "digest", "seen")

        with_proofs = self._prove(pairs.where("tree IS NOT NULL"))
        unknown = pairs.where("tree IS NULL")
        with_roots = with_proofs.unionByName(unknown, allowMissingColumns=True).select(
            "doc_id",
            "source",
            _to_hex("digest").alias("leaf"),
            "subroot",
            "proof",
            lit(self.root).cast("string").alias("root"),
            compute_root_from_proof(_to_hex("seen"), col("proof")).alias("folded_root"),
        )
        verified = ifnull(col("folded_root") == col("root"), lit(False))
        status = (
            when(verified, "intact")
            .when(isnull("leaf"), "unknown")
            .when(isnull("folded_root"), "missing")
        )
        return with_roots.withColumns(
            {"verified": verified, "status": status.otherwise("changed")}
        )

    def changes_since(self, baseline: MerkleManifest) -> DataFrame:
        """Diff against an earlier manifest, returning `doc_id` and `change` (`added`, `removed` or `changed`).

        No text is read, and blocks with matching roots are skipped. An update or append therefore costs one
        block, while an insert or delete shifts all later rows of its source. A duplicate or null id is
        reported as `added` or `removed` if it has only gained or only lost rows.
        """
        if self._fields != baseline._fields:
            raise ValueError("the manifests record different fields")
        new_leaves = self._unshared(baseline).withColumn("n", lit(1))
        old_leaves = baseline._unshared(self).withColumn("n", lit(-1))
        deltas = (
            new_leaves.union(old_leaves)
            .groupBy("doc_id", "digest")
            .agg(F.sum("n").alias("n"))
            .where("n != 0")
        )
        change = (
            when(F.min("n") > 0, "added")
            .when(F.max("n") < 0, "removed")
            .otherwise("changed")
        )
        return deltas.groupBy("doc_id").agg(change.alias("change"))

    def _unshared(self, other: MerkleManifest) -> DataFrame:
        """Return `doc_id` and `digest` for the leaves of blocks with no match at the same position in `other`."""
        own_blocks, other_blocks = (
            skew_safe_join(
                manifest._table("lower/0"),
                manifest._table("sources").select("tree", "source"),
                ["tree"],
                "inner",
            )
            for manifest in (self, other)
        )
        join_keys = ["source", "block", "root"]
        blocks = materialize(
            skew_safe_join(
                own_blocks, other_blocks.select(*join_keys), join_keys, "left_anti"
            ).select("tree", "block"),
            "blocks",
        )
        leaves = self._table("leaves").withColumn(
            "block", floor_div(col("index"), self._block_leaves)
        )
        return skew_safe_join(leaves, blocks, ["tree", "block"], "left_semi").select(
            "doc_id", "digest"
        )

    def _prove(self, leaves: DataFrame) -> DataFrame:
        """Add `subroot` and `proof` to distinct leaves, grouping them by block first to avoid shuffling leaf proofs."""
        root_proof = self.spark.range(1).select(
            col("id").alias("tree"), array().cast(PROOF_TYPE).alias("proof")
        )
        subroot_proofs = self._all_proofs(
            self._lowest_blocks("upper", root_proof)
        ).selectExpr("index AS tree", "proof")
        subroots = self._table("sources").select(
            "tree", _to_hex("root").alias("subroot")
        )

        keyed = skew_safe_join(leaves, subroots, ["tree"], "inner")
        keyed = keyed.withColumn("block", floor_div(col("index"), self._block_leaves))
        partitioned = keyed.repartition(
            get_shuffle_partitions(self.spark), "tree", "block"
        )
        requested = partitioned.groupBy("tree", "block").agg(
            collect_list(struct("*")).alias("asked")
        )
        blocks = self._lowest_blocks("lower", subroot_proofs)
        return _read_proofs(
            requested.join(blocks.hint("merge"), ["tree", "block"]),
            self._arity,
            self._block_leaves,
        )

    def _lowest_blocks(self, part: str, root_proofs: DataFrame) -> DataFrame:
        """Return the tier 0 blocks with the `proof` of each block root, given the proof of each tree root."""
        block_proofs = root_proofs.limit(0).withColumn("block", lit(0).cast("long"))
        blocks = None
        for tier in reversed(range(self._n_tiers[part])):
            if blocks is not None:
                block_proofs = self._all_proofs(blocks).withColumnRenamed(
                    "index", "block"
                )
            tier_blocks = self._table(f"{part}/{tier}").hint("merge")
            root_blocks = tier_blocks.where("n_blocks = 1")
            child_blocks = tier_blocks.where("n_blocks > 1")
            blocks = root_blocks.join(root_proofs, "tree").unionByName(
                child_blocks.join(block_proofs, ["tree", "block"])
            )
        return blocks

    def _all_proofs(self, blocks: DataFrame) -> DataFrame:
        """Return `tree`, `index` and `proof` for every leaf in the given blocks."""
        first_index = col("block") * self._block_leaves
        indexes = sequence(first_index, first_index + col("n_leaves") - 1)
        requested = transform(
            indexes, lambda index: struct("tree", index.alias("index"))
        )
        return _read_proofs(
            blocks.withColumn("asked", requested), self._arity, self._block_leaves
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(paths.join(self.folder, name))


def _compute_leaf_digests(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    digest = unhex(leaf_digest(fields)).alias("digest")
    return docs.select(col("doc_id").cast("long"), col("source").cast("string"), digest)


def _to_hex(digest_col: str) -> Column:
    return lower(F.hex(digest_col))


def _write_tiers(
    nodes: DataFrame, folder: str, arity: int, block_height: int
) -> tuple[DataFrame, int]:
    """Write all tiers over the leaves (`tree`, `width`, `index`, `digest`); return the tree roots and tier count."""
    leaves_per_block = arity**block_height

    def build_block(rows: list[tuple]) -> Iterator[tuple]:
        tree, block_id, width, *_ = rows[0]
        leaves = b"".join(digest for *_, digest in sorted(rows))
        block = MerkleBlock.build(
            arity, min(block_height, min_tree_height(arity, width)), leaves
        )
        serialized = block.nodes[0].tobytes(), block.nodes.tobytes()
        yield tree, block_id, -(
            -width // leaves_per_block
        ), block.height, block.n_leaves, *serialized

    tiers = []
    block_id = floor_div(col("index"), leaves_per_block)
    while True:
        keyed = nodes.select(
            "tree", block_id.alias("block"), "width", "index", "digest"
        )
        blocks = map_groups(
            keyed, ["tree", "block"], build_block, _BLOCK_SCHEMA, batch_rows=64
        )
        blocks, metrics = save_with_metrics(
            blocks, paths.join(folder, str(len(tiers))), most=F.max("n_blocks")
        )
        tiers.append(blocks)
        if metrics["most"] <= 1:
            return reduce(DataFrame.union, tiers).where("n_blocks = 1").select(
                "tree", "root"
            ), len(tiers)
        nodes = blocks.where("n_blocks > 1").selectExpr(
            "tree", "n_blocks AS width", "block AS index", "root AS digest"
        )


def _read_proofs(blocks: DataFrame, arity: int, leaves_per_block: int) -> DataFrame:
    """Return each leaf in `asked` with its `proof`: the steps within its block, followed by the block's proof."""

    def extract_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for requested, block_proof, *block_fields in zip(*batch.columns):
                block = MerkleBlock.load(
                    arity, *(value.as_py() for value in block_fields)
                )
                leaf_offsets = (
                    requested.values.field("index").to_numpy() % leaves_per_block
                )
                yield pa.record_batch(
                    {
                        "asked": requested.values,
                        "proof": _build_proof_paths(
                            block, leaf_offsets, block_proof.values
                        ),
                    }
                )

    schema = f"asked {blocks.schema['asked'].dataType.elementType.simpleString()}, proof {PROOF_TYPE}"
    with_proofs = blocks.select(
        "asked", "proof", "height", "n_leaves", "nodes"
    ).mapInArrow(extract_proofs, schema)
    return with_proofs.select("asked.*", "proof")


def _build_proof_paths(
    block: MerkleBlock, leaf_offsets: np.ndarray, block_proof: pa.StructArray
) -> pa.ListArray:
    """Build a proof for each given leaf, fetching a node's siblings only once even if several paths share it."""
    steps, step_indices = [block_proof], []
    for depth in range(block.height, 0, -1):
        positions, inverse = np.unique(
            leaf_offsets // block.arity ** (block.height - depth), return_inverse=True
        )
        step_indices.append(inverse + sum(map(len, steps)))
        steps.append(pa.array(block.siblings(depth, positions), block_proof.type))
    take_indices = np.column_stack(
        [*step_indices, np.tile(np.arange(len(block_proof)), (len(leaf_offsets), 1))]
    )
    list_offsets = (
        np.arange(len(leaf_offsets) + 1, dtype=np.int32) * take_indices.shape[1]
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.concat_arrays(steps).take(take_indices.ravel())
    )
