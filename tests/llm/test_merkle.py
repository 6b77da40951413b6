"""Tests for the Merkle manifest and its van Emde Boas block layout."""

import random
from hashlib import sha256
from itertools import batched, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from bucketframe.llm.merkle import MerkleManifest, compute_root_from_proof, format_proof
from bucketframe.llm.van_emde_boas import address, full_tree_size
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text=None, lang=None, source=None, n_chars=None):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the root hash and each node's proof as a list of (left siblings, right siblings) pairs."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, pos in zip(proofs, positions):
            group = groups[pos // arity]
            proof.append(
                ("".join(group[: pos % arity]), "".join(group[pos % arity + 1 :]))
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def brute_force_merkle_proofs(docs, arity=3):
    """Return the root hash and a (doc_id, leaf, subroot, proof) tuple for each row."""
    docs = [(*row, None, None, None)[:5] for row in docs]
    sorted_rows = sorted(
        (
            (row[3] is not None, (row[3] or "").encode()),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(*row),
        )
        for row in docs
    )
    by_source = (rows for _, rows in groupby(sorted_rows, key=lambda row: row[0]))
    source_leaves = [
        [(doc_id if has_id else None, leaf) for _, has_id, doc_id, leaf in rows]
        for rows in by_source
    ]
    trees = [
        build_merkle_tree([leaf for _, leaf in rows], arity) for rows in source_leaves
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return root, [
        (*row, subroot, leaf_proof + subroot_proof)
        for rows, (subroot, leaf_proofs), subroot_proof in zip(
            source_leaves, trees, subroot_proofs
        )
        for row, leaf_proof in zip(rows, leaf_proofs)
    ]


def generate_corpus():
    """Generate sources with sizes near block boundaries and names that sort differently in UTF-8 and UTF-16."""
    rng = random.Random(1)
    sizes = {
        "one": 1,
        "two": 2,
        "full": 9,
        "over": 10,
        "large": 82,
        "": 3,
        "\uffff": 4,
        "𝔘": 27,
        "Z": 28,
    }
    names = [name for name, size in sizes.items() for _ in range(size)] + [
        f"tiny{n}" for n in range(11)
    ]
    ids = rng.sample(range(-50, 5000), len(names))
    docs = [
        (doc_id, generate_text(rng, 5), "en", name, 7)
        for doc_id, name in zip(ids, names)
    ]
    return [
        *docs,
        docs[30],
        (docs[31][0], "same id", None, "large"),
        (8000, "long " * 400_000),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 5), (3, 8), (4, 3)])
def test_node_addresses_are_unique_and_contiguous(arity, levels):
    addresses = np.concatenate(
        [
            address(arity, levels, depth, np.arange(arity**depth))
            for depth in range(levels)
        ]
    )
    assert sorted(addresses) == list(range(full_tree_size(arity, levels)))


def test_layout_stores_top_subtree_before_bottom_subtrees():
    layout = [address(2, 4, depth, np.arange(2**depth)).tolist() for depth in range(4)]
    assert layout == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize(("arity", "block_height"), [(3, 2), (2, 3)])
def test_roots_and_proofs_match_brute_force(spark, arity, block_height):
    docs = generate_corpus()
    root, expected = brute_force_merkle_proofs(docs, arity)

    manifest = MerkleManifest.build(
        documents(spark, docs), arity=arity, block_height=block_height
    )
    audit_df = manifest.verify(documents(spark, docs))

    assert manifest.root == root
    assert_same_rows(
        audit_df.select(
            "doc_id",
            "leaf",
            "subroot",
            format_proof(col("proof")),
            "folded_root",
            "status",
        ),
        [
            (*row, "".join(map("".join, proof)), root, "intact")
            for *row, proof in expected
        ],
    )


def test_reopened_manifest_detects_changed_missing_and_unknown_rows(spark, tmp_path):
    before = [
        (1, "kept", "en", "a"),
        (2, "", "en", "a"),
        (3, "gone", "en", "b"),
        (4, "moved", "en", "b"),
    ]
    after = [
        before[0],
        before[0],
        (2, None, "en", "a"),
        (4, "moved", "en", "a"),
        (5, "new", "en", "b"),
    ]
    MerkleManifest.build(documents(spark, before), str(tmp_path / "manifest"))
    manifest = MerkleManifest(spark, str(tmp_path / "manifest"))

    statuses = [
        (1, "intact"),
        (1, "unknown"),
        (2, "changed"),
        (3, "missing"),
        (4, "changed"),
        (5, "unknown"),
    ]
    assert_same_rows(
        manifest.verify(documents(spark, after)).select("doc_id", "status", "verified"),
        [(*row, row[1] == "intact") for row in statuses],
    )
    assert_same_rows(manifest.sources().drop("subroot"), [("a", 2), ("b", 2)])
    proof_df = manifest.proofs(documents(spark, [(3,), (3,), (7,)]))
    assert collect_rows(
        proof_df.select("doc_id", compute_root_from_proof(col("leaf"), col("proof")))
    ) == [(3, manifest.root)]


def test_manifest_diff_compares_only_changed_blocks(spark):
    common = [(doc_id, "text", "en", None) for doc_id in range(40) if doc_id != 13]
    before = [
        *common,
        (13, ""),
        (50, "gone", "en", "b"),
        (51, "shifted", "en", "b"),
        (52, "moved", "en", "b"),
    ]
    after = [
        *common,
        common[-1],
        (13, None),
        (51, "shifted", "en", "b"),
        (52, "moved", "en", "a"),
        (None, "", "", "a"),
    ]
    old_manifest, new_manifest = (
        MerkleManifest.build(documents(spark, docs), block_height=2)
        for docs in (before, after)
    )

    changes = [
        (13, "changed"),
        (39, "added"),
        (50, "removed"),
        (52, "changed"),
        (None, "added"),
    ]
    assert_same_rows(new_manifest.changes_since(old_manifest), changes)
    assert_same_rows(
        old_manifest._unshared(new_manifest).select("doc_id"),
        zip([*range(9, 18), *range(36, 40), 50, 51, 52]),
    )


def test_single_row_root_equals_leaf_hash(spark):
    manifest = MerkleManifest.build(documents(spark, [(7, "é")]))
    assert manifest.root == digest("1:7---2:é")
    assert collect_rows(manifest.proofs().select("subroot", "proof")) == [
        (manifest.root, [])
    ]


def test_empty_dataset_has_no_root(spark):
    manifest = MerkleManifest.build(documents(spark, []))
    assert manifest.root is None and manifest.changes_since(manifest).isEmpty()
    assert collect_rows(
        manifest.verify(documents(spark, [(1, "new")])).select("status", "verified")
    ) == [("unknown", False)]
