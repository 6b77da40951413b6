"""Merkle trees of bounded height, stored in a pointer-free van Emde Boas layout.

The tree is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid
out recursively. The layout is cache-oblivious: a leaf-to-root path touches few contiguous memory ranges for any
cache line or page size (Prokop, 1999). A node's address is computed from its depth and position alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_BYTES = 32


def full_tree_size(arity: int, levels: int) -> int:
    """Return the number of nodes in a full tree."""
    return (arity**levels - 1) // (arity - 1)


def min_tree_height(arity: int, n_leaves: int) -> int:
    """Return the minimum height of a tree that can hold `n_leaves` leaves."""
    height = 0
    while arity**height < n_leaves:
        height += 1
    return height


def address(arity: int, levels: int, depth: int, positions: np.ndarray) -> np.ndarray:
    """Return the array indices of nodes, given their depth from the root and their left-to-right positions."""
    if levels == 1:
        return np.zeros_like(positions)
    top_levels = levels // 2
    if depth < top_levels:
        return address(arity, top_levels, depth, positions)
    subtree_indices, local_positions = np.divmod(
        positions, arity ** (depth - top_levels)
    )
    offsets = full_tree_size(arity, top_levels) + subtree_indices * full_tree_size(
        arity, levels - top_levels
    )
    return offsets + address(
        arity, levels - top_levels, depth - top_levels, local_positions
    )


@dataclass(frozen=True)
class MerkleBlock:
    """A Merkle tree filled left to right. Each parent is the SHA-256 of its children's concatenated hex digests."""

    arity: int
    height: int
    n_leaves: int
    nodes: np.ndarray

    @classmethod
    def build(cls, arity: int, height: int, leaves: bytes) -> MerkleBlock:
        """Build a tree of the given height from concatenated leaf digests. A parent may have a single child."""
        nodes = np.zeros((full_tree_size(arity, height + 1), DIGEST_BYTES), np.uint8)
        block = cls(arity, height, len(leaves) // DIGEST_BYTES, nodes)
        nodes[block._level(height)] = _digests(leaves)
        stride = 2 * DIGEST_BYTES * arity
        for depth in reversed(range(height)):
            children_hex = nodes[block._level(depth + 1)].tobytes().hex().encode()
            parents = (
                sha256(children_hex[offset : offset + stride]).digest()
                for offset in range(0, len(children_hex), stride)
            )
            nodes[block._level(depth)] = _digests(b"".join(parents))
        return block

    @classmethod
    def load(
        cls, arity: int, height: int, n_leaves: int, node_bytes: bytes
    ) -> MerkleBlock:
        """Deserialize a block from the raw bytes of its `nodes` array."""
        return cls(arity, height, n_leaves, _digests(node_bytes))

    def siblings(self, depth: int, positions: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield the concatenated hex digests of the left and right siblings of each given node at `depth`."""
        group_positions = (positions - positions % self.arity)[:, None] + np.arange(
            self.arity
        )
        width = self._width(depth)
        for position, group in zip(
            positions.tolist(),
            self.nodes[address(self.arity, self.height + 1, depth, group_positions)],
        ):
            child_index = position % self.arity
            yield group[:child_index].tobytes().hex(), group[
                child_index + 1 : child_index + width - position
            ].tobytes().hex()

    def _width(self, depth: int) -> int:
        return -(-self.n_leaves // self.arity ** (self.height - depth))

    def _level(self, depth: int) -> np.ndarray:
        return address(
            self.arity, self.height + 1, depth, np.arange(self._width(depth))
        )


def _digests(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)
