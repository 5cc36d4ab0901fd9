"""An LSH forest index over one shard's vectors (Bawa, Condie and Ganesan, "LSH forest", 2005).

Each tree is a sorted array of the vectors' 64-bit hashes, so hashes with a common prefix form a
contiguous range. Each bit is the sign of a random projection. An extra coordinate gives all
vectors the same norm, which reduces maximum inner product search to angular search (Neyshabur and
Srebro, "On symmetric and asymmetric LSHs for inner product search", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coursemill.llm.arrays import concat_ranges

HASH_BITS = 64

# Masks for the bits after the prefix, indexed by prefix length starting at 0.
_SUFFIX_MASKS = np.array(
    [(1 << HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)

_QUERY_BATCH_SIZE = 128


class PrefixRanges(NamedTuple):
    """A query's hash in each tree, and the range matching its prefix for each tree and depth."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class LSHForest:
    """An index that stores each tree's sorted hashes and their row indices."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.size, dimensions = vectors.shape
        shape = (trees, dimensions + 1, HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.row_hashes = self._hash(augmented)
        self.rows = np.stack(
            [np.argsort(tree).astype(np.int32) for tree in self.row_hashes]
        )
        self.hashes = np.sort(self.row_hashes, axis=1)

    def descend(self, queries: np.ndarray) -> Iterator[PrefixRanges]:
        """Yield each query's prefix ranges in all trees; those past the longest match are empty."""
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE]
            scaled = batch / np.abs(batch).max(axis=1, keepdims=True)
            hashes = self._hash(np.column_stack([scaled, np.zeros(len(batch))]))
            pairs = list(zip(self.hashes, hashes[:, :, None]))
            starts = np.stack(
                [
                    tree.searchsorted(query_hashes & ~_SUFFIX_MASKS)
                    for tree, query_hashes in pairs
                ],
                1,
            )
            stops = np.stack(
                [
                    tree.searchsorted(query_hashes | _SUFFIX_MASKS, "right")
                    for tree, query_hashes in pairs
                ],
                1,
            )
            yield from map(PrefixRanges, hashes.T, starts, stops - starts)

    def ascend(
        self, ranges: PrefixRanges, min_entries: int, min_rows: int
    ) -> np.ndarray:
        """Shorten the prefix in all trees in lockstep and return the distinct matching row indices.

        Stops once the ranges hold at least ``min_entries`` entries and ``min_rows`` distinct rows.
        Falls back to all rows if no prefix qualifies.
        """
        eligible_depths = np.flatnonzero(ranges.lengths.sum(axis=0) >= min_entries)
        tree_offsets = np.arange(len(self.rows)) * self.size
        for depth in range(eligible_depths.max(initial=0), 0, -1):
            flat_indices = concat_ranges(
                tree_offsets + ranges.starts[:, depth], ranges.lengths[:, depth]
            )
            is_candidate = np.zeros(self.size, bool)
            is_candidate[self.rows.take(flat_indices)] = True
            if np.count_nonzero(is_candidate) >= min_rows:
                return np.flatnonzero(is_candidate)
        return np.arange(self.size)

    def entries_needed(
        self, ranges: PrefixRanges, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return, per row, the smallest ``min_entries`` that guarantees `ascend` retrieves it."""
        min_xor = (self.row_hashes[:, row_indices] ^ ranges.hashes[:, None]).min(axis=0)
        max_depths = (min_xor[:, None] <= _SUFFIX_MASKS[1:]).sum(axis=1)
        return np.append(ranges.lengths.sum(axis=0), 0)[max_depths + 1] + 1

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        sign_bits = (np.packbits(points @ planes > 0, axis=1) for planes in self.planes)
        return np.stack([bits.view(np.uint64).ravel() for bits in sign_bits])
