"""Exact top-k inner product search over sparse vectors with non-negative weights.

Posting lists are split into blocks at the same row boundaries, and each block stores its maximum
weight (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). These
maxima give an upper bound on the score of any row in a block, so most blocks can be pruned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coursemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Decimal places used to compare scores, so that floating-point error does not break ties.
_DECIMALS = 10


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format; the terms and weights of row i start at ``bounds[i]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.terms[row_slice], self.weights[row_slice]


class BlockMaxIndex:
    """An inverted index with postings grouped into cells, one per non-empty (term, block) pair."""

    def __init__(
        self, vectors: SparseRows, n_terms: int, block_rows: int = 128
    ) -> None:
        self.block_rows = block_rows
        self.n_blocks = max(1, -(-(len(vectors.bounds) - 1) // block_rows))
        term_order = np.argsort(vectors.terms, kind="stable")
        blocks, self.slots = np.divmod(
            lengths_to_segment_ids(np.diff(vectors.bounds))[term_order], block_rows
        )
        self.weights = vectors.weights[term_order]
        cell_keys = vectors.terms[term_order] * self.n_blocks + blocks
        cells, starts = np.unique(cell_keys, return_index=True)
        cell_terms, self.cell_blocks = np.divmod(cells, self.n_blocks)
        self.term_bounds = lengths_to_offsets(
            np.bincount(cell_terms, minlength=n_terms)
        )
        self.cell_bounds = np.append(starts, len(cell_keys))
        self.maxima = np.maximum.reduceat(self.weights, starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with a positive inner product, and their scores.

        Ties are broken by the lowest row index.
        """
        cells, lengths = _get_segment_indices(self.term_bounds, terms)
        weights = np.repeat(weights, lengths)
        upper_bounds = np.bincount(
            self.cell_blocks[cells], weights * self.maxima[cells]
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_rows = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size, threshold = 4, 0.0
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            scores = self._score(cells, weights, blocks)
            block, slot = np.nonzero((scores >= threshold) & (scores > 0))
            top_rows = np.concatenate(
                [top_rows, blocks[block] * self.block_rows + slot]
            )
            top_scores = np.concatenate([top_scores, scores[block, slot]])
            top_k = np.lexsort((top_rows, -top_scores))[:k]
            top_rows = top_rows[top_k]
            top_scores = top_scores[top_k]
            if len(top_rows) == k:
                threshold = top_scores[-1]
                pending = pending[upper_bounds[pending] + 10.0**-_DECIMALS >= threshold]
            batch_size *= 4
        return top_rows, top_scores

    def _score(
        self, cells: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for ``blocks``, with shape ``(len(blocks), block_rows)``."""
        block_to_batch_index = np.full(self.n_blocks, -1)
        block_to_batch_index[blocks] = np.arange(len(blocks))
        batch_indices = block_to_batch_index[self.cell_blocks[cells]]
        in_batch = batch_indices >= 0
        postings, lengths = _get_segment_indices(self.cell_bounds, cells[in_batch])
        partial_scores = self.weights[postings] * np.repeat(weights[in_batch], lengths)
        score_indices = (
            np.repeat(batch_indices[in_batch], lengths) * self.block_rows
            + self.slots[postings]
        )
        scores = np.bincount(
            score_indices, partial_scores, len(blocks) * self.block_rows
        )
        return scores.round(_DECIMALS).reshape(len(blocks), -1)


def _get_segment_indices(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices and lengths of the given segments."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    return concat_ranges(offsets[segment_ids], lengths), lengths
