"""Exact nearest neighbours among sparse unit vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

import numpy as np

from ladderworks.llm._batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

# Pruning tolerance: a tight upper bound and its score sum the same products, so they differ only by rounding error.
_ROUNDING = 1e-12


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into a flat array of positions and the range index of each position."""
    offsets = lengths_to_offsets(stops - starts)
    range_indices = offsets_to_row_indices(offsets)
    return (
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
        range_indices,
    )


class BlockMaxIndex:
    """Inverted index over vectors with positive weights, given as ragged arrays of terms and weights.

    Rows are grouped into blocks. A *segment* is the part of a term's posting list within one block. Each segment's
    maximum weight is stored, giving an upper bound on the scores in a block without reading any postings.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        block_rows: int = 64,
    ):
        term_order = np.argsort(terms, kind="stable")
        self._block_rows = block_rows
        self._rows = offsets_to_row_indices(offsets)[term_order]
        self._weights = weights[term_order]
        self._segments = run_offsets(terms[term_order], self._rows // block_rows)
        segment_starts = self._segments[:-1]
        self._segment_term = terms[term_order][segment_starts]
        self._segment_block = self._rows[segment_starts] // block_rows
        self._segment_max = np.maximum.reduceat(self._weights, segment_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product and their scores, breaking ties by lowest row index.

        Blocks are scored in descending order of upper bound, in batches that double in size, until no remaining
        block can reach the top ``k``.
        """
        segments, term_indices = _ranges(
            *(
                np.searchsorted(self._segment_term, terms, side)
                for side in ("left", "right")
            )
        )
        blocks = self._segment_block[segments]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(blocks, query_weights * self._segment_max[segments])
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 2
            new_rows, new_scores = self._score(
                batch, len(upper_bounds), segments, query_weights
            )
            is_candidate = (
                new_scores >= scores[-1] if len(scores) == k else new_scores > 0
            )
            rows = np.append(rows, new_rows[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(scores) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _ROUNDING >= scores[-1]
                ]
        return rows, scores

    def _score(
        self,
        blocks: np.ndarray,
        block_count: int,
        segments: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of all rows in the given blocks."""
        block_to_slot = np.full(block_count, -1)
        block_to_slot[blocks] = np.arange(len(blocks))
        slots = block_to_slot[self._segment_block[segments]]
        selected = np.flatnonzero(slots >= 0)
        postings, segment_indices = _ranges(
            self._segments[segments[selected]], self._segments[segments[selected] + 1]
        )
        bins = (
            slots[selected][segment_indices] * self._block_rows
            + self._rows[postings] % self._block_rows
        )
        scores = np.bincount(
            bins,
            query_weights[selected][segment_indices] * self._weights[postings],
            len(blocks) * self._block_rows,
        )
        return (
            blocks[:, None] * self._block_rows + np.arange(self._block_rows)
        ).ravel(), scores
