"""A block-max inverted index for exact top-k search over sparse vectors with pruning (Ding and Suel, 2011).

Vectors are reordered so that similar ones are adjacent, then partitioned into blocks. Each term stores its postings
and its maximum weight per block. Summed over a query's terms, these maxima give an upper bound on a block's scores.
Blocks are scored in descending order of their bound, until no remaining bound reaches the current top-k threshold.
"""

from __future__ import annotations

import numpy as np

from cartflow.llm.arrays import parent_indices, concat_ranges, run_starts

# Scores are rounded to this many decimals so that ties don't depend on floating-point summation order.
_DECIMALS = 9


class BlockMaxIndex:
    """Indexes CSR vectors: vector ``i`` has its ``terms`` and positive ``weights`` at ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        vector_ids = parent_indices(np.diff(offsets))
        n_vectors = len(offsets) - 1
        by_weight = np.lexsort((-weights, vector_ids))
        max_weight_indices = by_weight[run_starts(vector_ids[by_weight])]
        top_terms = np.full(n_vectors, n_terms)
        top_terms[vector_ids[max_weight_indices]] = terms[max_weight_indices]
        self.vectors = np.argsort(top_terms, kind="stable")
        ranks = np.argsort(self.vectors)[vector_ids]

        order = np.lexsort((ranks, terms))
        terms, (block, self.slots), self.weights = (
            terms[order],
            np.divmod(ranks[order], block_size),
            weights[order],
        )
        # An entry holds the postings of one term in one block.
        starts = np.flatnonzero(run_starts(terms) | run_starts(block))
        self.entry_offsets = np.append(starts, len(terms))
        self.entry_blocks = block[starts]
        self.entry_maxima = np.maximum.reduceat(self.weights, starts)
        self.term_offsets = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        self.block_size = block_size
        self.blocks = -(-n_vectors // block_size)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by positive inner product. Ties go to the lower ID."""
        entry_counts = self.term_offsets[terms + 1] - self.term_offsets[terms]
        entries = concat_ranges(self.term_offsets[terms], entry_counts)
        query_weights = np.repeat(weights, entry_counts)
        upper_bounds = np.bincount(
            self.entry_blocks[entries],
            query_weights * self.entry_maxima[entries],
            self.blocks,
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[self.entry_blocks[entries]]

        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        n_scored = 0
        n_candidates = np.count_nonzero(upper_bounds)
        while n_scored < n_candidates:
            # Grow the batch of blocks geometrically to limit the number of calls when the bounds are loose.
            end = min(n_candidates, 4 * n_scored + 4)
            in_batch = (block_ranks >= n_scored) & (block_ranks < end)
            sizes = (
                self.entry_offsets[entries[in_batch] + 1]
                - self.entry_offsets[entries[in_batch]]
            )
            postings = concat_ranges(self.entry_offsets[entries[in_batch]], sizes)
            batch_slots = (
                np.repeat((block_ranks[in_batch] - n_scored) * self.block_size, sizes)
                + self.slots[postings]
            )
            batch_scores = np.bincount(
                batch_slots,
                np.repeat(query_weights[in_batch], sizes) * self.weights[postings],
            )
            hits = np.flatnonzero(batch_scores)
            ranks = (
                block_order[n_scored + hits // self.block_size] * self.block_size
                + hits % self.block_size
            )
            ids = np.append(ids, self.vectors[ranks])
            scores = np.append(scores, batch_scores[hits].round(_DECIMALS))
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            n_scored = end
            if len(ids) == k:
                n_candidates = min(
                    n_candidates,
                    np.count_nonzero(upper_bounds >= scores[-1] - 10.0**-_DECIMALS),
                )
        return ids, scores
