"""Block-max WAND search for all indexed entries whose query score meets a threshold.

Follows Ding and Suel (2011), with fixed-range blocks and live-block filtering as in Dimopoulos, Nepomnyachiy and Suel
(2013): block maxima are summed for a batch of queries at once, and each query's cursors skip blocks whose sum is below
the threshold. Sums are computed only for blocks referenced by the query's own posting lists, so unrelated entries add
no cost. All pruning uses upper bounds, so there are no false negatives.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from shelfstream.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
    reduce_lists,
    run_offsets,
)

BLOCK_ENTRIES = 4

# Number of most frequent terms whose block maxima are stored in a dense matrix. Their posting lists are not used to
# generate candidate blocks.
_DENSE_TERMS = 96
# Approximate limit on the number of sums held in memory at once.
_MAX_CELLS = 1 << 21
# Tolerance for floating-point error when comparing bounds.
_SCORE_TOLERANCE = 1e-4


class BlockMaxIndex:
    """An inverted index that stores the maximum weight of each posting list and of each of its blocks.

    An entry's score is the sum of its posting weights over the query's distinct terms.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        """Build the index from one posting per (term, entry). Terms are arbitrary 64-bit keys; entry IDs start at 0."""
        term_ids, vocabulary = pd.factorize(terms)
        frequency_order = np.argsort(-np.bincount(term_ids), kind="stable")
        self.vocabulary = pd.Index(vocabulary[frequency_order])
        term_ids = np.argsort(frequency_order)[term_ids]
        order = np.lexsort((entries, term_ids))
        term_ids = term_ids[order]
        self._entries = entries[order].astype(np.int64)
        self._weights = weights[order]
        self._offsets = sizes_to_offsets(np.bincount(term_ids))
        self._list_maxima = reduce_lists(np.maximum, self._weights, self._offsets)

        self._block_count = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
        blocks = self._entries // BLOCK_ENTRIES
        runs = run_offsets(term_ids * self._block_count + blocks)
        block_terms = term_ids[runs[:-1]]
        self._blocks = blocks[runs[:-1]]
        self._block_maxima = reduce_lists(np.maximum, self._weights, runs)
        self._block_offsets = sizes_to_offsets(np.bincount(block_terms))
        self._dense = np.zeros((self._block_count, _DENSE_TERMS), np.float32)
        is_dense = block_terms < _DENSE_TERMS
        self._dense[self._blocks[is_dense], block_terms[is_dense]] = self._block_maxima[
            is_dense
        ]
        # Per-block upper bound on an entry's score from the dense terms alone.
        scores = np.bincount(
            self._entries,
            self._weights * (term_ids < _DENSE_TERMS),
            self._block_count * BLOCK_ENTRIES,
        )
        self._common_ceilings = scores.reshape(-1, BLOCK_ENTRIES).max(axis=1)

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every match scoring at least `threshold`, which must be positive.

        Each query is a list of distinct indices into `vocabulary`.
        """
        costs = np.where(terms < _DENSE_TERMS, 0, np.diff(self._block_offsets)[terms])
        min_score = threshold - _SCORE_TOLERANCE
        dense_blocks = np.flatnonzero(self._common_ceilings >= min_score)
        for batch in slice_by_size(
            reduce_lists(np.add, costs, offsets) + len(dense_blocks) + _DENSE_TERMS,
            _MAX_CELLS,
        ):
            bounds = offsets[batch.start : batch.stop + 1]
            queries, blocks = self._live_blocks(
                terms[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                dense_blocks,
                min_score,
            )
            for start, end in pairwise(run_offsets(queries).tolist()):
                query = int(queries[start])
                matches = self._wand(
                    terms[bounds[query] : bounds[query + 1]],
                    blocks[start:end],
                    threshold,
                )
                yield from (
                    (batch.start + query, entry, score) for entry, score in matches
                )

    def _live_blocks(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        dense_blocks: np.ndarray,
        least: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query, block) pairs, as two arrays, whose block maxima sum to `least` or more.

        `dense_blocks` lists the blocks that can reach that score with dense terms alone.
        """
        n_queries = len(offsets) - 1
        queries = offsets_to_parent_indices(offsets)
        is_dense = terms < _DENSE_TERMS
        query_matrix = np.zeros((n_queries, _DENSE_TERMS), np.float32)
        query_matrix[queries[is_dense], terms[is_dense]] = 1
        sparse_terms = terms[~is_dense]
        sizes = (
            self._block_offsets[sparse_terms + 1] - self._block_offsets[sparse_terms]
        )
        positions = concat_ranges(self._block_offsets[sparse_terms], sizes)
        sparse_cells = (
            np.repeat(queries[~is_dense] * self._block_count, sizes)
            + self._blocks[positions]
        )
        dense_queries, dense_block_indices = np.nonzero(
            query_matrix @ self._dense[dense_blocks].T >= least
        )
        cells, sums = _sums_by_cell(
            np.append(
                sparse_cells,
                dense_queries * self._block_count + dense_blocks[dense_block_indices],
            ),
            np.append(
                self._block_maxima[positions],
                np.full(len(dense_queries), _SCORE_TOLERANCE),
            ),
        )
        queries, blocks = np.divmod(cells, self._block_count)
        candidates = np.flatnonzero(sums + self._common_ceilings[blocks] >= least)
        for chunk in np.array_split(
            candidates, len(candidates) * _DENSE_TERMS // _MAX_CELLS + 1
        ):
            sums[chunk] += np.vecdot(
                query_matrix[queries[chunk]], self._dense[blocks[chunk]]
            )
        live = candidates[sums[candidates] >= least]
        return queries[live], blocks[live]

    def _wand(
        self, terms: np.ndarray, live_blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        entries = memoryview(self._entries)
        weights = memoryview(self._weights)
        live = live_blocks.tolist()
        starts = self._offsets[terms]
        # Each cursor is (current entry, position, end of posting list, maximum weight of posting list).
        columns = (
            self._entries[starts],
            starts,
            self._offsets[terms + 1],
            self._list_maxima[terms],
        )
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while (pivot := _find_pivot(cursors, threshold - _SCORE_TOLERANCE)) is not None:
            block_index = bisect_left(live, pivot // BLOCK_ENTRIES)
            if block_index == len(live):
                return
            target = max(pivot, live[block_index] * BLOCK_ENTRIES)
            if target == cursors[0][0]:
                score = sum(
                    weights[pos] for entry, pos, _, _ in cursors if entry == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            n_behind = bisect_left(cursors, (target,))
            advanced = [
                (bisect_left(entries, target, pos, end), end, max_weight)
                for _, pos, end, max_weight in cursors[:n_behind]
            ]
            cursors[:n_behind] = [
                (entries[pos], pos, end, max_weight)
                for pos, end, max_weight in advanced
                if pos < end
            ]
            cursors.sort()


def _sums_by_cell(
    cells: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and the sum of each cell's weights, which must be positive.

    Run time scales with the input length rather than the largest cell ID.
    """
    if cells.max(initial=0) < 4 * len(cells):
        sums = np.bincount(cells, weights)
        return np.flatnonzero(sums), sums[sums != 0]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, weights).astype(np.float64)


def _find_pivot(
    cursors: list[tuple[int, int, int, float]], threshold: float
) -> int | None:
    """Return the first entry at which the cursors' cumulative upper bound reaches `threshold`, or None."""
    upper_bound = 0.0
    for entry, _, _, max_weight in cursors:
        upper_bound += max_weight
        if upper_bound >= threshold:
            return entry
    return None
