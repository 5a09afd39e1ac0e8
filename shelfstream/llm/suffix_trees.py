"""Sparse word-level suffix trees for finding duplicate windows.

Only some suffixes are indexed. Each window of words has an *anchor*: the start of its minimizer, or *stem*, which is
the n-gram of `stem_length` words with the smallest hash. Equal windows have it at the same offset, and neighbouring
windows usually share it. So the tree of suffixes starting at anchors has an internal node, at least a stem deep, for
every duplicate window. The node's depth is how far the match extends to the right; a second tree of the words before
the anchors gives its extent to the left. A suffix is truncated after its last window; later anchors cover the rest.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfstream.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, run_offsets
from shelfstream.llm.sequences import (
    common_prefix_lengths,
    extract_windows,
    argsort_rows,
)

NO_WINDOW = -1


def stem_length(window: int) -> int:
    """Return the stem length, a power of two. Longer stems match by chance less; shorter ones need fewer anchors."""
    return 1 << (max(window // 3, 1).bit_length() - 1)


def prefix_lengths(window: int) -> list[int]:
    """Return the powers of two up to and including the stem length."""
    return [1 << level for level in range(stem_length(window).bit_length())]


class Anchors(NamedTuple):
    """Per-anchor arrays: text index, position in the text, starts of the first and last window, and prefix hashes."""

    owner: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    prefixes: list[np.ndarray]


def find_anchors(word_hashes: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Find the anchors of all windows in a batch of texts. Hash ties go to the leftmost position."""
    prefix_hashes = [word_hashes]
    for length in prefix_lengths(window)[:-1]:
        prefix_hashes.append(
            mix64(
                prefix_hashes[-1][:-length] * GOLDEN_GAMMA + prefix_hashes[-1][length:]
            )
        )
    min_keys = prefix_hashes[-1] >> 32 << 32 | np.arange(
        len(prefix_hashes[-1]), dtype=np.uint64
    )
    n_compared = 1
    n_candidates = window - stem_length(window) + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_compared = n_compared + step
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    window_anchors = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
    bounds = run_offsets(window_anchors)
    anchors = window_anchors[bounds[:-1]]
    doc_idx = np.searchsorted(offsets, anchors, "right") - 1
    relative_positions = [
        pos - offsets[doc_idx]
        for pos in (anchors, starts[bounds[:-1]], starts[bounds[1:] - 1])
    ]
    return Anchors(
        doc_idx, *relative_positions, [hashes[anchors] for hashes in prefix_hashes]
    )


class SuffixTree:
    """A compacted trie of suffixes, stored as a suffix array and a longest common prefix (LCP) array.

    An internal node of depth `d` is a maximal run of leaves in which every adjacent pair has an LCP of at least `d`.
    """

    def __init__(self, suffixes: np.ndarray):
        self.leaves = argsort_rows(suffixes)
        self.parting_depths = common_prefix_lengths(suffixes[self.leaves])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each suffix's highest ancestor at `depth` or deeper, which may be its own leaf."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.parting_depths < depth)
        return node_ids


def min_rank_per_window(
    symbols: np.ndarray,
    offsets: np.ndarray,
    n_before: np.ndarray,
    ranks: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return, for each window, the minimum rank among the passages that contain it.

    A passage is a list of `symbols` covering the windows of one anchor, with `n_before` symbols before the anchor.
    Entry `[passage, lookback]` is for the window starting `lookback` symbols before it, or `NO_WINDOW` if none does.
    """
    anchors = offsets[:-1] + n_before
    n_after = np.diff(offsets) - n_before
    n_lookbacks = window - stem_length(window) + 1
    right_tree = SuffixTree(extract_windows(symbols, anchors, n_after, window))
    left_tree = SuffixTree(
        extract_windows(symbols, anchors - 1, n_before, n_lookbacks, step=-1)
    )
    min_ranks = np.full((len(ranks), n_lookbacks), NO_WINDOW)
    for lookback in range(n_lookbacks):
        valid_rows = np.flatnonzero(
            (n_before >= lookback) & (n_after >= window - lookback)
        )
        window_keys = right_tree.nodes_at(window - lookback) * len(
            ranks
        ) + left_tree.nodes_at(lookback)
        group_ids, unique_keys = pd.factorize(window_keys[valid_rows])
        group_min_ranks = np.full(len(unique_keys), ranks.max())
        np.minimum.at(group_min_ranks, group_ids, ranks[valid_rows])
        min_ranks[valid_rows, lookback] = group_min_ranks[group_ids]
    return min_ranks
