"""Jaccard similarity join of sorted sets using a prefix tree.

Sets with a common prefix share a path, so the prefix's overlap with a probe is computed only once. All probes traverse
the tree together. A probe is pruned from a subtree as soon as the remaining elements on both sides cannot raise its
similarity to the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from shelfstream.llm.arrays import offsets_to_parent_indices, run_offsets


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge label, the min and max set sizes in its subtree, and the sets ending here."""

    label: np.ndarray
    shortest: int
    longest: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    members: list[int] = field(default_factory=list)


class SetFamily:
    """Sorted sets whose elements are encoded as order-preserving ranks.

    Each set also has a bitmap of the elements it shares with at least one other set.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        _, self._ranks, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._offsets = offsets
        self._universe = len(counts)
        self.sizes = np.diff(offsets)
        set_ids = offsets_to_parent_indices(offsets)
        self._keys = set_ids * self._universe + self._ranks
        self._bit_of_rank = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)
        bits = self._bit_of_rank[self._ranks]
        set_ids = set_ids[bits >= 0]
        bits = bits[bits >= 0]
        self._bitmaps = np.zeros(
            (bits.max(initial=0) // 64 + 1, len(self.sizes)), np.uint64
        )
        np.add.at(
            self._bitmaps.ravel(),
            (bits >> 6) * len(self.sizes) + set_ids,
            1 << (bits & 63).astype(np.uint64),
        )

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]

    def overlaps(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each set's intersection size with `ranks`, which must be ascending and come from another set."""
        bits = self._bit_of_rank[ranks]
        bits = bits[bits >= 0]
        run_starts = run_offsets(bits >> 6)[:-1]
        masks = np.add.reduceat(1 << (bits & 63).astype(np.uint64), run_starts)
        intersection = (
            self._bitmaps[(bits[run_starts] >> 6)[:, None], set_ids] & masks[:, None]
        )
        return np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)

    def remaining(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Return the number of elements ranked after `rank` in each set."""
        return self._offsets[set_ids + 1] - np.searchsorted(
            self._keys, set_ids * self._universe + rank, "right"
        )


class PrefixTree:
    """A path-compressed trie (radix tree) over selected non-empty sets of a family."""

    def __init__(self, family: SetFamily, set_ids: np.ndarray):
        self._family = family
        self._root = _Node(np.empty(0, np.int64), 0, 0)
        for set_id in set_ids.tolist():
            self._insert(set_id)

    def _insert(self, set_id: int) -> None:
        node, suffix = self._root, self._family[set_id]
        size = len(suffix)
        while len(suffix):
            child = node.children.setdefault(int(suffix[0]), _Node(suffix, size, size))
            mismatches = np.flatnonzero(
                child.label[: len(suffix)] != suffix[: len(child.label)]
            )
            prefix_len = (
                int(mismatches[0])
                if len(mismatches)
                else min(len(suffix), len(child.label))
            )
            if prefix_len < len(child.label):
                split_node = _Node(
                    child.label[:prefix_len],
                    child.shortest,
                    child.longest,
                    {int(child.label[prefix_len]): child},
                )
                child.label = child.label[prefix_len:]
                child = node.children[int(suffix[0])] = split_node
            child.shortest, child.longest = min(child.shortest, size), max(
                child.longest, size
            )
            node, suffix = child, suffix[prefix_len:]
        node.members.append(set_id)

    def join(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set ids with the probes whose Jaccard similarity meets `threshold`, excluding self-matches."""
        family, (numerator, denominator) = self._family, threshold.as_integer_ratio()
        stack = [
            (child, 0, probes, np.zeros(len(probes), np.int64))
            for child in self._root.children.values()
        ]
        while stack:
            node, depth, candidates, overlap = stack.pop()
            # Check a short prefix first: dissimilar sets soon exceed the allowed mismatches, so the rest is skipped.
            prefix_len = 8 + 2 * node.longest * (denominator - numerator) // (
                denominator + numerator
            )
            for segment in filter(
                len, (node.label[:prefix_len], node.label[prefix_len:])
            ):
                depth += len(segment)
                overlap = overlap + family.overlaps(candidates, segment)
                max_gain = np.minimum(
                    family.remaining(candidates, segment[-1]), node.longest - depth
                )
                union_size = (
                    family.sizes[candidates]
                    + np.maximum(node.shortest, depth + max_gain)
                    - overlap
                    - max_gain
                )
                can_match = (overlap + max_gain) * denominator >= union_size * numerator
                candidates, overlap = candidates[can_match], overlap[can_match]
                if not len(candidates):
                    break
            else:
                matches = candidates[
                    overlap * denominator
                    >= (family.sizes[candidates] + depth - overlap) * numerator
                ]
                yield from (
                    (set_id, matches[matches != set_id]) for set_id in node.members
                )
                stack += [
                    (child, depth, candidates, overlap)
                    for child in node.children.values()
                ]
